"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.folders import temporary_folder
from tierline.frames import materialize
from tierline.llm.batches import configure_arrow_batch_size
from tierline.llm.near_duplicates import NearDuplicateDetector
from tierline.llm.pii import TaggerTrainer
from tierline.llm.quality_rules import QualityRules
from tierline.llm.queries import build_packing_plan, train_quality_model, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a classifier score of at least 0.5.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return train_quality_model(spark, docs, sf_dir).keep(docs)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers within each language and source, along with null, short and repetitive texts."""
    configure_arrow_batch_size(spark)
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with a null ID or no words are kept."""
    configure_arrow_batch_size(spark)
    return NearDuplicateDetector().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null or PII-free text is unchanged."""
    configure_arrow_batch_size(spark)
    return TaggerTrainer().fit_unlabelled(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text contributes only its end-of-text token."""
    configure_arrow_batch_size(spark)
    return build_packing_plan(spark, docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_outliers),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as scratch_dir:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir / name).rows
        return materialize(final_stage(spark, docs, sf_dir)).rows
