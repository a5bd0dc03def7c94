"""Corpus jobs with production settings. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tierline.folders import new_scratch_folder, temporary_folder
from tierline.frames import get_target_parallelism
from tierline.llm import warc
from tierline.llm.batches import CHUNK_BYTES, configure_arrow_batch_size
from tierline.llm.byte_bpe import BytePairCodec, read_ranks
from tierline.llm.language_model import RecurrentLanguageModel
from tierline.llm.near_duplicates import NearDuplicateDetector
from tierline.llm.packing import HarmonicPacker
from tierline.llm.pii import TaggerTrainer
from tierline.llm.pii_patterns import PATTERN_KINDS
from tierline.llm.quality_classifier import QualityClassifier, QualityModel
from tierline.llm.quality_rules import QualityRules
from tierline.llm.tokens import TOKEN_BYTES, load_encoder, resolve_tokenizer_path
from tierline.llm.url_filter import ALLOW, BLOCK, HostReputation, Rule, is_likely_spam

CAPTURE_TIME = datetime(2025, 1, 1)
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file that would otherwise be processed by one task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    file_metadata = (
        len(df.inputFiles()) == 1 and df.select("_metadata.file_size").first()
    )
    if file_metadata and CHUNK_BYTES < file_metadata.file_size <= _ROW_GROUP_BYTES:
        return df.repartition(
            min(
                get_target_parallelism(spark),
                file_metadata.file_size // CHUNK_BYTES + 1,
            ),
            df.columns[0],
        )
    return df


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    configure_arrow_batch_size(spark)
    return NearDuplicateDetector().components(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality rules for its language and source."""
    verdicts = QualityRules().judge(read_table(spark, data_dir, "documents"))
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return verdicts.select(
        *leading_columns, array_join("outliers", ",").alias("outliers")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable WARC archives, then read each record back via the index and return its metadata."""
    seekable_folder = new_scratch_folder(spark, "seekable_archives")
    with temporary_folder(spark, "archives") as staging_folder:
        archives = warc.write_pages(
            read_table(spark, data_dir, "pages"), staging_folder.path, CAPTURE_TIME
        )
        if (
            corrupt := warc.normalise_archives(archives, seekable_folder.path)
            .filter(col("error").isNotNull())
            .first()
        ):
            raise warc.CorruptArchiveError(f"{corrupt.path}: {corrupt.error}")
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(seekable_folder)).select(
        warc.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    documents = read_table(spark, data_dir, "documents")
    tagged = documents.select(
        "doc_id", TaggerTrainer().fit_unlabelled(documents).spans("text").alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out one third of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return QualityClassifier().fit(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    documents = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, documents, data_dir).assess("text").score
    scored = documents.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one of seven folds held out."""
    return RecurrentLanguageModel().score(
        read_table(spark, data_dir, "documents"), _in_fold(2, of=7)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. The pages are unlabelled, so labels are derived from content."""
    pages = read_table(spark, data_dir, "pages")
    return HostReputation().judge(
        pages, pages.select("url", is_likely_spam("html").alias("bad")), URL_RULES
    )


def build_packing_plan(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    encode = load_encoder(
        spark, resolve_tokenizer_path("word_bpe_49k.json"), by_word=True
    )
    chunks = HarmonicPacker().pack(documents, encode, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(spark, read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = BytePairCodec(
        spark, read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        (length("coded.ids") / TOKEN_BYTES).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
