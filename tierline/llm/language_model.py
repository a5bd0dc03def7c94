"""Score documents with a recurrent language model trained on the cluster over the full training set.

Each text is tokenized into words with A-Z lowercased, followed by an end token. The network models the most
frequent words and maps the rest to a single "other" token, whose probability is split by smoothed corpus
counts. The model is therefore a distribution over the full vocabulary plus one unknown word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tierline.folders import Folder, temporary_folder
from tierline.frames import materialize, get_target_parallelism
from tierline.llm.batches import (
    chunks,
    chunked_udf,
    sizes_to_offsets,
    pack,
    make_struct_array,
    sanitize_text,
    unpack,
)
from tierline.llm.gru import END, GRUNetwork
from tierline.llm.joins import GroupSummary
from tierline.llm.words import Words
from tierline.tasks import Batches

BROADCAST_WORDS = 200_000
_MAX_BROADCAST_WORD_LENGTH = 64
_OTHER, _FIRST_WORD = 1, 2
_ID_DTYPE = "<u2"
_WEIGHTS_PER_SLICE = 4_096
_SHARDS_PER_SUM = 1_024
_SCORING_BATCH_BYTES = 16 << 20
_WEIGHT_SUMS_SCHEMA = "slice long, shard long, tokens long, sums binary"


@dataclass(frozen=True)
class Vocabulary:
    """Materialized counts of all training words, plus the most frequent words in descending order of count."""

    words: GroupSummary
    frequent: pa.Table
    texts: int

    @classmethod
    def of(cls, texts: DataFrame, within: Folder | None = None) -> Vocabulary:
        counts = texts.select(sanitize_text("text")).mapInArrow(
            _count_words, "word string, count long"
        )
        counts = (
            counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .withColumn("members", col("count"))
        )
        words = GroupSummary.store(counts, ["word"], within)
        # At most 100 * BROADCAST_WORDS words can meet this threshold, regardless of corpus size.
        is_common = col("count") >= (words.metrics["members"] or 0) / (
            100 * BROADCAST_WORDS
        )
        candidates = words.rows.filter(
            is_common & (octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
        ).select("word", "count")
        return cls(
            words,
            candidates.orderBy(desc("count"), "word").limit(BROADCAST_WORDS).toArrow(),
            texts.count(),
        )

    @property
    def tokens(self) -> int:
        return (self.words.metrics["members"] or 0) + self.texts

    @property
    def distinct_tokens(self) -> int:
        return len(self.words) + (self.texts > 0)

    def id_counts(self, modelled_words: int) -> np.ndarray:
        """Return the counts of the end token, the "other" token and each modelled word, in id order."""
        counts = self.frequent["count"].to_numpy()[:modelled_words]
        return np.concatenate(
            [[self.texts, self.tokens - self.texts - counts.sum()], counts]
        )


@dataclass(frozen=True)
class RecurrentLanguageModel:
    """A GRU language model trained for one data-parallel epoch, split into ``phases``.

    Each phase splits its texts into shards of about ``shard_tokens`` tokens, trains a replica of the network
    on each shard and averages the weights. Shards are assigned by hashing the document id and word count, so
    the model is unaffected by input partitioning or task retries.
    """

    modelled_words: int = 1_000
    embedding: int = 8
    hidden: int = 16
    classes: int = 16
    window: int = 16
    phases: int = 4
    shard_tokens: int = 2_000_000
    rate: float = 0.02

    def __post_init__(self) -> None:
        if not 0 <= self.modelled_words <= np.iinfo(_ID_DTYPE).max - _FIRST_WORD:
            raise ValueError("The ids of the modelled words must fit 16 bits")

    def score(self, documents: DataFrame, held_out: Column) -> DataFrame:
        """Train on the rows that are not ``held_out``, then score the full text of every row.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (add-one smoothed unigram baseline) and ``score`` (the model), both log10 probabilities.

        Null text is treated as empty, so only its end token is scored. Rows where ``held_out`` is null are
        used for training. Duplicate rows are each counted and returned. Without training rows the network is
        untrained and every base score is 0. Empty input produces empty output.
        """
        rows = documents.select(
            "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
        )
        with temporary_folder(documents.sparkSession, "language_model") as temp_folder:
            vocabulary = Vocabulary.of(rows.filter(~col("held_out")), temp_folder)
            encoded = materialize(self._encode(rows, vocabulary), temp_folder).rows
            network = self._train(encoded.filter(~col("held_out")), vocabulary)
            return materialize(self._score(encoded, vocabulary, network)).rows

    def _encode(self, rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Encode each text as token ids, with aggregates over its frequent words and a list of its rare words."""
        frequent_words = rows.sparkSession.sparkContext.broadcast(
            vocabulary.frequent.combine_chunks()
        )

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            words = Words.of(texts, lower=True)
            table = frequent_words.value
            ranks = (
                pc.index_in(words.vocabulary, table["word"])
                .fill_null(len(table))
                .to_numpy()[words.ids]
            )
            is_rare = ranks == len(table)
            is_other = ranks >= min(len(table), self.modelled_words)
            log_counts = np.log10(np.append(table["count"].to_numpy(), 0) + 1.0)[ranks]
            text_indices = words.owners
            ids = np.insert(
                np.where(is_other, _OTHER, ranks + _FIRST_WORD).astype(_ID_DTYPE),
                words.offsets[1:],
                END,
            )
            rare_words = words.vocabulary.take(words.ids[is_rare])
            return make_struct_array(
                ids=pack(ids, sizes_to_offsets(words.counts + 1)),
                n_words=words.counts,
                n_other=words.totals(is_other),
                n_frequent=words.totals(~is_rare),
                frequent_logs=np.bincount(text_indices, log_counts, len(texts)).astype(
                    np.float64
                ),
                other_logs=np.bincount(
                    text_indices, log_counts * is_other, len(texts)
                ).astype(np.float64),
                rare_words=pa.ListArray.from_arrays(
                    sizes_to_offsets(words.totals(is_rare)), rare_words
                ),
            )

        stats_schema = "n_words long, n_other long, n_frequent long, frequent_logs double, other_logs double"
        encoded = chunked_udf(
            encode_batch, f"ids binary, {stats_schema}, rare_words array<string>"
        )(sanitize_text("text"))
        rows = rows.select("doc_id", "held_out", encoded.alias("coded"))
        return rows.select(
            monotonically_increasing_id().alias("row"), "doc_id", "held_out", "coded.*"
        )

    def _train(self, encoded: DataFrame, vocabulary: Vocabulary) -> GRUNetwork:
        network = GRUNetwork.initial(
            vocabulary.id_counts(self.modelled_words),
            self.embedding,
            self.hidden,
            self.classes,
        )
        num_shards = max(
            1, math.ceil(vocabulary.tokens / self.phases / self.shard_tokens)
        )
        doc_hash = xxhash64("doc_id", "n_words")
        sharded = encoded.select(
            pmod(doc_hash, num_shards * self.phases).cast("int").alias("shard"),
            doc_hash.alias("lot"),
            "ids",
        )
        lr_schedule = np.linspace(self.rate, self.rate / 20, self.phases + 1).tolist()
        for phase in range(self.phases):
            texts = sharded.filter(
                col("shard").between(phase * num_shards, (phase + 1) * num_shards - 1)
            )
            network = self._train_phase(
                network, texts, num_shards, (lr_schedule[phase], lr_schedule[phase + 1])
            )
        return network

    def _train_phase(
        self,
        network: GRUNetwork,
        texts: DataFrame,
        num_shards: int,
        lr_range: tuple[float, float],
    ) -> GRUNetwork:
        def train_shard(shard: pa.Table) -> pa.Table:
            shuffled = shard.sort_by([("lot", "ascending"), ("ids", "ascending")])
            ids, _ = unpack(shuffled["ids"].combine_chunks(), _ID_DTYPE)
            sums = network.trained_on(ids, self.window, lr_range).weights.flat * len(
                ids
            )
            slices = pack(
                sums.astype("<f4"),
                np.append(np.arange(0, len(sums), _WEIGHTS_PER_SLICE), len(sums)),
            )
            return _build_weight_sums_table(
                range(len(slices)), shard["shard"][0].as_py(), len(ids), slices
            )

        num_partitions = min(num_shards, get_target_parallelism(texts.sparkSession))
        sums = (
            texts.repartitionById(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, _WEIGHT_SUMS_SCHEMA)
        )
        sums = sums.withColumn("shard", pmod("shard", num_shards))
        # Tree-reduce the replicas' weights per slice so that only one sum is collected to the driver.
        while num_shards > 1:
            grouped = sums.withColumn(
                "shard", floor(col("shard") / _SHARDS_PER_SUM)
            ).groupBy("slice", "shard")
            sums, num_shards = grouped.applyInArrow(
                _sum_weights, _WEIGHT_SUMS_SCHEMA
            ), math.ceil(num_shards / _SHARDS_PER_SUM)
        total = sums.toArrow().sort_by("slice")
        if not len(total):
            return network
        return network.with_weights(
            unpack(total["sums"].combine_chunks(), "<f4")[0]
            / total["tokens"][0].as_py()
        )

    def _score(
        self, encoded: DataFrame, vocabulary: Vocabulary, network: GRUNetwork
    ) -> DataFrame:
        def compute_log_likelihoods(ids: pa.Array) -> pa.Array:
            log_probs = [
                network.log_likelihoods(*unpack(ids[chunk], _ID_DTYPE))
                for chunk in chunks(ids, _SCORING_BATCH_BYTES)
            ]
            return pa.array(np.concatenate(log_probs) / math.log(10))

        rare_stats = vocabulary.words.attach(
            encoded.select("row", explode("rare_words").alias("word")), ["row"]
        )
        rare_stats = rare_stats.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("logs")
        )
        scored = encoded.withColumn(
            "network", arrow_udf(compute_log_likelihoods, "double")("ids")
        ).drop("ids", "rare_words")
        rows = scored.join(rare_stats, "row", "left").fillna(0, ["n_rare", "logs"])

        counts = vocabulary.id_counts(self.modelled_words)
        other_mass = (
            counts[_OTHER] + len(vocabulary.words) - (len(counts) - _FIRST_WORD) + 1
        )
        num_tokens = col("n_words") + 1
        log_count_sum = (
            col("frequent_logs") + col("logs") + math.log10(vocabulary.texts + 1)
        )
        other_log_prob = (
            col("other_logs") + col("logs") - col("n_other") * math.log10(other_mass)
        )
        return rows.select(
            "doc_id",
            "held_out",
            num_tokens.alias("n_tokens"),
            (col("n_frequent") + col("n_rare") + int(vocabulary.texts > 0)).alias(
                "n_known"
            ),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - num_tokens
                * math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
            ).alias("base_score"),
            (col("network") + other_log_prob).alias("score"),
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        texts, partial_counts = batch.column(0), []
        for words in (Words.of(texts[chunk], lower=True) for chunk in chunks(texts)):
            partial_counts.append(
                pa.table({"word": words.vocabulary, "count": np.bincount(words.ids)})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _build_weight_sums_table(
    slice_ids: range | list[int], shard: int, tokens: int, sums: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "slice": slice_ids,
            "shard": [shard] * len(sums),
            "tokens": [tokens] * len(sums),
            "sums": sums,
        }
    )


def _sum_weights(copies: pa.Table) -> pa.Table:
    values, _ = unpack(copies.sort_by("sums")["sums"].combine_chunks(), "<f4")
    total = values.reshape(len(copies), -1).sum(axis=0, dtype=np.float64).astype("<f4")
    slice_id, shard = (copies[name][0].as_py() for name in ("slice", "shard"))
    return _build_weight_sums_table(
        [slice_id], shard, pc.sum(copies["tokens"]).as_py(), pa.array([total.tobytes()])
    )
