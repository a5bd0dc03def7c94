"""Near-duplicate detection using b-bit MinHash, a multi-index Hamming join and verification on full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    lit,
    size,
    struct,
)

from tierline.folders import Folder, temporary_folder
from tierline.frames import materialize
from tierline.llm import hamming
from tierline.llm.batches import (
    chunks,
    chunked_udf,
    sizes_to_offsets,
    make_struct_array,
    sanitize_text,
)
from tierline.llm.components import connected_components
from tierline.llm.hamming import HammingIndex
from tierline.llm.joins import GroupSummary, broadcast_if_small
from tierline.llm.tiles import Test, find_spanning_edges
from tierline.llm.words import SHINGLE_WORDS, mix64, compute_shingle_sets

BLOCK_SHINGLES = 1_000_000
_SHINGLE_BATCH_SIZE = 2_048
_LIKELY_BUCKET_FRACTION = 0.05
_HASH_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A signature keeps ``bits`` bits of each MinHash value. The join finds every pair within the index's Hamming
    distance, by default 63 of 160 symbols. The false negative rate is about 2 in 100,000 at exactly 75%
    similarity, and below 1 in 100 million at 80%. Shingles are compared as 64-bit hashes.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bits: int = 16
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 16:
            raise ValueError("A symbol has 1 to 16 bits")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest ID in the document's connected component. Only ``doc_id`` and ``text``
        are read. Null texts and texts without words match nothing. Rows with a null ID also match nothing and
        are kept with a null component. Rows that share an ID count as one document, which can match on any of
        their texts. Empty input produces empty output.
        """
        sketch_udf = chunked_udf(
            self.sketch, "n_shingles long, digest binary, signature array<smallint>"
        )
        with temporary_folder(documents.sparkSession, "near_duplicates") as temp_dir:
            texts = documents.select(
                col("doc_id").cast("long"), sanitize_text("text").alias("content")
            )
            sketches = texts.select(
                "doc_id", sketch_udf("content").alias("sketch")
            ).select("doc_id", "sketch.*")
            sketches = materialize(sketches, temp_dir).rows
            valid_sketches = sketches.filter(
                col("doc_id").isNotNull() & (col("n_shingles") > 0)
            )
            signatures, duplicate_edges = _deduplicate_shingle_sets(
                valid_sketches, temp_dir
            )
            components_df = connected_components(
                duplicate_edges.union(self._links(signatures, texts, temp_dir)),
                temp_dir,
            )
            component_id = coalesce("component_id", "doc_id")
            result = sketches.join(components_df, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                isnull("component_id").alias("kept"),
            )
            return materialize(result).rows

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the rows that ``components`` marks as kept, with all columns and one row per non-null ID."""
        components_df = self.components(documents).filter(col("doc_id").isNotNull())
        duplicate_ids = (
            components_df.groupBy("doc_id", "kept")
            .count()
            .filter(~col("kept") | (col("count") > 1))
        )
        duplicate_ids = materialize(
            duplicate_ids.drop("count"), repeated=count_if("kept")
        )
        deduplicated_df = documents.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        if duplicate_ids.metrics["repeated"]:
            repeated_df = documents.join(
                broadcast_if_small(duplicate_ids).filter("kept"), "doc_id", "left_semi"
            )
            deduplicated_df = deduplicated_df.unionByName(
                repeated_df.dropDuplicates(["doc_id"])
            )
        return deduplicated_df

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        shingle_sets = self._sets(texts)
        num_hashes = self.index.length
        # Each odd multiplier permutes the odd 32-bit integers.
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        symbols = (
            mix64(min_hashes.astype(np.uint64)) >> np.uint64(64 - self.bits)
        ).astype(np.int16)
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            signature=pa.ListArray.from_arrays(
                num_hashes * np.arange(len(shingle_sets) + 1), symbols.ravel()
            ),
        )

    def _links(
        self, signatures: DataFrame, texts: DataFrame, temp_dir: Folder
    ) -> DataFrame:
        """Return verified edges that yield the same connected components as the full similarity graph.

        The first pass compares each document with its best candidate only, which connects most of any large
        cluster with one comparison per document. The Hamming join then finds candidate pairs that are still
        disconnected, and the groups they form are compared exhaustively.
        """

        def join_texts(df: DataFrame) -> DataFrame:
            return texts.join(broadcast_if_small(materialize(df, temp_dir)), "doc_id")

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            load = greatest(
                col("n_shingles") / BLOCK_SHINGLES, lit(1 / hamming.BLOCK_ROWS)
            )
            weighted_df = candidates.join(
                signatures.select("doc_id", load.alias("load")), "doc_id"
            )
            return find_spanning_edges(
                weighted_df, join_texts, self._sets, self._similarity, temp_dir
            )

        entries = self._without_loners(
            self.index.shared_buckets(signatures, temp_dir), texts, temp_dir
        )
        first_pass = connected_components(
            verify_candidates(self._likeliest_partners(entries)), temp_dir
        )

        def add_side_column(df: DataFrame) -> DataFrame:
            joined_df = df.join(first_pass, "doc_id", "left")
            return joined_df.withColumn(
                "side", coalesce("component_id", "doc_id")
            ).drop("component_id")

        candidate_components = connected_components(
            self.index.close_links(add_side_column(entries), signatures, temp_dir),
            temp_dir,
        )
        candidate_groups = _with_representatives(
            candidate_components.withColumnRenamed("component_id", "group")
        )
        return verify_candidates(add_side_column(candidate_groups)).union(first_pass)

    def _without_loners(
        self, entries: DataFrame, texts: DataFrame, temp_dir: Folder
    ) -> DataFrame:
        """Prune documents from skewed buckets when they provably have no match in any of them.

        Shared boilerplate sends a fraction of the documents that contain it to the same buckets, causing all-pairs
        comparisons. A document with too many unique shingles cannot reach the similarity threshold there.
        """
        skewed_ids = entries.filter("crowded").select("doc_id")
        if skewed_ids.isEmpty():
            return entries
        shingle_udf = chunked_udf(
            lambda chunk: pa.array(
                [s.view(np.int64) for s in self._sets(chunk)], _HASH_LIST_TYPE
            ),
            "array<long>",
        )
        skewed_texts = texts.join(
            broadcast_if_small(materialize(skewed_ids.distinct(), temp_dir)), "doc_id"
        )
        shingle_sets = materialize(
            skewed_texts.select("doc_id", shingle_udf("content").alias("set")), temp_dir
        ).rows
        by_shingle = shingle_sets.select(
            "doc_id", explode("set").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("holders")
        ).filter("holders = 1")
        sizes = shingle_sets.groupBy("doc_id").agg(
            F.sum(size("set")).alias("all"), F.min(size("set")).alias("fewest")
        )
        shingle_counts = unique_shingles.groupBy("doc_id").count().join(sizes, "doc_id")
        unmatchable_df = shingle_counts.filter(
            100 * (col("all") - col("count")) < self.percent * col("fewest")
        )
        excluded_keys = unmatchable_df.select("doc_id", lit(True).alias("crowded"))
        return materialize(
            entries.join(excluded_keys, ["doc_id", "crowded"], "left_anti"), temp_dir
        ).rows

    def _likeliest_partners(self, entries: DataFrame) -> DataFrame:
        """Group documents by their most frequent bucket representative, which gets its own ``side`` value."""
        bucket_counts = (
            entries.filter(col("doc_id") != col("first_id"))
            .groupBy("doc_id", "first_id")
            .count()
        )
        candidates = bucket_counts.filter(
            col("count") >= _LIKELY_BUCKET_FRACTION * len(self.index.probes)
        )
        best_candidates = candidates.groupBy("doc_id").agg(
            F.max(struct("count", "first_id")).first_id.alias("group")
        )
        return _with_representatives(best_candidates).withColumn(
            "side", (col("doc_id") == col("group")).cast("long")
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles
            for chunk in chunks(texts)
            for shingles in compute_shingle_sets(texts[chunk], self.shingle_words)
        ]

    def _similarity(self, shingle_sets: list[np.ndarray]) -> Test:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        # Append a sentinel code that is in no set, so the last offset stays in bounds if the last set is empty.
        codes = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))

        def meets_threshold(query_idx: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(encoded.dictionary) + 1, np.int32)
            in_query[codes[offsets[query_idx] : offsets[query_idx + 1]]] = 1
            overlap = np.minimum(np.add.reduceat(in_query[codes], offsets[:-1]), sizes)[
                candidates
            ]
            return (overlap > 0) & (
                100 * overlap
                >= self.percent * (sizes[query_idx] + sizes[candidates] - overlap)
            )

        return meets_threshold


def _deduplicate_shingle_sets(
    sketches: DataFrame, temp_dir: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return one representative sketch per distinct shingle set, and the edges linking duplicates to it."""
    summary = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"),
        count("*").alias("members"),
        *(first(name).alias(name) for name in ("n_shingles", "signature")),
    )
    distinct_df = materialize(summary, temp_dir).rows
    duplicate_groups = distinct_df.filter(col("members") > 1).select(
        "digest", "other_id", "members"
    )
    duplicates_df = GroupSummary.store(duplicate_groups, ["digest"], temp_dir).attach(
        sketches.select("digest", "doc_id"), ["doc_id"]
    )
    return distinct_df.withColumnRenamed("other_id", "doc_id"), duplicates_df.select(
        "doc_id", "other_id"
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    """Add each group's representative (the document whose ID is the group ID) as a member."""
    return members.select(
        "group", explode(array("doc_id", "group")).alias("doc_id")
    ).distinct()
