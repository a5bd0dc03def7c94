"""Fingerprints that keep every shingle hash below a fixed fraction of the hash range (FracMinHash)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from tierline.frames import materialize
from tierline.llm.batches import chunked_udf, sanitize_text
from tierline.llm.joins import GroupSummary
from tierline.llm.words import SHINGLE_WORDS, compute_shingle_sets


@dataclass(frozen=True)
class ScaledSketch:
    """Samples one in ``scale`` shingles by hash, so the same shingles are retained in every text.

    A fingerprint grows with its text, and an excerpt's fingerprint is a subset of the full text's. Unlike
    fixed-size sketches, this allows estimating containment between a paragraph and a book.
    """

    scale: int = 8
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.scale < 1:
            raise ValueError("The scale is at least 1")

    @property
    def largest_hash(self) -> int:
        return 2**63 // self.scale - 1

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text: its retained 63-bit hashes in ascending order.

        The result is empty if the text is null or has no words, and may be empty for very short texts.
        """
        return chunked_udf(self._retain, "array<long>", side_by_side=True)(
            sanitize_text(text)
        )

    def coarsen(self, fingerprint: Column) -> Column:
        """Downsample a fingerprint computed at a finer scale to this scale."""
        return F.filter(fingerprint, lambda value: value <= self.largest_hash)

    def of_corpus(self, documents: DataFrame) -> DataFrame:
        """Return the merged fingerprint of all texts as one ``hash`` per row, since it grows with the corpus."""
        return documents.select(explode(self.of("text")).alias("hash")).distinct()

    def contained_in(self, documents: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return ``n_hashes`` and ``containment`` (the fraction found in the corpus fingerprint) per ``doc_id``.

        Rows with the same id, including null, are merged. Containment is null for an empty fingerprint.
        """
        hashes = materialize(
            documents.select(
                "doc_id", explode_outer(self.of("text")).alias("hash")
            ).distinct()
        ).rows
        non_null_hashes = hashes.filter(col("hash").isNotNull())
        counts = non_null_hashes.groupBy("hash").agg(count("*").alias("members"))
        matched = GroupSummary.store(
            counts.join(corpus, "hash", "left_semi"), ["hash"]
        ).attach(non_null_hashes, ["doc_id"])
        combined = hashes.unionByName(
            matched.withColumnRenamed("hash", "found"), allowMissingColumns=True
        )
        return combined.groupBy("doc_id").agg(
            count("hash").alias("n_hashes"),
            try_divide(count("found"), count("hash")).alias("containment"),
        )

    def _retain(self, texts: pa.Array) -> pa.ListArray:
        hash_sets = (
            (shingles >> np.uint64(1)).view(np.int64)
            for shingles in compute_shingle_sets(texts, self.shingle_words)
        )
        return pa.array(
            [hashes[hashes <= self.largest_hash] for hashes in hash_sets],
            pa.list_(pa.int64()),
        )


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two fingerprints."""
    return sort_array(array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``. An empty one is contained only in an empty one."""
    ratio = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(ratio, (size(whole) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Two empty fingerprints have similarity 1.0."""
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )
