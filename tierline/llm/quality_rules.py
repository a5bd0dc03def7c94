"""Rule-based quality filtering with adaptive thresholds per language and source."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tierline.frames import materialize
from tierline.llm.batches import chunked_udf, make_struct_array, sanitize_text
from tierline.llm.joins import GroupSummary, broadcast_if_small
from tierline.llm.quantiles import QuantileSketch
from tierline.llm.words import Words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless",
    "n_capital_words",
)


@dataclass(frozen=True)
class Signal:
    """A per-word ratio that is flagged when too high or, with ``two_sided``, also when too low.

    ``least_spread`` is a lower bound on the interquartile range. Without it, a signal that is zero for most
    documents would reject any document with one occurrence.
    """

    name: str
    count: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, "n_words")


SIGNALS = (
    Signal("word_length", "word_chars", 0.6, two_sided=True),
    Signal("symbols", "n_symbols", 0.025),
    Signal("repeated_lines", "n_dup_lines", 0.015),
    Signal("repeated_words", "n_repeat_words", 0.1),
    Signal("letterless_words", "n_letterless", 0.05),
    Signal("capital_words", "n_capital_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents with a signal more than ``reach`` interquartile ranges outside their peer group's quartiles.

    Peer groups are keyed by ``lang`` and ``source``. Groups smaller than ``least_peers`` fall back to the merged
    sketches for the language, then for all documents. Unlike a percentile cutoff, these Tukey fences reject
    nothing in a clean source. Two base rules run first, and documents that fail them are excluded from peer
    groups: fewer than ``least_words`` words, or more than ``most_repeat_percent`` of words in repeated trigrams.
    """

    signals: tuple[Signal, ...] = SIGNALS
    reach: float = 4.0
    least_peers: int = 50
    least_words: int = 50
    most_repeat_percent: int = 50
    sketch: QuantileSketch = QuantileSketch()

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` (signal names) per row.

        Reads only ``doc_id``, ``text``, ``lang`` and ``source``. Null text has no words and fails the base
        rules. A null language or source forms its own group. Fences are inclusive. Duplicate rows are
        counted and returned individually. Empty input produces empty output.
        """
        return self._judge(documents).drop("row_digest")

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to rows that ``judge`` marks as ``kept``, preserving all columns."""
        rejected = (
            self._judge(documents)
            .filter(~col("kept"))
            .select("doc_id", "row_digest")
            .distinct()
        )
        rejected = broadcast_if_small(materialize(rejected))
        join_condition = documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (
            _row_digest(documents) == rejected["row_digest"]
        )
        return documents.join(rejected, join_condition, "left_anti")

    def sketches(self, text_stats: DataFrame) -> DataFrame:
        """Build a quantile sketch per ``lang``, ``source`` and ``signal``. Sketches can be merged across runs."""
        signal_values = create_map(
            *(
                item
                for signal in self.signals
                for item in (lit(signal.name), signal.value)
            )
        )
        exploded = text_stats.filter(~self._base_failed()).select(
            "lang", "source", explode(signal_values).alias("signal", "value")
        )
        return self.sketch.of(exploded, ["lang", "source", "signal"], "value")

    def fences(self, sketches: DataFrame) -> DataFrame:
        """Return ``members`` (row count) and ``fences`` (signal to ``low`` and ``high``) per ``lang`` and ``source``."""
        scoped = sketches.select(
            "*", posexplode(_peer_group_keys()).alias("breadth", "scope")
        )
        merged = self.sketch.merge(scoped, ["scope", "signal"])
        quartiles = self.sketch.quantiles(
            merged, ["scope", "signal"], first=0.25, third=0.75
        )
        min_iqr = create_map(
            *(
                lit(item)
                for signal in self.signals
                for item in (signal.name, signal.least_spread)
            )
        )
        margin = self.reach * greatest(
            col("third") - col("first"), min_iqr[col("signal")]
        )
        fence = struct(
            (col("first") - margin).alias("low"), (col("third") + margin).alias("high")
        )
        scope_fences = quartiles.groupBy("scope").agg(
            map_from_entries(collect_list(struct("signal", fence))).alias("fences"),
            F.max("count").alias("peers"),
        )
        group_scopes = scoped.filter(col("signal") == self.signals[0].name).groupBy(
            "lang", "source", "breadth", "scope"
        )
        group_scopes = group_scopes.agg(F.sum("count").alias("rows"))
        scope_fences = scope_fences.join(
            group_scopes.groupBy("scope").agg(F.count("*").alias("members")), "scope"
        )
        candidates = GroupSummary.store(scope_fences, ["scope"]).attach(
            group_scopes, ["lang", "source"]
        )
        eligible = candidates.filter(
            (col("peers") >= self.least_peers)
            | (col("breadth") == size(_peer_group_keys()) - 1)
        )
        return eligible.groupBy("lang", "source").agg(
            F.max("rows").alias("members"), min_by("fences", "breadth").alias("fences")
        )

    def _judge(self, documents: DataFrame) -> DataFrame:
        text_stats = materialize(compute_text_stats(documents)).rows
        fences = self.fences(materialize(self.sketches(text_stats)).rows)
        fences = GroupSummary.store(
            fences.select(_peer_group_keys()[0].alias("scope"), "members", "fences"),
            ["scope"],
        )
        outliers = array_compact(
            array(*(when(_is_outlier(signal), signal.name) for signal in self.signals))
        )
        base_passed = text_stats.filter(~self._base_failed()).withColumn(
            "scope", _peer_group_keys()[0]
        )
        evaluated = fences.attach(base_passed, ["doc_id"]).select(
            *text_stats.columns, outliers.alias("outliers")
        )
        combined = evaluated.unionByName(
            text_stats.filter(self._base_failed()).withColumn("outliers", array())
        )
        passes_rules = ~self._base_failed() & (size("outliers") == 0)
        result_columns = (
            self._base_failed().alias("base_failed"),
            passes_rules.alias("kept"),
            "outliers",
        )
        return combined.select("doc_id", *COUNT_COLUMNS, *result_columns, "row_digest")

    def _base_failed(self) -> Column:
        word_count = col("n_words")
        return (word_count < self.least_words) | (
            100 * col("n_repeat_words") > self.most_repeat_percent * word_count
        )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, a row digest, and ``COUNT_COLUMNS`` computed over the full text."""
    counts = chunked_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )(sanitize_text("text"))
    metadata_columns = "doc_id", "lang", "source"
    with_counts = documents.select(
        *metadata_columns,
        _row_digest(documents).alias("row_digest"),
        counts.alias("counts"),
    )
    return with_counts.select(*metadata_columns, "row_digest", "counts.*")


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))
    is_duplicate = np.ones(len(lines.ids), bool)
    is_duplicate[
        np.unique(lines.owners * len(lines.vocabulary) + lines.ids, return_index=True)[
            1
        ]
    ] = False
    symbol_counts = pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy()
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.totals(words.lengths()),
        n_symbols=words.totals(symbol_counts[words.ids]),
        n_dup_lines=lines.totals(is_duplicate & lines.matching(r"[^\x20\x09-\x0D]")),
        n_repeat_words=words.totals(words.repeated(3)),
        n_letterless=words.totals(~words.matching(r"\pL")),
        n_capital_words=words.totals(words.matching(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")),
    )


def _is_outlier(signal: Signal) -> Column:
    fence = col("fences")[signal.name]
    return (signal.value > fence.high) | (
        lit(signal.two_sided) & (signal.value < fence.low)
    )


def _peer_group_keys() -> Column:
    """Return a row's peer group keys, from most to least specific."""
    return array(to_json(array("lang", "source")), to_json(array("lang")), lit("[]"))


def _row_digest(documents: DataFrame) -> Column:
    """Return a content hash that distinguishes rows with duplicate or null ids."""
    return xxhash64(
        documents["text"], to_json(array(documents["lang"], documents["source"]))
    )
