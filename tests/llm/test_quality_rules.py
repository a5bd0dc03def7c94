"""Test word counts and quantile sketches against exact Python references, and check per-source outlier thresholds."""

import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, collect_row_counts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tierline.frames import create_local_df
from tierline.llm.quality_rules import QualityRules
from tierline.llm.quantiles import QuantileSketch


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_and_fixed_rules_match_python_reference(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    boundary_texts = [
        " ".join(distinct_words[:size] + ["a"] * repeats)
        for size, repeats in ((49, 0), (50, 0), (50, 50), (50, 51))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b c <d> a b c #$",
        prose(1, 50_000),
        f"{prose(2)}\n{prose(2, 33)}",
    ]
    result_df = QualityRules().judge(documents(spark, texts))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows_equal(
        result_df.select(*columns),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_merged_sketches_match_single_pass_sketch_and_preserve_accuracy(spark):
    rng, sketch = random.Random(0), QuantileSketch()
    values = sorted([0.0] * 400 + [rng.lognormvariate(0, 3) for _ in range(1_600)])
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    df = create_local_df(spark, rows, "k string, part int, v double")
    merged_df = sketch.merge(sketch.of(df, ["k", "part"], "v"), ["k"])
    assert collect_row_counts(merged_df) == collect_row_counts(
        sketch.of(df, ["k"], "v")
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    actual = sketch.quantiles(merged_df, ["k"], **probabilities).first()
    assert actual["count"] == 2_000
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            values[math.ceil(probability * 2_000) - 1], rel=sketch.accuracy
        )


def test_outlier_thresholds_are_computed_per_source(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", "$ ")

    inliers = [(n, prose(n), "en", "news") for n in range(60)] + [
        (100 + n, make_symbol_heavy_text(n), None, None) for n in range(60)
    ]
    # Sources with too few documents fall back to language-level thresholds.
    inliers += [
        (200, make_symbol_heavy_text(200), None, "small"),
        (None, prose(201), "en", "small"),
        inliers[0],
    ]
    outliers = [
        (300, make_symbol_heavy_text(0), "en", "news"),
        (None, make_symbol_heavy_text(1), "en", "small"),
        (1, prose(1).upper(), "en", "news"),
    ]
    outliers += [
        (301, None, "en", "news"),
        (302, " ".join(prose(3).replace(" ", "", 100).split()[:1] * 60), "en", "news"),
    ]
    docs = with_conflicting_columns(
        create_local_df(
            spark, [(*row, None) for row in inliers + outliers], DOCUMENTS_SCHEMA
        )
    )
    filtered_df = QualityRules().keep(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang", "source"), inliers)
