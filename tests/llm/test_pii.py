"""Test PII patterns against reference regexes, the CRF against brute-force enumeration, and the tagger on unseen text.

All names, numbers, addresses and keys are synthetic test data.
"""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tierline.llm.pii import TaggerTrainer
from tierline.llm.pii_patterns import find_pattern_spans
from tierline.llm.semi_markov import Lattice, SemiMarkovCRF


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    values = [
        (2 * d - 9 if d > 4 else 2 * d) if i % 2 else d
        for i, d in enumerate(reversed(digits(text)))
    ]
    return 14 <= len(values) <= 19 and sum(values) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.+- (é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "0000000",
    "4111 1111",
    "1111-1111",
    "+1 555",
    "٣",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
@settings(max_examples=2_000, deadline=None)
def test_linear_scans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_crf_marginals_and_decoding_match_brute_force():
    rng = np.random.default_rng(3)
    chains = [range(1, 6), range(7, 7), range(8, 10)]
    candidates = [
        (last, size)
        for chain in chains
        for last in chain
        for size in (1, 2, 3)
        if last - size + 1 in chain
    ]
    candidates.remove((3, 2))
    lattice = Lattice(
        np.array([0, 6, 7, 10]),
        *np.array(candidates).T,
        rng.integers(20, size=(len(candidates), 3)),
    )
    crf = SemiMarkovCRF(
        rng.normal(size=(20, 2)).astype(np.float32), rng.normal(size=(3, 3)), longest=3
    )

    def enumerate_labellings(start, stop, prev_label):
        if start == stop:
            yield 0.0, []
        for size, label in [
            (1, 0),
            *((size, label) for size in (1, 2, 3) for label in (1, 2)),
        ]:
            segment = (start + size - 1, size)
            if start + size <= stop and (not label or segment in candidates):
                emission = (
                    crf.weights[
                        lattice.features[candidates.index(segment)], label - 1
                    ].sum()
                    if label
                    else 0
                )
                for score, rest in enumerate_labellings(start + size, stop, label):
                    yield emission + crf.transitions[prev_label, label] + score, [
                        (segment, prev_label, label),
                        *rest,
                    ]

    segment_marginals = np.zeros((len(candidates), 2))
    transition_marginals = np.zeros((3, 3))
    best_spans = set()
    for chain in chains:
        labellings = list(enumerate_labellings(chain.start, chain.stop, 0))
        normalizer = sum(np.exp(score) for score, _ in labellings)
        best_spans |= {
            (last - size + 1, last, label - 1)
            for (last, size), _, label in max(labellings)[1]
            if label
        }
        for score, labelling in labellings:
            for segment, prev_label, label in labelling:
                transition_marginals[prev_label, label] += np.exp(score) / normalizer
                if label:
                    segment_marginals[candidates.index(segment), label - 1] += (
                        np.exp(score) / normalizer
                    )
    actual_segments, actual_transitions = crf.marginals(lattice)
    assert actual_segments == pytest.approx(segment_marginals, abs=1e-5)
    assert actual_transitions == pytest.approx(transition_marginals, abs=1e-5)
    assert set(crf.decode(lattice)) == best_spans != set()


@pytest.fixture(scope="module")
def tagger(spark):
    return TaggerTrainer().fit_unlabelled(
        documents(spark, [*map(prose, range(1_400)), *EDGE_CASE_TEXTS])
    )


def test_model_detects_entities_missed_by_patterns_without_false_positives(tagger):
    entities = [
        ("phone", "call ", "(212) 555-0147"),
        ("phone", "", "415-555-0199"),
        ("name", "Dr. ", "Okonkwo"),
        ("name", "name is ", "Laura Lindqvist"),
        ("name", "", "Peter K. Weber"),
        ("address", "", "221 Baker Street"),
        ("national_id", "", "078-05-1120"),
        ("email", "", "someone [at] nowhere [dot] com"),
        ("secret", "password=", "0a1b2c3d4e5f6a7b8c9d"),
    ]
    texts = [
        f"{prose(5_000 + n, 30)[:-1]} {prefix}{value} mo li re"
        for n, (_, prefix, value) in enumerate(entities)
    ]
    for (kind, _, value), text, spans in zip(entities, texts, tagger.find(texts)):
        assert [
            (span.kind, text[span.start : span.end], from_pattern)
            for span, from_pattern in spans
        ] == [(kind, value, False)]
    non_pii_values = [
        "2021-03-14",
        "version 3.12.1",
        "$19.99",
        "at 10:45",
        "1,234,567",
        "page 42",
        "The Quiet Garden",
    ]
    assert not any(
        tagger.find(
            [f"{prose(6_000, 30)[:-1]} {value} mo li re" for value in non_pii_values]
        )
    )


def test_long_repetitive_inputs_are_scanned_in_linear_time(tagger):
    start_time = time.process_time()
    spans_per_doc = tagger.find(
        [
            "a" * 500_000 + "@",
            "7" * 500_000,
            "1." * 100_000,
            "a@" * 100_000,
            "4 " * 20_000,
        ]
    )
    assert time.process_time() - start_time < 30
    assert [
        sum(from_pattern for _, from_pattern in spans) for spans in spans_per_doc
    ] == [0, 0, 25_000, 0, 0]


def test_spans_use_code_point_offsets_and_allow_overlapping_entity_types(spark, tagger):
    texts = [
        "😀 10.0.0.1@a.test é",
        prose(1, 40_000) + " +4 111 1111 1111 114",
        *EDGE_CASE_TEXTS,
    ]
    actual = [
        row[0] for row in documents(spark, texts).select(tagger.spans("text")).collect()
    ]
    end = len(texts[1])
    assert actual[0] == [("email", 2, 17, True), ("ip", 2, 10, True)]
    assert actual[1][0] == ("phone", end - 20, end, True) and actual[2:] == [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_redaction_replaces_only_pii_and_preserves_rows_and_columns(spark, tagger):
    pii_text = "mo li 10.0.0.1@a.test re si 4111 1111 1111 1111 tu"
    redacted_text = "mo li [EMAIL] re si [CARD] tu"
    non_pii_rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1)]))
    redacted_df = tagger.redact(
        documents(spark, [(None, pii_text), (None, pii_text), *non_pii_rows])
    )
    assert_rows_equal(
        redacted_df,
        documents(
            spark, [(None, redacted_text), (None, redacted_text), *non_pii_rows]
        ).collect(),
    )


def test_falls_back_to_patterns_without_training_data(spark):
    untrained_tagger = TaggerTrainer().fit_unlabelled(documents(spark, []))
    assert untrained_tagger.find(["Dr. Weber, 10.0.0.1"]) == [[(("ip", 11, 19), True)]]
