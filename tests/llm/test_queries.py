"""Test the corpus jobs on the stored tables against Python reference implementations or held-out documents."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest

from tests.helpers import assert_rows_equal, query_duckdb
from tests.llm.corpus import get_shingles, words_of
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.llm.test_near_duplicates import reference_connected_components
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_quality_rules import reference_counts
from tierline.llm import queries
from tierline.llm.byte_bpe import read_ranks
from tierline.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in query_duckdb(data_dir, "FROM documents")
    }


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in query_duckdb(data_dir, "FROM labels WHERE quality IS NOT NULL")
    }


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 175 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in reference_connected_components(shingle_sets, edges).items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)


def test_quality_verdicts_match_reference_counts_and_labels(
    spark, data_dir, texts, labels
):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )


def test_all_pages_round_trip_through_warc(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page in query_duckdb(data_dir, "FROM pages ORDER BY page_id"):
        payload = (page["html"] or "").encode()
        page_id = page["page_id"]
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    assert_rows_equal(queries.archived_pages(spark, data_dir), expected)


def test_pii_model_preserves_regex_spans_and_detects_secrets(spark, data_dir, texts):
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        regex_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(regex_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in regex_spans
        ] == regex_spans
        assert row.spans.count("secret") == sum(
            map(text.count, ("AKIA", "password=", 'token = "'))
        )
        assert bool(row.spans) == bool(
            regex_spans or "secret" in row.spans or "card" in row.spans
        )


def test_quality_classifier_has_high_recall_on_held_out_documents(
    spark, data_dir, labels
):
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        n: len(words_of(text)) + 1 for n, text in texts.items()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_every_page_gets_a_verdict(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in query_duckdb(data_dir, "FROM pages")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_bpe_round_trip_digests_match_tiktoken_and_original_text(
    spark, data_dir, texts
):
    encode = build_reference_encoder(
        read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    encoded = [(doc_id, encode(text), text.encode()) for doc_id, text in texts.items()]
    expected = [
        (n, len(ids) // 4, sha256(ids).hexdigest(), sha256(data).hexdigest())
        for n, ids, data in encoded
    ]
    assert_rows_equal(queries.byte_pair_round_trip(spark, data_dir), expected)
