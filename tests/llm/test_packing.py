"""Test packed sequences against the token IDs produced by tokenizing each full document."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.helpers import get_physical_plan, collect_row_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tierline.llm.packing import HarmonicPacker
from tierline.llm.tokens import pack_token_ids, load_encoder, resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [*"aZΣİ'st1.,!$éÉßµÿª\u0301 \n\x0b\x1c\u00a0\u2003😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))


@pytest.fixture(scope="module")
def encode(spark):
    return load_encoder(spark, resolve_tokenizer_path(WORD_TOKENIZER), by_word=True)


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode, text):
    assert encode(pa.array([text])).to_pylist() == [
        pack_token_ids(*tokenizer.encode(text, add_special_tokens=False).ids)
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n"
    expected = pack_token_ids(*Tokenizer.from_file(str(path)).encode(text).ids)
    assert load_encoder(spark, path)(pa.array([text, ""])).to_pylist() == [
        expected,
        b"",
    ]


def test_packs_each_token_exactly_once_with_low_padding(spark, tokenizer, encode):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4_095,
        "a " * 4_096,
        *(prose(n, int(rng.lognormvariate(5, 1.2))) for n in range(600)),
    ]
    packed_df = HarmonicPacker().pack(documents(spark, texts, partitions=2), encode, 2)
    assert "Exchange" not in get_physical_plan(packed_df)
    chunks = packed_df.collect()
    reassembled = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (4 * chunk.start, 4 * chunk.length) == (
            len(reassembled[chunk.doc_id]),
            len(chunk.ids),
        ) and chunk.length
        reassembled[chunk.doc_id] += chunk.ids
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    assert reassembled == {
        doc_id: pack_token_ids(*encoding.ids, 2)
        for doc_id, encoding in enumerate(encodings)
    }
    assert all(
        4 * chunk.doc_tokens == len(reassembled[chunk.doc_id]) for chunk in chunks
    )
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_by_sequence(chunks).values()
    ]
    assert max(sequence_lengths) <= 4_096 and np.mean(sequence_lengths) > 0.97 * 4_096


def test_class_k_bin_holds_k_documents_and_sequences_are_padded(spark, encode):
    packer = HarmonicPacker(capacity=24, classes=4, slack=24)
    sizes = [16, 9, 7, 5, 13, 12, 8, 6, 8, 5, 6, 1]
    packed_df = packer.pack(
        documents(spark, [(None, "a " * (size - 1)) for size in sizes], 1), encode, 2
    )
    sequences = group_by_sequence(packed_df.collect())
    lengths = sorted(
        [chunk.length for chunk in sequence] for sequence in sequences.values()
    )
    assert lengths == [[1], [5, 5, 6, 6], [7, 8, 8], [9, 12], [13], [16]]
    for row in packer.sequences(packed_df, padding_id=7).collect():
        chunks = sequences[row.sequence_id]
        padding = 0 if row.n_tokens in (1, 16) else 24 - row.n_tokens
        assert (
            row.ids
            == b"".join(chunk.ids for chunk in chunks) + pack_token_ids(7) * padding
        )
        assert row.offsets == [chunk.offset for chunk in chunks]


def test_packing_is_deterministic_on_task_retry_with_reordered_rows(spark, encode):
    def reverse_and_fail_first_attempt(batches):
        yield from (batch[::-1] for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    docs = documents(spark, [prose(n, 10 * n) for n in range(60)])
    packer = HarmonicPacker(capacity=512)
    retried_df = docs.mapInArrow(reverse_and_fail_first_attempt, docs.schema)
    assert collect_row_counts(packer.pack(retried_df, encode, 2)) == collect_row_counts(
        packer.pack(docs, encode, 2)
    )
