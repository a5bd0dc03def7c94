"""Test the serialised SentencePiece model against tiktoken and check that round trips are lossless."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tierline.frames import create_local_df
from tierline.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    serialise_model,
)
from tierline.llm.tokens import pack_token_ids, resolve_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(*encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return build_reference_encoder(ranks)


@given(st.text() | st.text("ael's1 \n\r\t\x1c\x85\u00a0▁Ā<unk>"))
@settings(max_examples=500, deadline=None)
def test_token_ids_match_tiktoken_for_arbitrary_text(codec, expected, text):
    assert codec.encode_batch(pa.array([text])).to_pylist() == [expected(text)]


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(
    codec, expected
):
    # A contraction stays intact after a letter or digit; after any other symbol, the apostrophe joins that symbol.
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = [
        "'s ".join(chars[start : start + 1_000]) + "'s"
        for start in range(0, len(chars), 1_000)
    ]
    encoded = codec.encode_batch(pa.array(texts)).to_pylist()
    assert [
        f"{ord(text[0]):X}"
        for text, ids in zip(texts, encoded)
        if ids != expected(text)
    ] == []


def test_documents_round_trip_on_spark(spark, codec, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 999,
        "a\u0558's \uffff's 1\U00011de0's",
        prose(1, 100_000),
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    result_df = (
        documents(spark, rows)
        .select("doc_id", codec.round_trip("text").alias("coded"))
        .select("doc_id", "coded.*")
    )
    assert_rows_equal(
        result_df,
        [(doc_id, expected(text), (text or "").encode()) for doc_id, text in rows],
    )
    assert documents(spark, []).select(codec.decode(codec.encode("text"))).isEmpty()


def test_handles_merge_ties_rank_gaps_and_unreachable_tokens(spark):
    ranks = BYTE_RANKS | {b"aa": 300, b"ab": 290, b"aab": 310, b"xyz": 400}
    codec = BytePairCodec(spark, ranks)
    texts = ["aaaaa", "aaab", "xyz", "xyzxyz"]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == list(
        map(build_reference_encoder(ranks), texts)
    )
    ids_df = create_local_df(
        spark, [(pack_token_ids(400, 0xC3),), (None,)], "ids binary"
    )
    assert_rows_equal(ids_df.select(codec.decode("ids")), [(b"xyz\xc3",), (b"",)])
    with pytest.raises(PythonException, match="not in the vocabulary"):
        create_local_df(spark, [(pack_token_ids(299),)], "ids binary").select(
            codec.decode("ids")
        ).collect()


def test_pattern_with_capture_groups_uses_full_matches(spark):
    codec = BytePairCodec(spark, BYTE_RANKS | {b"'s": 300}, pattern=r"'(s|t)|\w+|\W")
    assert codec.encode_batch(pa.array(["a's b"])).to_pylist() == [
        pack_token_ids(97, 300, 32, 98)
    ]


def test_pieces_are_scored_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=serialise_model(BYTE_RANKS | {b" a": 900})
    )
    assert (model.get_piece_size(), model.get_score(256), model.unk_id()) == (
        258,
        -900,
        257,
    )


def test_rejects_vocabulary_with_missing_bytes_or_duplicate_ranks(spark):
    for ranks in ({b"a": 0}, BYTE_RANKS | {b"ab": 5}):
        with pytest.raises(ValueError):
            BytePairCodec(spark, ranks)
