"""Byte-level BPE tokenizer backed by a SentencePiece model built directly from a token rank table."""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from tierline.llm.batches import (
    chunked_udf,
    sizes_to_offsets,
    pack,
    make_struct_array,
    sanitize_text,
    unpack,
)
from tierline.llm.pre_tokens import RegexPreTokenizer
from tierline.llm.tokens import TOKEN_DTYPE, pack_token_ids, encode_words
from tierline.llm.words import Words

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map each byte to a character starting at U+0100; none of these has a special meaning in SentencePiece.
_BYTE_TO_CHAR = [chr(0x100 + byte) for byte in range(256)]


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece ``ModelProto`` with the tokens in rank order, followed by the unknown piece.

    SentencePiece merges the pair with the highest score first, so a piece's score is its negative rank.
    """
    # Protobuf fields. Piece: 1 text, 2 score, 3 type (2 = unknown). Trainer: 3 model type (2 = BPE), 4 vocab size.
    # Normaliser: 1 name, 3 add dummy prefix, 4 remove extra whitespace, 5 escape whitespace.
    pieces = [
        _encode_message((1, _token_to_piece(token)), (2, -float(ranks[token])))
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(_encode_message((1, "<unk>"), (3, 2)))
    trainer_spec = _encode_message((3, 2), (4, len(pieces)))
    normaliser_spec = _encode_message(
        (1, "identity"), (3, False), (4, False), (5, False)
    )
    return _encode_message(
        *((1, piece) for piece in pieces), (2, trainer_spec), (3, normaliser_spec)
    )


class BytePairCodec:
    """Encodes text to packed token ids and decodes them. A token's id is its rank; there are no special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        ranks = {token: rank for token, rank in ranks.items() if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) <= 2**24
        ):
            raise ValueError(
                "Ranks must differ and lie between 0 and 2 ** 24, where scores are exact"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        model = SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._splitter = RegexPreTokenizer(pattern)
        self._tokens = spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))
        # Workers reuse broadcast values across tasks, so the cache of encoded pre-tokens persists too.
        self._encoder = spark.sparkContext.broadcast(
            (model, ranks, np.array(sorted(ranks.values()), TOKEN_DTYPE), [])
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, one pattern match at a time. Null or empty text yields no ids."""
        return chunked_udf(self.encode_batch, "binary")(sanitize_text(text))

    def encode_batch(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode an Arrow array of texts inside a task. Implements the ``Encoder`` interface."""
        model, ranks, piece_to_rank, cache = self._encoder.value

        def encode_pre_tokens(pre_tokens: pa.Array) -> pa.BinaryArray:
            token_bytes = pre_tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
            pieces = model.encode(
                [_token_to_piece(token) for token in token_bytes], num_threads=1
            )
            ids = piece_to_rank[
                [piece for token_pieces in pieces for piece in token_pieces]
            ]
            merged = pack(
                ids, sizes_to_offsets([len(token_pieces) for token_pieces in pieces])
            ).to_numpy(zero_copy_only=False)
            # A pre-token in the vocabulary is encoded as one token, even if no sequence of merges produces it.
            encoded = [
                pack_token_ids(ranks[token]) if token in ranks else bpe_ids
                for token, bpe_ids in zip(token_bytes, merged)
            ]
            return pa.array(encoded, pa.binary())

        return encode_words(
            Words.of_parts(self._splitter.split(texts)), encode_pre_tokens, cache
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Null yields empty bytes; unknown ids raise."""
        return chunked_udf(self._decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, encoding the text only once."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return make_struct_array(ids=ids, decoded=self._decode(ids))

        return chunked_udf(encode_and_decode, "ids binary, decoded binary")(
            sanitize_text(text)
        )

    def _decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        ids, offsets = unpack(packed_ids.fill_null(b""), TOKEN_DTYPE)
        tokens = self._tokens.value.take(ids)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, byte_offsets = unpack(tokens, "u1")
        return pack(data, byte_offsets[offsets])


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += _encode_varint(field_number << 3), _encode_varint(value)
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            )
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
