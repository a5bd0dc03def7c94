"""Token id columns, stored as binary values of little-endian unsigned 32-bit integers, the format trainers read."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tierline.llm.batches import chunks, pack, unpack
from tierline.llm.words import Words

TOKEN_DTYPE = "<u4"
TOKEN_BYTES = 4
_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_CALL = 50_000
_ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})

# Most words consist of Latin-1 letters followed by optional punctuation.
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(0x100)))), "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")

# Runs inside a task and maps an array of texts to the packed token ids of each.
Encoder = Callable[[pa.Array], pa.BinaryArray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs access."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(*ids: int) -> bytes:
    return np.array(ids, TOKEN_DTYPE).tobytes()


def encode_words(
    words: Words, encode: Encoder, cache: list[pa.RecordBatch]
) -> pa.BinaryArray:
    """Return the token ids of each text, calling ``encode`` only for distinct words missing from ``cache``."""
    cached = pa.Table.from_batches(cache, _ENCODED_WORDS_SCHEMA)
    hits = cached.filter(pc.is_in(cached["word"], words.vocabulary))
    misses = words.vocabulary.filter(
        pc.invert(pc.is_in(words.vocabulary, hits["word"]))
    )
    encoded = pa.concat_arrays(
        [encode(misses[chunk]) for chunk in chunks(misses, _BYTES_PER_CALL)]
    )
    new_entries = pa.record_batch([misses, encoded], _ENCODED_WORDS_SCHEMA.names).cast(
        _ENCODED_WORDS_SCHEMA
    )
    cacheable = new_entries.filter(
        pc.less_equal(pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH)
    )
    if len(cacheable) and len(cached) < _MAX_CACHED_WORDS:
        cache.append(cacheable)
    lookup = pa.Table.from_batches([*hits.to_batches(), new_entries])
    indices = pc.index_in(words.vocabulary, lookup["word"]).take(words.ids)
    ids, offsets = unpack(lookup["ids"].combine_chunks().take(indices), TOKEN_DTYPE)
    return pack(ids, offsets[words.offsets])


def load_encoder(
    spark: SparkSession, path: Path | str, by_word: bool = False
) -> Encoder:
    """Load an encoder from a ``tokenizers`` JSON file. It does not truncate texts or add special tokens.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same ids if
    the tokenizer drops whitespace and never merges tokens across it.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_map = _build_fast_path_char_map(tokenizer)
    # Workers reuse broadcast values, so the cache of encoded words persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, []))

    def encode_vocabulary(words: pa.Array) -> pa.BinaryArray:
        worker_tokenizer = broadcast_state.value[0]
        ids = []
        offsets = [0]
        tokenize = worker_tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            if char_map and (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
                ids += [
                    token.id
                    for group in match.groups()
                    if group
                    for token in tokenize(group.translate(char_map))
                ]
            else:
                ids += worker_tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pack(np.array(ids, TOKEN_DTYPE), np.array(offsets))

    def encode(texts: pa.Array) -> pa.BinaryArray:
        worker_tokenizer, cache = broadcast_state.value
        if by_word:
            return encode_words(Words.of(texts), encode_vocabulary, cache)
        encodings = (
            worker_tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [pack_token_ids(*encoding.ids) for encoding in encodings], pa.binary()
        )

    return encode


def _build_fast_path_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a character translation table that lets plain words skip costly normalisation and pre-tokenization.

    The table is empty unless those steps map each character independently and only split letters from punctuation.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return {}
    if any(
        set(added_token.content) <= set(_LETTERS + _MARKS)
        for added_token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [
            token
            for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    char_map = {
        ord(character): "".join(pre_tokenize(character))
        for character in _LETTERS + _MARKS
    }
    expected = [_LETTERS.translate(char_map), _MARKS.translate(char_map)]
    return char_map if pre_tokenize(_LETTERS + _MARKS) == expected else {}
