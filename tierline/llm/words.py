"""Vectorised word tokenisation and shingling for batches of texts, using flat arrays to avoid per-word loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tierline.llm.batches import sizes_to_offsets, positions_within_segments

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Text ``i`` consists of ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``, so context-independent word
    properties are computed once per distinct word, on ``vocabulary``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Tokenise non-null texts. ``lower`` lowercases ASCII letters only."""
        return cls.of_parts(
            pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        )

    @classmethod
    def of_parts(cls, token_lists: pa.ListArray) -> Words:
        """Build from pre-tokenised texts, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for the regex."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[self.ids]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the words covered by an n-gram that occurs more than once in the same text."""
        text_indices = self.owners
        starts = np.flatnonzero(
            positions_within_segments(self.offsets) + ngram_size
            <= self.counts[text_indices]
        )
        ngram_ids = text_indices[starts]
        for step in range(ngram_size):
            extended_ids = (
                ngram_ids.astype(np.int64) * len(self.vocabulary)
                + self.ids[starts + step]
            )
            ngram_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
        is_repeated = np.zeros(len(self.ids), bool)
        is_repeated[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(ngram_size)
        ] = True
        return is_repeated


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``shingle_size``-word shingles, in ascending order.

    ASCII letters are lowercased. A shorter text has one shingle of all its words; a text with no words has none.
    """
    words = Words.of(texts, lower=True)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad after each text so that shingles never cross into the next text and short texts still fill one shingle.
    padded_offsets = words.offsets + shingle_size * np.arange(len(words.offsets))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[np.arange(len(words.ids)) + shingle_size * words.owners] = (
        vocab_hashes[words.ids]
    )
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * _GOLDEN_GAMMA
            + padded_hashes[step : step + len(shingle_hashes)]
        )
    shingle_hashes = mix64(shingle_hashes)

    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(padded_offsets.tolist(), shingle_counts.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
