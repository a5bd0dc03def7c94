"""Candidate segment generation and span-level feature extraction for PII detection."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tierline.llm.batches import sizes_to_offsets
from tierline.llm.pii_patterns import is_address, is_card
from tierline.llm.semi_markov import Lattice
from tierline.llm.words import mix64

NUM_FEATURES = 1 << 18
MAX_ENTITY_TOKENS = 8
TITLES = ("Dr", "Mr", "Mrs", "Ms", "Prof")
_CONTEXT_CHARS = 40

_CAPITAL, _SMALL = "[A-ZÀ-Þ]", "[a-zß-ÿ]"
# Every entity contains an anchor: a digit, an at sign (literal or spelled out), or a capital letter that follows
# a title or another capitalised word.
_ANCHOR_PATTERNS = (
    re.compile("[0-9@][0-9]*"),
    re.compile(r"[(\[]at[)\]]"),
    re.compile(
        rf"({_CAPITAL}(?:{_SMALL}++|(?:rs?|s|rof)\.)) (?!\1\b){_CAPITAL}[a-zß-ÿ.]"
    ),
)
_TOKEN_PATTERN = re.compile(r"\w+(?:[._%+@/-]\w+)*|[(\[](?:at|dot)[)\]]|\S|\n")
_WHITESPACE_PATTERN = re.compile(r"\s")
_CHAR_RUN_PATTERN = re.compile(r"(.)\1*", re.DOTALL)


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each word-aligned context window around anchors. Other text contains no entities."""
    start = end = 0
    for anchor_start, anchor_end in sorted(
        match.span() for pattern in _ANCHOR_PATTERNS for match in pattern.finditer(text)
    ):
        if anchor_start - _CONTEXT_CHARS > end:
            if end:
                yield start, end
            start = max(
                end,
                *(
                    text.rfind(sep, end, anchor_start - _CONTEXT_CHARS) + 1
                    for sep in " \n"
                ),
            )
        if anchor_end + _CONTEXT_CHARS > end:
            whitespace = _WHITESPACE_PATTERN.search(text, anchor_end + _CONTEXT_CHARS)
            end = whitespace.start() if whitespace else len(text)
    if end:
        yield start, end


class Segments:
    """Tokenized passages and their lattice of candidate segments, with one CRF chain per line."""

    def __init__(self, texts: Sequence[str]):
        self.text = "\n".join(["", *texts, ""])
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        matches = list(_TOKEN_PATTERN.finditer(self.text))
        self.starts, self.ends = np.array([match.span() for match in matches]).T
        features_by_token = {
            token: _extract_token_features(token)
            for token in {match[0] for match in matches}
        }
        self.traits = np.array(
            [features_by_token[match[0]] for match in matches], _TOKEN_FEATURES_DTYPE
        )
        last_idx, lengths = self._candidates()
        self.lattice = Lattice(
            np.flatnonzero(self.traits["breaks"]),
            last_idx,
            lengths,
            self._features(last_idx, lengths),
        )

    def locate(self, first_token: int, last_token: int) -> tuple[int, int, int]:
        """Map a token range to its passage index and its start and end offsets within that passage."""
        passage_idx = (
            int(np.searchsorted(self.origins, self.starts[first_token], "right")) - 1
        )
        return (
            passage_idx,
            int(self.starts[first_token] - self.origins[passage_idx]),
            int(self.ends[last_token] - self.origins[passage_idx]),
        )

    def _candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Find single-line token ranges that contain a ``notable`` token and have valid entity boundaries."""
        last_idx = np.flatnonzero(self.traits["closes"])[:, None]
        first_idx = np.maximum(last_idx - np.arange(MAX_ENTITY_TOKENS), 0)
        num_breaks, num_notable = (
            self._total(name, first_idx, last_idx) for name in ("breaks", "notable")
        )
        rows, cols = np.nonzero(
            self.traits["opens"][first_idx] & (num_breaks == 0) & (num_notable > 0)
        )
        return last_idx[rows, 0], cols + 1

    def _total(
        self, feature: str, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> np.ndarray:
        prefix_sums = sizes_to_offsets(self.traits[feature])
        return prefix_sums[last_idx + 1] - prefix_sums[first_idx]

    def _features(self, last_idx: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        first_idx, (word, shape, short_shape) = last_idx - lengths + 1, (
            self.traits[n] for n in ("word", "shape", "outline")
        )
        span_indices = [
            np.minimum(first_idx + offset, last_idx)
            for offset in range(MAX_ENTITY_TOKENS)
        ]
        span_short_shape = _combine_hashes(
            lengths, *(short_shape[idx] for idx in span_indices)
        )
        num_digits, num_letters = (
            self._total(name, first_idx, last_idx) for name in ("digits", "letters")
        )
        starts = self.starts[first_idx]
        ends = self.ends[last_idx]
        card_mask = (num_letters == 0) & (num_digits >= 14) & (num_digits <= 19)
        card_mask[card_mask] = [
            is_card(self.text[start:end])
            for start, end in zip(starts[card_mask], ends[card_mask])
        ]
        composition_hash = _combine_hashes(num_digits > 0, num_letters > 0, lengths > 1)
        templates = [
            (lengths,),
            (span_short_shape,),
            (lengths, *(shape[idx] for idx in span_indices)),
            (np.minimum(num_digits, 20), num_letters > 0),
            (np.minimum((ends - starts) // 4, 8), composition_hash),
            (card_mask,),
            (starts == self.ends[first_idx - 1], short_shape[first_idx - 1]),
            (ends == self.starts[last_idx + 1], short_shape[last_idx + 1]),
            *((shape[idx], lengths > 1) for idx in (first_idx, last_idx)),
            *((word[idx],) for idx in (first_idx, last_idx, last_idx + 1)),
            *(
                (word[np.maximum(first_idx - lookback, 0)], composition_hash)
                for lookback in (1, 2, 3)
            ),
            (
                word[np.maximum(first_idx - 2, 0)],
                word[first_idx - 1],
                short_shape[first_idx],
            ),
        ]
        feature_hashes = (
            _combine_hashes(np.full(len(last_idx), template_id), *parts)
            for template_id, parts in enumerate(templates)
        )
        return np.stack(
            [
                (hashes % np.uint64(NUM_FEATURES)).astype(np.int32)
                for hashes in feature_hashes
            ],
            axis=1,
        )


_TOKEN_FEATURES_DTYPE = [
    *((name, np.uint32) for name in ("word", "shape", "outline", "digits", "letters")),
    *((name, bool) for name in ("opens", "closes", "notable", "breaks")),
]


def _extract_token_features(token: str) -> tuple:
    """Return a token's features as a ``_TOKEN_FEATURES_DTYPE`` record.

    For ``Ab-12``, the short word shape (``outline``) is ``Aa-9``, while ``shape`` keeps the digit count: ``Aa-99``.
    """
    char_classes = "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in token
    )
    short_shape = _CHAR_RUN_PATTERN.sub(r"\1", char_classes)
    shape = _CHAR_RUN_PATTERN.sub(
        lambda match: match[0] if match[1] == "9" else match[1], char_classes
    )
    if "@" in token[1:]:
        short_shape = shape = "mailbox"
    elif is_address(token):
        short_shape = shape = "quad"
    elif len(short_shape) > 4 and re.search("[Aa]9|9[Aa]", short_shape):
        short_shape, shape = "mixed", "".join(sorted(set(short_shape)))
    can_end_entity = token[-1].isalnum()
    is_entity_cue = bool(re.search("[9A@]", char_classes)) or token in ("[at]", "(at)")
    hashes = (
        zlib.crc32(value.encode())
        for value in (
            "<title>" if token in TITLES else token.lower(),
            shape,
            short_shape,
        )
    )
    counts = char_classes.count("9"), char_classes.lower().count("a")
    return (
        *hashes,
        *counts,
        can_end_entity or token in "+(",
        can_end_entity,
        is_entity_cue,
        token == "\n",
    )


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined = mix64(combined + part.astype(np.uint64) + np.uint64(1))
    return combined
