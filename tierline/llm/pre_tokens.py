"""Regex pre-tokenization that classifies letters and digits the same way as tokenizer libraries.

The ``regex`` module supports a newer Unicode version than those libraries. They treat recently added letters
as unassigned code points, so these must be split the same way here to produce matching token IDs.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
_NONCHARACTER = "\U0010ffff"


class RegexPreTokenizer:
    """Splits text into the full matches of a pattern, ignoring any capture groups."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._recent = regex.compile(_build_unsupported_char_class())

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split non-null texts into pre-tokens. An empty text produces an empty list."""
        has_unsupported_chars = pc.match_substring_regex(
            texts, self._recent.pattern
        ).to_pylist()
        return pa.array(
            list(map(self._matches, texts.to_pylist(), has_unsupported_chars)),
            pa.list_(pa.string()),
        )

    def _matches(self, text: str, has_unsupported_chars: bool) -> list[str]:
        if not (has_unsupported_chars or self._pattern.groups):
            return self._pattern.findall(text)
        masked_text = self._recent.sub(_NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


@cache
def _build_unsupported_char_class() -> str:
    """Build a character class of the letters and digits that ``regex`` recognises but ``tokenizers`` does not."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(_ALPHANUMERIC_PATTERN, all_chars))
    # Include the mask character so the class is not empty when both libraries agree.
    unsupported_chars = normalizers.Replace(
        Regex(_ALPHANUMERIC_PATTERN), ""
    ).normalize_str(alnum_chars + _NONCHARACTER)
    code_points = np.frombuffer(unsupported_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
