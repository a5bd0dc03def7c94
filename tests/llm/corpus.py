"""Small test corpora. All text is synthetic."""

import random
import re

from tierline.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no\u00a0break\u2003em \x1cfile\x85next",
    "ÄÖ İß ΣΑΣ 😀😀 e\u0301 \u0301x 中文 \x00 nul",
    "it's  we'll\n\n\n'S 12,345.6  \t x  ",
    "same\nsame\n \n \nsame\r\nsame",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "content digest signature side group members salt kept score ids row start count held_out spans".split()

_SYLLABLES = "an be ci do eu fa gi ho ja ke li mo nu pa re si tu va wo zy".split()
_VOCABULARY = [*_SYLLABLES, *(a + b for a in _SYLLABLES for b in _SYLLABLES)]
_VOCABULARY += [a + b for a in _VOCABULARY[20:120] for b in _SYLLABLES]
_WEIGHTS = [1 / (rank + 5) for rank in range(len(_VOCABULARY))]


def words_of(text, lower=False):
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text):
    words = words_of(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def prose(seed, words=120):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    sampled_words = rng.choices(_VOCABULARY, _WEIGHTS, k=words)
    sentences = (
        " ".join(sampled_words[i : i + 11]).capitalize() + "."
        for i in range(0, words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"q{rng.random()}"
    return " ".join(words)


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from texts or (ID, text) pairs, with extra columns to expose name collisions."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).coalesce(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))
