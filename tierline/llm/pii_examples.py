"""Generate PII training examples from an unlabelled corpus.

Real passages are labelled by pattern matching, so the model learns which numbers and capitalised words in the
corpus are not PII. Surrogates (synthetic entities and hard negatives) are inserted into the corpus's plain prose.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from itertools import islice

from tierline.llm.pii_patterns import Span, is_card, find_pattern_spans
from tierline.llm.pii_segments import passages

REAL_PASSAGES_PER_TEXT = 3
SURROGATES_PER_TEXT = 2
MAX_EXAMPLE_LENGTH = 400

# Matches long words that mix letters and digits, as is typical of keys and passwords.
_SECRET_KEY_PATTERN = re.compile(
    r"\b(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+\b(?![.@]\w)"
)

# Common English, German, French and Spanish given and family names, and street suffixes.
_GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elena Elizabeth Emma Hans Isabel
    James Jane Javier Jean John José Juan Julia Klaus Laura Linda Lucas Luis Maria Marie Mark Mary Michael Nicolas
    Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William""".split()
_FAMILY_NAMES = """Becker Bernard Brown Davis Dubois Fernández Fischer García Johnson Jones López Martin Martínez
    Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor Weber Williams Wilson""".split()
_STREETS = "Avenue Boulevard Court Drive Lane Place Road Street Way".split()

# Surrogate templates and preceding context cues by kind. ``#`` stands for a digit; kind None is a negative example.
_SURROGATE_TEMPLATES = {
    "email": (
        "{word}.{word}@{word}.com",
        "{word}##@{word}.org",
        "{word} [at] {word} [dot] com",
        "{word}(at){word}.de",
    ),
    "ip": ("{byte}.{byte}.{byte}.{byte}",),
    "card": ("{card}",),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
    ),
    "name": ("{given} {family}", "{given} {Word}", "{given} {initial}. {family}"),
    "address": (
        "# {Word} {street}",
        "## {family} {street}",
        "### {Word} {street}",
        "#### {Word} {Word} {street}",
    ),
    "national_id": ("###-##-####",),
    "secret": ("{hex}", "{key}", "{KEY}"),
    None: (
        *(
            "#",
            "##",
            "###",
            "19##",
            "#.#",
            "#.##.#",
            "##.##",
            "#,###,###",
            "##:##",
            "20##-##-##",
            "##/##/20##",
        ),
        *(
            "19##-20##",
            "###-###",
            "##########",
            "978-#-###-#####-#",
            "## ## ##",
            "{word}#",
            "({word} ##)",
        ),
        *(
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "The {Word} {Word}",
            "## {Word} {Word}",
            "{Word} {Word}, #.#",
        ),
    ),
}
_CONTEXT_CUES = {
    "email": ("", "", "mail: ", "write to "),
    "ip": ("", "", "host ", "from "),
    "card": ("", "", "card "),
    "phone": ("", "", "call ", "phone: ", "tel. "),
    "name": (
        "",
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "name is ",
        "contact ",
        "Dear ",
    ),
    "address": ("", "", "lives at ", "address: "),
    "national_id": ("", "SSN ", "social security number "),
    "secret": (
        "",
        "password=",
        "password: ",
        "api_key=",
        'token = "',
        'secret: "',
        "Bearer ",
    ),
    None: ("", "", "", "version ", "page ", "in ", "order ", "$", "at "),
}
_BARE_TITLES = ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ")


def annotate(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield a few short passages with their entity spans. The output is deterministic for a given text."""
    real_passages = (
        text[start:end]
        for start, end in passages(text)
        if end - start <= MAX_EXAMPLE_LENGTH
    )
    for passage in islice(real_passages, REAL_PASSAGES_PER_TEXT):
        yield passage, find_pattern_spans(passage) + [
            Span("secret", *match.span())
            for match in _SECRET_KEY_PATTERN.finditer(passage)
        ]
    rng = random.Random(zlib.crc32(text.encode()))
    for _ in range(SURROGATES_PER_TEXT):
        start = rng.randrange(len(text) + 1)
        words = text[start : start + MAX_EXAMPLE_LENGTH // 4].split()[1:-1]
        if len(words) > 1 and not any(passages(" ".join(words))):
            yield _insert_surrogate(words, rng)


def _insert_surrogate(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    kind = rng.choice([*_SURROGATE_TEMPLATES, "name", "phone", None, None, None])
    cue = rng.choice(_CONTEXT_CUES[kind])
    template = rng.choice(_SURROGATE_TEMPLATES[kind])
    position = rng.randrange(len(words) + 1)
    if cue in _BARE_TITLES:
        template = rng.choice([template, "{family}", "{Word}"])
    value = re.sub(
        r"#|\{(\w+)\}",
        lambda match: _fill_placeholder(match[1] or "digit", rng),
        template,
    )
    prefix = " ".join([*words[:position], cue])
    suffix = " ".join(
        [
            '"' if cue.endswith('"') else rng.choice(["", "", ",", "."]),
            *words[position:],
        ]
    )
    return prefix + value + suffix, (
        [Span(kind, len(prefix), len(prefix + value))] if kind else []
    )


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def generate_card_number() -> str:
        prefix = generate_string(string.digits, 15, 15)
        digits = next(
            prefix + check_digit
            for check_digit in string.digits
            if is_card(prefix + check_digit)
        )
        return rng.choice(["", " ", "-"]).join(re.findall("....", digits))

    return {
        "digit": lambda: generate_string(string.digits, 1, 1),
        "byte": lambda: str(rng.randrange(256)),
        "card": generate_card_number,
        "word": lambda: generate_string(string.ascii_lowercase, 3, 9),
        "Word": lambda: generate_string(string.ascii_lowercase, 3, 9).title(),
        "initial": lambda: generate_string(string.ascii_uppercase, 1, 1),
        "given": lambda: rng.choice(_GIVEN_NAMES),
        "family": lambda: rng.choice(_FAMILY_NAMES),
        "street": lambda: rng.choice(_STREETS),
        "hex": lambda: generate_string("0123456789abcdef", 16, 48),
        "key": lambda: generate_string(string.ascii_letters, 8, 16)
        + generate_string(string.hexdigits, 12, 24),
        "KEY": lambda: generate_string(string.ascii_uppercase, 4, 8)
        + generate_string(string.ascii_uppercase + string.digits, 14, 20),
    }[placeholder]()
