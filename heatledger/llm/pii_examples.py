"""Training examples for the PII tagger, generated by injecting synthetic PII into real text.

The synthetic values cover formats that the patterns miss, such as national phone numbers,
obfuscated email addresses and access tokens. Non-PII numbers are injected as negative examples so
that the model does not treat every digit as PII.
"""

from __future__ import annotations

import re
import string
from random import Random

from heatledger.llm.pii_patterns import Span, find_pattern_spans

# Value templates: # is a digit, and placeholders in braces are filled by ``_generate_value``.
PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{ending}",
        "{word}.{word}@{word}.{ending}",
        "{word}_##@{word}#.{word}.{ending}",
        "{word} [at] {word} [dot] {ending}",
        "{word}.{word}(at){word}.{ending}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "{hex}:{hex}::{hex}:{hex}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "secret": ("{digest}", "{digest}", "{key}"),
}
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "#####",
    "######",
    "#.#",
    "#.#.",
    "##.##",
    "#.##.#",
    "$#,###",
    "#,###,###",
    "##%",
    "(####)",
    "[##]",
    "1#:##",
    "1#:##:##",
    "20##-0#-1#",
    "##/##/####",
    "19##-20##",
    "## + ## = ###",
    "@{word}",
    '"{word}"',
    "{word}-##",
    "{word}.{ending}",
    "https://www.{word}.{ending}/{word}",
    "{word}{word}{word}{word}{word}",
)
_SECRET_CONTEXTS = (
    ("", ""),
    ('token = "', '"'),
    ("key=", ""),
    ("Bearer ", ""),
    ("key: '", "'"),
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
_PLACEHOLDER = re.compile(r"#|\{\w+\}")


def inject_synthetic_values(text: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic values between random words and return the new text and all its spans."""
    existing_spans = find_pattern_spans(text)
    words = re.findall("[a-z]{2,10}", text) or ["name"]
    result, spans, cursor = "", [], 0
    for boundary in re.finditer(r"\A|\s|\Z", text):
        if rng.random() > 0.1 or any(
            s.start < boundary.end() <= s.end for s in existing_spans
        ):
            continue
        kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.55 else None
        value = _generate_value(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), words, rng
        )
        prefix, suffix = rng.choice(_SECRET_CONTEXTS) if kind == "secret" else ("", "")
        result += text[cursor : boundary.end()] + prefix
        if kind:
            spans.append(Span(kind, len(result), len(result) + len(value)))
        result += value + suffix + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
        cursor = boundary.end()
    result += text[cursor:]
    return result, find_pattern_spans(result) + spans


def _generate_value(template: str, words: list[str], rng: Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    hex_digits = rng.choice(
        ("0123456789abcdef", "0123456789abcdef", "0123456789ABCDEF")
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "{word}": lambda: rng.choice(words),
        "{ending}": lambda: rng.choice(_DOMAIN_SUFFIXES),
        "{byte}": lambda: str(rng.randrange(256)),
        "{hex}": lambda: random_string(hex_digits, rng.choice((3, 4, 4))),
        "{digest}": lambda: random_string(hex_digits, rng.choice((32, 40))),
        "{key}": lambda: random_string(
            string.ascii_letters + 2 * string.digits, rng.randint(24, 36)
        ),
    }
    return _PLACEHOLDER.sub(lambda match: generators[match[0]](), template)
