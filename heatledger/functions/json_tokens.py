"""Parse JSON fields while preserving their JSON type and numeric precision.

``from_json`` does the parsing, but on its own it cannot validate a message: it converts decimals
to doubles, cannot distinguish the string ``"{}"`` from the object ``{}``, and ignores anything
after the first object. The text is therefore preprocessed, and each field is returned as a *token*:

========================  =========================================
field value               token
========================  =========================================
string                    ``"`` followed by the unescaped content
number, true, false       the exact source text
object, array             text that begins with ``{`` or ``[``
null or missing           null
========================  =========================================
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql.types import StructField, StructType

from heatledger.functions.sql_text import let, literal

STRING_TOKEN_PREFIX = '"'

_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_TO_DOUBLE_QUOTE = r'(?:[^"\\]++|\\.)*+"'
_TO_SINGLE_QUOTE = r"(?:[^'\\]++|\\.)*+'"


@dataclass(frozen=True)
class JsonDialect:
    """Options for accepting non-standard JSON syntax."""

    single_quotes: bool = False
    unquoted_names: bool = False


def get_field_names(schema: StructType) -> list[str]:
    """Return all field names, including nested ones, in the same order as their tokens."""
    return [field.name for field in _walk_fields(schema)]


def extract_field_tokens(text: str, schema: StructType, dialect: JsonDialect) -> str:
    """Extract a token array for ``schema``'s fields; null unless the text is exactly one object.

    Nearly all messages use the producers' compact format: fields in schema order, no whitespace,
    no escapes. A single anchored regex parses those several times faster than the JSON parser,
    which is the fallback for all other messages.
    """
    root = _parse_single_object(text, _token_struct(schema), schema.names[0], dialect)
    fallback = let(
        "root", root, f"if(root IS NULL, NULL, {_flatten_tokens('root', schema)})"
    )
    tokens = f"if(compact[0] = 'matched', slice(compact, 2, size(compact)), {fallback})"
    return let("compact", _compact_tokens(text, schema), tokens)


def tokenise_object(text: str, dialect: JsonDialect) -> str:
    """Return the object as compact standard JSON with tokenised strings and numbers, or null."""
    return _parse_single_object(text, "string", "is", dialect)


def is_object(token: str) -> str:
    """Check that the field is present and is a JSON object."""
    return f"coalesce(startswith({token}, '{{'), false)"


def scalar_text(token: str) -> str:
    """Return a string's content or another scalar's source text; null for objects and arrays."""
    return f"""CASE
        WHEN startswith({token}, '{STRING_TOKEN_PREFIX}') THEN substring({token}, 2)
        WHEN NOT (startswith({token}, '{{') OR startswith({token}, '[')) THEN {token} END"""


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, StructType)


def _walk_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        yield field
        if _is_nested(field):
            yield from _walk_fields(field.dataType)


def _compact_pattern(schema: StructType) -> str:
    """Build a regex that captures scalar tokens in schema order, then skips unknown scalars."""
    token = f'("{_UNESCAPED}(?=")|{_NUMBER}(?!"))"?+'
    declared_fields = ",".join(
        f'"{field.name}":{_compact_pattern(field.dataType) if _is_nested(field) else token}'
        for field in schema
    )
    unknown_field = (
        rf',"(?!(?:{"|".join(schema.names)})")\w++":(?:"{_UNESCAPED}"|{_NUMBER})'
    )
    return rf"\{{{declared_fields}(?:{unknown_field})*+\}}"


def _compact_tokens(text: str, schema: StructType) -> str:
    """Return the marker ``matched`` followed by the tokens if the text is in compact format."""
    groups = count(1)
    tokens = [
        "{" if _is_nested(field) else f"${next(groups)}"
        for field in _walk_fields(schema)
    ]
    # Other text matches the second alternative, whose capture is prepended to the marker and so
    # invalidates it.
    pattern = rf"(?s)\A(?:{_compact_pattern(schema)}\z|(.).*+)"
    replacement = "\n".join([f"${next(groups)}matched", *tokens])
    return rf"split(regexp_replace({text}, {literal(pattern)}, {literal(replacement)}), '\n')"


def _tokenise_scalars(text: str) -> str:
    """Rewrite each string or numeric field value as a JSON string containing its token."""

    def build_prefix_pattern(first_character: str) -> str:
        skipped = f""""{_TO_DOUBLE_QUOTE}|'{_TO_SINGLE_QUOTE}|[^"':]++"""
        return rf"\G((?:{skipped}|:(?!\s*+{first_character}))*+:\s*+)"

    string_pattern = (
        build_prefix_pattern("[\"']")
        + f"""(?:(")({_TO_DOUBLE_QUOTE})|(')({_TO_SINGLE_QUOTE}))"""
    )
    number_pattern = build_prefix_pattern("[-0-9]") + f"({_NUMBER})"
    string_repl = literal(rf"$1$2$4\\{STRING_TOKEN_PREFIX}$3$5")
    number_repl = literal('$1"$2"')
    prefixed = f"regexp_replace({text}, {literal(string_pattern)}, {string_repl})"
    return f"regexp_replace({prefixed}, {literal(number_pattern)}, {number_repl})"


def _token_struct(schema: StructType) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in schema.names)}>"


def _parse_single_object(
    text: str, item_type: str, sentinel_key: str, dialect: JsonDialect
) -> str:
    """Parse a single JSON object as ``item_type``, with its scalars tokenised.

    The text is parsed as an array element between two sentinels. Both stay intact only if the text
    is exactly one value. A message cannot spoof them, because its string values are all prefixed.
    """
    sentinel = f'{{"{sentinel_key}":"guard"}}'
    expected = (
        f"'{sentinel}'"
        if item_type == "string"
        else f"from_json('{sentinel}', '{item_type}')"
    )
    options = f"""map(
        'allowSingleQuotes', '{dialect.single_quotes}',
        'allowUnquotedFieldNames', '{dialect.unquoted_names}',
        'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'damaged')"""
    object_start_pattern = literal(r"\A\s*+\{")
    document = f"""CASE WHEN {text} RLIKE {object_start_pattern}
        THEN concat('{{"items":[{sentinel},', {_tokenise_scalars(text)}, ',{sentinel}]}}') END"""
    parsed = (
        f"from_json({document}, 'items array<{item_type}>, damaged string', {options})"
    )
    is_valid = f"""parsed.damaged IS NULL AND size(parsed.items) = 3
        AND get(parsed.items, 0) = {expected} AND get(parsed.items, 2) = {expected}"""
    return let("parsed", parsed, f"CASE WHEN {is_valid} THEN get(parsed.items, 1) END")


def _flatten_tokens(struct: str, schema: StructType) -> str:
    """Flatten ``struct`` into a token array, with each nested object followed by its fields."""
    parts = []
    for field in schema:
        token = f"{struct}.`{field.name}`"
        parts.append(f"array({token})")
        if _is_nested(field):
            nested_alias = f"in_{field.name}"
            nested_type = _token_struct(field.dataType)
            parsed = (
                f"from_json(if({is_object(token)}, {token}, NULL), '{nested_type}')"
            )
            parts.append(
                let(nested_alias, parsed, _flatten_tokens(nested_alias, field.dataType))
            )
    return f"concat({', '.join(parts)})"
