"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def matches(text: str, pattern: str) -> str:
    """Check that ``text`` fully matches a regex. Unlike ``$``, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg``, which does not accept SQL strings."""
    return [expr(text) for text in alias_expressions(expressions)]
