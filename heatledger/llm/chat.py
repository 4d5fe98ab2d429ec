"""Format conversations for training and parse them back, using only Spark SQL expressions.

A message consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. Texts
and roles are escaped by inserting a backslash into every ``<|``, including those that already look
escaped. This prevents marker injection and keeps the escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import literal, named_columns
from heatledger.operators.skew import split_by_bitmap_filter

START = "<|im_start|>"
END = "<|im_end|>\n"
BETWEEN = "<|im_sep|>"

_SPANS = "array<struct<start: bigint, end: bigint>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_block: int = 256
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into one row per conversation.

    Returns ``conv_id``, the ``formatted`` text and ``loss_spans``, the UTF-8 byte ranges of the
    trained role's texts. Null texts and roles are treated as empty, and rows with a null id form a
    single conversation. Every row counts as a turn, including duplicates. Null turn numbers sort
    last, and ties are broken by escaped role and text.

    Long conversations are partitioned into blocks by turn number and formatted in parallel; only
    the formatted blocks are merged into the output row. Other conversations are shuffled once.
    """
    escaped_turns = turns.selectExpr(
        "conv_id",
        f"turn DIV {turns_per_block} AS block",
        "struct(turn IS NULL AS last, turn) AS place",
        f"role <=> {literal(trained_role)} AS is_trained",
        f"ifnull({_escape_role('role')}, '') AS first_role",
        f"ifnull({_escape_text('text')}, '') AS body",
    )
    body_span = "named_struct('start', 0L, 'end', bigint(octet_length(body)))"
    spans = f"if(is_trained, array({body_span}), CAST(array() AS {_SPANS})) AS spans"
    segments = escaped_turns.selectExpr("*", "first_role AS last_role", spans)

    is_multi_block = named_columns(several="min(struct(block)) != max(struct(block))")
    long_ids = (
        escaped_turns.groupBy("conv_id")
        .agg(*is_multi_block)
        .filter("several")
        .select("conv_id")
    )
    long_convs, short_convs = split_by_bitmap_filter(segments, long_ids)
    blocks = _concat_segments(long_convs, "conv_id", "block").selectExpr(
        "*", "(block IS NULL, block) AS place"
    )
    merged = _concat_segments(short_convs, "conv_id").union(
        _concat_segments(blocks, "conv_id")
    )
    first_header = _role_header("first_role")
    return merged.selectExpr(
        "conv_id",
        f"concat({first_header}, body, {literal(END)}) AS formatted",
        f"{_shift_spans('spans', f'octet_length({first_header})')} AS loss_spans",
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding their original ``turns`` and the ``loss_text``."""
    messages = f"split(formatted, {_marker_pattern(END)})"
    header_end = f"instr(message, {literal('\n')})"
    role = _unescape_role(
        f"substring(message, {len(START) + 1}, {header_end} - {len(START) + 1})"
    )
    texts = f"split(substring(message, {header_end} + 1), {_marker_pattern(BETWEEN)})"
    turn = f"named_struct('role', {role}, 'text', {_unescape_text('own')})"
    message_turns = f"transform({texts}, own -> {turn})"
    span_text = _unescape_text(
        "string(substring(encoded, span.start + 1, span.end - span.start))"
    )
    loss_texts = f"transform(loss_spans, span -> {span_text})"
    return conversations.selectExpr(
        "conv_id",
        "formatted",
        "loss_spans",
        f"flatten(transform(array_remove({messages}, ''), message -> {message_turns})) AS turns",
        f"array_join(transform(array(binary(formatted)), encoded -> {loss_texts})[0], '')"
        " AS loss_text",
    )


def _concat_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Concatenate the segments of each key, omitting the first header and the last end marker."""
    separator = f"""CASE WHEN i = 0 THEN ''
        WHEN piece.first_role = pieces[i - 1].last_role THEN {literal(BETWEEN)}
        ELSE concat({literal(END)}, {_role_header("piece.first_role")}) END"""
    end_offsets = """aggregate(parts, array(0L),
        (ends, part) -> array_append(ends, element_at(ends, -1) + octet_length(part)))"""
    spans = _shift_spans("piece.spans", "ends[i + 1] - octet_length(piece.body)")
    sorted_segments = (
        "sort_array(collect_list(struct(place, first_role, last_role, body, spans)))"
    )
    return (
        segments.groupBy(*keys)
        .agg(*named_columns(pieces=sorted_segments))
        .selectExpr(
            "*",
            f"transform(pieces, (piece, i) -> concat({separator}, piece.body)) AS parts",
        )
        # Use a generator so the cumulative offsets are evaluated once instead of once per span.
        .selectExpr("*", f"explode(array({end_offsets})) AS ends")
        .selectExpr(
            *keys,
            "pieces[0].first_role AS first_role",
            "element_at(pieces, -1).last_role AS last_role",
            "array_join(parts, '') AS body",
            f"flatten(transform(pieces, (piece, i) -> {spans})) AS spans",
        )
    )


def _role_header(role: str) -> str:
    return f"concat({literal(START)}, {role}, {literal('\n')})"


def _shift_spans(spans: str, offset: str) -> str:
    return f"transform({spans}, s -> named_struct('start', s.start + {offset}, 'end', s.end + {offset}))"


def _marker_pattern(marker: str) -> str:
    return literal(rf"\Q{marker}\E")


def _escape_text(text: str) -> str:
    return f"regexp_replace({text}, {literal(r'<(?=\\*+\|)')}, {literal(r'<\\')})"


def _unescape_text(text: str) -> str:
    return f"regexp_replace({text}, {literal(r'<\\(?=\\*+\|)')}, '<')"


def _escape_role(role: str) -> str:
    """Escape a role, replacing newlines with a marker because a newline terminates the header."""
    return f"replace({_escape_text(role)}, {literal('\n')}, '<|newline|>')"


def _unescape_role(role: str) -> str:
    return _unescape_text(f"replace({role}, '<|newline|>', {literal('\n')})")
