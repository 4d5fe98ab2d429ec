"""Detection and redaction of personally identifiable information (PII).

Regex patterns detect PII with a fixed format. A character-level LSTM scans every text in full to
catch what they miss. Both run within each partition, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from heatledger.llm import arrays
from heatledger.llm.learning import Weights
from heatledger.llm.pii_examples import inject_synthetic_values
from heatledger.llm.pii_patterns import KINDS, Span, find_pattern_spans
from heatledger.llm.pii_tagger import predict_spans, train_tagger
from heatledger.llm.sampling import sample_excerpts

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_UNCOVERED_RUN = re.compile(rb"\x00+")
_CHUNK_BYTES = 2**21
_EXCERPT_CHARACTERS = 300
_PLAIN_EXCERPT = (
    "Please write to us, or call the office, if any of the figures below look wrong."
)


def train_pii_model(
    docs: DataFrame,
    labelled: Sequence[tuple[str, Sequence[Span]]] = (),
    max_excerpts: int = 4_000,
    seed: int = 0,
) -> Weights:
    """Train the tagger on up to ``max_excerpts`` short random excerpts and any ``labelled`` texts.

    Excerpts are labelled using pattern matches and injected synthetic values. They are reused if
    there are too few, so even an empty corpus produces a model.
    """
    texts = [_PLAIN_EXCERPT, *sample_excerpts(docs, max_excerpts, _EXCERPT_CHARACTERS)]
    rng = Random(seed)
    synthetic = [
        inject_synthetic_values(texts[i % len(texts)], rng) for i in range(max_excerpts)
    ]
    return train_tagger([*synthetic, *labelled], seed=seed)


def find_personal_data(docs: DataFrame, model: Weights) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicates and null ids.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``by_pattern`` flag.
    Spans are sorted by kind, then start. If a predicted span overlaps a pattern match, only its
    non-overlapping parts are returned. Null text has no spans.
    """

    @arrow_udf(_SPANS)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_texts(texts, model)], pa.list_(_ARROW_SPAN)
        )

    return docs.select("doc_id", find_spans("text").alias("spans"))


def redact_personal_data(docs: DataFrame, model: Weights) -> DataFrame:
    """Replace each PII span in ``docs`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact_spans(*result) if result[1] else None
            for result in _scan_texts(texts, model)
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact("text"), "text"))


def _scan_texts(column: pa.Array, model: Weights) -> Iterator[tuple[str, list[tuple]]]:
    for chunk in arrays.chunk_slices(arrays.byte_lengths(column), _CHUNK_BYTES):
        encoded = column[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [text.decode(errors="replace") for text in encoded]
        for text, predicted in zip(texts, predict_spans(model, texts)):
            spans = [(*span, True) for span in find_pattern_spans(text)]
            covered = bytearray(len(text) if predicted else 0)
            for _, start, end, _ in spans if predicted else ():
                covered[start:end] = b"\1" * (end - start)
            for kind, start, end in predicted:
                spans += [
                    (kind, *run.span(), False)
                    for run in _UNCOVERED_RUN.finditer(covered, start, end)
                ]
            yield text, sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor, prev_by_pattern = [], 0, False
    for kind, start, end, by_pattern in sorted(spans, key=lambda span: span[1]):
        # Treat a predicted span adjacent to a pattern match as part of the same value.
        if (
            not parts
            or start > cursor
            or (start == cursor and by_pattern and prev_by_pattern)
        ):
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
        prev_by_pattern = by_pattern
    return "".join([*parts, text[cursor:]])
