"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import itertools
import math
import re
from collections import defaultdict


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def near_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        overlap = len(sets[a] & sets[b])
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )
        if is_similar and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(i, len(sets[i]), min(groups[i]), i == min(groups[i])) for i in texts]


def remove_repeated_spans(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Remove byte spans that also occur in a document with a smaller ID.

    Takes (doc_id, text) rows and returns (doc_id, n_bytes, kept, spans) for each.
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = defaultdict(lambda: math.inf)
    for doc_id, data in encoded:
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            window = data[start : start + length]
            first_seen[window] = min(first_seen[window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_seen[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                deduplicated,
                [m.span() for m in re.finditer(b"x+", removal_mask)],
            )
        )
    return results


def top_k_neighbours(
    vectors: dict[int, list], query_ids, k: int, score_fn
) -> list[tuple]:
    """Return the top k (query_id, rank, vec_id, score) rows per query, breaking ties by smaller ID."""
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)
        ]
    return results


def inner_product(a: list, b: list):
    return sum(x * y for x, y in zip(a, b))


def cosine(a: list, b: list) -> float:
    return (
        inner_product(a, b)
        / math.sqrt(inner_product(a, a))
        / math.sqrt(inner_product(b, b))
    )


def pattern_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        doubled = "".join(str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
        return sum(extract_digits(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
