"""Summarise integer sets as ranges and build range filters for Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Limit the number of ranges per predicate to keep planning and evaluation cheap.
MAX_RANGES = 32

Ranges = Sequence[Sequence[int]]


def compute_covering_ranges(values: Iterable[int]) -> Ranges:
    """Return inclusive ranges that cover all values, split at the widest gaps."""
    ordered = sorted(set(values))
    gaps = [(curr - prev, prev, curr) for prev, curr in zip(ordered, ordered[1:])]
    widest_gaps = sorted(
        gap[1:] for gap in sorted(gaps, reverse=True)[: MAX_RANGES - 1] if gap[0] > 1
    )
    bounds = [
        *ordered[:1],
        *(bound for gap in widest_gaps for bound in gap),
        *ordered[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def overlap(left: Ranges, right: Ranges) -> bool:
    """Return whether any range in ``left`` overlaps a range in ``right``."""
    return any(
        low <= end and start <= high for low, high in left for start, end in right
    )


def within(column: str, ranges: Ranges) -> str:
    """Build a predicate that checks whether a column's value is in any of the ranges."""
    return any_of(
        [f"({column} >= {low} AND {column} <= {high})" for low, high in ranges]
    )


def any_of(predicates: Sequence[str]) -> str:
    """Combine predicates with ``OR``; an empty sequence evaluates to false."""
    return f"({' OR '.join(predicates) or 'false'})"
