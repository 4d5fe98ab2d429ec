"""Near-duplicate detection using MinHash LSH with tensored banding.

Documents with identical shingle sets are deduplicated first. The distinct sets are shuffled by
their left half keys only, and each task combines these with the right half keys to form the table
keys, so hashing and shuffle costs both scale with the square root of the number of tables.

A bucket's full set of pairs is never materialized. The first pass compares each member with the
bucket's most central member, which connects most of a near-duplicate group. Later passes compare
only members that are still in different components, most promising pairs first and in growing
batches, until no candidates remain. Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64

from heatledger.functions.sql_text import named_columns
from heatledger.llm import arrays
from heatledger.llm.buckets import LshBuckets
from heatledger.llm.linkage import find_connected_components
from heatledger.llm.minhash import SIGNATURE_SCHEMA, Banding, shingle_sets, signatures
from heatledger.llm.tables import top_n_per_key, stored
from heatledger.operators.skew import (
    broadcast_if_small,
    join_skewed,
    semi_join,
    split_by_bitmap_filter,
)

# Initial limit on candidate pairs per component per tile, and its growth factor for each later pass.
_QUOTA = 256

_PROPOSALS = (
    "left_key bigint, a bigint, variant_a bigint, b bigint, variant_b bigint, distance double, "
    "has_more boolean"
)
_PAIR = ("a", "variant_a", "b", "variant_b")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: a Jaccard threshold of ``percent`` over shingles of ``words`` words.

    ``block_rows`` is the block size for sets that share a half key; it does not affect results.
    """

    percent: int = 75
    words: int = 5
    banding: Banding = Banding()
    block_rows: int = 1024


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A component is identified by its smallest id, which is the document kept. A text shorter than
    the shingle size forms one shingle, and null or blank text matches nothing. Rows with the same
    id are deduplicated to the text with the most shingles. Rows with a null id are excluded.
    """
    return _assign_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, plus rows with a null id."""
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    groups = _assign_groups(docs, config).join(duplicate_ids, "doc_id", "left")
    affected = stored(groups.filter("NOT kept OR count > 1"), "near-duplicates")
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "anti"
    )
    canonical = broadcast_if_small(affected.filter("kept").select("doc_id", "variant"))
    is_canonical = (docs["doc_id"] == canonical["doc_id"]) & (
        xxhash64("text") == canonical["variant"]
    )
    return (
        docs.join(canonical, is_canonical, "semi")
        .dropDuplicates(["doc_id"])
        .unionByName(unaffected)
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    @arrow_udf(SIGNATURE_SCHEMA)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return signatures(texts, config.words, config.banding)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS variant", "text"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    hashed = texts.withColumn("own", compute_signatures("text")).select(
        "doc_id", "variant", "own.*"
    )
    hashed = stored(
        top_n_per_key(hashed, "doc_id", "n_shingles DESC, variant"), "signatures"
    )
    sets = stored(
        top_n_per_key(hashed.filter("n_shingles > 0"), "fingerprint", "doc_id"), "sets"
    )

    components = _with_component(
        sets.select("fingerprint", "doc_id"), _find_components(sets, texts, config)
    )
    return join_skewed(
        hashed, components.drop("doc_id"), ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "variant",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component, doc_id) = doc_id AS kept",
    )


def _find_components(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller id."""
    half_keys = sets.selectExpr("doc_id", "explode(left_keys) AS left_key")
    shared_keys = (
        half_keys.groupBy("left_key")
        .agg(*named_columns(members="count(*)"))
        .filter("members > 1")
    )
    half_keys = stored(
        join_skewed(half_keys, shared_keys, ["left_key"], "inner"), "half-keys"
    )

    block_sql = f"pmod(xxhash64(left_key, doc_id), ceil(members / {config.block_rows}))"
    tiles = half_keys.selectExpr(
        "*",
        "doc_id AS component",
        f"xxhash64(left_key, {block_sql}) AS tile",
        "0 AS side",
    )
    closest = named_columns(best=f"min(struct(distance, {', '.join(_PAIR)}))")
    pairs = (
        _generate_candidate_pairs(tiles, sets, config, quota=None)
        .groupBy("a")
        .agg(*closest)
    )
    roots = find_connected_components(
        _verify_pairs(stored(pairs.select("best.*"), "pairs"), texts, config)
    )

    quota = 1
    while True:
        quota *= _QUOTA
        tiles = _build_candidate_tiles(
            _with_component(half_keys, roots), config.block_rows
        )
        pairs = stored(_generate_candidate_pairs(tiles, sets, config, quota), "pairs")
        if not pairs.isEmpty():
            roots = find_connected_components(
                _verify_pairs(pairs, texts, config).union(roots)
            )
        pending_keys = pairs.filter("has_more").select("left_key")
        if pending_keys.isEmpty():
            return roots
        half_keys = stored(semi_join(half_keys, pending_keys.distinct()), "half-keys")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _build_candidate_tiles(half_keys: DataFrame, block_rows: int) -> DataFrame:
    """Assign sets to tiles so that every cross-component pair with the same left key shares a tile.

    A hot key is split into blocks, and each tile holds one or two blocks. The key's largest
    component gets dedicated blocks that are never paired with each other, so the cost of a very
    large near-duplicate group stays linear.
    """
    block_counts = (
        half_keys.groupBy("left_key", "members", "component")
        .count()
        .groupBy("left_key", "members")
        .agg(*named_columns(main="max(struct(count, component))"))
        .filter("main.count < members")
        .selectExpr(
            "left_key",
            "main.component AS main",
            f"ceil((members - main.count) / {block_rows}) AS mixed_blocks",
            f"if(members > {block_rows}, ceil(main.count / {block_rows}), 0) AS main_blocks",
        )
    )
    hash_sql = "xxhash64(left_key, doc_id)"
    block_sql = f"""if(component = main AND main_blocks > 0,
        mixed_blocks + pmod({hash_sql}, main_blocks), pmod({hash_sql}, mixed_blocks))"""
    partners_sql = (
        "sequence(0, mixed_blocks + if(block < mixed_blocks, main_blocks, 0) - 1)"
    )
    return (
        join_skewed(half_keys, block_counts, ["left_key"], "inner")
        .selectExpr("*", f"{block_sql} AS block")
        .selectExpr("*", f"explode({partners_sql}) AS partner")
        .selectExpr(
            "left_key",
            "doc_id",
            "component",
            "xxhash64(left_key, least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(block - partner)) AS side",
        )
    )


def _generate_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, config: SimilarityConfig, quota: int | None
) -> DataFrame:
    """Generate candidate pairs, setting ``has_more`` where a component's quota truncated them.

    Without a quota, each set ``a`` is paired with the closest of its bucket leaders.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch_by_key(batches, "tile"):
            buckets = LshBuckets(rows, config.banding, config.percent)
            a, b, distance, has_more = (
                buckets.bridges(quota) if quota else buckets.to_leaders()
            )
            keys, ids, variants = (
                rows[c].to_numpy() for c in ("left_key", "doc_id", "variant")
            )
            columns = [
                keys[a],
                ids[a],
                variants[a],
                ids[b],
                variants[b],
                distance,
                has_more,
            ]
            yield pa.record_batch(columns, ["left_key", *_PAIR, "distance", "has_more"])

    return (
        tiles.select("tile", "side", "left_key", "doc_id", "component")
        .join(
            sets.drop("fingerprint", "rank", *([] if quota else ["left_keys"])),
            "doc_id",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "component", "doc_id")
        .mapInArrow(generate_pairs, _PROPOSALS)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs by exact Jaccard similarity, shuffling only the candidates' texts."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = []
        for a, b in zip(*(shingle_sets(side, config.words) for side in (left, right))):
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            matches.append(
                100 * overlap >= config.percent * (len(a) + len(b) - overlap)
            )
        return pa.array(matches, pa.bool_())

    doc_keys = pairs.selectExpr(f"stack(2, {', '.join(_PAIR)}) AS (doc_id, variant)")
    pair_texts = stored(
        split_by_bitmap_filter(texts, doc_keys)[0].dropDuplicates(doc_keys.columns),
        "paired-texts",
    )
    for suffix in "ab":
        side_texts = pair_texts.toDF(suffix, f"variant_{suffix}", f"text_{suffix}")
        pairs = join_skewed(pairs, side_texts, [suffix, f"variant_{suffix}"], "inner")
    return pairs.filter(is_similar("text_a", "text_b")).select("a", "b")
