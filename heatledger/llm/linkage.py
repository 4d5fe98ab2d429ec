"""Connected components of confirmed links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatledger.llm.tables import stored
from heatledger.operators.components import find_component_roots

LINKS_PER_TASK = 2**20


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in links ``(a, b)`` to ``root``, its component's smallest node.

    Like a combiner, each task first contracts its partition of the links into star graphs. This
    shortens the paths, so the distributed algorithm needs fewer iterations.
    """
    links = stored(links, "links")
    partitioned_links = links.repartition(
        max(math.ceil(links.count() / LINKS_PER_TASK), 1)
    )
    return find_component_roots(
        partitioned_links.mapInArrow(_to_star_edges, "a bigint, b bigint")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.zeros((2, 0), np.int64),
        *(np.stack([batch["a"], batch["b"]]) for batch in batches),
    ]
    nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"a": nodes, "b": nodes[root]})
