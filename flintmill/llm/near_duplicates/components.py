"""Connected components by alternating star steps (Kiveris et al., 2014), sped up by per-partition contraction.

Each task contracts its partition's edges into stars centred on their smallest nodes, which serves as the
small-star step. The large-star step then points every node to its parent's parent. Neither step adds edges or
collects a node's adjacency list, and a path graph converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from flintmill.llm.corpus import join_aggregate, materialize

_STAR_SCHEMA = "node long, component long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(node, other)`` edges to its ``component``, the smallest node connected to it.

    The smallest node of each component gets no row of its own.
    """
    stars = _contract_edges(edges.select("node", "other"))
    while not _are_disjoint(stars):
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "centre")
        )
        with_grandparents = join_aggregate(stars, parents, "component", "left")
        stars = _contract_edges(
            with_grandparents.select("node", coalesce("centre", "component"))
        )
    return stars


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``. A node missing from ``components`` is its own component."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges map-side, so each task shuffles at most one row per node, and again after the shuffle."""
    return materialize(
        edges.mapInArrow(_to_stars, _STAR_SCHEMA)
        .repartition("node")
        .mapInArrow(_to_stars, _STAR_SCHEMA)
    ).rows


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_leaf], "component": nodes[parents[is_leaf]]}
    )


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf occurs exactly once, so none is shared or is the centre of another star."""
    endpoints = stars.select(
        posexplode(array("component", "node")).alias("is_leaf", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_leaf") * count("*")).alias("n"))
        .where(col("n") > 1)
        .isEmpty()
    )
