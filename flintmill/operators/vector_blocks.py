"""Partition large groups of vectors into blocks and compute score upper bounds for pairs of blocks.

Similar vectors are assigned to the same block. Each block is summarized by a bounding sphere and its maximum
vector norm, both of which bound its dot products with the vectors of another block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from flintmill.functions.arrays import dot_product, mean_vector, norm, squared_distance
from flintmill.functions.columns import let
from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import group_row_number
from flintmill.operators.tile_scoring import COSINE, DOT, SIGMOID_DOT
from flintmill.session import get_shuffle_partitions
from flintmill.workspace import MaterializedTable, materialize, materialize_table

_BLOCK_SUMMARY_COLUMNS = ("centre", "radius", "longest")


@dataclass(frozen=True)
class VectorBlocks:
    """Vectors with their block ids (``members``) and one summary row per block (``outlines``)."""

    members: DataFrame
    outlines: MaterializedTable


def partition_into_blocks(
    df: DataFrame,
    key: str,
    block_column: str,
    block_size: int,
    metric: str,
    dimensions: int,
) -> VectorBlocks:
    """Partition ``(group, key, vector)`` rows into blocks of at most ``block_size``, with ids in ``block_column``."""
    if metric == COSINE:
        components = transform(
            "vector",
            lambda value, axis: struct((-value).alias("value"), axis.alias("axis")),
        )
        sort_key = F.slice(array_sort(components)["axis"], 1, 4)
    else:
        sort_key = norm("vector", dimensions)
    keyed_df = df.select("group", key, "vector", sort_key.alias("likeness"))
    ranked_df = group_row_number(
        keyed_df, ["group"], ["likeness", key], "place", start=0
    )
    members = materialize(
        ranked_df.select(
            "group", floor(col("place") / block_size).alias(block_column), key, "vector"
        )
    )

    block_keys = ["group", block_column]
    points = members.select(
        *block_keys, _scoring_vector(metric, dimensions).alias("point")
    )
    centroids = points.groupBy(*block_keys).agg(
        mean_vector("point", dimensions).alias("centre"), count("*").alias("n")
    )
    summaries = (
        lookup_join(points, centroids, block_keys, frequency="n")
        .groupBy(*block_keys, "centre")
        .agg(
            sqrt(F.max(squared_distance("point", "centre", dimensions))).alias(
                "radius"
            ),
            F.max(norm("point", dimensions)).alias("longest"),
        )
    )
    return VectorBlocks(members, materialize_table(summaries))


def build_tile_shard_pairs(
    tiles: VectorBlocks, shards: VectorBlocks, metric: str, dimensions: int
) -> DataFrame:
    """Pair each query ``tile`` with every candidate ``shard`` in its group.

    ``bound`` is an upper bound on the pair's scores. ``promise`` is the dot product of the two centroids;
    higher values indicate pairs that are more likely to contain high scores.
    """
    tile_summaries = tiles.outlines.rows.withColumnsRenamed(
        {column: f"tile_{column}" for column in _BLOCK_SUMMARY_COLUMNS}
    )
    repartitioned = tile_summaries.repartition(
        get_shuffle_partitions(tile_summaries.sparkSession), "group", "tile"
    )
    pairs = lookup_join(repartitioned, shards.outlines, ["group"], "inner")
    centroid_dot = dot_product("tile_centre", "centre", dimensions)
    margin = norm("tile_centre", dimensions) * col("radius") + col("tile_radius") * col(
        "longest"
    )
    max_dot = coalesce(
        least(centroid_dot + margin, col("tile_longest") * col("longest")),
        lit(float("-inf")),
    )
    bounds = {
        COSINE: greatest(1 + max_dot, lit(0.0)),
        SIGMOID_DOT: 1 / (1 + exp(-max_dot)),
        DOT: max_dot,
    }
    priority = coalesce(centroid_dot, lit(float("-inf"))).alias("promise")
    return pairs.select(
        "group", "tile", "shard", priority, bounds[metric].alias("bound")
    )


def _scoring_vector(metric: str, dimensions: int) -> Column:
    """Return the vector used for scoring: L2-normalized for cosine, otherwise unchanged."""
    if metric != COSINE:
        return col("vector")
    return let(
        norm("vector", dimensions),
        lambda l2_norm: transform(
            "vector", lambda value: when(l2_norm > 0, value / l2_norm).otherwise(0.0)
        ),
    )
