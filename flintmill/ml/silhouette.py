"""Silhouette scores for predefined groups, using squared Euclidean distance.

A point's mean squared distance to a group equals its squared distance to the group's centroid plus the group's
variance, so no pairwise distances between points are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from flintmill.functions.arrays import dot_product, squared_distance
from flintmill.functions.columns import quoted
from flintmill.operators.joins import lookup_join
from flintmill.operators.relational import group_count
from flintmill.operators.similarity import VectorSearch
from flintmill.operators.tile_scoring import DOT
from flintmill.workspace import MaterializedTable, materialize, materialize_table


def silhouette_by_group(
    df: DataFrame, group: str, features: Sequence[str], max_inline_groups: int = 32
) -> DataFrame:
    """Compute each group's size (``members``) and mean ``silhouette``, along with the ``overall`` mean.

    Rows with a null group are excluded. With up to ``max_inline_groups`` groups, the centroids are inlined as
    literals in the query plan; with more, a tiled vector search finds each point's nearest other group.
    """
    dimensions = len(features)
    labelled_df = df.where(col(group).isNotNull()).select(
        col(group).alias("label"), *features
    )
    group_stats = materialize_table(_compute_group_stats(labelled_df, features))
    first_groups = group_stats.rows.take(max_inline_groups + 1)
    points_df = labelled_df.withColumn("point", array(*features))
    if len(first_groups) <= max_inline_groups:
        distances_df = points_df.withColumns(
            {
                "copies": lit(1),
                "nearest": _nearest_group_distance(first_groups, features),
            }
        )
    else:
        distances_df = _search_nearest_groups(points_df, group_stats, dimensions)

    intra_distance = (
        _mean_squared_distance("shape", dimensions)
        * col("members")
        / greatest(col("members") - 1, lit(1))
    )
    ratio = try_divide(col("nearest") - col("own"), greatest("nearest", "own"))
    score = when(
        col("nearest").isNotNull(), coalesce(when(col("members") > 1, ratio), lit(0.0))
    )
    totals_df = materialize(
        lookup_join(distances_df, group_stats, ["label"], "inner")
        .withColumn("own", intra_distance)
        .groupBy("label", "members")
        .agg(F.sum(score * col("copies")).alias("total"))
    )
    return totals_df.select(
        col("label").alias(group),
        "members",
        (col("total") / col("members")).alias("silhouette"),
        totals_df.agg(F.sum("total") / F.sum("members")).scalar().alias("overall"),
    )


def _compute_group_stats(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each group's size (``members``) and a ``shape`` struct holding its centroid and variance."""
    # Special-case constant features: rounding error from averaging equal values would make a zero distance nonzero.
    centroid = [
        when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))
        for name in features
    ]
    variances = [
        when(F.min(name) == F.max(name), 0.0).otherwise(var_pop(name))
        for name in features
    ]
    stats = struct(array(*centroid).alias("centre"), sum(variances).alias("variance"))
    return labelled_df.groupBy("label").agg(
        count("*").alias("members"), stats.alias("shape")
    )


def _mean_squared_distance(stats_col: str, dimensions: int) -> Column:
    return squared_distance("point", f"{stats_col}.centre", dimensions) + col(
        f"{stats_col}.variance"
    )


def _nearest_group_distance(groups: Sequence[Row], features: Sequence[str]) -> Column:
    """Return the minimum mean squared distance to any group other than the row's own, or null if there is none."""

    def distance_to_other_group(group: Row) -> Column:
        squared_diffs = [
            f"pow({quoted(name)} - double('{value}'), 2)"
            for name, value in zip(features, group.shape.centre)
        ]
        return when(
            col("label") != group.label,
            expr(" + ".join(squared_diffs)) + group.shape.variance,
        )

    return (
        least(*map(distance_to_other_group, groups))
        if len(groups) > 1
        else lit(None).cast("double")
    )


def _search_nearest_groups(
    points_df: DataFrame, group_stats: MaterializedTable, dimensions: int
) -> DataFrame:
    """Find each distinct point's distance to its nearest other group using maximum inner product search.

    Minimizing the mean squared distance maximizes ``2 x.c - |c|^2 - variance``, a dot product with ``(x, 1)``.
    """
    constant_key = lit(0).alias("group")
    queries_df = group_count(points_df, ["label", "point"], "copies").select(
        constant_key,
        struct("*").alias("query_id"),
        array_append("point", 1.0).alias("vector"),
    )
    offset = -dot_product("shape.centre", "shape.centre", dimensions) - col(
        "shape.variance"
    )
    vector = array_append(transform("shape.centre", lambda value: 2 * value), offset)
    candidates_df = group_stats.rows.select(
        constant_key, col("label").alias("candidate_id"), vector.alias("vector")
    )

    top_two_df = (
        VectorSearch(2, DOT)
        .top_matches(queries_df, candidates_df)
        .select("query_id.*", "candidate_id")
    )
    other_groups_df = top_two_df.where(col("candidate_id") != col("label"))
    return (
        lookup_join(
            other_groups_df,
            group_stats.select(col("label").alias("candidate_id"), "shape"),
            ["candidate_id"],
        )
        .groupBy("label", "point", "copies")
        .agg(F.min(_mean_squared_distance("shape", dimensions)).alias("nearest"))
    )
