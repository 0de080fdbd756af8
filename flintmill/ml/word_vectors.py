"""Word embeddings learned from co-occurrence counts.

The vectors are the leading components of the co-occurrence matrix, as in correspondence analysis. They are
computed by subspace iteration: each pass uses one join to average every word's context vectors, then
decorrelates the dimensions. The vocabulary stays in a DataFrame throughout, so its size is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    xxhash64,
)

from flintmill.operators.joins import lookup_join
from flintmill.workspace import MaterializedTable, materialize, materialize_table

# Number of context words on each side of a term.
WINDOW_SIZE = 5

# Extra dimensions help the requested components converge in fewer passes.
_EXTRA_DIMENSIONS = 3


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with columns ``term``, ``vector`` (of length ``size``) and ``uses`` (corpus frequency)."""

    table: MaterializedTable
    size: int

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``vector``, the mean embedding of in-vocabulary tokens (zeros if there are none).

        The remaining columns must uniquely identify each document. Sums use fixed-point arithmetic, so the same
        tokens produce an identical vector regardless of summation order.
        """
        key_cols = [column for column in documents.columns if column != "tokens"]
        terms_df = documents.select(*key_cols, explode_outer("tokens").alias("term"))
        scale = float(1 << 32)
        mean_exprs = [
            try_divide(
                F.sum((col("vector")[dim] * scale).cast("bigint")),
                count("vector") * scale,
            )
            for dim in range(self.size)
        ]
        vector = array(*[coalesce(mean, lit(0.0)) for mean in mean_exprs])
        term_vectors_df = lookup_join(terms_df, self.table, ["term"], frequency="uses")
        return term_vectors_df.groupBy(*key_cols).agg(vector.alias("vector"))


def fit_word_vectors(
    documents: DataFrame, vector_size: int = 3, passes: int = 6, seed: int = 0
) -> WordVectors:
    """Learn a vector for every term in the ``tokens`` column, with no minimum frequency.

    Each mean is damped by adding as many zero vectors as an average word has context words. Otherwise, a few
    rare words that only co-occur with each other would dominate a component.
    """
    pairs_df = materialize(_count_co_occurrences(documents))
    total_pairs, vocab_size = pairs_df.agg(
        F.sum("times"), count_if(col("term") == col("context"))
    ).first()
    damping = max(1.0, (total_pairs or 0) / max(vocab_size, 1))
    dim_cols = [f"axis_{i}" for i in range(vector_size + _EXTRA_DIMENSIONS)]
    mean_exprs = [
        (F.sum(col("times") * col(dim)) / (F.sum("times") + damping)).alias(dim)
        for dim in dim_cols
    ]
    count_exprs = (
        F.sum("uses").alias("uses"),
        F.sum("times").alias("neighbours"),
        count("*").alias("n"),
    )

    pair_vectors_df = pairs_df.withColumns(
        {dim: xxhash64(lit(f"{seed}:{dim}"), "context") / 2.0**63 for dim in dim_cols}
    )
    for remaining_passes in reversed(range(passes)):
        table = materialize_table(
            pair_vectors_df.groupBy("term").agg(*count_exprs, *mean_exprs)
        )
        components = _whitened_components(table.rows, dim_cols)
        if remaining_passes:
            aliased_components = [
                component.alias(dim) for component, dim in zip(components, dim_cols)
            ]
            context_vectors = table.select(
                col("term").alias("context"), "n", *aliased_components
            )
            pair_vectors_df = lookup_join(
                pairs_df, context_vectors, ["context"], frequency="n"
            )
    return WordVectors(
        table.select("term", array(*components[:vector_size]).alias("vector"), "uses"),
        vector_size,
    )


def _count_co_occurrences(documents: DataFrame) -> DataFrame:
    """Count co-occurrences (``times``) per ``term`` and ``context``. Self-pairs hold the term frequency in ``uses``."""
    terms_df = documents.select("tokens", posexplode("tokens").alias("at", "term"))
    window = sequence(
        greatest(col("at") - WINDOW_SIZE, lit(0)),
        least(col("at") + WINDOW_SIZE, F.size("tokens") - 1),
    )
    pairs_df = terms_df.withColumn("near", explode(window)).withColumn(
        "context", col("tokens")[col("near")]
    )
    is_center = col("near") == col("at")
    return pairs_df.groupBy("term", "context").agg(
        count_if(~is_center).alias("times"), count_if(is_center).alias("uses")
    )


def _whitened_components(
    vectors_df: DataFrame, dim_cols: Sequence[str]
) -> list[Column]:
    """Return whitened principal components (mean 0, variance 1) in descending order of explained variance."""

    def weighted_mean_sql(expr: str) -> str:
        return f"coalesce(try_divide(sum(neighbours * {expr}), sum(neighbours)), 0)"

    products = [f"{min(a, b)} * {max(a, b)}" for a in dim_cols for b in dim_cols]
    (moments,) = vectors_df.selectExpr(
        f"array({', '.join(map(weighted_mean_sql, [*dim_cols, *products]))})"
    ).first()
    means, *second_moments = np.reshape(moments, (-1, len(dim_cols)))
    variances, eigenvectors = np.linalg.eigh(second_moments - np.outer(means, means))
    # Components with near-zero variance are only rounding noise. Eigenvector signs are arbitrary, so normalize them.
    scales = (
        np.where(variances > 1e-12 * variances[-1] + 1e-30, variances, np.inf) ** -0.5
    )
    weights = (eigenvectors * np.copysign(scales, eigenvectors.sum(axis=0))).T[::-1]
    return [
        F.expr(
            " + ".join(
                f"({dim} - {mean:.17e}) * {weight:.17e}"
                for dim, mean, weight in zip(dim_cols, means, row)
            )
        )
        for row in weights
    ]
