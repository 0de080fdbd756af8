"""Feature selection: rank features by the strength of their association with the label."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from flintmill.concurrency import run_concurrently
from flintmill.ml.training import count_rows_by_class
from flintmill.operators.profiling import QUARTILES, bucket_number, exact_quantiles


class ChiSquareResult(NamedTuple):
    """The result of a chi-square test of independence between one feature and the label."""

    feature: str
    statistic: float
    degrees_of_freedom: int


def rank_by_chi_square(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    continuous_features: Sequence[str] = (),
) -> list[ChiSquareResult]:
    """Rank numeric features by Pearson's chi-square statistic against the label, highest first, for top-k selection.

    ``continuous_features`` are binned at their exact quartiles; all other features are treated as categorical.
    The contingency tables stay distributed, so there is no limit on feature cardinality.
    """
    class_counts, quartiles = run_concurrently(
        df.sparkSession,
        lambda: count_rows_by_class(df, label),
        lambda: exact_quantiles(df, continuous_features, list(QUARTILES.values())),
    )
    categories = [
        bucket_number(name, quartiles[name]) if name in quartiles else col(name)
        for name in features
    ]
    unpivoted_df = df.select(
        label, posexplode(array(*categories)).alias("feature_number", "category")
    )

    total = sum(class_counts.values())
    chi_square = lit(0.0)
    for value, count in class_counts.items():
        expected = F.count("*") * (count / total)
        chi_square += F.pow(count_if(col(label) == value) - expected, 2) / expected
    feature_stats = (
        unpivoted_df.groupBy("feature_number", "category")
        .agg(chi_square.alias("deviation"))
        .groupBy("feature_number")
        .agg(F.sum("deviation"), (F.count("*") - 1) * (len(class_counts) - 1))
        .collect()
    )
    results = [
        ChiSquareResult(features[index], statistic, dof)
        for index, statistic, dof in feature_stats
    ]
    return sorted(
        results, key=lambda result: (-round(result.statistic, 6), result.feature)
    )
