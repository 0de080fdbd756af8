"""Evaluation metrics for classification and regression."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnan,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from flintmill.operators.ordering import running_total


@dataclass(frozen=True)
class ConfusionMatrix:
    """Row counts for each observed (label, prediction) pair."""

    counts: Mapping[tuple[object, object], int]

    @property
    def rows(self) -> int:
        """The number of rows scored."""
        return sum(self.counts.values())

    @property
    def correct(self) -> int:
        """The number of correctly classified rows."""
        return sum(
            count
            for (label, prediction), count in self.counts.items()
            if label == prediction
        )

    @property
    def mistakes(self) -> int:
        """The number of misclassified rows."""
        return self.rows - self.correct

    @property
    def accuracy(self) -> float | None:
        """The fraction of rows classified correctly, or None if the matrix is empty."""
        return self.correct / self.rows if self.rows else None

    @property
    def accuracy_pct(self) -> float | None:
        """The accuracy as a percentage."""
        return 100 * self.correct / self.rows if self.rows else None

    @property
    def error(self) -> float | None:
        """The misclassification rate, or None if the matrix is empty."""
        return 1 - self.accuracy if self.rows else None

    @property
    def per_label(self) -> Counter:
        """The number of rows for each label."""
        return self._margin(0)

    @property
    def per_prediction(self) -> Counter:
        """The number of rows for each prediction."""
        return self._margin(1)

    @property
    def weighted_f1(self) -> float:
        """The mean of the per-label F1 scores, weighted by support."""
        prediction_counts = self.per_prediction
        total = self.rows
        return float(
            sum(
                support
                / total
                * 2
                * self.count(label, label)
                / (support + prediction_counts[label])
                for label, support in sorted(self.per_label.items())
            )
        )

    def count(self, label: object, prediction: object) -> int:
        """Return the number of rows with the given label and prediction."""
        return self.counts.get((label, prediction), 0)

    def _margin(self, axis: int) -> Counter:
        totals = Counter()
        for pair, count in self.counts.items():
            totals[pair[axis]] += count
        return totals


def compute_confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> ConfusionMatrix:
    """Compute a classifier's confusion matrix. The result has at most one entry per pair of classes."""
    cells = df.groupBy(label, prediction).count().collect()
    return ConfusionMatrix(
        {(actual, predicted): count for actual, predicted, count in cells}
    )


def compute_exact_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """For each group, its ``positives``, ``negatives`` and the area under the ROC curve, ``auc``.

    That is the share of positive-negative pairs in which the positive scores higher, a tie counting half. It
    comes from a running total over the distinct scores, without binning and without forming pairs. Rows
    count if their label is 0 or 1 and their score is neither null nor NaN.
    """
    has_valid_score = col(score).isNotNull() & ~isnan(score)
    histogram_df = df.groupBy(*by, score).agg(
        count_if(has_valid_score & (col(label) == 1)).alias("_positives"),
        count_if(has_valid_score & (col(label) == 0)).alias("_negatives"),
    )
    negatives_below = col("running_total") - col("_negatives") / 2
    pair_count = F.sum("_positives").cast("double") * F.sum("_negatives")
    return (
        running_total(histogram_df, "_negatives", by, [score])
        .groupBy(*by)
        .agg(
            F.sum("_positives").alias("positives"),
            F.sum("_negatives").alias("negatives"),
            try_divide(F.sum(col("_positives") * negatives_below), pair_count).alias(
                "auc"
            ),
        )
    )


def compute_regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``rows``), ``rmse`` and ``r2`` for each group, ignoring rows without a prediction.

    ``r2`` is null if all labels in the group are equal.
    """
    actual = when(col(prediction).isNotNull(), col(label).cast("double"))
    mean_squared_error = avg((actual - col(prediction)) * (actual - col(prediction)))
    return df.groupBy(*by).agg(
        F.count(actual).alias("rows"),
        sqrt(mean_squared_error).alias("rmse"),
        when(
            F.min(actual) < F.max(actual),
            1 - try_divide(mean_squared_error, var_pop(actual)),
        ).alias("r2"),
    )
