"""Multinomial naive Bayes for vocabularies of any size. The model is stored as a table and applied with a join."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    struct,
)

from flintmill.ml.training import count_rows_by_class
from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import top_per_group
from flintmill.workspace import MaterializedTable, materialize_table


@dataclass(frozen=True)
class TermNaiveBayes:
    """A fitted model: ``classes`` by descending frequency, their log priors, and per-class term log likelihoods."""

    classes: list
    log_priors: list[float]
    terms: MaterializedTable

    def predict(self, documents_df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with a ``prediction`` column. The other columns must uniquely identify each document.

        Out-of-vocabulary tokens are ignored, so a document with no known tokens is assigned the majority class.
        """
        key_cols = [column for column in documents_df.columns if column != "tokens"]
        tokens_df = documents_df.select(
            *key_cols, explode_outer("tokens").alias("term")
        )
        scores = [
            prior + coalesce(F.sum(col("log_likelihoods")[class_index]), lit(0.0))
            for class_index, prior in enumerate(self.log_priors)
        ]
        best_position = array_position("scores", array_max("scores")).cast("int")
        return (
            lookup_join(tokens_df, self.terms, ["term"], frequency="occurrences")
            .groupBy(*key_cols)
            .agg(array(*scores).alias("scores"))
            .select(
                *key_cols,
                element_at(lit(self.classes), best_position).alias("prediction"),
            )
        )

    def telling_terms(self, k: int) -> DataFrame:
        """Return the ``k`` most discriminative terms for each ``label``.

        ``log_ratio`` is a term's log likelihood for that class minus its maximum across the other classes. It is
        null if there is only one class.
        """

        def score_class(class_index: int) -> Column:
            other_likelihoods = F.filter(
                "log_likelihoods", lambda _, i: i != class_index
            )
            log_ratio = col("log_likelihoods")[class_index] - array_max(
                other_likelihoods
            )
            return struct(
                lit(self.classes[class_index]).alias("label"),
                log_ratio.alias("log_ratio"),
            )

        ratios_df = self.terms.rows.select(
            "term", inline(array(*map(score_class, range(len(self.classes)))))
        )
        return top_per_group(
            ratios_df, ["label"], [F.round("log_ratio", 9).desc(), "term"], k
        )


def fit_term_naive_bayes(
    documents_df: DataFrame, label: str, smoothing: float = 1.0
) -> TermNaiveBayes:
    """Fit a model on documents with a ``tokens`` column. As in MLlib, both priors and term counts are smoothed."""
    class_counts = count_rows_by_class(documents_df, label)
    classes = list(class_counts)
    smoothed_total = sum(class_counts.values()) + smoothing * len(classes)
    log_priors = [
        math.log((count + smoothing) / smoothed_total)
        for count in class_counts.values()
    ]

    count_cols = [f"_class_{class_index}" for class_index in range(len(classes))]
    term_counts = materialize_table(
        documents_df.select(label, explode("tokens").alias("term"))
        .groupBy("term")
        .agg(
            *[
                count_if(col(label) == value).alias(column)
                for value, column in zip(classes, count_cols)
            ]
        )
    )
    totals = term_counts.rows.agg(
        *[F.sum(col(column) + smoothing) for column in count_cols]
    ).first()
    log_likelihoods = [
        log((col(column) + smoothing) / total)
        for column, total in zip(count_cols, totals)
    ]
    occurrences = sum(map(col, count_cols)).alias("occurrences")
    terms = term_counts.select(
        "term", array(*log_likelihoods).alias("log_likelihoods"), occurrences
    )
    return TermNaiveBayes(classes, log_priors, terms)
