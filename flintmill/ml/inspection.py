"""Extract coefficients and feature importances from fitted models, keyed by feature name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayesModel,
    OneVsRestModel,
)


@dataclass(frozen=True)
class LinearCoefficients:
    """A linear model's intercept and its coefficients, sorted by value in descending order."""

    intercept: float
    coefficients: Mapping[str, float]


def get_model_coefficients(
    model: Model, features: Sequence[str]
) -> list[LinearCoefficients]:
    """Return one set of coefficients for a binary or regression model, or one set per class in label order."""
    if isinstance(model, OneVsRestModel):
        return [
            coefs
            for binary_model in model.models
            for coefs in get_model_coefficients(binary_model, features)
        ]
    if isinstance(model, LogisticRegressionModel):
        params = zip(model.interceptVector.toArray(), model.coefficientMatrix.toArray())
    elif isinstance(model, NaiveBayesModel):
        params = zip(model.pi.toArray(), model.theta.toArray())
    else:
        params = [(model.intercept, model.coefficients.toArray())]
    return [
        LinearCoefficients(float(intercept), _sort_by_value_desc(features, weights))
        for intercept, weights in params
    ]


def feature_importances(model: Model, features: Sequence[str]) -> dict[str, float]:
    """Return a tree model's impurity-based feature importances in descending order."""
    return _sort_by_value_desc(features, model.featureImportances.toArray())


def describe_model(model: Model, features: Sequence[str]) -> str:
    """Return a one-line summary of a classifier: its coefficients, feature importances or weight count."""
    if isinstance(model, MultilayerPerceptronClassificationModel):
        return f"{len(model.weights)} weights"
    if hasattr(type(model), "featureImportances"):
        return (
            f"importances {_format_named_values(feature_importances(model, features))}"
        )
    coef_sets = get_model_coefficients(model, features)
    return "; ".join(
        f"intercept {coefs.intercept:.4g}, coefficients {_format_named_values(coefs.coefficients)}"
        for coefs in coef_sets
    )


def _sort_by_value_desc(
    features: Sequence[str], values: Sequence[float]
) -> dict[str, float]:
    named_values = zip(features, map(float, values), strict=True)
    return dict(sorted(named_values, key=lambda pair: (-pair[1], pair[0])))


def _format_named_values(values: Mapping[str, float]) -> str:
    return ", ".join(f"{name}={value:.4g}" for name, value in values.items())
