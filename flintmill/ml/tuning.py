"""Tune classifier hyperparameters with cross-validation and compare the tuned models on a test set.

MLlib's ``CrossValidator`` processes folds sequentially, fits every parameter set from scratch, and keeps a single
metric for each. This module runs as many concurrent fits as capacity allows, shares one fit between parameter
sets that differ only in model size, and retains the confusion matrix of every fold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

from flintmill.concurrency import map_concurrently, run_concurrently
from flintmill.ml.classifiers import ALL_FAMILIES, ClassifierFamily, Hyperparameters
from flintmill.ml.metrics import ConfusionMatrix, compute_confusion_matrix
from flintmill.ml.training import TrainingSet


@dataclass(frozen=True)
class Trial:
    """Per-fold validation results for one parameter set."""

    setting: Hyperparameters
    folds: Sequence[ConfusionMatrix]

    @property
    def mean_f1(self) -> float:
        """The mean weighted F1 score across folds."""
        return fmean(fold.weighted_f1 for fold in self.folds)


@dataclass(frozen=True)
class TuningResult:
    """The best hyperparameters and the model fitted with them on the full training set."""

    model: Model
    setting: Hyperparameters
    trials: Sequence[Trial] = ()

    def describe_setting(self) -> str | None:
        """Format the hyperparameters as a string such as 'maxDepth=5', or return None for an untuned model."""
        return (
            ", ".join(f"{name}={value}" for name, value in self.setting.items()) or None
        )


def cross_validate(family: ClassifierFamily, training: TrainingSet) -> TuningResult:
    """Select the parameter set with the highest mean weighted F1 (the first on ties) and refit the model.

    Cross-validation is skipped if there is only one parameter set. Raises ``ValueError`` if all rows fall into
    a single fold, unless the hyperparameters cannot affect the result on so few rows.
    """
    spark = training.rows.sparkSession
    param_grid = family.settings
    is_single_fold = max(training.fold_sizes) == sum(training.fold_sizes)
    if len(param_grid) == 1 or (
        is_single_fold and family.is_indifferent(sum(training.fold_sizes))
    ):
        return TuningResult(family.fit(training, param_grid[0]), param_grid[0])
    if is_single_fold:
        raise ValueError(
            f"{sum(training.fold_sizes)} rows in one fold are too few to cross-validate {family.name}."
        )

    folds = range(len(training.fold_sizes))
    full_models = (
        family.fit_folds(family.build(training, **param_grid[-1]), training)
        if family.fit_folds
        else {}
    )
    refit, fold_results = run_concurrently(
        spark,
        lambda: _make_model_factory(family, training, None, full_models.get(None)),
        lambda: map_concurrently(
            spark,
            lambda fold: _score_fold(family, training, fold, full_models.get(fold)),
            folds,
        ),
    )
    trials = [
        Trial(params, matrices)
        for params, matrices in zip(param_grid, zip(*fold_results))
    ]
    best_trial = max(trials, key=lambda trial: trial.mean_f1)
    return TuningResult(refit(best_trial.setting), best_trial.setting, trials)


def _score_fold(
    family: ClassifierFamily, training: TrainingSet, fold: int, full_model: Model | None
) -> list[ConfusionMatrix]:
    """Evaluate each parameter set on one fold. Parameter sets that yield the same model are evaluated once."""
    spark = training.rows.sparkSession
    models = map_concurrently(
        spark, _make_model_factory(family, training, fold, full_model), family.settings
    )
    unique_models = list(dict.fromkeys(models))
    matrices = map_concurrently(
        spark,
        lambda model: compute_confusion_matrix(model.transform(training.fold(fold))),
        unique_models,
    )
    return [matrices[unique_models.index(model)] for model in models]


def _make_model_factory(
    family: ClassifierFamily,
    training: TrainingSet,
    validation_fold: int | None,
    full_model: Model | None,
) -> Callable[[Hyperparameters], Model]:
    """Return a function that produces a fitted model for a parameter set.

    Where possible, it truncates a shared ``full_model``, which is fitted up front if not provided.
    """
    if not family.shorten or sum(training.fold_sizes) < family.shorten_from:
        return lambda params: family.fit(training, params, validation_fold)
    full_model = full_model or family.fit(
        training, family.settings[-1], validation_fold
    )
    return lambda params: family.shorten(full_model, params) or family.fit(
        training, params, validation_fold
    )


class ModelFamilyResult(NamedTuple):
    """A classifier family's tuned model and test set result, or the reason it was skipped."""

    classifier: str
    tuned: TuningResult | None = None
    held_out: ConfusionMatrix | None = None
    skipped_because: str | None = None


def compare_classifiers(
    training: TrainingSet,
    test_df: DataFrame,
    label_col: str = "label",
    families: Sequence[ClassifierFamily] = ALL_FAMILIES,
    on_result: Callable[[ModelFamilyResult], None] = lambda result: None,
) -> list[ModelFamilyResult]:
    """Tune each classifier family on the training set and evaluate its best model on the test set.

    ``on_result`` is called as soon as each family finishes, while slower ones are still being tuned.
    """

    def evaluate_family(family: ClassifierFamily) -> ModelFamilyResult:
        if family.binary_only and training.classes != 2:
            result = ModelFamilyResult(
                family.name,
                skipped_because=f"it needs two classes, and there are {training.classes}",
            )
        else:
            tuned = cross_validate(family, training)
            result = ModelFamilyResult(
                family.name,
                tuned,
                compute_confusion_matrix(tuned.model.transform(test_df), label_col),
            )
        on_result(result)
        return result

    return map_concurrently(test_df.sparkSession, evaluate_family, families)
