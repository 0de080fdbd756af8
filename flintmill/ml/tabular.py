"""Shared steps for tabular classification: input auditing, feature preprocessing and model tuning."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from threading import Semaphore

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from flintmill.concurrency import run_concurrently
from flintmill.filesystem import join_path
from flintmill.ml.classifiers import ALL_FAMILIES, ClassifierFamily
from flintmill.ml.inspection import describe_model
from flintmill.ml.training import TrainingSet, training_set
from flintmill.ml.tuning import (
    ModelFamilyResult,
    TuningResult,
    compare_classifiers,
    cross_validate,
)
from flintmill.operators.profiling import null_counts
from flintmill.operators.sampling import get_test_rows, get_training_rows
from flintmill.workspace import materialize

logger = logging.getLogger(__name__)


def audit_input(df: DataFrame, valid_condition: Column, label: str) -> int:
    """Log null counts, class counts and the number of rows to be dropped, and return the number of valid rows.

    ``valid_condition`` must only accept rows with a known label.
    """
    valid_flag = coalesce(valid_condition, lit(False))
    counts_df = df.groupBy(
        valid_flag.alias("usable"), when(valid_flag, col(label)).alias("label")
    ).count()
    nulls, group_counts = run_concurrently(
        df.sparkSession, lambda: null_counts(df), counts_df.collect
    )
    class_counts = {value: count for is_valid, value, count in group_counts if is_valid}
    dropped_count = sum(count for is_valid, _, count in group_counts if not is_valid)
    logger.info("Nulls per column: %s.", nulls)
    logger.info("Rows per %s: %s; %d rows dropped.", label, class_counts, dropped_count)
    return sum(class_counts.values())


@dataclass(frozen=True)
class PreparedDataset:
    """A materialized dataset with key columns, ``split``, ``features`` and a label from 0 to ``classes - 1``.

    ``preparation`` is the fitted preprocessing pipeline, if it is retained for transforming new data.
    """

    rows: DataFrame
    keys: Sequence[str]
    label: str
    classes: int
    feature_names: Sequence[str]
    preparation: PipelineModel | None = None

    def training(
        self, folds: int = 3, fit_slots: Semaphore | None = None
    ) -> AbstractContextManager[TrainingSet]:
        """Return a context manager that keeps the training set cached on the executors."""
        return training_set(
            get_training_rows(self.rows),
            self.keys,
            self.label,
            self.classes,
            folds,
            fit_slots=fit_slots,
        )

    def tune(self, family: ClassifierFamily, folds: int = 3) -> TuningResult:
        """Tune one classifier family on the training set, and log the best hyperparameters and a model summary."""
        with self.training(folds) as train_set:
            tuning_result = cross_validate(family, train_set)
        self._log(family.name, tuning_result)
        return tuning_result

    def compare(
        self,
        families: Sequence[ClassifierFamily] = ALL_FAMILIES,
        folds: int = 3,
        models_path: str | None = None,
        fit_slots: Semaphore | None = None,
    ) -> list[ModelFamilyResult]:
        """Tune each classifier family on the training set and evaluate it on the test set.

        If ``models_path`` is given, each family's best model is saved there under the family name, preceded by the
        preprocessing stages, so ``PipelineModel.load`` returns a model that can score raw data. Concurrent
        comparisons should share ``fit_slots``.
        """

        def log_and_save(result: ModelFamilyResult) -> None:
            if not result.tuned:
                logger.info(
                    "Skipped %s, because %s.", result.classifier, result.skipped_because
                )
                return
            self._log(result.classifier, result.tuned)
            if models_path:
                stages = self.preparation.stages if self.preparation else []
                PipelineModel([*stages, result.tuned.model]).save(
                    join_path(models_path, result.classifier)
                )

        with self.training(folds, fit_slots) as train_set:
            return compare_classifiers(
                train_set, get_test_rows(self.rows), self.label, families, log_and_save
            )

    def _log(self, classifier: str, tuning_result: TuningResult) -> None:
        summary = describe_model(tuning_result.model, self.feature_names)
        logger.info(
            "%s (%s): %s.",
            classifier,
            tuning_result.describe_setting() or "untuned",
            summary,
        )


def prepare_dataset(
    split: DataFrame,
    pipeline: Pipeline,
    keys: Sequence[str],
    label: str,
    classes: int = 2,
) -> PreparedDataset:
    """Fit a pipeline on the training split and apply it to all rows. Its last stage must be a ``VectorAssembler``."""
    pipeline_model = pipeline.fit(get_training_rows(split))
    prepared_df = materialize(
        pipeline_model.transform(split).select(*keys, "split", label, "features")
    )
    return PreparedDataset(
        prepared_df,
        keys,
        label,
        classes,
        pipeline_model.stages[-1].getInputCols(),
        pipeline_model,
    )
