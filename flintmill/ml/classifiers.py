"""The eight classifier families and their hyperparameter grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col

from flintmill.ml.boosting import fit_boosted_folds
from flintmill.ml.forests import upper_levels
from flintmill.ml.training import TrainingSet, estimate_fit_parallelism

Hyperparameters = Mapping[str, float]

MODEL_SEED = 1234

# Below this many rows, the overhead of calling Python for every tree level outweighs the savings from shared passes.
_JOINT_BOOSTING_ROWS = 200_000
# The cost of pruning a forest does not depend on the row count, so small datasets are refitted instead.
_MIN_ROWS_FOR_FOREST_PRUNING = 500_000


@dataclass(frozen=True)
class ClassifierFamily:
    """A classifier type. ``grid`` lists the candidate values for each of its MLlib parameters.

    When settings differ only in how long training runs, ``shorten`` derives an earlier setting's model from the
    last setting's model, or returns None if a separate fit is needed. It is used only when there are at least
    ``shorten_from`` training rows.
    ``capped_by_rows`` indicates that a grid value has no further effect once it reaches the row count.
    ``fit_folds`` may fit the last setting for all folds at once. It returns the models keyed by held-out fold.
    """

    name: str
    build: Callable[..., Estimator]
    grid: Mapping[str, Sequence[float]]
    binary_only: bool = False
    shorten: Callable[[Model, Hyperparameters], Model | None] | None = None
    capped_by_rows: bool = False
    fit_folds: Callable[[Estimator, TrainingSet], Mapping[int | None, Model]] | None = (
        None
    )
    shorten_from: int = 0

    @property
    def settings(self) -> list[Hyperparameters]:
        """All hyperparameter combinations in the grid."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def is_indifferent(self, rows: int) -> bool:
        """Return whether the row count is small enough that all settings produce the same model."""
        return self.capped_by_rows and all(
            min(values) >= rows for values in self.grid.values()
        )

    def fit(
        self,
        training: TrainingSet,
        setting: Hyperparameters,
        held_out_fold: int | None = None,
    ) -> Model:
        """Fit one hyperparameter setting on the training rows, excluding ``held_out_fold`` if given."""
        with training.fit_slots:
            return self.build(training, **setting).fit(
                training.without_fold(held_out_fold)
            )


class ArgmaxOneVsRestModel(OneVsRestModel):
    """A one-vs-rest model that predicts in the JVM. PySpark's implementation calls Python for every row and class."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin_columns = [f"_margin_{label}" for label in range(len(self.models))]
        for model, column in zip(self.models, margin_columns):
            output_params = {
                model.rawPredictionCol: column,
                model.probabilityCol: "",
                model.predictionCol: "",
            }
            dataset = model.transform(dataset, output_params)
        margins_df = dataset.withColumn(
            "margins",
            array(*[vector_to_array(col(column))[1] for column in margin_columns]),
        )
        predicted_label = array_position("margins", array_max("margins")) - 1
        return margins_df.withColumn("prediction", predicted_label.cast("double")).drop(
            *margin_columns
        )


class LogisticOneVsRest(OneVsRest):
    """Fits one logistic model per class and combines them into an :class:`ArgmaxOneVsRestModel`."""

    def _fit(self, dataset: DataFrame) -> ArgmaxOneVsRestModel:
        return self._copyValues(ArgmaxOneVsRestModel(super()._fit(dataset).models))


def first_trees(
    model: GBTClassificationModel, setting: Hyperparameters
) -> GBTClassificationModel:
    """Return the ensemble truncated to its first ``setting["maxIter"]`` trees."""
    if setting["maxIter"] >= model.getNumTrees:
        return model
    java_model = model._java_obj
    tree_slice = slice(setting["maxIter"])
    # PySpark has no constructor for an ensemble, so call the JVM constructor.
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    return GBTClassificationModel(
        java_class(
            model.uid,
            java_model.trees()[tree_slice],
            java_model.treeWeights()[tree_slice],
            model.numFeatures,
            model.numClasses,
        )
    )


def _fit_boosted_folds_if_large(
    estimator: GBTClassifier, training: TrainingSet
) -> Mapping[int | None, Model]:
    attrs_by_type = (
        training.rows.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    use_joint_boosting = sum(training.fold_sizes) >= _JOINT_BOOSTING_ROWS and set(
        attrs_by_type
    ) <= {"numeric"}
    return fit_boosted_folds(estimator, training) if use_joint_boosting else {}


def if_converged(
    model: LogisticRegressionModel, setting: Hyperparameters
) -> LogisticRegressionModel | None:
    """Return the model if training finished within ``setting["maxIter"]`` iterations, otherwise ``None``."""
    return model if model.summary.totalIterations <= setting["maxIter"] else None


def _build_logistic(training: TrainingSet, **setting: float) -> Estimator:
    return LogisticRegression(**setting)


def _build_one_vs_rest(training: TrainingSet, **setting: float) -> Estimator:
    max_parallelism = estimate_fit_parallelism(
        training.rows.sparkSession, sum(training.fold_sizes)
    )
    return LogisticOneVsRest(
        classifier=LogisticRegression(**setting), parallelism=min(max_parallelism, 4)
    )


def _build_linear_svc(training: TrainingSet, **setting: float) -> Estimator:
    return LinearSVC(**setting)


def _build_naive_bayes(training: TrainingSet, **setting: float) -> Estimator:
    return NaiveBayes(modelType="multinomial", **setting)


def _build_random_forest(training: TrainingSet, **setting: float) -> Estimator:
    forest = RandomForestClassifier(numTrees=20, seed=MODEL_SEED, **setting)
    # Caching each row's node IDs speeds up deep trees by avoiding a traversal from the root at every level.
    return forest.setCacheNodeIds(forest.getMaxDepth() > 5)


def _build_boosted_trees(training: TrainingSet, **setting: float) -> Estimator:
    return GBTClassifier(maxDepth=5, stepSize=0.1, seed=MODEL_SEED, **setting)


def _build_decision_tree(training: TrainingSet, **setting: float) -> Estimator:
    return DecisionTreeClassifier(maxDepth=5, seed=MODEL_SEED, **setting)


def _build_perceptron(training: TrainingSet) -> Estimator:
    layers = [
        training.features,
        training.features + 1,
        training.features,
        training.classes,
    ]
    return MultilayerPerceptronClassifier(
        layers=layers, maxIter=100, blockSize=128, seed=MODEL_SEED
    )


LOGISTIC = ClassifierFamily(
    "logistic", _build_logistic, {"maxIter": (10, 15, 20)}, shorten=if_converged
)
ONE_VS_REST = ClassifierFamily(
    "one_vs_rest", _build_one_vs_rest, {"regParam": (0.1, 0.01)}
)
LINEAR_SVC = ClassifierFamily(
    "linear_svc",
    _build_linear_svc,
    {"maxIter": (10, 15), "regParam": (0.1, 0.01)},
    binary_only=True,
)
NAIVE_BAYES = ClassifierFamily(
    "naive_bayes", _build_naive_bayes, {"smoothing": (0.0, 0.2, 0.4, 0.6)}
)
RANDOM_FOREST = ClassifierFamily(
    "random_forest",
    _build_random_forest,
    {"maxDepth": (2, 5, 10)},
    shorten=upper_levels,
    shorten_from=_MIN_ROWS_FOR_FOREST_PRUNING,
)
BOOSTED_TREES = ClassifierFamily(
    "boosted_trees",
    _build_boosted_trees,
    {"maxIter": (10, 15, 50, 100)},
    binary_only=True,
    shorten=first_trees,
    fit_folds=_fit_boosted_folds_if_large,
)
DECISION_TREE = ClassifierFamily(
    "decision_tree",
    _build_decision_tree,
    {"maxBins": (10, 20, 40, 80, 100)},
    capped_by_rows=True,
)
PERCEPTRON = ClassifierFamily("perceptron", _build_perceptron, {})

ALL_FAMILIES = (
    LOGISTIC,
    ONE_VS_REST,
    LINEAR_SVC,
    NAIVE_BAYES,
    RANDOM_FOREST,
    BOOSTED_TREES,
    DECISION_TREE,
    PERCEPTRON,
)


def score_binary(model: Model, df: DataFrame) -> DataFrame:
    """Add ``probability``, the scalar probability of class 1, and the 0 or 1 ``prediction``."""
    scored_df = model.transform(df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
    return scored_df.withColumn(
        "prediction", (col("probability") > 0.5).cast("int")
    ).drop("rawPrediction")
