"""Feature preprocessing for classifiers: skew correction, min-max scaling and vector assembly."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, log1p, when

from flintmill.functions.numeric import clamp, finite_or_null
from flintmill.ml.stages import PersistableStage, param
from flintmill.operators.profiling import collect_statistics, exact_quantiles, skewness

logger = logging.getLogger(__name__)

SKEW_LIMIT = 1.0
CLIP_QUANTILES = (0.01, 0.99)
# Above this value, exp(x) is close to overflowing a double.
EXP_LIMIT = 700.0

_SKEW_TRANSFORMS = {"log": log1p, "exp": exp}


@dataclass(frozen=True)
class ColumnTransform:
    """Fitted parameters for one column.

    If ``curve`` names a skew transform, values are clamped to ``[low, high]`` before it is applied.
    """

    column: str
    curve: str | None
    low: float
    high: float
    mean: float

    def straightened(self, value: Column) -> Column:
        """Clamp the value and apply the skew transform, or return it unchanged if no transform is set."""
        return (
            _SKEW_TRANSFORMS[self.curve](clamp(value, self.low, self.high))
            if self.curve
            else value
        )

    def rescaled(self, value: Column) -> Column:
        """Apply skew correction followed by min-max scaling.

        Both skew transforms are monotonically increasing, so the transformed range can be derived from ``low``
        and ``high`` without another pass over the data.
        """
        lower = self.straightened(lit(self.low))
        upper = self.straightened(lit(self.high))
        return when(
            upper > lower, (self.straightened(value) - lower) / (upper - lower)
        ).otherwise(0.5)


class _ScalingParams(PersistableStage):
    rescale = param("rescale", "whether to map each column's training range to 0..1")
    clip = param(
        "clip", "whether new rows outside the training range are held to 0..1 as well"
    )


class FeatureScaler(_ScalingParams, HasInputCols, Estimator):
    """Estimator that fits skew correction and min-max scaling for all columns in a single pass.

    A column with a skewness above 1 is clamped to its 1st and 99th percentiles and transformed with ``ln(x + 1)``;
    one below -1 is clamped and transformed with ``exp(x)``. The correction is skipped if it could produce
    non-finite values. The percentiles are exact, and require an extra pass over the skewed columns only.
    """

    treatSkew = param("treatSkew", "whether to clamp and straighten skewed columns")

    def __init__(self, **values: object) -> None:
        super().__init__(
            **{"treatSkew": True, "rescale": True, "clip": False, **values}
        )

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        statistics = {"low": F.min, "high": F.max, "mean": avg, "skew": skewness}
        profiles = collect_statistics(dataset, self.getInputCols(), statistics)
        skewed_cols = [
            profile.column_name
            for profile in profiles
            if abs(profile.skew or 0) > SKEW_LIMIT
        ]
        clip_bounds = (
            exact_quantiles(dataset, skewed_cols, CLIP_QUANTILES)
            if self.getOrDefault(self.treatSkew)
            else {}
        )
        transforms = [
            _choose_transform(profile, clip_bounds.get(profile.column_name))
            for profile in profiles
        ]
        return self._copyValues(
            FeatureScalerModel(learned=[asdict(transform) for transform in transforms])
        )


def _choose_transform(
    profile: Row, clip_bounds: Sequence[float] | None
) -> ColumnTransform:
    """Choose a column's transform from its profile.

    ``clip_bounds`` is only provided for skewed columns. A column with no values is treated as the constant 0.
    """
    column = profile.column_name
    low = profile.low or 0.0
    high = profile.high or 0.0
    mean = profile.mean or 0.0
    if low < 0:
        logger.warning(
            "Feature %s is negative (down to %g); naive Bayes needs it rescaled.",
            column,
            low,
        )
    if clip_bounds and profile.skew > 0 and clip_bounds[0] > -1:
        method = "log"
    elif clip_bounds and profile.skew < 0 and clip_bounds[1] < EXP_LIMIT:
        method = "exp"
    else:
        return ColumnTransform(column, None, low, high, mean)
    logger.info(
        "Feature %s has skewness %.2f: clamped to %g..%g, then %s.",
        column,
        profile.skew,
        *clip_bounds,
        method,
    )
    return ColumnTransform(column, method, *clip_bounds, mean)


class FeatureScalerModel(_ScalingParams, Model):
    """Replaces each fitted column with its transformed double, first imputing missing values with the training mean."""

    learned = param("learned", "the treatment of each column")

    @property
    def treatments(self) -> list[ColumnTransform]:
        """The fitted column transforms, in input column order."""
        return [ColumnTransform(**fields) for fields in self.getOrDefault(self.learned)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rescale = self.getOrDefault(self.rescale)
        transforms = self.treatments
        apply_transform = (
            ColumnTransform.rescaled if rescale else ColumnTransform.straightened
        )
        imputed_df = dataset.withColumns(
            {t.column: finite_or_null(t.column).otherwise(t.mean) for t in transforms}
        )
        transformed_df = imputed_df.withColumns(
            {t.column: apply_transform(t, col(t.column)) for t in transforms}
        )
        if rescale and self.getOrDefault(self.clip):
            return transformed_df.withColumns(
                {t.column: clamp(col(t.column), 0.0, 1.0) for t in transforms}
            )
        return transformed_df


def build_feature_pipeline(
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    label: str | None = None,
    treat_skew: bool = True,
    rescale: bool = True,
    clip: bool = False,
) -> Pipeline:
    """Build a pipeline that assembles ``features`` from the numeric columns, then the indexed categorical columns.

    If ``label`` is given, that column is indexed into ``label``, with the most frequent class as 0. Fit the
    pipeline on training data only; the fitted model then applies the same transforms to any input.
    """
    index_cols = [f"{column}_index" for column in categorical_cols]
    stages = []
    if label:
        stages.append(StringIndexer(inputCol=label, outputCol="label"))
    if categorical_cols:
        stages.append(
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            )
        )
        stages.append(
            FeatureScaler(
                inputCols=index_cols, treatSkew=False, rescale=rescale, clip=clip
            )
        )
    stages.append(
        FeatureScaler(
            inputCols=list(numeric_cols),
            treatSkew=treat_skew,
            rescale=rescale,
            clip=clip,
        )
    )
    stages.append(
        VectorAssembler(inputCols=[*numeric_cols, *index_cols], outputCol="features")
    )
    return Pipeline(stages=stages)


def build_assembler_pipeline(numeric_cols: Sequence[str]) -> Pipeline:
    """Build a pipeline that assembles ``features`` from numeric columns that need no imputation or preprocessing."""
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(numeric_cols), outputCol="features")]
    )
