"""Hybrid models that apply hard-coded rules and fall back to a trained model for unmatched rows."""

import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

from flintmill.functions.numeric import first_match
from flintmill.ml.stages import PersistableStage, param

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``result`` when ``column <comparison> value`` is true. Null and NaN never match."""

    column: str
    comparison: str
    value: float | str
    result: float

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISON_OPERATORS:
            raise ValueError(
                f"A rule compares with one of {', '.join(_COMPARISON_OPERATORS)}, not {self.comparison!r}."
            )

    def matches(self, df: DataFrame) -> Column:
        """Return the rule's predicate as a boolean column, which is null where the value is missing."""
        value = col(self.column)
        if isinstance(df.schema[self.column].dataType, (DoubleType, FloatType)):
            value = nanvl(value, lit(None))
        return _COMPARISON_OPERATORS[self.comparison](value, self.value)

    def is_ruled_out(self, df: DataFrame) -> Column:
        """Return a boolean column that is true where the rule definitely does not match.

        A missing value is a definite non-match for ``=`` only, since it could be on either side of a threshold.
        """
        return coalesce(~self.matches(df), lit(self.comparison == "="))


def exclude_rule_matches(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that definitely match no rule. Rules on columns missing from ``df`` are skipped."""
    no_match_conditions = [
        rule.is_ruled_out(df) for rule in rules if rule.column in df.columns
    ]
    return df.where(reduce(operator.and_, no_match_conditions, lit(True)))


class RuleMatcher(PersistableStage, Transformer):
    """Adds the 1-based ``rule_no`` and the ``rule_result`` of the last rule that matches each row."""

    rules = param(
        "rules", "the rules in order, each as column, comparison, value and result"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbered_rules = enumerate(
            (Rule(*fields) for fields in self.getOrDefault(self.rules)), start=1
        )
        reversed_rules = [
            (number, rule)
            for number, rule in numbered_rules
            if rule.column in dataset.columns
        ][::-1]
        rule_no = first_match(
            [(rule.matches(dataset), number) for number, rule in reversed_rules]
        )
        result = first_match(
            [(col("rule_no") == number, rule.result) for number, rule in reversed_rules]
        )
        return dataset.withColumn("rule_no", rule_no.cast("int")).withColumn(
            "rule_result", result.cast("double")
        )


class RuleOverride(PersistableStage, Transformer):
    """Overrides ``prediction`` with ``rule_result`` where the latter is not null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", coalesce("rule_result", "prediction"))


class RuleAugmentedEstimator(Estimator):
    """Fits any classifier or regressor on the rows that match no rule. Matching rules override its predictions."""

    def __init__(self, base: Estimator, rules: Sequence[Rule]) -> None:
        super().__init__()
        self.base = base
        self.rules = tuple(rules)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        base_model = self.base.fit(exclude_rule_matches(dataset, self.rules))
        # Match the rules first, because the base model may impute or rescale the columns they reference.
        matcher = RuleMatcher(rules=[astuple(rule) for rule in self.rules])
        return PipelineModel([matcher, base_model, RuleOverride()])
