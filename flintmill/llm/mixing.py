"""Resample a corpus to target source weights by assigning each document an integer number of copies.

A source's sampling rate is its target divided by its size. Each of its documents gets the integer part of that
rate, and the fractional part is rounded by pivotal sampling, which preserves the source's word count where
independent Bernoulli sampling would let it drift. The implementation uses only DataFrame functions and supports
any number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from flintmill.functions.columns import quoted
from flintmill.llm.corpus import (
    KEY_COLUMNS,
    Corpus,
    materialize,
    make_unique_column_name,
)
from flintmill.llm.pivotal import pivotal_sample
from flintmill.operators.joins import lookup_join, null_safe_join
from flintmill.operators.ordering import global_row_number

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix, from 0 to ``max_copies``.

    ``weights`` has ``source`` and ``weight`` columns. A total of ``budget`` times the corpus word count is
    allocated to the sources by weight. Each target is capped at ``max_copies`` times the source's size, and the
    excess is redistributed among the other sources. Also adds ``size`` (the word count, split on ASCII
    whitespace), ``source_size`` and the source's ``target``. A source's sampled word count differs from its
    target by at most half of one document.

    Null is treated as a regular source, and sources without a positive weight get no copies. A null or empty text
    has no words and gets the integer part of its source's sampling rate. Rows with the same id, text and source
    are sampled as one document. The result is deterministic for the same rows and seed. Empty input returns an
    empty DataFrame.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("A mix needs a budget of 0 or more and at least one copy.")
    corpus = Corpus(docs, id_column, text_column, (source_column,))
    word_count = regexp_count(corpus.text, lit(r"\S+")).cast("long")
    doc_sizes = corpus.keyed(
        source=col(quoted(source_column)).cast("string"), size=word_count
    )
    sampling_units = materialize(
        doc_sizes.groupBy(*KEY_COLUMNS, "source", "size").agg(
            F.sum("size").alias("unit_size")
        )
    ).rows

    source_totals = sampling_units.groupBy("source").agg(
        F.sum("unit_size").alias("source_size"), count("*").alias("group_units")
    )
    units_with_targets = lookup_join(
        sampling_units,
        compute_source_targets(source_totals, weights, budget, max_copies),
        ["source"],
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    candidates = units_with_targets.withColumns(
        {"group": col("source"), "size": col("unit_size"), "chance": sampling_rate % 1}
    )
    sampled_units = pivotal_sample(candidates, KEY_COLUMNS, seed, fan_in).withColumn(
        "drawn", lit(1)
    )

    copies = (floor(sampling_rate) + coalesce("drawn", lit(0))).cast("int")
    unit_results = (
        units_with_targets.join(sampled_units, KEY_COLUMNS, "left")
        .withColumn("copies", copies)
        .select(*KEY_COLUMNS, *_RESULT_COLUMNS)
    )
    return corpus.join(
        unit_results, lambda result: {name: result[name] for name in _RESULT_COLUMNS}
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``. Multiple weights per source are summed."""
    weights_by_source = weights.where(col("weight") > 0).groupBy(
        col("source").cast("string").alias("source")
    )
    weighted_sources = null_safe_join(
        sources,
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    weighted_sources = materialize(weighted_sources.fillna({"weight": 0.0})).rows
    max_target = (max_copies * col("source_size")).cast("double")

    def compute_words_per_weight(is_capped: Column) -> float:
        """Return the word budget left after the capped sources, divided by the total weight of the uncapped ones."""
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0.0)
        )
        return (
            weighted_sources.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
            ).first()[0]
            or 0.0
        )

    words_per_weight = 0.0
    while (
        next_estimate := compute_words_per_weight(
            words_per_weight * col("weight") > max_target
        )
    ) > words_per_weight:
        words_per_weight = next_estimate
    return weighted_sources.withColumn(
        "target", least(max_target, words_per_weight * col("weight"))
    ).drop("weight")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select(
        col(quoted(source_column)).cast("string").alias("source")
    ).distinct()
    numbered_sources = global_row_number(sources, [asc_nulls_last("source")], start=0)
    weight = lit([float(value) for value in weights])[col("position") % len(weights)]
    return numbered_sources.select("source", weight.alias("weight"))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    temp_column = make_unique_column_name(mixed_docs, "copy")
    return mixed_docs.withColumn(
        temp_column, explode(array_repeat(lit(0), col("copies")))
    ).drop(temp_column)
