"""Pivotal sampling: round inclusion probabilities to 0 or 1 while preserving each group's total.

Each step randomly transfers mass between two units, preserving the sum and each unit's expectation, until one
reaches probability 0 or 1 (Deville and Tillé, 1998). That unit is decided, and the other carries the residual mass to
the next step. Steps run within small nodes, whose residuals are combined in a reduction tree, so no task processes
more than about ``fan_in`` units of a group at a time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    inline,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flintmill.functions.columns import let
from flintmill.llm.corpus import materialize

_FRACTION_BITS = 53


def pivotal_sample(
    units: DataFrame, keys: Sequence[str], seed: int, fan_in: int = 256
) -> DataFrame:
    """Return the ``keys`` of the sampled units.

    ``units`` has the columns ``group``, ``group_units`` (units in the group), ``size`` and ``chance`` (below 1).
    Each unit is sampled with probability ``chance``, except the one per group that holds the final residual, which
    is rounded to the nearer of 0 and 1. A group's sampled size therefore differs from its expectation by at most
    half of one unit's size. Random draws are hashes of the keys and seed, so the result is independent of
    partitioning and retries.
    """
    if fan_in < 2:
        raise ValueError("A reduction tree needs a fan-in of at least 2.")
    eligible = units.where((col("size") > 0) & (col("chance") > 0))
    candidates = eligible.select(
        "group",
        pmod(xxhash64(lit(seed), *keys), ceil(col("group_units") / fan_in)).alias(
            "node"
        ),
        struct(
            struct(*keys).alias("key"),
            "size",
            (col("size") * col("chance")).alias("mass"),
        ).alias("unit"),
    )
    max_group_units = eligible.agg(F.max("group_units")).first()[0] or 0

    level_samples = []
    while not level_samples or fan_in ** len(level_samples) < max_group_units:
        nodes = candidates.groupBy("group", "node").agg(
            sort_array(collect_list("unit")).alias("units")
        )
        outcome = _run_pivotal_steps(
            col("units"), f"{seed}:{len(level_samples)}"
        ).alias("outcome")
        level = materialize(nodes.select("group", "node", outcome)).rows
        level_samples.append(level.select(inline("outcome.drawn")))
        parent = floor(col("node") / fan_in).alias("node")
        candidates = level.select("group", parent, col("outcome.carrier").alias("unit"))
    rounded_up = candidates.where(2 * col("unit.mass") >= col("unit.size")).select(
        "unit.key.*"
    )
    return reduce(DataFrame.union, level_samples, rounded_up)


def _run_pivotal_steps(units: Column, salt: str) -> Column:
    """Reduce a node's units to the residual unit (``carrier``) and the sampled keys (``drawn``)."""

    def apply_step(state: Column, unit: Column) -> Column:
        residual = state["carrier"]
        total_mass = residual["mass"] + unit["mass"]
        gain = least(residual["size"] - residual["mass"], unit["mass"])
        loss = least(unit["size"] - unit["mass"], residual["mass"])
        random_bits = shiftrightunsigned(
            xxhash64(lit(salt), unit["key"]), 64 - _FRACTION_BITS
        )
        residual_gains_mass = (
            random_bits / float(1 << _FRACTION_BITS) * (gain + loss) < loss
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            sampled_state = _build_sampling_state(
                donor,
                total_mass - recipient["size"],
                array_append(state["drawn"], recipient["key"]),
            )
            return when(total_mass >= recipient["size"], sampled_state).otherwise(
                _build_sampling_state(recipient, total_mass, state["drawn"])
            )

        return let(
            when(residual_gains_mass, array(residual, unit)).otherwise(
                array(unit, residual)
            ),
            transfer_mass,
        )

    empty_keys = F.slice(units["key"], 1, 0)
    return aggregate(
        F.slice(units, 2, size(units)),
        _build_sampling_state(units[0], units[0]["mass"], empty_keys),
        apply_step,
    )


def _build_sampling_state(
    residual: Column, mass: Column, sampled_keys: Column
) -> Column:
    return struct(
        residual.withField("mass", mass).alias("carrier"), sampled_keys.alias("drawn")
    )
