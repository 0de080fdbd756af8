"""Tests for source mixing: capped weighted targets, and sampling that preserves totals and inclusion probabilities."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from flintmill.llm import queries
from flintmill.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    compute_source_targets,
)
from flintmill.llm.pivotal import pivotal_sample
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import collect_by_id
from tests.support import get_physical_plan, read_rows


def reference_targets(sizes, weights, budget=1.5):
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_follows_cycle(docs, mixed):
    """Assert that each source meets its target under the cyclic weights 5, 2, 1.

    ``docs`` rows are (text, source) and ``mixed`` rows are (size, source_size, target, copies), both ordered by ID.
    """
    by_source = defaultdict(list)
    for (text, source), row in zip(docs, mixed, strict=True):
        assert row[0] == len((text or "").encode().split())
        by_source[source].append(row)
    sizes = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in reference_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    ).items():
        rows = by_source[source]
        assert all(row[1:3] == pytest.approx((sizes[source], target)) for row in rows)
        assert all(abs(row[3] - target / max(sizes[source], 1)) < 1 for row in rows)
        assert (
            abs(sum(row[0] * row[3] for row in rows) - target)
            <= max(row[0] for row in rows) / 2 + 1e-6
        )


def test_skewed_and_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark, large_table_plans
):
    sources = ["hot", "hot", "hot", None, "", "Z", "é", "😀", "￿"]
    rows = [("a\tb\x0bc\xa0d " * (n % 13), sources[n % 9]) for n in range(900)] + [
        (None, "hot"),
        (None, "wordless"),
    ]
    docs = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed = mix_sources(docs, weights, fan_in=8)
    assert_follows_cycle(
        rows, collect_by_id(mixed, "size", "source_size", "target", "copies")
    )

    copies = collect_by_id(mixed, "copies")
    assert (
        collect_by_id(mix_sources(docs.repartition(5), weights, fan_in=8), "copies")
        == copies
    )
    assert Counter(collect_by_id(explode_copies(mixed), "doc_id")) == +Counter(
        dict(enumerate(copies))
    )


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_totals(spark):
    sizes = [1, 4, 2, 3] * 10
    probabilities = [0.2, 0.9, 0.5, 0.1] * 10
    num_groups = 300
    units = [
        (40 * group + n, group, 40, sizes[n], probabilities[n])
        for group in range(num_groups)
        for n in range(40)
    ]
    df = create_local_dataframe(
        spark, units, "id long, group long, group_units long, size long, chance double"
    )
    sampled_ids = [
        row.id for row in pivotal_sample(df, ["id"], seed=1, fan_in=7).collect()
    ]

    counts = Counter(unit_id % 4 for unit_id in sampled_ids)
    assert [counts[i] / (10 * num_groups) for i in range(4)] == pytest.approx(
        probabilities[:4], abs=0.03
    )
    totals = Counter(
        unit_id // 40 for unit_id in sampled_ids for _ in range(sizes[unit_id % 4])
    )
    assert len(totals) == num_groups and all(
        abs(total - 51) <= max(sizes) / 2 for total in totals.values()
    )


@pytest.mark.parametrize(
    "budget, targets",
    [
        (0.0, [0, 0, 0, 0]),
        (0.5, [20, 200, 335, 0]),
        (0.01, [11.1 / 3] * 3 + [0]),
        (9.0, [20, 200, 1000, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources_to_weighted_sources(
    spark, budget, targets
):
    sources = create_local_dataframe(
        spark, zip("abcd", [10, 100, 500, 500]), "source string, source_size long"
    )
    weights = sources.where("source < 'd'").select("source", lit(1).alias("weight"))
    actual = (
        compute_source_targets(sources, weights, budget, max_copies=2)
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in actual] == pytest.approx(targets)


def test_query_mixes_sample_data_without_python_udfs(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    mixed = queries.source_mix(spark, sample_dir)
    actual = collect_by_id(
        mixed.where("taken = size * copies"), "size", "source_size", "target", "copies"
    )
    assert_follows_cycle([(row["text"], row["source"]) for row in docs], actual)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(mixed))
