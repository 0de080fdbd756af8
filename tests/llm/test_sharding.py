"""Tests that shards are balanced and complete, and that rebalancing a stored slot map moves minimal data."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from flintmill.llm import queries
from flintmill.llm.sharding import assign_shards, plan_shards, write_shards
from flintmill.llm.slot_map import SlotMap
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import get_physical_plan, read_rows

TEXTS = [prose(seed, 5 + seed % 40) for seed in range(1500)]


def assert_balanced_and_contiguous(rows, num_shards, tolerance=0.02):
    """Assert that (shard, position, size) rows form balanced shards with contiguous, zero-based positions."""
    sizes, positions = Counter(), defaultdict(list)
    for shard, position, size in rows:
        sizes[shard] += size
        positions[shard].append(position)
    assert [sizes[shard] for shard in range(num_shards)] == pytest.approx(
        [sizes.total() / num_shards] * num_shards, rel=tolerance
    )
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_adding_shard_moves_minimal_data_and_retains_old_versions(spark, tmp_path):
    docs = make_corpus(spark, TEXTS)
    map_dir = str(tmp_path)
    old_plan, reused_plan, new_plan = (
        plan_shards(docs, map_dir, num_shards) for num_shards in (8, 8, 9)
    )
    assert (old_plan.version, reused_plan, new_plan.version) == (1, old_plan, 2)
    assert [SlotMap.load(spark, map_dir, version) for version in (1, None, 3)] == [
        old_plan,
        new_plan,
        None,
    ]

    before, after = (
        collect_by_id(assign_shards(docs, plan), "shard", "position", "size")
        for plan in (old_plan, new_plan)
    )
    assert_balanced_and_contiguous(before, 8)
    assert_balanced_and_contiguous(after, 9)
    moved_bytes = sum(old[2] for old, new in zip(before, after) if old[0] != new[0])
    assert moved_bytes <= 1.02 * sum(row[2] for row in before) / 9


def test_rebalancing_moves_slots_only_from_oversized_or_removed_shards():
    sizes = [10 + slot % 7 for slot in range(512)]
    initial_map = SlotMap.blank(512).rebalanced(sizes, 4, 0.02)
    skewed_sizes = [
        size * (2 if owner == 0 else 1)
        for size, owner in zip(sizes, initial_map.owners)
    ]
    for slot_bytes, num_shards, source_shard in ((skewed_sizes, 4, 0), (sizes, 3, 3)):
        updated_map = initial_map.rebalanced(slot_bytes, num_shards, 0.02)
        assert {
            old
            for old, new in zip(initial_map.owners, updated_map.owners)
            if old != new
        } == {source_shard}
        assert updated_map.rebalanced(slot_bytes, num_shards, 0.02) is updated_map
    with pytest.raises(ValueError):
        initial_map.rebalanced(sizes, 513, 0.02)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    spark, tmp_path, large_table_plans
):
    docs = make_corpus(
        spark, [TEXTS[30]] * 800 + [TEXTS[31]] * 40 + [None, ""] * 5 + TEXTS
    )
    rows = collect_by_id(
        assign_shards(docs, plan_shards(docs, str(tmp_path), 8)),
        "shard",
        "position",
        "size",
    )
    assert_balanced_and_contiguous(rows, 8)
    assert [
        len({row[0] for row in duplicates})
        for duplicates in (rows[:800], rows[800:840], rows[840:850])
    ] == [8, 1, 1]


def test_write_shards_writes_all_rows_in_position_order(spark, tmp_path):
    docs = make_corpus(spark, TEXTS)
    write_shards(
        assign_shards(docs, plan_shards(docs, str(tmp_path / "map"), 3)),
        str(tmp_path / "shards"),
    )
    texts = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["position"] for row in rows] == list(range(len(rows)))
        texts += [row["text"] for row in rows]
    assert sorted(texts) == sorted(TEXTS)


def test_query_shards_sample_data_without_python_udfs(spark, sample_dir):
    texts = [
        row["text"].encode()
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    sharded = queries.balanced_shards(spark, sample_dir)
    assert collect_by_id(sharded, "size", "text_crc32") == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert_balanced_and_contiguous(
        collect_by_id(sharded, "shard", "slot", "size"), 8, tolerance=0.001
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(sharded))
