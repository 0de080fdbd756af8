"""Tests for shuffling rows to their blocks as serialized Parquet batches."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from flintmill.operators import parcels
from flintmill.sources.tables import create_local_dataframe
from tests.support import NAN, assert_same_rows


def test_apply_by_block_groups_all_rows_and_preserves_values(spark):
    values = [("é", 0.1), ("", NAN), (None, None), ("é", 0.1)]
    rows = [(block, *value) for block in (0, 3) for value in values]
    schema = "block int, id string, stars double"

    def add_row_count(block):
        return block.append_column("rows", pa.array([len(block)] * len(block)))

    repartitioned_df = create_local_dataframe(spark, rows, schema).repartition(9)
    result_df = parcels.apply_by_block(
        repartitioned_df, 4, add_row_count, f"{schema}, rows long"
    )
    assert_same_rows(result_df, [(*row, 4) for row in rows])


def test_large_partition_is_serialized_in_chunks_and_compressed_near_entropy_limit(
    monkeypatch,
):
    monkeypatch.setattr(parcels, "_GATHERED_BYTES", 300_000)
    numbers = np.random.default_rng(18).integers(0, 1 << 40, 50_000)
    table = pa.table(
        {
            "block": (numbers % 2).astype(np.int32),
            "id": [f"{number:010x}" for number in numbers],
        }
    )
    serialized = pa.Table.from_batches(
        parcels._serialize_blocks(table.to_batches(10_000))
    )
    deserialized = pa.concat_tables(
        pq.read_table(pa.BufferReader(payload.as_buffer()))
        for payload in serialized["parcel"]
    )
    assert serialized["block"].to_pylist() == [
        0,
        1,
    ] * 3 and serialized.nbytes < 1.2 * 5 * len(table)
    assert deserialized.sort_by("id") == table.sort_by("id")
