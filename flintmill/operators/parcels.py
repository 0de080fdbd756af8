"""Shuffle narrow rows in columnar batches. Spark's per-row overhead would otherwise roughly double their size."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Buffer size at which a task serializes its accumulated rows.
_GATHERED_BYTES = 32 << 20


def apply_by_block(
    rows: DataFrame,
    blocks: int,
    action: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group rows by ``block``, an int from 0 to ``blocks - 1``, and apply ``action`` to each group in its own task.

    Rows are shuffled as compressed Parquet payloads, and their order is not guaranteed.
    """

    def deserialize_and_apply(payloads: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in payloads["parcel"]
        )
        return action(pa.concat_tables(file.read(use_threads=False) for file in files))

    serialized_df = rows.mapInArrow(_serialize_blocks, "block int, parcel binary")
    return (
        serialized_df.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(deserialize_and_apply, schema)
    )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, _GATHERED_BYTES):
        rows = table.sort_by("block")
        blocks, offsets = np.unique(rows["block"].to_numpy(), return_index=True)
        payloads = [
            _serialize_table(rows[start:stop])
            for start, stop in pairwise([*offsets, len(rows)])
        ]
        yield pa.record_batch(
            {
                "block": pa.array(blocks, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive record batches into tables of approximately ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_table(rows: pa.Table) -> bytes:
    string_encodings = {
        field.name: "DELTA_LENGTH_BYTE_ARRAY"
        for field in rows.schema
        if field.type == pa.string()
    }
    dictionary_cols = [
        name for name in rows.column_names if name not in string_encodings
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_cols,
        column_encoding=string_encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
