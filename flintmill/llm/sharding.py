"""Partition a corpus into shards of near-equal byte size, using a fixed number of virtual slots.

A record's slot is a hash of its text, so identical texts share a shard. Only the small slot-to-shard map
depends on the data. When the corpus or the shard count changes, the map is rebalanced and saved as a new
version, and only the records in reassigned slots move. Records are processed with DataFrame functions only.
"""

import json
import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from flintmill.llm.corpus import Corpus, materialize, make_unique_column_name
from flintmill.llm.slot_map import SlotMap


def plan_shards(
    docs: DataFrame,
    map_folder: str,
    num_shards: int,
    num_slots: int = 4096,
    tolerance: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Compute slot sizes and rebalance the latest map in ``map_folder``, saving a new version if it changes.

    ``num_slots`` applies to the first version only; choose at least 100 times the maximum expected shard count.
    Groups of identical texts that would overflow a shard are salted by ID to spread them over all slots. There are
    fewer such groups than shards. For an empty corpus, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    corpus = Corpus(docs, id_column, text_column)
    latest_map = SlotMap.load(spark, map_folder) or SlotMap.blank(num_slots)
    sizes_df = docs.select(
        corpus.id, xxhash64(corpus.text), _record_size(corpus.text)
    ).toDF("id", "group", "size")
    records_df = materialize(sizes_df).rows

    total_bytes = records_df.agg(F.sum("size")).scalar()
    oversized_df = (
        records_df.groupBy("group")
        .agg(F.sum("size").alias("bytes"))
        .where(col("bytes") * num_shards > total_bytes)
    )
    new_map = replace(
        latest_map,
        split_groups=tuple(sorted(row.group for row in oversized_df.collect())),
    )

    slot_bytes = dict(
        records_df.groupBy(_virtual_slot(new_map, col("id"), col("group")))
        .agg(F.sum("size"))
        .collect()
    )
    new_map = new_map.rebalanced(
        [slot_bytes.get(slot, 0) for slot in range(len(new_map.owners))],
        num_shards,
        tolerance,
    )
    if new_map != latest_map:
        new_map = replace(new_map, version=latest_map.version + 1)
        new_map.save(spark, map_folder)
    return new_map


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the ``size``, ``virtual_slot``, ``shard`` and ``position`` columns according to ``slot_map``.

    The size is the text's UTF-8 bytes plus one for a separator, so a null or empty text has size 1. Positions
    are zero-based and contiguous within each shard, in a pseudorandom order that depends only on IDs and texts.
    Rows with the same ID and text get consecutive positions. Empty input produces empty output.
    """
    corpus = Corpus(docs, id_column, text_column)
    order_col, bucket_col, offset_col = (
        make_unique_column_name(docs, prefix) for prefix in ("place", "lane", "start")
    )
    text_hash = xxhash64(corpus.text)
    slotted_df = docs.withColumns(
        {
            "size": _record_size(corpus.text),
            "virtual_slot": _virtual_slot(slot_map, corpus.id, text_hash),
            order_col: _order_hash(corpus.id, text_hash),
        }
    )
    # Bucket each shard to number its rows in parallel. There are about as many buckets as slots, regardless of the data.
    buckets_per_shard = math.ceil(len(slot_map.owners) / slot_map.shards)
    slot_to_shard = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    bucketed_df = slotted_df.withColumns(
        {
            "shard": slot_to_shard[col("virtual_slot")],
            bucket_col: pmod(order_col, lit(buckets_per_shard)),
        }
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - col("count")
    offsets_df = materialize(
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, bucket_offset.alias(offset_col))
    ).rows
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(order_col))
        - 1
    )
    numbered_df = bucketed_df.join(
        broadcast(offsets_df), ["shard", bucket_col]
    ).withColumn("position", col(offset_col) + index_in_bucket)
    return numbered_df.drop(order_col, bucket_col, offset_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned as ``shard=<number>``. File name order preserves row order."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _record_size(text: Column) -> Column:
    return octet_length(text).cast("long") + 1


def _order_hash(record_id: Column, text_hash: Column) -> Column:
    return xxhash64(lit("place"), record_id, text_hash)


def _virtual_slot(slot_map: SlotMap, record_id: Column, text_hash: Column) -> Column:
    slot_hash = when(
        text_hash.isin(*slot_map.split_groups), xxhash64(record_id, text_hash)
    ).otherwise(text_hash)
    return pmod(slot_hash, lit(len(slot_map.owners))).cast("int")
