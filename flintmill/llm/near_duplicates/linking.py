"""Verify LSH candidates on full shingle sets, without materializing every pair or capping the bucket size.

1. Compare each member with its bucket's most central member. This resolves a bucket of near duplicates of any
   size, because further edges within a connected component are redundant.
2. In unresolved buckets, prune members that share too few shingles to match any other component. This empties
   buckets of unrelated documents that share a passage.
3. Compare the remaining members block by block within tasks, which return only edges that merge components.
   Blocks of a bucket's largest component are never compared with each other.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from flintmill.llm.batches import compute_offsets
from flintmill.llm.corpus import join_aggregate, materialize
from flintmill.llm.near_duplicates.components import (
    connected_components,
    with_components,
)
from flintmill.operators.ordering import top_per_group

_MEMBER_COLUMNS = ("bucket", "node", "size", "component")
# When sizing blocks, every member counts as at least this many shingles.
_MIN_SHINGLES = 256


@dataclass(frozen=True)
class BucketLinker:
    """Links the ``node``s of ``sets`` whose ``shingles`` have a Jaccard similarity of at least ``threshold``."""

    sets: DataFrame
    threshold: Fraction
    block_shingles: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected components of within-bucket matches, given ``bucket``, ``members``, ``node``, ``size``."""
        components = connected_components(self._links_to_centres(members))
        unresolved = self._in_open_buckets(with_components(members, components))
        if unresolved is not None:
            unresolved = self._in_open_buckets(
                self._able_to_link(materialize(unresolved).rows)
            )
        if unresolved is None:
            return components
        return connected_components(self._links_in_blocks(unresolved).union(components))

    def _links_to_centres(self, members: DataFrame) -> DataFrame:
        with_centrality = members.withColumn(
            "mates", F.sum("members").over(Window.partitionBy("node"))
        )
        centres = with_centrality.groupBy("bucket").agg(
            max_by("node", struct("mates", "node")).alias("other")
        )
        pairs = (
            join_aggregate(members, centres, "bucket")
            .where("node != other")
            .select("node", "other")
            .distinct()
        )

        pair_shingles = pairs.join(self.sets, "node").join(
            self.sets.toDF("other", "other_shingles"), "other"
        )
        overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
        size_sum = size("shingles").cast("long") + size("other_shingles")
        return pair_shingles.where(
            _meets_jaccard_threshold(self.threshold, overlap, size_sum)
        ).select("node", "other")

    def _in_open_buckets(self, members: DataFrame) -> DataFrame | None:
        """Return the members of buckets with multiple components, or None if there are no such buckets.

        Each row includes its bucket's number of ``mixed_blocks``. If a bucket exceeds one block, its ``largest``
        component gets ``own_blocks`` dedicated blocks, numbered after the mixed ones.
        """
        padded_size = greatest("size", lit(_MIN_SHINGLES))
        component_loads = members.groupBy("bucket", "component").agg(
            F.sum(padded_size).alias("load")
        )
        is_large = F.sum("load") > self.block_shingles
        dedicated_load = when(is_large, F.max("load")).otherwise(0)
        buckets = component_loads.groupBy("bucket").agg(
            count("*").alias("components"),
            when(is_large, max_by("component", "load")).alias("largest"),
            ceil(dedicated_load / self.block_shingles).alias("own_blocks"),
            ceil((F.sum("load") - dedicated_load) / self.block_shingles).alias(
                "mixed_blocks"
            ),
        )
        unresolved = materialize(buckets.where(col("components") > 1)).rows
        return (
            None
            if unresolved.isEmpty()
            else members.select(*_MEMBER_COLUMNS).join(unresolved, "bucket")
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep members that share enough shingles with other components to possibly match within their bucket."""
        member_sets = self.sets.join(
            members.select("node", "component").distinct(), "node"
        )
        postings = materialize(member_sets).rows.select(
            "node", "component", explode("shingles").alias("shingle")
        )
        shingle_flags = postings.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_common")
        )
        shared_postings = join_aggregate(
            postings, shingle_flags.where("is_common"), "shingle"
        )
        shared_counts = shared_postings.groupBy("node").agg(count("*").alias("shared"))
        # Upper bound on similarity: assume the other set contains exactly the shared shingles.
        is_candidate = _meets_jaccard_threshold(
            self.threshold, col("shared"), col("size") + col("shared")
        )
        candidates = materialize(
            members.select(*_MEMBER_COLUMNS)
            .join(shared_counts, "node")
            .where(is_candidate)
        ).rows

        min_sizes = candidates.groupBy("bucket", "component").agg(
            F.min("size").alias("size")
        )
        smallest_two = top_per_group(min_sizes, ["bucket"], ["size", "component"], 2)
        bucket_minima = smallest_two.groupBy("bucket").agg(
            collect_list(struct("size", "component")).alias("rivals")
        )
        min_other_size = array_min(
            F.filter("rivals", lambda x: x["component"] != col("component"))["size"]
        )
        can_match_other = _meets_jaccard_threshold(
            self.threshold, col("shared"), col("size") + min_other_size
        )
        return join_aggregate(candidates, bucket_minima, "bucket").where(
            can_match_other
        )

    def _links_in_blocks(self, members: DataFrame) -> DataFrame:
        in_largest = col("component") == col("largest")
        num_mixed = col("mixed_blocks")
        num_dedicated = col("own_blocks")
        block = when(
            in_largest, num_mixed + pmod(xxhash64("node"), num_dedicated)
        ).otherwise(pmod(xxhash64("node"), num_mixed))
        paired_blocks = sequence(
            lit(0), when(in_largest, num_mixed).otherwise(num_mixed + num_dedicated) - 1
        )
        replicated = (
            members.join(self.sets, "node")
            .withColumn("block", block)
            .withColumn("facing", explode(paired_blocks))
        )
        tiles = replicated.withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        threshold = self.threshold
        return tiles.groupBy("bucket", "low", "high").applyInArrow(
            lambda tile: _find_links_in_tile(tile, threshold), "node long, other long"
        )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Check the Jaccard threshold in integer arithmetic, given two sets' overlap and the sum of their sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a block with another block or itself, and return one edge per pair of merged components."""
    block_ids, sizes, components = (
        tile[name].to_numpy().copy() for name in ("block", "size", "component")
    )
    vocabulary, codes = np.unique(
        tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    offsets = compute_offsets(sizes)
    is_high = block_ids == tile["high"][0].as_py()
    high_rows = np.flatnonzero(is_high)
    high_codes = codes[np.repeat(is_high, sizes)]
    high_starts = compute_offsets(sizes[high_rows])[:-1]

    edges = []
    for row in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        in_other_component = components[high_rows] != components[row]
        if in_other_component.any():
            shingle_mask = np.zeros(len(vocabulary), np.int32)
            shingle_mask[codes[offsets[row] : offsets[row + 1]]] = 1
            overlaps = np.add.reduceat(
                shingle_mask[high_codes], high_starts, dtype=np.int64
            )
            matched = np.unique(
                components[
                    high_rows[
                        in_other_component
                        & _meets_jaccard_threshold(
                            threshold, overlaps, sizes[row] + sizes[high_rows]
                        )
                    ]
                ]
            )
            edges += [(components[row], other) for other in matched]
            components[np.isin(components, matched)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
