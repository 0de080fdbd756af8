"""Exact top-k vector search within groups, without materializing a row per query-candidate pair.

Each group's queries are partitioned into tiles and its candidates into shards, both of bounded size. Each task
multiplies tiles by one shard and returns only the top matches per query. Multi-shard groups are searched in
two passes: each tile is first scored against its most promising shard, and its lowest k-th score is then used
to prune shards whose norm or distance bounds show they cannot reach that score. Pruning does not affect the
results; in the worst case, every shard is scanned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from flintmill.concurrency import map_concurrently
from flintmill.operators.joins import lookup_join, null_safe_join
from flintmill.operators.ordering import top_per_group
from flintmill.operators.tile_scoring import COSINE, DOT, SIGMOID_DOT, TileScorer
from flintmill.operators.vector_blocks import (
    partition_into_blocks,
    build_tile_shard_pairs,
)
from flintmill.session import get_shuffle_partitions
from flintmill.workspace import (
    MaterializedTable,
    ensure_stored,
    materialize,
    materialize_table,
)

_QUERY = ["query_id", "group"]
_TILE = ["group", "tile"]
_SHARD = ["group", "shard"]
_NO_THRESHOLD = float("-inf")
# Maximum number of shard replicas that the reading task creates without repartitioning first.
_MAX_LOCAL_REPLICAS = 8
# Number of tiles that share each shard replica in a multi-shard group.
_TILES_PER_STRIP = 8


@dataclass(frozen=True)
class VectorSearch:
    """Finds the top ``k`` candidates in each query's group.

    ``metric`` is ``"cosine"`` (1 + cosine similarity), ``"sigmoid_dot"`` or ``"dot"``. A candidate with a null
    vector gets the metric's lowest score, as does any pair containing a zero vector under cosine. Matches are
    ordered by score, rounded to ``digits`` if given, with ties broken by candidate id.
    """

    k: int
    metric: str
    exclude_self: bool = False
    digits: int | None = None
    shard_size: int = 65_536
    tile_size: int = 8_192

    def __post_init__(self) -> None:
        if self.metric not in (COSINE, SIGMOID_DOT, DOT):
            raise ValueError(f"Unknown metric {self.metric!r}.")

    def top_matches(
        self, queries: DataFrame | MaterializedTable, candidates: DataFrame
    ) -> DataFrame:
        """Match ``(group, query_id, vector)`` rows with ``(group, candidate_id, vector)`` rows.

        Ids must be unique within a group, and all vectors must have the same dimension. Queries with a null
        vector are dropped. The result has ``group``, ``query_id``, ``position``, ``candidate_id`` and the
        unrounded ``score``.
        """
        # Duplicate vectors tie for every query, so only those with the lowest ids can reach the top k.
        pruned_candidates = top_per_group(
            candidates, ["group", "vector"], ["candidate_id"], self._scorer.keep
        )
        materialized = map_concurrently(
            candidates.sparkSession, ensure_stored, [queries, pruned_candidates]
        )
        queries = (
            materialized[0]
            .rows.where(col("vector").isNotNull())
            .select(*_QUERY, "vector")
        )
        candidates = materialized[1].rows.select("group", "candidate_id", "vector")

        sizes = _group_sizes(queries, candidates)
        is_large = col("candidates") > self.shard_size
        max_queries, num_sharded_queries = sizes.rows.agg(
            F.max("visits"), F.sum(when(is_large, col("visits")))
        ).first()
        queries = _join_group_sizes(queries, sizes, ["group"], "visits")
        candidates = _join_group_sizes(candidates, sizes, ["group"], "candidates")

        matches = self._search_whole_groups(
            queries.where(~is_large), candidates.where(~is_large), max_queries or 0
        )
        if num_sharded_queries:
            matches = matches.union(
                self._search_shards(queries.where(is_large), candidates.where(is_large))
            )
        return matches.drop("rounded_score")

    @property
    def _scorer(self) -> TileScorer:
        return TileScorer(self.k, self.metric, self.exclude_self, self.digits)

    def _search_whole_groups(
        self, queries: DataFrame, candidates: DataFrame, max_queries: int
    ) -> DataFrame:
        """Hash-partition each group's queries into tiles and score each against a replica of the group's candidates."""
        if max_queries > _MAX_LOCAL_REPLICAS * self.tile_size:
            candidates = _repartition_for_replication(candidates, "candidate_id")

        def group_by_tile(
            df: DataFrame, tile: Column, *columns: Column | str
        ) -> GroupedData:
            return df.select("group", tile.alias("tile"), "vector", *columns).groupBy(
                "group", "tile"
            )

        num_tiles = ceil(col("visits") / self.tile_size)
        scorer = self._scorer
        tiles = group_by_tile(
            queries,
            pmod(xxhash64("query_id"), num_tiles),
            "query_id",
            lit(_NO_THRESHOLD).alias("floor"),
        )
        replicas = group_by_tile(
            candidates, explode(sequence(lit(0), num_tiles - 1)), "candidate_id"
        )
        return tiles.cogroup(replicas).applyInArrow(
            lambda tile, shard: scorer.best_matches(tile, shard),
            _match_schema(queries, candidates),
        )

    def _search_shards(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        dimensions = len(queries.first().vector)
        tiles, shards = map_concurrently(
            queries.sparkSession,
            lambda args: partition_into_blocks(*args, self.metric, dimensions),
            [
                (queries, "query_id", "tile", self.tile_size),
                (candidates, "candidate_id", "shard", self.shard_size),
            ],
        )
        pairs = build_tile_shard_pairs(tiles, shards, self.metric, dimensions)
        initial_pairs = materialize(
            pairs.groupBy(*_TILE).agg(max_by("shard", "promise").alias("shard"))
        )
        unbounded_queries = tiles.members.withColumn("floor", lit(_NO_THRESHOLD))
        initial_matches = materialize(
            self._visit(initial_pairs, unbounded_queries, shards.members)
        )

        kth_scores = initial_matches.where(col("position") == self.k).select(
            *_QUERY, col("score").alias("floor")
        )
        bounded_queries = materialize(
            null_safe_join(tiles.members, kth_scores, _QUERY, "left").fillna(
                {"floor": _NO_THRESHOLD}
            )
        )
        tile_thresholds = bounded_queries.groupBy(*_TILE).agg(
            F.min("floor").alias("floor")
        )
        tile_state = null_safe_join(
            tile_thresholds, initial_pairs.withColumnRenamed("shard", "visited"), _TILE
        )
        margin = 2 * self._scorer.tolerance * greatest(F.abs("floor"), lit(1.0))
        needs_scan = (col("shard") != col("visited")) & (
            col("bound") >= col("floor") - margin
        )
        remaining_pairs = materialize(
            null_safe_join(pairs, tile_state, _TILE)
            .where(needs_scan)
            .select(*_TILE, "shard")
        )

        matches = initial_matches.union(
            self._visit(remaining_pairs, bounded_queries, shards.members)
        )
        return top_per_group(
            matches, _QUERY, [desc("rounded_score"), "candidate_id"], self.k
        )

    def _visit(
        self, pairs: DataFrame, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Score the given ``(tile, shard)`` pairs. Each tile and shard is packed into one row for the shuffle."""
        strips = pairs.withColumn("strip", floor(col("tile") / _TILES_PER_STRIP))

        def pack_and_replicate(
            members: DataFrame, block_keys: list[str], destinations: DataFrame
        ) -> GroupedData:
            fields = struct(*members.drop(*block_keys).columns)
            packed = (
                _repartition_for_replication(members, *block_keys)
                .groupBy(*block_keys)
                .agg(collect_list(fields).alias("members"))
            )
            replicas = null_safe_join(packed, destinations, block_keys)
            return replicas.toDF(*replicas.columns).groupBy(*_SHARD, "strip")

        scorer = self._scorer
        cogrouped = pack_and_replicate(queries, _TILE, strips).cogroup(
            pack_and_replicate(candidates, _SHARD, strips.drop("tile").distinct())
        )
        return cogrouped.applyInArrow(
            lambda tiles, shard: scorer.best_packed_matches(tiles, shard),
            _match_schema(queries, candidates),
        )


def _match_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    return (
        StructType([queries.schema["group"], queries.schema["query_id"]])
        .add("position", "integer")
        .add(candidates.schema["candidate_id"])
        .add("score", "double")
        .add("rounded_score", "double")
    )


def _group_sizes(queries: DataFrame, candidates: DataFrame) -> MaterializedTable:
    """Count the queries (as ``visits``) and ``candidates`` in each group that has both."""
    tagged_df = queries.select("group", lit(True).alias("is_query")).union(
        candidates.select("group", lit(False))
    )
    return materialize_table(
        tagged_df.groupBy("group")
        .agg(
            count_if("is_query").alias("visits"),
            count_if(~col("is_query")).alias("candidates"),
        )
        .where((col("visits") > 0) & (col("candidates") > 0))
    )


def _join_group_sizes(
    df: DataFrame, sizes: MaterializedTable, keys: list[str], count_column: str
) -> DataFrame:
    return lookup_join(
        df,
        sizes.select("*", col(count_column).alias("_rows")),
        keys,
        "inner",
        frequency="_rows",
    )


def _repartition_for_replication(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition so that replication is spread across all tasks instead of the few that read the rows."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
