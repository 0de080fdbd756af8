"""Remove byte substrings that occur more than once in a corpus.

The corpus's suffix array is built in independent shards, in four steps:

1. Count the seeds of all suffixes. A suffix with a unique seed cannot have a match.
2. Extract the text segments that contain the remaining suffixes, and deduplicate them with occurrence counts.
3. Partition the segments by seed into shards of bounded size, and sort each shard's suffixes bucket by bucket.
   Compare adjacent suffixes byte by byte.
4. Map the repeated suffixes back to every occurrence of their segments.

A skewed seed whose segments exceed the shard size is not sorted in a single task. Its segments are processed
recursively with longer seeds.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    first,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from flintmill.functions.columns import let
from flintmill.llm.batches import compute_offsets, iter_text_batches, segment_positions
from flintmill.llm.corpus import KEY_COLUMNS, Corpus, materialize
from flintmill.llm.repeats.seeds import Seeding
from flintmill.llm.repeats.suffix_sorting import SuffixSorter
from flintmill.session import get_shuffle_partitions

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Adds
    ``removed_spans`` (maximal zero-based byte ranges ``[start, stop)``), ``kept_bytes`` and ``kept_text``, in
    which a partially removed character becomes U+FFFD.

    Texts shorter than ``length`` are unchanged, and null is treated as empty. Every row counts as an occurrence,
    so duplicate rows all lose their text. Empty input gives empty output. Sorting uses about 30 times
    ``shard_bytes`` of worker memory; that setting does not affect the result.
    """
    if length < 1:
        raise ValueError("A repeat is at least one byte long.")
    corpus = Corpus(docs, id_column, text_column)
    text_bytes = corpus.text.cast("binary")
    texts = corpus.keyed(data=text_bytes, copies=lit(1).cast("long"))
    repeats = _find_repeats(
        texts, KEY_COLUMNS, Seeding(length, max(1, length // 3)), shard_bytes
    )
    sorted_bounds = [
        sort_array(collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "stop")
    ]
    ranges = repeats.distinct().groupBy(*KEY_COLUMNS).agg(*sorted_bounds)
    spans_by_doc = materialize(
        ranges.select(*KEY_COLUMNS, _merged(col("starts"), col("stops")).alias("spans"))
    ).rows

    def build_result_columns(matched: Column) -> dict[str, Column]:
        spans = coalesce(matched["spans"], array().cast(_SPANS_TYPE))
        remaining_text = _remove_spans(text_bytes, spans)
        return {
            "removed_spans": spans,
            "kept_bytes": remaining_text.cast("binary"),
            "kept_text": make_valid_utf8(remaining_text),
        }

    return corpus.join(spans_by_doc, build_result_columns)


def _find_repeats(
    texts: DataFrame, owner: list[str], seeding: Seeding, shard_bytes: int
) -> DataFrame:
    """Return the repeated byte ranges ``[start, stop)`` of texts with ``data`` and ``copies``, keyed by ``owner``."""
    segments = materialize(_find_candidate_segments(texts, owner, seeding)).rows
    distinct_segments = materialize(
        segments.groupBy("seed", "piece", "data").agg(F.sum("copies").alias("copies"))
    ).rows
    bytes_by_seed = materialize(
        distinct_segments.groupBy("seed").agg(
            F.sum(octet_length("data")).alias("bytes")
        )
    ).rows
    total_bytes, max_seed_bytes = (
        bytes_by_seed.agg(F.sum("bytes"), F.max("bytes")).fillna(0).first()
    )

    if max_seed_bytes > shard_bytes and not seeding.is_finest:
        skewed_seeds = materialize(bytes_by_seed.where(col("bytes") > shard_bytes)).rows
        skewed_segments = distinct_segments.join(
            skewed_seeds, "seed", "left_semi"
        ).select(col("piece").alias("whole"), "data", "copies")
        repeats = _find_repeats_by_shard(
            distinct_segments.join(skewed_seeds, "seed", "left_anti"),
            seeding.length,
            total_bytes / shard_bytes,
        )
        repeats = repeats.union(
            _find_repeats(
                materialize(skewed_segments).rows,
                ["whole"],
                seeding.finer(),
                shard_bytes,
            )
        )
    else:
        repeats = _find_repeats_by_shard(
            distinct_segments, seeding.length, total_bytes / shard_bytes
        )

    occurrences = segments.select(*owner, "offset", "piece").join(
        materialize(repeats).rows, "piece"
    )
    return occurrences.select(
        *owner,
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _find_candidate_segments(
    texts: DataFrame, owner: list[str], seeding: Seeding
) -> DataFrame:
    """For each run whose seed occurs more than once, return the text segment that covers all its windows."""

    def build_keyed_schema(fields_ddl: str) -> StructType:
        return StructType(
            [*texts.select(*owner).schema, *StructType.fromDDL(fields_ddl)]
        )

    runs = texts.mapInArrow(
        partial(_extract_seed_runs, seeding, owner),
        build_keyed_schema("offset int, seed long, copies long"),
    )
    # Finding singleton runs takes one aggregation that hot seeds cannot skew; finding the others would need a join.
    seed_counts = runs.groupBy("seed").agg(
        F.sum("copies").alias("n"), *(first(c).alias(c) for c in (*owner, "offset"))
    )
    singletons = (
        seed_counts.where(col("n") == 1)
        .groupBy(*owner)
        .agg(collect_list("offset").alias("lone"))
    )
    return texts.join(materialize(singletons).rows, owner, "left").mapInArrow(
        partial(_extract_segments, seeding, owner),
        build_keyed_schema(
            "offset int, seed long, copies long, piece binary, data binary"
        ),
    )


def _find_repeats_by_shard(
    segments: DataFrame, length: int, num_shards: float
) -> DataFrame:
    spark = segments.sparkSession
    num_shards = max(math.ceil(num_shards), 4 * spark.sparkContext.defaultParallelism)
    sharded = segments.withColumn("shard", pmod(xxhash64("seed"), lit(num_shards)))
    # Set the partition count explicitly so small partitions are not coalesced: sorting costs far more than reading.
    by_shard = sharded.repartition(get_shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, length),
        "piece binary, start int, stop int",
    )


def _extract_seed_runs(
    seeding: Seeding, owner: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_batches(batch["data"]):
            runs = seeding.runs(texts)
            row_indices = runs.text + row_offset
            copies = batch["copies"].to_numpy()[row_indices] + runs.recurs
            yield _build_keyed_batch(
                batch,
                owner,
                row_indices,
                offset=runs.start.astype(np.int32),
                seed=runs.seed,
                copies=copies,
            )


def _extract_segments(
    seeding: Seeding, owner: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_batches(batch["data"]):
            runs, singletons = (
                seeding.runs(texts),
                batch["lone"][row_offset : row_offset + len(texts)],
            )
            singleton_keys = (
                singletons.value_parent_indices().to_numpy() << 32
                | singletons.flatten().to_numpy()
            )
            is_candidate = ~np.isin(runs.text << 32 | runs.start, singleton_keys)
            text_indices, starts, window_counts, seeds, _ = (
                column[is_candidate] for column in runs
            )
            stops = starts + window_counts + seeding.length - 1
            segments = [
                texts[row][start:stop]
                for row, start, stop in zip(
                    text_indices.tolist(), starts.tolist(), stops.tolist()
                )
            ]
            yield _build_keyed_batch(
                batch,
                owner,
                text_indices + row_offset,
                offset=starts.astype(np.int32),
                seed=seeds,
                copies=batch["copies"].take(text_indices + row_offset),
                piece=pa.array(
                    [
                        hashlib.blake2b(segment, digest_size=16).digest()
                        for segment in segments
                    ],
                    pa.binary(),
                ),
                data=pa.array(segments, pa.binary()),
            )


def _build_keyed_batch(
    batch: pa.RecordBatch, owner: list[str], row_indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in owner} | columns
    )


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    segments = shard["data"].to_pylist()
    offsets = compute_offsets([len(segment) for segment in segments])
    window_counts = np.diff(offsets) - length + 1
    segment_indices = np.repeat(np.arange(len(segments)), window_counts)
    starts = segment_positions(window_counts)
    positions = offsets[segment_indices] + starts

    is_repeated = shard["copies"].to_numpy()[segment_indices] > 1
    is_repeated[
        np.searchsorted(
            positions, SuffixSorter(b"".join(segments)).repeated(positions, length)
        )
    ] = True
    continues_run = np.append(
        is_repeated & np.roll(is_repeated, 1) & (starts > 0), False
    )
    first_windows = np.flatnonzero(is_repeated & ~continues_run[:-1])
    last_windows = np.flatnonzero(is_repeated & ~continues_run[1:])
    return pa.table(
        {
            "piece": shard["piece"].take(segment_indices[first_windows]),
            "start": starts[first_windows].astype(np.int32),
            "stop": (starts[last_windows] + length).astype(np.int32),
        }
    )


def _merged(starts: Column, stops: Column) -> Column:
    """Merge intervals from separately sorted starts and stops, splitting where a start exceeds the previous stop."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: (i == size(stops) - 1) | (stop < get(starts, i + 1))
    )
    return arrays_zip(merged_starts, merged_stops).cast(_SPANS_TYPE)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, which may not be valid UTF-8."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], octet_length(text_bytes))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )

    return array_join(let(data, extract_gaps), "")
