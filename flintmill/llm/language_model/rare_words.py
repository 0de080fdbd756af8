"""Lower softmax levels for rare words, which are too numerous to broadcast.

Rare words are hash-partitioned into shards, and the shard count grows with the corpus. Each shard has its own counts,
trees and weights, and is stored as one DataFrame row. For both training and scoring, every occurrence of a rare word
is shuffled to its shard along with its history.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, explode, expr, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from flintmill.llm.batches import (
    HashIndex,
    compute_offsets,
    iter_text_batches,
    segment_positions,
)
from flintmill.llm.corpus import KEY_COLUMNS, materialize
from flintmill.llm.language_model.maxent import (
    FeatureTemplates,
    Pace,
    Predictor,
    aligned_copy,
    apply_sgd_updates,
    compute_log_ratios,
    truncate_hashes,
)
from flintmill.llm.language_model.tokens import tokenize
from flintmill.llm.language_model.trees import (
    NUM_CELLS,
    BRANCHING_FACTOR,
    Forest,
    get_shard_ids,
)

# Approximate number of occurrences a task holds in memory at once.
_GROUP_USES = 1 << 20
# Occurrences per scoring batch. Scoring needs several times the memory of the packed data.
_SCORED_USES = 1 << 16
_SHARD_DTYPES = {
    "masses": np.float64,
    "words": np.uint64,
    "cells": np.int16,
    "counts": np.int64,
    "weights": np.float16,
}

PACK_SCHEMA = pa.schema({"shard": pa.int64(), "size": pa.int64(), "uses": pa.binary()})
SUM_COLUMNS = ("known", "log_counts", "log_ratios")


@dataclass(frozen=True)
class RareWords:
    """Sharded model of the words not in ``frequent``. ``table`` stores the shards; ``masses`` is indexed by shard and cell."""

    predictor: Predictor
    frequent: Broadcast
    table: DataFrame
    masses: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        uses: int,
        predictor: Predictor,
        frequent: HashIndex,
        pace: Pace,
    ) -> "RareWords":
        """Train on keyed ``texts``, which contain ``uses`` occurrences of words not in ``frequent``."""
        frequent_broadcast = texts.sparkSession.sparkContext.broadcast(tuple(frequent))
        masses = np.zeros((max(1, math.ceil(uses / _GROUP_USES)), NUM_CELLS))

        def train_group(packed: pa.Table) -> pa.Table:
            return _train_shard(predictor.features, pace, packed)

        pack_partition = partial(
            _pack_batches, predictor, frequent_broadcast, len(masses)
        )
        occurrences = (texts if uses else texts.limit(0)).mapInArrow(
            pack_partition, from_arrow_schema(PACK_SCHEMA)
        )
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in _SHARD_DTYPES)]
        )
        table = materialize(
            occurrences.groupBy("shard").applyInArrow(train_group, schema)
        ).rows
        for shard, shard_masses in table.select("shard", "masses").collect():
            masses[shard] = np.frombuffer(shard_masses, _SHARD_DTYPES["masses"])
        return cls(predictor, frequent_broadcast, table, masses)

    def sums(self, packed: DataFrame, tables: Broadcast) -> DataFrame:
        """Compute partial ``SUM_COLUMNS`` per key for rare and unseen words, from materialized ``pack_occurrences`` rows.

        ``tables`` holds the weights and the lexicon. Large shards are salted into groups, with the shard's model
        replicated to each, so neither a hot word nor a corpus far larger than the training set overloads a task.
        """
        features = self.predictor.features

        def score_group(packed_group: pa.Table, shard: pa.Table) -> pa.Table:
            return _score_shard(features, tables, packed_group, shard)

        group_counts = broadcast(
            packed.groupBy("shard").agg(
                ceil(F.sum("size") / _GROUP_USES).alias("groups")
            )
        )
        salted = packed.join(group_counts, "shard").select(
            "shard", pmod(xxhash64("uses"), "groups").alias("group"), "uses"
        )
        replicas = self.table.join(group_counts, "shard").withColumn(
            "group", explode(expr("sequence(0, groups - 1)"))
        )
        schema = ", ".join(
            ["row_id long, row_tag int", *(f"{name} double" for name in SUM_COLUMNS)]
        )
        return (
            salted.groupBy("shard", "group")
            .cogroup(replicas.groupBy("shard", "group"))
            .applyInArrow(score_group, schema)
        )


def pack_occurrences(
    features: FeatureTemplates,
    shards: int,
    keys: pa.RecordBatch,
    words: np.ndarray,
    cells: np.ndarray,
    history_hashes: np.ndarray,
) -> pa.RecordBatch:
    """Serialize each occurrence's key, word, cell and history into one row per shard: ``size`` records in ``uses``."""
    occurrences = np.empty(len(words), _occurrence_dtype(features))
    occurrences["word"], occurrences["cell"], occurrences["history"] = (
        words,
        cells,
        truncate_hashes(history_hashes).T,
    )
    for name in KEY_COLUMNS:
        occurrences[name] = keys[name].to_numpy()
    shard_ids = get_shard_ids(words, shards)
    raw_records = occurrences.view((np.void, occurrences.itemsize))
    sorted_records = raw_records.take(
        np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    )
    unique_shard_ids, sizes = np.unique(shard_ids, return_counts=True)
    payloads = [
        sorted_records[start:stop].tobytes()
        for start, stop in pairwise(compute_offsets(sizes))
    ]
    return pa.record_batch([unique_shard_ids, sizes, payloads], schema=PACK_SCHEMA)


def _occurrence_dtype(features: FeatureTemplates) -> np.dtype:
    n_templates = len(features.word_templates + features.cell_templates)
    return np.dtype(
        [
            *zip(KEY_COLUMNS, ("i8", "i4")),
            ("word", "u8"),
            ("cell", "i2"),
            ("history", "u4", (n_templates,)),
        ]
    )


def _pack_batches(
    predictor: Predictor,
    frequent: Broadcast,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in iter_text_batches(batch["text"]):
            tokens = tokenize(texts)
            word_hashes = tokens.hashes()
            cells = predictor.cells(tokens, word_hashes)
            rare_idx = np.flatnonzero(HashIndex(*frequent.value).find(word_hashes) < 0)
            history_hashes = predictor.features.hashes(
                word_hashes, cells, segment_positions(tokens.counts), rare_idx
            )
            keys = batch.select(KEY_COLUMNS).take(offset + tokens.owners[rare_idx])
            yield pack_occurrences(
                predictor.features,
                shards,
                keys,
                word_hashes[rare_idx],
                cells[rare_idx],
                history_hashes,
            )


def _unpack_occurrences(features: FeatureTemplates, packed: pa.Table) -> np.ndarray:
    """Deserialize occurrences in a deterministic order, independent of shuffle order."""
    return np.frombuffer(
        b"".join(sorted(packed["uses"].to_pylist())), _occurrence_dtype(features)
    )


def _train_shard(features: FeatureTemplates, pace: Pace, packed: pa.Table) -> pa.Table:
    """Train one shard. It receives every training occurrence of its words, so counts are computed locally."""
    occurrences = _unpack_occurrences(features, packed)
    rng = np.random.default_rng(len(occurrences))
    occurrences = occurrences.take(rng.permutation(len(occurrences)))
    words, first_idx, leaves, counts = np.unique_all(occurrences["word"])
    cells = occurrences["cell"][first_idx]
    weights = aligned_copy(
        np.broadcast_to(0, (1 << features.table_bits, BRANCHING_FACTOR))
    )
    choices = Forest.of(cells, counts + 1).choices(
        occurrences["history"].T.copy(), leaves, features.table_bits
    )
    apply_sgd_updates(weights, np.zeros(len(weights), np.int32), choices, pace, rng)
    arrays = np.bincount(cells, counts + 1, NUM_CELLS), words, cells, counts, weights
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_DTYPES.items(), arrays)
    }
    return pa.table({"shard": packed["shard"][:1], **serialized})


def _score_shard(
    features: FeatureTemplates, tables: Broadcast, packed: pa.Table, shard: pa.Table
) -> pa.Table:
    """Score all levels below the cells. A shard with no training words has no row and treats every word as unseen."""
    _, words, cells, counts, flat_weights = (
        np.frombuffer(b"".join(shard[name].to_pylist()), _SHARD_DTYPES[name])
        for name in _SHARD_DTYPES
    )
    (weights, lexicon), table_bits = tables.value, features.table_bits
    index = HashIndex.of(words)
    forest = Forest.of(cells, counts + 1)
    shard_weights = aligned_copy(flat_weights.reshape(-1, BRANCHING_FACTOR))

    def score_batch(occurrences: np.ndarray) -> pa.Table:
        histories = occurrences["history"].T.copy()
        leaves = index.find(occurrences["word"])
        lexicon_leaves = lexicon.leaves(
            occurrences["word"], occurrences["cell"], leaves >= 0
        )
        lexicon_choices = lexicon.forest.choices(
            histories, lexicon_leaves, table_bits, by_node=True
        )
        shard_choices = forest.choices(histories, leaves, table_bits, by_node=True)
        terms = {
            "known": (leaves >= 0).astype(float),
            "log_counts": np.log10(np.append(counts, 0).take(leaves) + 1),
            "log_ratios": compute_log_ratios(weights, lexicon_choices, len(occurrences))
            + compute_log_ratios(shard_weights, shard_choices, len(occurrences)),
        }
        keys = {name: occurrences[name] for name in KEY_COLUMNS}
        key_changed = np.logical_or(
            *(values[1:] != values[:-1] for values in keys.values())
        )
        run_starts = np.flatnonzero(np.append(len(occurrences) > 0, key_changed))
        sums = {name: np.add.reduceat(terms[name], run_starts) for name in SUM_COLUMNS}
        return pa.table(
            {name: values[run_starts] for name, values in keys.items()} | sums
        )

    return pa.concat_tables(map(score_batch, _unpack_in_batches(features, packed)))


def _unpack_in_batches(
    features: FeatureTemplates, packed: pa.Table
) -> Iterator[np.ndarray]:
    """Yield batches of about ``_SCORED_USES`` occurrences in ``_unpack_occurrences`` order, never splitting a packed row."""
    dtype = _occurrence_dtype(features)
    order = pc.sort_indices(packed["uses"]).to_numpy()
    batch_ids = compute_offsets(pc.binary_length(packed["uses"]).to_numpy()[order])[
        :-1
    ] // (_SCORED_USES * dtype.itemsize)
    for rows in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        yield np.frombuffer(
            b"".join(packed["uses"][row].as_buffer() for row in rows.tolist()), dtype
        )
