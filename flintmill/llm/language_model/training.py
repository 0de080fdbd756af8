"""Train the weights by iterative parameter mixing (McDonald, Hall and Mann, 2010).

The training texts are split by hash across a few steps, so each is used exactly once. In each step, every task runs
gradient descent on its partition, starting from the broadcast weights. A tree reduction averages the tasks' updates
to each weight row, weighted by visit count, so only one fixed-size table is collected and broadcast again. The mean
visit count per task is carried over too, so each row's learning rate keeps decaying instead of resetting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from flintmill.llm.batches import iter_text_batches
from flintmill.llm.corpus import STEP_SETTINGS
from flintmill.llm.language_model.maxent import Pace, Predictor, aligned_copy
from flintmill.llm.language_model.tokens import tokenize
from flintmill.llm.language_model.trees import BRANCHING_FACTOR, Lexicon
from flintmill.session import sql_settings

_BLOCK_ROWS = 1024
_FAN_IN = 256
_UPDATE_SCHEMA = "block int, visits binary, change binary"
# A task with fewer tokens than this would spend more time transferring weights than training.
_MIN_TASK_TOKENS = 1 << 18


@dataclass(frozen=True)
class TrainingSchedule:
    """The number of mixing ``steps``, the learning ``rate``, and the target tokens per task per step (``task_tokens``)."""

    steps: int = 3
    rate: float = 0.75
    task_tokens: int = 1 << 22


def train_weights(
    texts: DataFrame,
    n_tokens: int,
    predictor: Predictor,
    lexicon: Lexicon,
    schedule: TrainingSchedule,
) -> np.ndarray:
    """Return the weights after one epoch over ``texts`` (``row_id``, ``text``), which contain ``n_tokens`` tokens."""
    spark = texts.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    tokens_per_step = max(1, n_tokens / schedule.steps)
    n_waves = math.ceil(tokens_per_step / schedule.task_tokens / n_cores)
    n_tasks = min(n_waves * n_cores, math.ceil(tokens_per_step / _MIN_TASK_TOKENS))

    pace = Pace.of(schedule.rate, predictor.features, n_tokens)
    weights = np.zeros(
        (1 << predictor.features.table_bits, BRANCHING_FACTOR), np.float32
    )
    prior_visits = np.zeros(len(weights), np.int32)
    for step in range(schedule.steps):
        model_broadcast = spark.sparkContext.broadcast((weights, prior_visits, lexicon))
        step_texts = (
            texts.where(pmod(xxhash64("row_id"), lit(schedule.steps)) == step)
            .select("text")
            .coalesce(n_tasks)
        )
        updates = step_texts.mapInArrow(
            partial(_train_partition, predictor, model_broadcast, pace), _UPDATE_SCHEMA
        )
        with sql_settings(spark, STEP_SETTINGS):
            merged_updates = _merge_updates(updates, n_tasks).collect()
        model_broadcast.destroy()
        for block, visits, change in merged_updates:
            rows = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
            weights[rows] += _decode_update(change)
            prior_visits[rows] += (np.frombuffer(visits, np.float32) / n_tasks).astype(
                np.int32
            )
    return weights


def _merge_updates(updates: DataFrame, groups: int) -> DataFrame:
    """Tree-reduce ``groups`` sets of updates to one row per block."""
    groups = math.ceil(groups / _FAN_IN)
    averaged = updates.repartition("block", spark_partition_id() % groups).mapInArrow(
        _average_updates, _UPDATE_SCHEMA
    )
    return averaged if groups == 1 else _merge_updates(averaged, groups)


def _train_partition(
    predictor: Predictor,
    shared: Broadcast,
    pace: Pace,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    initial_weights, prior_visits, lexicon = shared.value
    # An unpickled array has its own dtype instance, which makes ``np.add.at`` take a much slower code path.
    weights = aligned_copy(initial_weights)
    visits = prior_visits.view(np.int32).copy()
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            predictor.learn(weights, visits, tokenize(texts), lexicon, pace)
    weights -= initial_weights
    visits -= prior_visits
    for block, start in enumerate(range(0, len(weights), _BLOCK_ROWS)):
        yield _encode_update(
            block,
            visits[start : start + _BLOCK_ROWS],
            weights[start : start + _BLOCK_ROWS],
        )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_visits, weighted_sums = {}, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = row["block"]
        visits = np.frombuffer(row["visits"], np.float32)
        total_visits[block] = total_visits.get(block, 0) + visits
        weighted_sums[block] = weighted_sums.get(block, 0) + visits[
            :, None
        ] * _decode_update(row["change"])
    for block, visits in total_visits.items():
        yield _encode_update(
            block, visits, weighted_sums[block] / np.maximum(visits, 1)[:, None]
        )


def _encode_update(
    block: int, visits: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    serialized = {
        "visits": [visits.astype(np.float32).tobytes()],
        "change": [change.astype(np.float16).tobytes()],
    }
    return pa.record_batch({"block": pa.array([block], pa.int32()), **serialized})


def _decode_update(change: bytes) -> np.ndarray:
    return np.frombuffer(change, np.float16).reshape(-1, BRANCHING_FACTOR)
