"""Training corpus settings, shared so that the reports and the pipeline stay consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from flintmill.llm.mixing import assign_cyclic_weights, mix_sources
from flintmill.llm.quality.classifier import fit_quality_classifier
from flintmill.llm.sharding import assign_shards, plan_shards
from flintmill.sources.tables import load_table
from flintmill.workspace import new_scratch_path

# Below 0.5 to favour recall: dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8


def in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold, using CRC32 so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % of == fold


def in_quality_holdout() -> Column:
    """Check whether a document is in the quality classifier's held-out test set."""
    return in_fold(0, of=5)


def score_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a classifier fitted on the ``documents`` and ``labels`` tables in ``data_dir``."""
    spark = docs.sparkSession
    labels = load_table(spark, data_dir, "labels").where(~in_quality_holdout())
    return fit_quality_classifier(
        load_table(spark, data_dir, "documents"), labels
    ).score(docs, QUALITY_THRESHOLD)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 1.5 times the corpus word count and at most two copies per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def shard_documents(docs: DataFrame, slot_map_dir: str | None = None) -> DataFrame:
    """Assign documents to shards. Pass a persistent ``slot_map_dir`` to minimize record movement between runs."""
    path = slot_map_dir or new_scratch_path(docs.sparkSession, "slot-map")
    return assign_shards(docs, plan_shards(docs, path, NUM_SHARDS))
