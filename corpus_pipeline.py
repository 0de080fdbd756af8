"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All but the last return only the ``documents`` columns, so any extra columns
are dropped regardless of name. Nulls pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flintmill.llm import recipe
from flintmill.llm.corpus import materialize
from flintmill.llm.decontamination import find_contamination
from flintmill.llm.mixing import explode_copies
from flintmill.llm.near_duplicates.grouping import (
    find_near_duplicates,
    select_representatives,
)
from flintmill.sources.tables import load_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by predicted quality. Null or blank text gets the mean label; duplicate rows score the same."""
    return (
        recipe.score_quality(docs, sf_dir)
        .where(col("predicted") == 1)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Null and blank texts never match other documents."""
    return select_representatives(
        find_near_duplicates(docs.select(DOCUMENT_COLUMNS))
    ).select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and blank texts are kept."""
    flagged_df = find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    return flagged_df.where(~col("contaminated")).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights. Copies keep their id; null counts as a source."""
    return explode_copies(recipe.plan_source_mix(docs)).select(DOCUMENT_COLUMNS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a unique ``position`` within it."""
    return recipe.shard_documents(docs).select(*DOCUMENT_COLUMNS, "shard", "position")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs
