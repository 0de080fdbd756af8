"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Each query returns one row per document or page. Long texts and spans are summarized as counts and digests,
so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from flintmill.llm import recipe
from flintmill.llm.decontamination import find_contamination
from flintmill.llm.language_model.model import fit_language_model
from flintmill.llm.line_chunks import remove_repeated_chunks
from flintmill.llm.main_text.extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from flintmill.llm.near_duplicates.grouping import find_near_duplicates
from flintmill.llm.repeats.removal import remove_repeats
from flintmill.sources.tables import load_table


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report each document's removal counts and a digest of what remains."""
    cleaned = remove_repeats(
        load_table(spark, data_dir, "documents", spread=True), length=200
    )
    return cleaned.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _array_sum(
            transform("removed_spans", lambda span: span["stop"] - span["start"])
        ).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus and its unigram baseline."""
    docs = load_table(spark, data_dir, "documents", spread=True)
    held_out = recipe.in_fold(2, of=7)
    model = fit_language_model(docs, learn_from=~held_out)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours outside the 20% holdout."""
    scored = recipe.score_quality(
        load_table(spark, data_dir, "documents", spread=True), data_dir
    )
    return scored.select(
        "doc_id", recipe.in_quality_holdout().alias("held_out"), "score", "predicted"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = load_table(spark, data_dir, "pages", spread=True)
    extracted = extract_main_text(pages, fit_extractor(generate_synthetic_pages(spark)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = load_table(spark, data_dir, "documents", spread=True)
    return find_contamination(docs, load_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mixed = recipe.plan_source_mix(
        load_table(spark, data_dir, "documents", spread=True)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        load_table(spark, data_dir, "documents", spread=True)
    ).select(
        "doc_id",
        "n_lines",
        "n_chunks",
        size("removed_chunks").alias("n_removed_chunks"),
        _array_sum(col("removed_chunks.n_lines")).alias("n_removed_lines"),
        col("kept_text").alias("text"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by bytes; ``slot`` is its position in the shard."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "text_crc32", coalesce(crc32("text"), lit(0))
    )
    return recipe.shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    clustered = find_near_duplicates(
        load_table(spark, data_dir, "documents", spread=True)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
