"""Command-line jobs for the corpus operators. Cleaning jobs preserve the input columns, so they can be chained."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flintmill import cli
from flintmill.cli.options import (
    JobGroup,
    optional_option,
    key_value_option,
    required_option,
    result,
)
from flintmill.filesystem import require_path_absent
from flintmill.functions.columns import quoted
from flintmill.llm import recipe
from flintmill.llm.decontamination import find_contamination
from flintmill.llm.fingerprints import fingerprint_documents, to_hex
from flintmill.llm.language_model.model import fit_language_model
from flintmill.llm.line_chunks import remove_repeated_chunks
from flintmill.llm.main_text.extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from flintmill.llm.mixing import mix_sources, explode_copies
from flintmill.llm.near_duplicates.grouping import (
    find_near_duplicates,
    select_representatives,
)
from flintmill.llm.quality.classifier import fit_quality_classifier
from flintmill.llm.repeats.removal import remove_repeats
from flintmill.llm.sharding import assign_shards, plan_shards, write_shards
from flintmill.sources.tables import create_local_dataframe

CORPUS_JOBS = JobGroup(result())
job = CORPUS_JOBS.job

_DOCS = required_option("docs", "Parquet documents with doc_id and text")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by the command-line arguments."""
    cli.main(argv, CORPUS_JOBS.jobs)


@job(
    required_option("pages", "Parquet pages with html"),
    optional_option("labelled", "Parquet pages with html and their main text"),
)
def extract_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text from web pages and drop the HTML."""
    training_df = generate_synthetic_pages(spark)
    if args.labelled:
        training_df = training_df.union(
            spark.read.parquet(args.labelled).select("html", "text")
        )
    return extract_main_text(
        spark.read.parquet(args.pages), fit_extractor(training_df)
    ).drop("html", "blocks")


@job(_DOCS)
def fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a document fingerprint that is independent of paragraph order."""
    return fingerprint_documents(spark.read.parquet(args.docs)).withColumn(
        "fingerprint", to_hex("fingerprint")
    )


@job(
    _DOCS,
    optional_option(
        "learn-from", "Parquet documents to train on; by default those that are scored"
    ),
)
def score_likelihood(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's log probability and perplexity under a language model."""
    return fit_language_model(spark.read.parquet(args.learn_from or args.docs)).score(
        spark.read.parquet(args.docs)
    )


@job(
    _DOCS,
    required_option("labels", "Parquet labels with doc_id and a quality of 0 or 1"),
    optional_option(
        "threshold",
        "lowest score to keep",
        type=float,
        default=recipe.QUALITY_THRESHOLD,
    ),
)
def filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a classifier on the labels and keep documents predicted to be high quality."""
    docs = spark.read.parquet(args.docs)
    scored_df = fit_quality_classifier(docs, spark.read.parquet(args.labels)).score(
        docs, args.threshold
    )
    return _select_input_columns(docs, scored_df.where(col("predicted") == 1))


@job(_DOCS)
def dedup_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    docs = spark.read.parquet(args.docs)
    return _select_input_columns(
        docs, select_representatives(find_near_duplicates(docs))
    )


@job(_DOCS)
def dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate blocks of lines across the corpus, keeping the first occurrence."""
    docs = spark.read.parquet(args.docs)
    return _select_input_columns(
        docs, remove_repeated_chunks(docs).withColumn("text", col("kept_text"))
    )


@job(
    _DOCS,
    optional_option("length", "bytes of the shortest repeat", type=int, default=200),
)
def dedup_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove every long passage that occurs more than once."""
    docs = spark.read.parquet(args.docs)
    return _select_input_columns(
        docs, remove_repeats(docs, args.length).withColumn("text", col("kept_text"))
    )


@job(
    _DOCS,
    required_option("benchmark", "Parquet test items with item_id"),
    optional_option("fields", "the items' text columns", nargs="+", default=["text"]),
    optional_option(
        "window", "consecutive words that count as a leak", type=int, default=10
    ),
)
def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark."""
    docs = spark.read.parquet(args.docs)
    flagged_df = find_contamination(
        docs,
        spark.read.parquet(args.benchmark),
        args.window,
        item_text_columns=args.fields,
    )
    return _select_input_columns(docs, flagged_df.where(~col("contaminated")))


@job(
    _DOCS,
    key_value_option(
        "weight", "a source and its weight; sources without one are left out"
    ),
    optional_option(
        "budget",
        "words of the mix, as a multiple of the corpus's",
        type=float,
        default=1.0,
    ),
    optional_option(
        "max-copies", "most times that a document may come", type=int, default=2
    ),
    optional_option("seed", "seed of the rounding", type=int, default=0),
)
def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    docs = spark.read.parquet(args.docs)
    source_weights = [(source, float(weight)) for source, weight in args.weight]
    weights_df = create_local_dataframe(
        spark, source_weights, "source string, weight double"
    )
    return _select_input_columns(
        docs,
        explode_copies(
            mix_sources(docs, weights_df, args.budget, args.max_copies, args.seed)
        ),
    )


@job(
    _DOCS,
    required_option("map", "folder of the slot map, kept from run to run"),
    required_option("count", "number of shards", type=int),
    required_option("shards", "new folder for the shards"),
)
def shard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write shards of roughly equal byte size and return their document and byte counts."""
    require_path_absent(spark, args.shards)
    docs = spark.read.parquet(args.docs)
    sharded_df = assign_shards(docs, plan_shards(docs, args.map, args.count))
    write_shards(sharded_df, args.shards)
    by_shard = (
        spark.read.schema(sharded_df.schema).parquet(args.shards).groupBy("shard")
    )
    return by_shard.agg(
        count("*").alias("documents"), F.sum("size").alias("bytes")
    ).orderBy("shard")


def _select_input_columns(input_df: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*map(quoted, input_df.columns))
