"""Cluster near-duplicate documents and keep one representative per cluster."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)

from flintmill.llm.corpus import (
    KEY_COLUMNS,
    Corpus,
    join_aggregate,
    materialize,
    make_unique_column_name,
)
from flintmill.llm.near_duplicates.components import with_components
from flintmill.llm.near_duplicates.linking import BucketLinker
from flintmill.llm.near_duplicates.sketching import MinHashSketcher
from flintmill.operators.ordering import dedupe_by_key


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    sketcher: MinHashSketcher = MinHashSketcher(),
    block_shingles: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. Documents with identical shingle sets are
    deduplicated first. The rest become candidate pairs when their sketches share an LSH band, and every match is
    verified on the full sets. A lower threshold needs a ``sketcher`` with shorter bands. Adds ``n_shingles``,
    ``component_id`` (the smallest id in the cluster) and ``kept`` (whether that is the row's own id).

    A null or blank text has no shingles and matches nothing. Duplicate rows get the same result. A row with a
    null id is matched like any other, but is kept only if every id in its cluster is null. Empty input returns an
    empty DataFrame. ``block_shingles`` limits how much a task compares at a time and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and up to 1, not at {threshold}."
        )
    corpus = Corpus(docs, id_column, text_column)
    sketch_udf = arrow_udf(
        lambda texts: sketcher.summarize(texts),
        "size long, digest binary, buckets array<long>",
    )
    sketches = corpus.keyed(
        id=corpus.id,
        summary=sketch_udf(corpus.text),
        node=monotonically_increasing_id(),
    )
    sketches = materialize(
        sketches.select(*KEY_COLUMNS, "id", "node", "summary.*")
    ).rows
    non_empty_sketches = sketches.where(col("size") > 0)
    nodes = materialize(
        dedupe_by_key(non_empty_sketches, ["digest"], [asc_nulls_last("id"), "node"])
    ).rows

    bucket_members = _get_bucket_members(nodes)
    candidates = nodes.join(bucket_members, "node", "left_semi").select(
        *KEY_COLUMNS, "node"
    )
    candidate_texts = dedupe_by_key(
        corpus.keyed(text=corpus.text).join(candidates, KEY_COLUMNS),
        ["node"],
        KEY_COLUMNS,
    )
    shingles_udf = arrow_udf(lambda texts: sketcher.list_shingles(texts), "array<long>")
    shingle_sets = materialize(
        candidate_texts.select("node", shingles_udf("text").alias("shingles"))
    ).rows
    linker = BucketLinker(
        shingle_sets, Fraction(threshold).limit_denominator(1_000_000), block_shingles
    )

    clustered_nodes = with_components(
        nodes.select("node", "id", "digest"), linker.components(bucket_members)
    )
    component_ids = clustered_nodes.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    digest_components = join_aggregate(
        clustered_nodes, component_ids, "component"
    ).select("digest", "component_id")
    doc_components = (
        non_empty_sketches.select(*KEY_COLUMNS, "size", "digest")
        .distinct()
        .join(digest_components, "digest")
        .drop("digest")
    )

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], corpus.id)
        shingle_count = coalesce(result["size"], lit(0))
        return {
            "n_shingles": shingle_count,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(corpus.id),
        }

    return corpus.join(materialize(doc_components).rows, build_result_columns)


def select_representatives(
    clustered_docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows where ``kept`` is true, deduplicated by id and text."""
    key_columns = [
        make_unique_column_name(clustered_docs, name) for name in KEY_COLUMNS
    ]
    representatives = clustered_docs.where("kept").withColumns(
        dict(zip(key_columns, Corpus(clustered_docs, id_column, text_column).key))
    )
    return representatives.dropDuplicates(key_columns).drop(*key_columns)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``bucket`` for buckets with multiple nodes, with the node count as ``members``."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
    )
    return materialize(join_aggregate(node_buckets, shared_buckets, "bucket")).rows
