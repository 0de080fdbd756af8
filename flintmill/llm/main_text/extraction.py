"""Train gradient-boosted trees on labelled pages with MLlib, and use them to extract each page's main text.

Extraction needs no shuffle: each task parses a batch of pages, scores all their nodes at once, and decodes each
page's tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, xxhash64

from flintmill.filesystem import join_path
from flintmill.llm.batches import iter_text_batches
from flintmill.llm.corpus import add_result_columns, text_of
from flintmill.llm.main_text.decoding import (
    BoostedTrees,
    decode,
    collect_selected_blocks,
    normalize_chain_margins,
)
from flintmill.llm.main_text.dom import Forest
from flintmill.llm.main_text.node_features import compute_node_features
from flintmill.llm.main_text.practice_pages import practice_page
from flintmill.operators.relational import cached
from flintmill.workspace import new_scratch_path

# MLlib samples split candidates per partition, so a fixed partition count gives the same trees on any cluster.
_TRAINING_PARTITIONS = 4
# Dropping a paragraph is worse than keeping a line of boilerplate, so bias borderline nodes towards inclusion.
_RECALL_BIAS = 0.12


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add ``blocks`` (the text blocks of each page's article) and ``text`` (those blocks joined by newlines).

    Character references are decoded, and whitespace within a block is collapsed to one space. A single ``<br>``
    counts as whitespace, and two in a row end the block. Pages are parsed in full, however long, deeply nested or
    malformed. A null or empty page, or one without an article, yields empty text. The result depends only on the
    HTML, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """

    @arrow_udf("array<string>")
    def extract_blocks(html: pa.Array) -> pa.Array:
        blocks = []
        for _, html_batch in iter_text_batches(html):
            forest = _parse_pages(html_batch)
            margins = normalize_chain_margins(
                forest, trees.margins(compute_node_features(forest)) + _RECALL_BIAS
            )
            blocks += collect_selected_blocks(forest, decode(forest, margins))
        return pa.array(blocks, pa.list_(pa.string()))

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and parse every page twice.
    blocks_col = extract_blocks.asNondeterministic()(text_of(html_column))
    return add_result_columns(
        pages,
        blocks_col,
        lambda blocks: {"blocks": blocks, "text": array_join(blocks, "\n")},
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 5000,
    trees: int = 28,
    max_depth: int = 5,
) -> BoostedTrees:
    """Train an extractor on pages with ``html`` and their main ``text``, one block per line.

    A node is a positive example if it contains one of those lines. At most ``max_pages`` pages are used, sampled
    by a hash of their HTML and text. Nulls are treated as empty strings. Raises ``ValueError`` on empty input.
    """
    pages = labelled_pages.select(
        text_of("html").alias("html"), text_of("text").alias("text")
    )
    sampled_pages = pages.orderBy(xxhash64("html", "text")).limit(max_pages)
    repartitioned_pages = sampled_pages.repartition(_TRAINING_PARTITIONS)
    nodes = repartitioned_pages.mapInArrow(
        _label_nodes, "features array<float>, label double"
    )
    with cached(
        nodes.withColumn("features", array_to_vector("features"))
    ) as training_df:
        if not training_df.count():
            raise ValueError("An extractor cannot be fitted without pages.")
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.9,
            minInstancesPerNode=100,
            seed=0,
        )
        return _flatten_trees(
            labelled_pages.sparkSession, classifier.fit(training_df), max_depth
        )


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 2000) -> DataFrame:
    """Generate synthetic labelled pages. Combine them with labelled pages from the real crawl when available."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(practice_page, batch["id"].to_pylist()))),
                ["html", "text"],
            )

    return spark.range(0, num_pages, 1, _TRAINING_PARTITIONS).mapInArrow(
        generate_batches, "html string, text string"
    )


def _parse_pages(pages: list[bytes]) -> Forest:
    return Forest.of(page.decode("utf-8-sig", errors="replace") for page in pages)


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, html_batch in iter_text_batches(batch["html"]):
            forest, is_main_text = _parse_pages(html_batch), []
            for root, text in zip(
                forest.roots,
                batch["text"][offset : offset + len(html_batch)].to_pylist(),
            ):
                lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
                is_main_text += [
                    block in lines for block in forest.texts[root : forest.end[root]]
                ]
            labels = np.minimum(forest.below(is_main_text), 1.0)
            yield pa.record_batch(
                {
                    "features": list(compute_node_features(forest).T.copy()),
                    "label": labels,
                }
            )


def _flatten_trees(
    spark: SparkSession, model: GBTClassificationModel, max_depth: int
) -> BoostedTrees:
    """Convert the model's trees to flat arrays by reading the node table that MLlib saves."""
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    node_rows = (
        spark.read.parquet(join_path(model_path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
    index_by_node = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    weights = model.treeWeights
    return BoostedTrees(
        roots=np.array([index_by_node[tree_id, 0] for tree_id in range(len(weights))]),
        depth=max_depth,
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [sum(node.split.leftCategoriesOrThreshold) for node in nodes], float
        ),
        children=np.array(
            [
                index_by_node.get((node.treeID, child_id), index)
                for index, node in enumerate(nodes)
                for child_id in (node.leftChild, node.rightChild)
            ]
        ),
        value=np.array([weights[node.treeID] * node.prediction for node in nodes]),
    )
