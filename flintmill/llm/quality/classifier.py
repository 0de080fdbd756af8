"""Score documents by the labels of their nearest neighbours in a latent semantic space.

A bounded sample of labelled vectors is broadcast. Each document is compared with all of them, in blocks,
within its input partition, so scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from flintmill.functions.columns import quoted
from flintmill.llm.batches import iter_text_batches
from flintmill.llm.corpus import Corpus, add_result_columns, materialize, text_of
from flintmill.llm.quality.neighbours import LabelledSpace
from flintmill.llm.quality.terms import NUM_TERMS, count_terms
from flintmill.operators.ordering import dedupe_by_key


@dataclass(frozen=True)
class QualityClassifier:
    """A k-nearest-neighbour classifier over labelled examples in a latent space, where k is ``neighbours``."""

    space: LabelledSpace
    neighbours: int

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        The score depends only on the full text, so duplicate rows get the same score. All examples tied for the
        k-th nearest are included. Null or blank text gets the mean label, and empty input gives empty output.
        """
        broadcast_space = docs.sparkSession.sparkContext.broadcast(tuple(self.space))
        neighbours = self.neighbours

        @arrow_udf("double")
        def vote_on_quality(texts: pa.Array) -> pa.Array:
            space = LabelledSpace(*broadcast_space.value)
            scores = [
                space.vote(count_terms(batch), neighbours)
                for _, batch in iter_text_batches(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Mark the UDF nondeterministic so Spark does not inline it into a later filter and score each text twice.
        score_expr = vote_on_quality.asNondeterministic()(text_of(text_column))
        return add_result_columns(
            docs,
            score_expr,
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityClassifier:
    """Fit a classifier on the documents whose id has a label of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled by id hash. This bounds both the broadcast size (four bytes per example
    and dimension) and the scoring cost per document. Null ids and labels are ignored, and multiple labels for
    an id are averaged. If an id has multiple texts, the one with the lowest hash is used.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError(
            "A vote needs at least one example, one dimension and one neighbour."
        )
    corpus = Corpus(docs, id_column, text_column)
    label = col(quoted(label_column)).cast("double")
    texts = docs.select(corpus.id.alias("id"), corpus.text.alias("text"))
    mean_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(corpus.id.alias("id"))
        .agg(avg(label).alias("label"))
    )
    sampled_labels = materialize(
        mean_labels.join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    ).rows
    examples = dedupe_by_key(
        texts.join(broadcast(sampled_labels), "id"), ["id"], [xxhash64("text")]
    )

    @arrow_udf("binary")
    def pack_term_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for _, batch in iter_text_batches(texts)
                for row in count_terms(batch)
            ],
            pa.binary(),
        )

    rows = sorted(
        examples.select(
            "id", "label", pack_term_counts("text").alias("counts")
        ).collect()
    )
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(
        -1, NUM_TERMS
    )
    return QualityClassifier(
        LabelledSpace.fit(counts, np.array([row.label for row in rows]), dimensions),
        neighbours,
    )
