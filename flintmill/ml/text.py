"""Text tokenization and term statistics.

Vocabularies are stored as DataFrames. MLlib's ``CountVectorizer`` holds its vocabulary in a single process and
must cap its size, but the number of rare terms keeps growing with the corpus.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, StringIndexer
from pyspark.ml.param.shared import HasInputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    get,
    log,
    posexplode_outer,
    size,
    sort_array,
    split,
    transform,
    when,
)

from flintmill.functions.text import clean_text
from flintmill.ml.stages import PersistableStage
from flintmill.operators.joins import lookup_join
from flintmill.operators.ordering import global_row_number


class TextTokenizer(PersistableStage, HasInputCol, Transformer):
    """Adds ``clean_text`` (lowercase ASCII letters and spaces only) and splits it into ``words``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_df = dataset.withColumn("clean_text", clean_text(self.getInputCol()))
        return cleaned_df.withColumn(
            "words", array_remove(split("clean_text", " "), "")
        )


def build_text_pipeline(
    text_col: str, label: str | None = None, stop_words: Sequence[str] | None = None
) -> Pipeline:
    """Build a persistable pipeline for tokenization, stop word removal and label indexing.

    It adds ``clean_text``, ``words`` and ``tokens``, plus the indexed ``label`` if the input has the label
    column. The stop words default to Spark's English list.
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    lowercased = [word.lower() for word in stop_words]
    stages = [
        TextTokenizer(inputCol=text_col),
        StopWordsRemover(
            inputCol="words",
            outputCol="tokens",
            stopWords=lowercased,
            caseSensitive=True,
            locale="en_US",
        ),
    ]
    if label:
        stages.append(StringIndexer(inputCol=label, outputCol="label"))
    return Pipeline(stages=stages)


def build_hashed_tf_idf_pipeline(num_buckets: int) -> Pipeline:
    """Build a pipeline that adds hashed term ``counts`` and their TF-IDF ``weights``. No vocabulary is needed."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_buckets),
            IDF(inputCol="counts", outputCol="weights"),
        ]
    )


def count_terms(documents_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per document and distinct ``term``, with its ``term_count``.

    Run-length encodes each document's sorted tokens to avoid a shuffle.
    """
    tokens = col("sorted_tokens")
    run_starts = transform(
        tokens, lambda token, i: when(~token.eqNullSafe(get(tokens, i - 1)), i)
    )
    runs_df = (
        documents_df.select(*keep_cols, sort_array("tokens").alias("sorted_tokens"))
        .withColumn("starts", array_compact(run_starts))
        .select("*", posexplode_outer("starts").alias("run", "start"))
        .where(col("start").isNotNull())
    )
    end = coalesce(get("starts", col("run") + 1), size(tokens))
    return runs_df.select(
        *keep_cols,
        get(tokens, "start").alias("term"),
        (end - col("start")).alias("term_count")
    )


def compute_term_frequencies(documents_df: DataFrame) -> DataFrame:
    """Compute the total count (``occurrences``) and document frequency (``documents``) of each ``term``."""
    return (
        count_terms(documents_df)
        .groupBy("term")
        .agg(F.sum("term_count").alias("occurrences"), count("*").alias("documents"))
    )


def build_vocabulary(documents_df: DataFrame) -> DataFrame:
    """Return term frequencies with a 0-based ``term_index``, assigned by descending count and then alphabetically."""
    return global_row_number(
        compute_term_frequencies(documents_df),
        [desc("occurrences"), "term"],
        "term_index",
        start=0,
    )


def tf_idf(documents_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute ``tf_idf`` for each document and term as ``term_count * ln((N + 1) / (df + 1))``."""
    idf = log((documents_df.count() + 1) / (col("documents") + 1))
    idf_df = compute_term_frequencies(documents_df).select(
        "term", "documents", idf.alias("rarity")
    )
    joined_df = lookup_join(
        count_terms(documents_df, keep_cols), idf_df, ["term"], frequency="documents"
    )
    return joined_df.select(
        *keep_cols,
        "term",
        "term_count",
        (col("term_count") * col("rarity")).alias("tf_idf")
    )
