"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flintmill.sources.tables import create_local_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ré zö".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Lists from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its doc_id."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in doc_id order, as values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
