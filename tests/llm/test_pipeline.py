"""Tests that each pipeline stage removes the injected documents it targets and retains clean ones."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, run
from flintmill.sources.tables import load_table
from flintmill.workspace import materialize
from tests.llm.support import prose

# The benchmark item, low-quality documents and duplicates are synthetic test data.
ITEM = prose(1000, 20)
CLEAN_DOCS = {n: prose(n, 150) for n in range(60)} | {
    60: None,
    61: "",
    62: prose(62, 40_000),
    None: prose(63, 150),
}
LOW_QUALITY_DOCS = {n: prose(n, 150).replace(" ", "$$$ ") for n in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1] + " and so on"}
CONTAMINATED_DOCS = {300: f"{prose(300, 90)} {ITEM} {prose(301, 40)}"}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], text and len(text) or None)
        for n, text in texts
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), DOCUMENT_COLUMNS), data_dir / "documents.parquet"
    )
    labelled_ids = [*range(40), *range(100, 120)]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(n in CLEAN_DOCS) for n in labelled_ids],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_stages_produce_expected_rows_and_match_end_to_end_run(spark, planted_dir):
    docs, ids_by_stage = load_table(spark, planted_dir, "documents"), []
    for _, stage in PIPELINE_STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        conflicting_columns = {
            name: lit("x")
            for name in (
                "predicted",
                "kept",
                "contaminated",
                "copies",
                "shard",
                "position",
            )
        }
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), planted_dir)
        )
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    quality_filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert quality_filtered == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 2]
    )
    assert deduplicated == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert decontaminated == Counter([*CLEAN_DOCS])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert sharded == mixed
    assert docs.select("shard", "position").distinct().count() == mixed.total()
    assert Counter(run(spark, planted_dir).collect()) == Counter(docs.collect())


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in PIPELINE_STAGES],
    ids=[name for name, _ in PIPELINE_STAGES],
)
def test_stage_handles_empty_input(spark, planted_dir, stage):
    result = stage(
        spark,
        load_table(spark, planted_dir, "documents").where("doc_id < 0"),
        planted_dir,
    )
    assert (
        result.columns[: len(DOCUMENT_COLUMNS)] == DOCUMENT_COLUMNS
        and not result.collect()
    )
