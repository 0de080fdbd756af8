"""Test that every operator preserves its input rows, including edge cases, and tolerates executor loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from flintmill.llm import recipe
from flintmill.llm.decontamination import find_contamination
from flintmill.llm.fingerprints import fingerprint_documents
from flintmill.llm.language_model.maxent import FeatureTemplates
from flintmill.llm.language_model.model import fit_language_model
from flintmill.llm.line_chunks import remove_repeated_chunks
from flintmill.llm.main_text.extraction import extract_main_text
from flintmill.llm.near_duplicates.grouping import find_near_duplicates
from flintmill.llm.quality.classifier import fit_quality_classifier
from flintmill.llm.repeats.removal import remove_repeats
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import prose
from tests.support import simulate_executor_loss

LONG_TEXT = "\n".join(prose(seed, 100) for seed in range(2000))
ROWS = [
    *[(1, prose(1, 90), "a")] * 3,
    (1, prose(2, 90), "a"),
    (2, prose(1, 90), None),
    *[(None, prose(3, 90), "b")] * 2,
    (None, prose(4, 90), "b"),
    *[(None, None, None)] * 2,
    (3, None, "a"),
    (4, "", ""),
    (5, " \n\t\0😀", "a"),
    (-(2**63), LONG_TEXT, "b"),
    (2**63 - 1, "x" * 100_000, "a"),
]
# Names that collide with the operators' internal columns or, ignoring case, with their output columns.
PASSTHROUGH_COLUMNS = "_row_id _row_tag _match _value _findings _staying _sums _lane _place row_id node count data a.b".split()
OVERWRITTEN_COLUMNS = "FINGERPRINT Kept_Text SCORE N_Hit Blocks SIZE Shard KEPT".split()

OPERATORS = {
    "fingerprint": lambda docs, _: fingerprint_documents(docs),
    "kept_bytes": lambda docs, _: remove_repeats(docs),
    "n_known": lambda docs, _: fit_language_model(
        docs, features=FeatureTemplates(table_bits=12)
    ).score(docs),
    "predicted": lambda docs, _: fit_quality_classifier(
        docs, docs.withColumn("quality", lit(1))
    ).score(docs),
    "blocks": lambda docs, get_trees: extract_main_text(
        docs, get_trees(), html_column="text"
    ),
    "n_hit": lambda docs, _: find_contamination(
        docs, docs.where("doc_id = 2"), item_id_column="doc_id"
    ),
    "copies": lambda docs, _: recipe.plan_source_mix(docs),
    "removed_chunks": lambda docs, _: remove_repeated_chunks(docs),
    "shard": lambda docs, _: recipe.shard_documents(docs),
    "kept": lambda docs, _: find_near_duplicates(docs),
}


def apply_operator(request, output_column, rows):
    docs = create_local_dataframe(
        request.getfixturevalue("spark"),
        rows,
        "doc_id long, text string, source string",
    )
    extra_columns = {
        name: lit(name) for name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS
    } | {"original": col("text")}
    return OPERATORS[output_column](
        docs.withColumns(extra_columns), lambda: request.getfixturevalue("trees")
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_nulls_duplicates_long_texts_and_column_collisions(
    request, spark, large_table_plans, result
):
    output_df = apply_operator(request, result, ROWS)
    rows = output_df.collect()
    assert len({name.lower() for name in output_df.columns}) == len(output_df.columns)
    assert Counter((row.doc_id, row.original, row.source) for row in rows) == Counter(
        ROWS
    )
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    assert all(row[result] is not None for row in rows)

    distinct_results = {(row.doc_id, row.original, repr(row[result])) for row in rows}
    assert len(distinct_results) == len(set(ROWS))
    simulate_executor_loss(spark)
    assert {
        (row.doc_id, row.original, repr(row[result])) for row in output_df.collect()
    } == distinct_results


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(request, result):
    output_df = apply_operator(request, result, [])
    assert result in output_df.columns and not output_df.collect()
