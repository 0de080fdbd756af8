"""Test that only benchmark n-grams are matched, ignoring case and punctuation. The benchmark items here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from flintmill.llm import queries, sql
from flintmill.llm.decontamination import find_contamination
from flintmill.sources.tables import create_local_dataframe
from tests.llm.support import collect_by_id, make_corpus, prose, words
from tests.support import check_query, get_physical_plan

QUESTION = words(1, 25)
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (11, "Short, ONE!"),
    (12, "?!"),
    (13, None),
]
TEXTS = [
    f"😀 é {', '.join(QUESTION[:10])}. And more",
    " ".join(QUESTION[:9]),
    "x" + " ".join(QUESTION[:10]),
    f"{prose(2, 30_000)}\n{' -- '.join(QUESTION)} but short_one",
    "short one short one, shorter one, ShÖrt one",
    "",
    None,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_span_offsets_refer_to_original_text(spark):
    flagged_df = find_contamination(make_corpus(spark, TEXTS), benchmark(spark))
    rows = collect_by_id(flagged_df, "text", "hit_spans", "n_hit", "item_ids")
    assert [
        ([text[span.start : span.stop] for span in spans], *rest)
        for text, spans, *rest in rows
    ] == [
        ([", ".join(QUESTION[:10])], 10, ["9"]),
        ([], 0, []),
        ([], 0, []),
        ([" -- ".join(QUESTION), "short_one"], 27, ["10", "11", "9"]),
        (["short one short one"], 4, ["11"]),
        ([], 0, []),
        ([], 0, []),
    ]
    plan = get_physical_plan(flagged_df.where("NOT contaminated"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    docs = make_corpus(spark, TEXTS)
    single_pass_df, multi_pass_df = (
        find_contamination(docs, benchmark(spark), max_pattern_bytes=size)
        for size in (10**6, 500)
    )
    assert collect_by_id(multi_pass_df, *single_pass_df.columns) == collect_by_id(
        single_pass_df, *single_pass_df.columns
    )


def test_matches_question_and_answer_columns_separately(spark):
    items_df = create_local_dataframe(
        spark,
        [("q1", "a b c", "d e f"), (None, "g h", None)],
        "id string, ask string, say string",
    )
    docs = make_corpus(spark, ["A B", "c d", "e f", "g h"])
    flagged_df = find_contamination(
        docs, items_df, window=2, item_id_column="id", item_text_columns=["ask", "say"]
    )
    assert collect_by_id(flagged_df, "contaminated", "item_ids") == [
        (True, ["q1"]),
        (False, []),
        (True, ["q1"]),
        (True, []),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert not any(
        collect_by_id(
            find_contamination(make_corpus(spark, TEXTS), benchmark(spark, [])),
            "contaminated",
        )
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    pq.write_table(
        pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*BENCHMARK_ITEMS * 2)), ["item_id", "text"]),
        tmp_path / "benchmark.parquet",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        check_query(
            queries.benchmark_contamination(spark, data_dir),
            sql.CONTAMINATION_SQL,
            data_dir,
        )
