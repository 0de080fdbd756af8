"""Tests for tokenization and word queries on documents and text files."""

from flintmill.plans.documents import queries, sql
from flintmill.plans.documents.lines import read_tokenized_lines
from tests.support import assert_same_rows, check_query, sql_cases


@sql_cases(
    (queries.word_count, sql.WORD_COUNTS),
    (queries.words_by_prefix, sql.WORDS_BY_PREFIX),
    (queries.largest_words, sql.LAST_THREE_WORDS),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    check_query(query(spark, data_dir), statement, data_dir)


def test_line_reader_handles_cr_lf_and_crlf_and_keeps_blank_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("ΟΔΟΣ\xa0One, \r\n\rtwo\ntwo\n".encode())
    expected = [
        ("ΟΔΟΣ\xa0One, ", ["οδος", "one,"]),
        ("", []),
        ("two", ["two"]),
        ("two", ["two"]),
    ]
    assert_same_rows(read_tokenized_lines(spark, str(tmp_path)), expected)
