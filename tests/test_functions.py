"""Tests for column expressions on small inputs. The malformed JSON and HTML samples are synthetic."""

import datetime
import math
from html import unescape
from html.entities import html5

import pytest
from pyspark.sql.functions import array, col, lit, transform
from pyspark.sql.types import StructType

from flintmill.functions import arrays, html, json_text, numeric, temporal, text, urls
from flintmill.functions.numeric import Band
from tests.support import INF, NAN, evaluate


def assert_expression_results(spark, expression, cases, data_type="string"):
    values, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
    assert evaluate(spark, expression, values, data_type) == list(expected)


def test_parse_integer(spark):
    cases = {
        "4": 4,
        "\xa0+12 ": 12,
        "-3": -3,
        "--": 0,
        "3.5": 0,
        "1,204": 0,
        "9" * 20: 0,
        "": 0,
        None: 0,
    }
    assert_expression_results(spark, numeric.parse_integer("x"), cases)


def test_parse_decimal(spark):
    cases = {
        "1.5": 1.5,
        "-.5e1": -5.0,
        "5.": 5.0,
        "NaN": None,
        "inf": None,
        "3d": None,
        "0x1p3": None,
    }
    assert_expression_results(spark, numeric.parse_decimal("x", default=None), cases)


def test_zero_if_missing_returns_positive_zero(spark):
    zeros = evaluate(spark, numeric.zero_if_missing("x"), [None, NAN, -0.0], "double")
    assert [(zero, math.copysign(1, zero)) for zero in zeros] == [(0, 1)] * 3


def test_non_finite_numbers_become_null(spark):
    assert_expression_results(
        spark,
        numeric.finite_or_null("x"),
        [(1.5, 1.5), (NAN, None), (-INF, None), (None, None)],
        "double",
    )


def test_clamp_preserves_null(spark):
    assert_expression_results(
        spark,
        numeric.clamp(col("x"), 1.0, 2.0),
        {0.0: 1.0, 1.5: 1.5, 9.0: 2.0, None: None},
        "double",
    )


def test_score_by_band_respects_inclusive_and_exclusive_bounds(spark):
    bands = [Band(5, 80, includes_upper=False), Band(6, 50)]
    assert_expression_results(
        spark,
        numeric.score_by_band("x", bands, 4),
        {50.0: 6, 50.1: 5, 79.9: 5, 80.0: 4, None: 4},
        "double",
    )


def test_clean_text_removes_characters_before_lowercasing(spark):
    assert_expression_results(
        spark,
        text.clean_text("x"),
        {"U.S.-China talks": "uschina talks", " \u212aé\tA ": " a ", None: None},
    )


def test_split_words_splits_on_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.split_words("x"),
        {" A\xa0b,\u2003É\t": ["a", "b,", "é"], "": [], None: None},
    )


def test_split_keeps_empty_fields_and_treats_separator_as_literal(spark):
    assert_expression_results(
        spark,
        text.split_keeping_empty("x", "|"),
        {"a||b|": ["a", "", "b", ""], "": [""]},
    )


def test_whitespace_trimming_and_label_normalization(spark):
    assert_expression_results(
        spark, text.trim_white_space("x"), {"\xa0\n a  b\t\u3000": "a  b", " ": ""}
    )
    assert_expression_results(
        spark, text.normalize_label("x"), {" A&B -- Co. ": "A B Co"}
    )


def test_extract_title(spark):
    assert_expression_results(
        spark,
        text.extract_title("x"),
        {"Doe, Mrs. J.": "Mrs", "St. John, Mr. A": "St", "None": "", None: None},
    )


def test_link_resolution_and_path_segment_extraction(spark):
    assert_expression_results(
        spark,
        urls.resolve_link("x", lit("/a")),
        {"https://h.example:8/b c?d": "https://h.example:8/a"},
    )
    assert_expression_results(
        spark,
        urls.get_path_segment("x", 2),
        {"/funds/12/x": "12", "/funds/12?a=/b": "12", "/funds": None},
    )
    assert_expression_results(
        spark, urls.get_last_segment("x"), {"https://h.example/credit/12": "12"}
    )


def test_first_or_default_and_last_or_default(spark):
    first_and_last = array(arrays.first_or_default("x"), arrays.last_or_default("x"))
    cases = [
        (["a", "b"], ["a", "b"]),
        (["a", None], ["a", ""]),
        ([], ["", ""]),
        (None, ["", ""]),
    ]
    assert_expression_results(spark, first_and_last, cases, "array<string>")


def test_is_vector_requires_expected_length_and_finite_elements(spark):
    cases = [
        ([1.0, 0.0], True),
        ([1.0], False),
        ([1.0, None], False),
        ([1.0, NAN], False),
        (None, False),
    ]
    assert_expression_results(spark, arrays.is_vector("x", 2), cases, "array<float>")


@pytest.mark.parametrize("length", [2, 300])
def test_arithmetic_on_short_and_long_vectors(spark, length):
    left = [3.0, 4.0] * (length // 2)
    right = [1.0] * length
    metrics = array(
        arrays.dot_product("x.a", "x.b", length),
        arrays.squared_distance("x.a", "x.b", length),
        arrays.norm("x.b", length),
    )
    expected = [7 * length / 2, 13 * length / 2, math.sqrt(length)]
    assert_expression_results(
        spark,
        metrics,
        [({"a": left, "b": right}, expected)],
        "struct<a: array<float>, b: array<float>>",
    )


def test_non_finite_elements_become_zero(spark):
    cases = [
        ([1.0, 2.0], [1.0, 2.0]),
        ([NAN, 2.0], [0.0, 2.0]),
        ([-INF, 2.0], [0.0, 2.0]),
        ([], []),
    ]
    assert_expression_results(
        spark, arrays.zero_non_finite("x"), cases, "array<double>"
    )


def test_parse_day_first_timestamps(spark):
    cases = {
        "1/2/2025": datetime.datetime(2025, 2, 1),
        " 30/03/2025 02:30:05 ": datetime.datetime(2025, 3, 30, 2, 30, 5),
        "29/2/2024 7.5": datetime.datetime(2024, 2, 29, 7, 5),
    }
    rejected = [
        "31/02/2025",
        "1/2/2025 24:00",
        "1/2/2025 1:2:60",
        "1/1/0000",
        "2025-02-01",
        "1/2/2025\n",
        "",
        None,
    ]
    assert_expression_results(
        spark, temporal.parse_day_first("x"), cases | dict.fromkeys(rejected)
    )


def test_decode_json_requires_single_complete_object(spark):
    decoded = json_text.decode_json("x", StructType.fromDDL("a string, n int"))
    cases = {
        ' {"a": 7, "n": 1, "z": []} ': ("7", 1),
        '{"n": "text", "a": "x"}': ("x", None),
        '{"A": "x"}': (None, None),
        '{"a": "x", "a": "y"}': ("y", None),
    }
    rejected = [
        '{"a": "x"',
        '{"a": "x"} 1',
        '{"a": "x"}]',
        '{"a": "x"},{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
    ]
    rejected += [
        "",
        "7",
        "null",
        None,
        '{"a":"x"}],"y":[1',
        '{"a":"x"},{"_end_of_text":1}]',
    ]
    assert_expression_results(spark, decoded, cases | dict.fromkeys(rejected))


def test_encode_json_includes_null_fields(spark):
    assert_expression_results(
        spark,
        json_text.encode_json(["x"]),
        {None: '{"x":null}', 'a"\n': '{"x":"a\\"\\n"}'},
    )


def test_strips_non_rendered_markup(spark):
    cases = {
        "<!DOCTYPE html>a<!-- <td> -->b<?x?>c<STYLE>td{}</style>d": "abcd",
        "a<script>never closed": "a",
    }
    assert_expression_results(spark, html.strip_non_rendered_markup("x"), cases)


def test_extract_table_cells_handles_omitted_end_tags(spark):
    cell_texts = transform(
        html.extract_table_cells("x"), lambda cells: transform(cells, html.inner_text)
    )
    assert_expression_results(
        spark,
        cell_texts,
        {"<table><tr><th>h<TD>a<td>b<th>h<tr><td>c</table>d": [["a", "b"], ["c"]]},
    )


def test_get_attribute_handles_all_quoting_styles(spark):
    cases = {
        '<a href="a b">': "a b",
        "<a HREF = 'a\"b'>": 'a"b',
        "<a href=a/b>": "a/b",
        '<a title=\'href="no"\' data-href=no href="">': "",
        "<a hreflang=en><img href=no>": None,
    }
    assert_expression_results(spark, html.get_attribute("x", "href"), cases)


def test_entities_are_decoded_once(spark):
    cases = {
        "&amp;lt; &#x1F600; &apos;&eacute;&nbsp;": "&lt; \U0001f600 'é\xa0",
        "a &amp b &#38 c": "a & b & c",
        "R&D; 1 < 2 &unknown;": "R&D; 1 < 2 &unknown;",
        "&AMP;&lpar;&percnt; &#146;&#150; &#x110000;&#0;&#99999999999;&amp;": "&(% ’– \ufffd\ufffd\ufffd&",
    }
    assert_expression_results(spark, html.inner_text("x"), cases)
    assert_expression_results(
        spark,
        html.get_attribute("x", "href"),
        {"<a href='?a&copy=1&amp;b&copy'>": "?a&copy=1&b©"},
    )


def test_named_entity_decoding_matches_standard_library(spark):
    texts = [f"a&{name}b &{name}" for name in html5] + [
        "&notit; &&# &#x; &#xFEFF;&#00065&#XD800;"
    ]
    assert_expression_results(
        spark, html.inner_text("x"), {text: unescape(text) for text in texts}
    )
