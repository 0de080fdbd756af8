"""Column expressions that parse fund data from the bodies of stored listing, detail and credit pages.

Each section of a detail or credit page is parsed into a struct with a ``state``: 'ok', 'missing' if the section
is absent, or 'damaged' if it is present but incomplete. Its ``content`` is null unless the state is 'ok'.
Row and cell indexes are zero-based.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    forall,
    get,
    lit,
    map_from_entries,
    replace,
    reverse,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from flintmill.functions.columns import ColumnOrName, let
from flintmill.functions.html import (
    get_attribute,
    extract_table_cells,
    find_first_element,
    inner_text,
    find_table_by_id,
    strip_non_rendered_markup,
)
from flintmill.functions.json_text import decode_json, variant_string
from flintmill.functions.numeric import parse_decimal, parse_integer
from flintmill.functions.text import normalize_label, trim_white_space
from flintmill.plans.funds.records import HORIZONS, RISK_MEASURES

OK, MISSING, DAMAGED = "ok", "missing", "damaged"

TOP_HOLDINGS = 11


def listed_funds(body: ColumnOrName) -> Column:
    """Parse the funds in a listing response, or return null unless it is valid JSON with a string ``html_data``.

    Skips ads and other table rows that have fewer than ten cells or lack the fund or category link.
    """

    def parse_fund_row(cells: Column, row_no: Column) -> Column:
        fund_link = find_first_element(cells[1], "a")
        category_link = find_first_element(cells[4], "a")
        rating_text = get_attribute(find_first_element(cells[2], "img"), "alt")
        fields = struct(
            row_no.alias("row_no"),
            inner_text(fund_link).alias("name"),
            get_attribute(fund_link, "href").alias("link"),
            parse_integer(replace(rating_text, lit(" star"))).alias("rating"),
            get_attribute(category_link, "title").alias("category"),
            inner_text(category_link).alias("category_code"),
            parse_integer(replace(inner_text(cells[9]), lit(","))).alias("asset_value"),
            parse_decimal(inner_text(cells[6])).alias("expense_ratio"),
        )
        return when(
            size(cells) >= 10,
            when(fund_link.isNotNull() & category_link.isNotNull(), fields),
        )

    def parse_fund_table(markup: Column) -> Column:
        rows = extract_table_cells(
            coalesce(
                find_first_element(strip_non_rendered_markup(markup), "tbody"), lit("")
            )
        )
        return when(markup.isNotNull(), array_compact(transform(rows, parse_fund_row)))

    return let(
        variant_string(
            decode_json(body, StructType().add("html_data", VariantType()))["html_data"]
        ),
        parse_fund_table,
    )


def attributes_section(markup: ColumnOrName) -> Column:
    """Parse the fund house, risk and both grades from label-value rows. A header-only table counts as missing."""

    def parse_content(rows: Column) -> Column:
        house_link = find_first_element(rows[0][1], "a")
        fields = struct(
            normalize_label(inner_text(house_link)).alias("fund_house"),
            inner_text(rows[4][1]).alias("risk"),
            _extract_cell_text(rows[8][1]).alias("risk_grade"),
            _extract_cell_text(rows[9][1]).alias("return_grade"),
        )
        return when(
            (size(rows) >= 10) & _all_rows_have_value(rows),
            when(house_link.isNotNull(), fields),
        )

    table = coalesce(find_table_by_id(markup, "basic-investment-table"), lit(""))
    return let(
        _extract_data_rows(table),
        lambda rows: _section(size(rows) > 0, parse_content(rows)),
    )


def returns_section(markup: ColumnOrName) -> Column:
    """Parse the trailing returns of the ``fund`` and its ``category``."""
    return _parse_comparison_section(markup, "trailing-returns-table", 7, HORIZONS)


def risk_section(markup: ColumnOrName) -> Column:
    """Parse the risk measures of the ``fund`` and its ``category``."""
    return _parse_comparison_section(markup, "risk-measures-table", 1, RISK_MEASURES)


def holdings_section(markup: ColumnOrName) -> Column:
    """Parse the names of the top holdings, in page order."""

    def parse_content(table: Column) -> Column:
        return let(
            F.slice(
                _extract_data_rows(find_first_element(table, "tbody")), 1, TOP_HOLDINGS
            ),
            lambda rows: when(
                _all_rows_have_value(rows),
                transform(rows, lambda cells: _extract_cell_text(cells[1])),
            ),
        )

    return _parse_table_section(markup, "debt-holdings-table", parse_content)


def credit_section(body: ColumnOrName) -> Column:
    """Parse a chart response into a map from credit grade to share. Duplicate grades keep their last share."""

    def parse_content(chart: Column) -> Column:
        grades = transform(chart["categories"], variant_string)
        series_data = try_variant_get(chart["series"], "$[0].data", "array<string>")
        shares = coalesce(
            when(chart["series"].isNull(), _parse_first_series(body)).otherwise(
                series_data
            ),
            array(),
        )
        return let(
            struct(grades.alias("grades"), shares.alias("shares")), _build_grade_map
        )

    chart_schema = (
        StructType()
        .add("categories", ArrayType(VariantType()))
        .add("series", VariantType())
    )
    return _section(lit(True), let(decode_json(body, chart_schema), parse_content))


def _parse_first_series(body: ColumnOrName) -> Column:
    """Parse the first series' data separately, since variant parsing fails if any series has duplicate keys."""
    series = decode_json(body, StructType.fromDDL("series array<string>"))["series"]
    return decode_json(get(series, 0), StructType.fromDDL("data array<string>"))["data"]


def _build_grade_map(lists: Column) -> Column:
    grades, shares = lists["grades"], lists["shares"]

    def build_entry(grade: Column) -> Column:
        last_index = size(grades) - array_position(reverse(grades), grade)
        return struct(
            grade.alias("grade"),
            parse_decimal(get(shares, last_index.cast("int"))).alias("share"),
        )

    is_complete = forall(grades, lambda grade: grade.isNotNull()) & (
        size(shares) >= size(grades)
    )
    return when(
        is_complete, map_from_entries(transform(array_distinct(grades), build_entry))
    )


def _parse_comparison_section(
    markup: ColumnOrName, table_id: str, start_index: int, field_names: Sequence[str]
) -> Column:
    """Parse the fund (body row 0) and its category (row 2). Empty spacer cells are dropped before indexing."""

    def parse_row(cells: Column) -> Column:
        def build_struct(texts: Column) -> Column:
            numbers = transform(
                F.slice(texts, start_index + 1, len(field_names)),
                lambda text: parse_decimal(text),
            )
            fields = let(
                numbers,
                lambda values: struct(
                    *[values[i].alias(name) for i, name in enumerate(field_names)]
                ),
            )
            return when(size(texts) >= start_index + len(field_names), fields)

        return let(array_remove(transform(cells, _extract_cell_text), ""), build_struct)

    def parse_content(table: Column) -> Column:
        rows = F.filter(
            extract_table_cells(find_first_element(table, "tbody")),
            lambda _, row_no: row_no.isin(0, 2),
        )
        return let(
            F.filter(transform(rows, parse_row), lambda row: row.isNotNull()),
            lambda parsed_rows: when(
                size(parsed_rows) == 2,
                struct(parsed_rows[0].alias("fund"), parsed_rows[1].alias("category")),
            ),
        )

    return _parse_table_section(markup, table_id, parse_content)


def _parse_table_section(
    markup: ColumnOrName, table_id: str, parse_content: Callable[[Column], Column]
) -> Column:
    return let(
        find_table_by_id(markup, table_id),
        lambda table: _section(table.isNotNull(), parse_content(table)),
    )


def _section(is_present: Column, content: Column) -> Column:
    def with_state(parsed_content: Column) -> Column:
        state = (
            when(~is_present, MISSING)
            .when(parsed_content.isNull(), DAMAGED)
            .otherwise(OK)
        )
        return struct(state.alias("state"), parsed_content.alias("content"))

    return let(content, with_state)


def _extract_data_rows(markup: Column) -> Column:
    return F.filter(extract_table_cells(markup), lambda cells: size(cells) > 0)


def _all_rows_have_value(rows: Column) -> Column:
    return forall(rows, lambda cells: size(cells) >= 2)


def _extract_cell_text(cell: Column) -> Column:
    return trim_white_space(inner_text(cell))
