"""The nested fund record schema, and transformations that flatten and encode fund records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import NumericType

from flintmill.operators.cleaning import fill_missing_with_zero
from flintmill.operators.indexing import StringDictionary, index_strings
from flintmill.operators.reshaping import (
    flatten_nested,
    map_to_struct,
    infer_map_fields,
    find_matching_columns,
)

HORIZONS = ("1y", "3y", "5y", "7y", "10y")
RISK_MEASURES = ("mean", "std_dev", "sharpe", "sortino", "beta", "alpha")
LABEL_COLUMNS = (
    "category",
    "category_code",
    "fund_house",
    "risk",
    "risk_grade",
    "return_grade",
)

_NUMERIC_FIELD_GROUPS = {
    "fund_growth": HORIZONS,
    "cat_growth": HORIZONS,
    "fund_risk": RISK_MEASURES,
    "category_risk": RISK_MEASURES,
}
_RETURNS_SCHEMA = (
    "struct<" + ", ".join(f"`{horizon}`: double" for horizon in HORIZONS) + ">"
)
_RISK_SCHEMA = (
    "struct<" + ", ".join(f"{measure}: double" for measure in RISK_MEASURES) + ">"
)

# A record is keyed by record_id or, if it was extracted from a listing, by page_id and row_no.
RECORD_ID_COLUMNS = ("record_id", "page_id", "row_no")
RECORD_SCHEMA = f"""
    record_id bigint, page_id bigint, row_no int, run_date date,
    name string, link string, rating bigint, category string, category_code string,
    asset_value bigint, expense_ratio double,
    fund_house string, risk string, risk_grade string, return_grade string,
    fund_growth {_RETURNS_SCHEMA}, cat_growth {_RETURNS_SCHEMA},
    credit_rating map<string, double>, top_holdings array<string>,
    fund_risk {_RISK_SCHEMA}, category_risk {_RISK_SCHEMA},
    damaged boolean
"""


def flatten_funds(records: DataFrame) -> DataFrame:
    """Flatten nested fields and the AAA and AA shares into columns, filling missing numeric values with 0.

    Nested fields are returned in their declared order, regardless of their order in the input.
    """
    ordered_structs = {
        group: struct(*[f"{group}.`{name}`" for name in names])
        for group, names in _NUMERIC_FIELD_GROUPS.items()
    }
    flattened = flatten_nested(
        map_to_struct(
            records.withColumns(ordered_structs),
            "credit_rating",
            {"AAA": "aaa", "AA": "aa"},
        )
    )
    return fill_missing_with_zero(flattened, get_measure_columns(flattened))


def get_measure_columns(funds: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding record identifiers."""
    return [
        column
        for column in find_matching_columns(funds, NumericType)
        if column not in RECORD_ID_COLUMNS
    ]


def pivot_credit_grades(records: DataFrame) -> DataFrame:
    """Pivot the credit shares into one column per grade found in the data, filling missing shares with 0."""
    shares = records.select("record_id", "run_date", "name", "credit_rating")
    grades = infer_map_fields(shares, "credit_rating")
    return fill_missing_with_zero(
        flatten_nested(map_to_struct(shares, "credit_rating", grades))
    )


def fit_label_indexes(funds: DataFrame) -> StringDictionary:
    """Fit string-to-index dictionaries for the six categorical columns, treating null as ''."""
    return index_strings(funds.fillna("", list(LABEL_COLUMNS)), LABEL_COLUMNS)


def add_label_indexes(funds: DataFrame, dictionary: StringDictionary) -> DataFrame:
    """Add ``<column>_index`` for each of the six categorical columns, preserving nulls in the source columns."""
    backup_to_original = {f"_{column}": column for column in LABEL_COLUMNS}
    with_backups = funds.withColumns(
        {backup: funds[column] for backup, column in backup_to_original.items()}
    )
    encoded = dictionary.encode(with_backups.fillna("", list(LABEL_COLUMNS)))
    return encoded.drop(*LABEL_COLUMNS).withColumnsRenamed(backup_to_original)
