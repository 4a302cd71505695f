"""Audit ``decode_workbooks`` output for data that header-based column mapping would miss."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    when,
)

from starforge.functions.nulls import fill_null, null_if_marker
from starforge.functions.text import strip
from starforge.functions.values import to_indicator
from starforge.plans.extract import SHEET_KEY
from starforge.schemas import RAW_SCHEMAS, ROW_ID, TEXT, make_schema
from starforge.session import small_frame
from starforge.sources.workbooks import is_data_row

# Headers expected from data providers: the declared columns, plus an email for students.
EXPECTED_HEADERS = {
    table: [name for name in schema.names if name != ROW_ID]
    + ["email"] * (table == "students")
    for table, schema in RAW_SCHEMAS.items()
}

_SHEET_COLUMNS = [*SHEET_KEY, "table_name"]


def stray_cells(decoded_df: DataFrame) -> DataFrame:
    """Return the cells under a blank or duplicate header, with their positions (column A is 1)."""
    return decoded_df.select(*SHEET_KEY, "row_no", inline("stray_cells"))


def audit_headers(
    decoded_df: DataFrame,
    expected_headers: Mapping[str, Sequence[str]] = EXPECTED_HEADERS,
) -> DataFrame:
    """Return a ``finding`` for each column of each sheet and for each missing expected header.

    Headers must match exactly. ``decoded_df`` is scanned more than once, so materialize it first.
    """
    expected_rows = [
        (table, header)
        for table, headers in expected_headers.items()
        for header in set(headers)
    ]
    expected_df = small_frame(
        decoded_df.sparkSession,
        expected_rows,
        make_schema(table_name=TEXT, header_text=TEXT),
    )
    sheets_df = decoded_df.filter(~is_data_row() & col("problem").isNull())
    sheets_df = sheets_df.select(*_SHEET_COLUMNS, "column_names", "first_column")
    header = col("header_text")
    column_offset = col("column_no") - col("first_column")
    finding = (
        when(strip(header) == "", "blank")
        .when(array_position("column_names", header) <= column_offset, "repeated")
        .otherwise(fill_null("finding", "unknown"))
    )
    present_df = (
        _get_used_columns(decoded_df, sheets_df)
        .withColumn("header_text", fill_null(get("column_names", column_offset), ""))
        .join(
            expected_df.withColumn("finding", lit("expected")),
            expected_df.columns,
            "left",
        )
        .select(*SHEET_KEY, "column_no", header, "table_name", finding, "filled_cells")
    )
    missing_df = (
        sheets_df.join(expected_df, "table_name")
        .filter(array_position("column_names", header) == 0)
        .select(*SHEET_KEY, lit(0), header, "table_name", lit("missing"), lit(0))
    )
    output_cols = [
        *SHEET_KEY,
        "column_no",
        "header_text",
        "table_name",
        "finding",
        "filled_cells",
    ]
    return present_df.union(missing_df).toDF(*output_cols)


def _get_used_columns(decoded_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Return each sheet column that has a header or a cell, with its ``filled_cells`` count."""
    cells_df = decoded_df.select(
        *SHEET_KEY, posexplode("cells").alias("place", "cell_text")
    )
    non_null_counts = cells_df.groupBy(*SHEET_KEY, "place").agg(
        count("cell_text").alias("filled")
    )
    header_column_counts = (
        sheets_df.select("*", posexplode("column_names").alias("place", "header"))
        .dropna(subset="header")
        .join(non_null_counts, [*SHEET_KEY, "place"], "left")
        .select(*SHEET_KEY, col("first_column") + col("place"), fill_null("filled", 0))
    )
    has_value = to_indicator(null_if_marker(col("cell_text")).isNotNull())
    column_key = [*SHEET_KEY, "column_no"]
    unmapped_counts = (
        stray_cells(decoded_df)
        .groupBy(*column_key)
        .agg(F.sum(has_value).alias("filled"))
    )
    # A column with a duplicate header has the same count in both inputs, so max deduplicates it.
    used_columns_df = (
        unmapped_counts.union(header_column_counts)
        .groupBy(*column_key)
        .agg(F.max("filled").alias("filled_cells"))
    )
    return used_columns_df.join(sheets_df, SHEET_KEY)
