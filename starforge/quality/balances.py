"""Control totals for reconciling each stored layer against the previous stage."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    nvl2,
    struct,
)
from pyspark.sql.types import NumericType, StructField, StructType

from starforge.functions.nulls import fill_null
from starforge.operators.tidy import quoted_col, replace_null_markers
from starforge.plans.extract import CsvExport
from starforge.schemas import LONG, TEXT, make_schema
from starforge.session import small_frame
from starforge.sources.tables import Tables

_CELL_COUNTS_SCHEMA = make_schema(
    table_name=TEXT, column_name=TEXT, value=TEXT, cells=LONG
)


def reconcile_extract(spark: SparkSession, export: CsvExport) -> DataFrame:
    """Count rows, non-null cells, distinct values and characters per raw CSV export column."""
    header_rows = []
    cell_dfs = [
        export.other_headers.select(
            "table_name", explode("headers"), lit(None), lit(0)
        ),
        export.other_cells().select("*", lit(1)),
    ]
    for table in export.declared:
        header_rows += [(table.name, header, None, 0) for header in table.headers]
        values_by_header = map_from_arrays(lit(table.headers), array("*"))
        cell_dfs.append(
            table.read(spark).select(lit(table.name), explode(values_by_header), lit(1))
        )
    return (
        _union_all([small_frame(spark, header_rows, _CELL_COUNTS_SCHEMA), *cell_dfs])
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("cells").alias("cells"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(nvl2("value", "cells", lit(0))).alias("filled_count"),
            count("value").alias("distinct_count"),
            fill_null(F.sum(length("value") * col("cells")), 0).alias("total_chars"),
        )
    )


def reconcile_clean_layer(raw_tables: Tables, clean_tables: Tables) -> DataFrame:
    """Count each table's rows before and after cleaning, and its remaining null cells."""
    count_dfs = []
    for name, clean_df in clean_tables.items():
        count_dfs.append(
            raw_tables[name].agg(
                _table_name_literal(name), count("*").alias("raw_rows")
            )
        )
        count_dfs.append(
            _count_rows_and_nulls(name, replace_null_markers(clean_df), "clean_rows")
        )
    return _combine_table_counts(count_dfs).select(
        "table_name",
        "raw_rows",
        "clean_rows",
        (col("raw_rows") - col("clean_rows")).alias("dropped_rows"),
        "null_cells",
    )


def reconcile_star(star: Tables) -> DataFrame:
    """Report each column's position, non-null count and, if numeric, sum of absolute values."""

    def build_column_stats(
        table_name: str, position: int, field: StructField
    ) -> Column:
        column = quoted_col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        abs_total = (
            fill_null(F.sum(F.abs(column).cast("double")), 0.0)
            if is_numeric
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count(column).alias("filled_count"),
            abs_total.cast("double").alias("abs_total"),
        )

    return _aggregate_per_column(star, build_column_stats)


def build_column_inventory(
    tables: Tables, declared_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Report each column's undeclared flag, non-null count and, for strings, total length."""

    def build_column_stats(
        table_name: str, position: int, field: StructField
    ) -> Column:
        column = quoted_col(field.name)
        total_chars = (
            fill_null(F.sum(length(column)), 0) if field.dataType == TEXT else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.name not in declared_schemas[table_name].names).alias(
                "is_undeclared"
            ),
            count("*").alias("row_count"),
            count(column).alias("filled_count"),
            total_chars.cast("long").alias("total_chars"),
        )

    return _aggregate_per_column(tables, build_column_stats)


def reconcile_load(loaded_tables: Tables, rejects: Tables) -> DataFrame:
    """Report each table's load order and its counts of loaded rows, null cells and rejects."""
    count_dfs = []
    for load_order, (name, df) in enumerate(loaded_tables.items(), 1):
        rejected_count = count("*").alias("rejected_rows")
        count_dfs.append(
            rejects[name].agg(
                _table_name_literal(name),
                lit(load_order).alias("load_order"),
                rejected_count,
            )
        )
        count_dfs.append(_count_rows_and_nulls(name, df, "loaded_rows"))
    return _combine_table_counts(count_dfs).select(
        "table_name", "load_order", "loaded_rows", "null_cells", "rejected_rows"
    )


def count_total_and_distinct_rows(tables: Tables, ignored_col: str) -> DataFrame:
    """Count total and distinct rows per table, excluding ``ignored_col`` from the comparison."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        projected_df = df.drop(ignored_col)
        return (
            projected_df.groupBy(*projected_df.columns)
            .count()
            .agg(
                _table_name_literal(name),
                fill_null(F.sum("count"), 0).alias("row_count"),
                count("*").alias("distinct_rows"),
            )
        )

    return _union_all(count_rows(*item) for item in tables.items())


def _aggregate_per_column(
    tables: Tables, stats_fn: Callable[[str, int, StructField], Column]
) -> DataFrame:
    """Return one row of ``stats_fn`` aggregates per column, scanning each table once."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = array(
            *(
                stats_fn(name, *indexed_field)
                for indexed_field in enumerate(df.schema, 1)
            )
        )
        return df.agg(column_stats.alias("columns")).select(
            _table_name_literal(name), inline("columns")
        )

    return _union_all(aggregate_table(*item) for item in tables.items())


def _count_rows_and_nulls(name: str, df: DataFrame, row_count_col: str) -> DataFrame:
    non_null_count = sum(count(quoted_col(column)) for column in df.columns)
    null_count = count("*") * len(df.columns) - non_null_count
    return df.agg(
        _table_name_literal(name),
        count("*").alias(row_count_col),
        null_count.alias("null_cells"),
    )


def _combine_table_counts(count_dfs: list[DataFrame]) -> DataFrame:
    """Merge the single-row aggregates into one row per table."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name != "table_name"
    ]
    return unioned_df.groupBy("table_name").agg(*agg_exprs)


def _table_name_literal(name: str) -> Column:
    return lit(name).alias("table_name")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
