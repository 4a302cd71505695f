"""Counts of the rows dropped by each cleaning rule."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, lit, when

from starforge.plans.cleaners import CLEANERS, DUPLICATE_KEY, DUPLICATE_ROW
from starforge.sources.tables import Tables
from starforge.storage import stage_in_small_tasks


def count_dropped_rows_by_rule(raw_tables: Tables) -> DataFrame:
    """Count input and dropped rows per table and rule, numbering the rules in execution order.

    Counts are collected through a callback in the cleaners, so the audit stays in sync with them.
    """
    count_dfs = [
        count_df
        for table in raw_tables
        for count_df in _count_remaining_rows(table, raw_tables[table])
    ]
    rows_in = lag("rows_left").over(Window.partitionBy("table_name").orderBy("rule_no"))
    is_dedup_rule = col("rule_name").isin(DUPLICATE_KEY, DUPLICATE_ROW)
    dropped_counts = (
        reduce(DataFrame.union, count_dfs)
        .toDF("table_name", "rule_name", "rule_no", "rows_left")
        .select(
            "table_name",
            "rule_name",
            when(is_dedup_rule, "repeat").otherwise("invalid").alias("rule_kind"),
            "rule_no",
            rows_in.alias("rows_in"),
            (rows_in - col("rows_left")).alias("dropped_rows"),
        )
        .filter(col("rule_no") > 0)
    )
    return stage_in_small_tasks(dropped_counts, "losses")


def _count_remaining_rows(table: str, raw_df: DataFrame) -> list[DataFrame]:
    """Return the row count of the raw table, followed by the count after each rule."""
    count_dfs = []

    def record_count(rule: str, df: DataFrame) -> DataFrame:
        count_dfs.append(df.agg(lit(table), lit(rule), lit(len(count_dfs)), count("*")))
        return df

    CLEANERS[table](record_count("raw", raw_df), record_count)
    return count_dfs
