"""Incrementally apply corrected records to a stored star schema, keeping surrogate keys stable.

A single corrected rating changes the deviation of every response in its course, so the fact table
is recomputed as counted rows and diffed against the stored one. Only the differences are written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, struct
from pyspark.sql.types import StructType

from starforge.operators.copies import (
    CHUNK_COL,
    CHUNK_ROWS,
    COPIES_COL,
    with_unit_counts,
    split_into_chunks,
)
from starforge.operators.dedupe import keep_last
from starforge.operators.joins import skew_join
from starforge.operators.numbering import expand_with_ids
from starforge.plans.dimensions import (
    SOURCE_TABLES,
    build_admission_date_keys,
    extract_date_parts,
    build_dimension,
)
from starforge.plans.fact import FACT_ID, build_counted_fact
from starforge.plans.incremental import DateDimension
from starforge.schemas import (
    BOOLEAN,
    DOUBLE,
    FACT_TABLE,
    LONG,
    STAR_SCHEMAS,
    make_schema,
)
from starforge.session import run_concurrently
from starforge.sinks.files import write_parquet
from starforge.sinks.merge_table import MergeOnReadTable
from starforge.sources.tables import LazyTables, Tables
from starforge.storage import stage

# Measures are rounded to this many decimal places for comparison.
MEASURE_DIGITS = 9

_VALUE_SCHEMA = STAR_SCHEMAS[FACT_TABLE][1:]
# copy_no distinguishes duplicate rows. Rows are soft-deleted so that keys are never reused.
_STORED_FACT_SCHEMA = StructType(
    [*STAR_SCHEMAS[FACT_TABLE], *make_schema(copy_no=LONG, deleted=BOOLEAN)]
)


class IncrementalStarSchema:
    """A star schema under ``folder``, with each update's change log in ``changes/<version>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._dates = DateDimension(spark, f"{folder}/date_keys")
        keep_latest = partial(keep_last, keys=[FACT_ID], order="deleted")
        self._fact = MergeOnReadTable(
            spark, f"{folder}/{FACT_TABLE}", _STORED_FACT_SCHEMA, keep_latest
        )

    def update(self, clean: Tables) -> DataFrame:
        """Sync the star schema with ``clean``, dimensions first, and return the change log.

        The log contains each distinct fact row whose count changed, with ``copies_before`` and
        ``copies_after``. An interrupted update is safe to retry.
        """
        self._dates.add(clean["students"], "admission_date")
        date_keys = self._dates.read().select(
            "date_id", col("calendar_date").alias("admission_date")
        )
        dimensions = {name: build_dimension(clean, name) for name in SOURCE_TABLES}
        dimensions["dim_date"] = extract_date_parts(date_keys)
        run_concurrently(
            self._spark, lambda name: self._store(dimensions[name], name), dimensions
        )

        current = self._current_rows()
        version = self._fact.next_version()
        desired = _remap_date_keys(
            build_counted_fact(clean), clean["students"], date_keys
        )
        changes = self._store(_diff_row_counts(current, desired), f"changes/{version}")
        if not changes.isEmpty():
            max_id = self._fact.unmerged().agg(F.max(FACT_ID)).first()[0] or 0
            inserts = _build_rows_to_insert(changes, max_id + 1).withColumn(
                "deleted", lit(False)
            )
            deletes = _get_rows_to_delete(current, changes).withColumn(
                "deleted", lit(True)
            )
            self._fact.commit(inserts.unionByName(deletes), version)
        return changes

    def tables(self) -> Tables:
        """Return the current state of the five dimensions and the fact table."""

        def read_table(name: str) -> DataFrame:
            if name == FACT_TABLE:
                return self._current_rows().drop("copy_no")
            return self._spark.read.parquet(f"{self._folder}/{name}")

        return LazyTables(STAR_SCHEMAS, read_table)

    def _current_rows(self) -> DataFrame:
        rows = self._fact.unmerged()
        return rows.join(rows.filter("deleted").select(FACT_ID), FACT_ID, "anti").drop(
            "deleted"
        )

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        return write_parquet(df, f"{self._folder}/{name}")


def _remap_date_keys(
    counted_fact: DataFrame, students: DataFrame, date_keys: DataFrame
) -> DataFrame:
    """Replace freshly built date keys with the stored ones. There is one key per calendar day."""
    stored_keys = date_keys.withColumnRenamed("date_id", "issued_id")
    key_mapping = broadcast(
        build_admission_date_keys(students).join(stored_keys, "admission_date")
    )
    return counted_fact.join(key_mapping, "date_id", "left").withColumn(
        "date_id", col("issued_id")
    )


def _with_row_identity(df: DataFrame) -> DataFrame:
    """Add an ``identity`` struct for comparing fact rows. Struct comparison is null-safe."""
    value_cols = (
        (
            F.round(field.name, MEASURE_DIGITS).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in _VALUE_SCHEMA
    )
    return df.withColumn("identity", struct(*value_cols))


def _diff_row_counts(current: DataFrame, desired: DataFrame) -> DataFrame:
    before = current.select(
        *_VALUE_SCHEMA.names, lit(1).alias("before"), lit(0).alias("after")
    )
    after = desired.select(*_VALUE_SCHEMA.names, lit(0), COPIES_COL)
    value_cols = (
        (F.min(field.name) if field.dataType == DOUBLE else col("identity")[field.name])
        for field in _VALUE_SCHEMA
    )
    return (
        _with_row_identity(before.union(after))
        .groupBy("identity")
        .agg(*value_cols, F.sum("before"), F.sum("after"))
        .drop("identity")
        .toDF(*_VALUE_SCHEMA.names, "copies_before", "copies_after")
        .filter(col("copies_before") != col("copies_after"))
    )


def _get_rows_to_delete(current: DataFrame, changes: DataFrame) -> DataFrame:
    decreases = changes.filter(col("copies_after") < col("copies_before"))
    target_counts = _with_row_identity(decreases).select("identity", "copies_after")
    joined = skew_join(_with_row_identity(current), target_counts, ["identity"])
    return joined.filter(col("copy_no") > col("copies_after")).select(*current.columns)


def _build_rows_to_insert(changes: DataFrame, first_id: int) -> DataFrame:
    deltas = changes.withColumn(COPIES_COL, col("copies_after") - col("copies_before"))
    offset = col("copies_before") + col(CHUNK_COL) * CHUNK_ROWS
    new_rows = (
        split_into_chunks(deltas.filter(col(COPIES_COL) > 0))
        .repartition(*_VALUE_SCHEMA.names, CHUNK_COL)
        .withColumn("copy_no", explode(sequence(offset + 1, offset + col(COPIES_COL))))
    )
    staged = stage(
        with_unit_counts(new_rows, *_VALUE_SCHEMA.names, "copy_no"), "new-fact-rows"
    )
    return expand_with_ids(staged, FACT_ID, first_id)
