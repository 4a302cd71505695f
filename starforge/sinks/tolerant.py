"""Fault-tolerant loading of CSV into a typed table, mapping columns by position.

Every record is validated first and assigned an ``outcome``. Valid records get typed values, and
rejected records keep their ``csv_text`` for review.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, to_csv, when
from pyspark.sql.types import StructType

from starforge.functions.nulls import null_if_marker
from starforge.functions.parsing import parse_as
from starforge.operators.tidy import apply_column_rules
from starforge.schemas import TEXT
from starforge.sinks.files import (
    CSV_WRITE_DIALECT,
    append_rejects,
    get_overwrite_writer,
)
from starforge.sources.csv_files import create_string_reader
from starforge.sources.csv_lines import filter_data_lines, split_fields
from starforge.storage import exists

LOADED = "loaded"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# The only values loaded as null. Other markers, such as "N/A", are treated as ordinary strings.
LOAD_NULL_MARKERS = ("", "NULL", "null")


def validate_lines(
    lines_df: DataFrame, file_name: str, schema: StructType
) -> DataFrame:
    """Validate the data lines for ``file_name`` in a batch or streaming DataFrame of CSV lines."""
    fields_df = split_fields(filter_data_lines(lines_df, file_name), schema.names)
    return _validate_records(
        fields_df, schema, col("field_count") != len(schema), {}
    ).drop("field_count")


def validate_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    extra_null_markers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate the records of CSV files with a header row. Quoted fields may span lines.

    ``extra_null_markers`` maps a column name to one additional value that loads as null.
    """
    reader = create_string_reader(spark, [*schema.names, "_misshapen"])
    fields_df = reader.option("columnNameOfCorruptRecord", "_misshapen").load(path)
    # The reader preserves the raw text only for records with the wrong field count.
    csv_text = coalesce("_misshapen", to_csv(struct(*schema.names), CSV_WRITE_DIALECT))
    records_df = fields_df.select(
        "*", col("_metadata.file_path"), csv_text.alias("csv_text")
    )
    is_malformed = col("_misshapen").isNotNull()
    return _validate_records(
        records_df, schema, is_malformed, extra_null_markers or {}
    ).drop("_misshapen")


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records with their source metadata and typed values."""
    return validated_df.filter(col("outcome") == LOADED).drop("csv_text", "outcome")


def get_rejected_records(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected records with their source metadata, CSV text and ``reason``."""
    rejected_df = validated_df.filter(col("outcome") != LOADED)
    return rejected_df.drop(*schema.names).withColumnRenamed("outcome", "reason")


def load_validated_records(
    validated_df: DataFrame, table: str, rejects_path: str, replace: bool = False
) -> DataFrame:
    """Insert the valid records into an existing table, then store and return the rejected ones.

    Rejects from earlier loads are retained until a load with ``replace`` overwrites the table.
    Rejects are counted during the write, so fully valid input is read only once.
    """
    schema = validated_df.sparkSession.table(table).schema
    observation = Observation()
    observed_df = validated_df.observe(
        observation, count_if(col("outcome") != LOADED).alias("rejects")
    )
    get_valid_records(observed_df).select(*schema.names).write.insertInto(
        table, overwrite=replace
    )
    rejected_df = get_rejected_records(validated_df, schema)
    if replace and exists(validated_df.sparkSession, rejects_path):
        empty_df = rejected_df.limit(0).withColumn("load", lit(0))
        get_overwrite_writer(empty_df, rejects_path).save(
            format="parquet", partitionBy="load"
        )
    return (
        append_rejects(rejected_df, rejects_path)
        if observation.get["rejects"]
        else rejected_df.limit(0)
    )


def _validate_records(
    fields_df: DataFrame,
    schema: StructType,
    is_malformed: Column,
    extra_null_markers: Mapping[str, str],
) -> DataFrame:
    normalized_df = apply_column_rules(
        fields_df, **dict.fromkeys(schema.names, _normalize_nulls)
    )
    for name, null_marker in extra_null_markers.items():
        normalized_df = normalized_df.replace(null_marker, None, name)
    parsed_cols, has_parse_error = [], lit(False)
    for field in schema:
        raw_col = col(field.name)
        parsed_cols.append(parse_as(raw_col, field.dataType).alias(field.name))
        if field.dataType != TEXT:
            has_parse_error |= raw_col.isNotNull() & col("_values")[field.name].isNull()
    outcome = (
        when(is_malformed, FIELD_COUNT)
        .when(has_parse_error, BAD_VALUE)
        .otherwise(LOADED)
    )
    metadata_cols = [name for name in fields_df.columns if name not in schema.names]
    return (
        normalized_df.withColumn("_values", struct(*parsed_cols))
        .withColumn("outcome", outcome)
        .withColumn("_values", when(col("outcome") == LOADED, col("_values")))
        .select(*metadata_cols, "outcome", "_values.*")
    )


def _normalize_nulls(text: Column) -> Column:
    return null_if_marker(text, LOAD_NULL_MARKERS)
