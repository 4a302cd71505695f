"""Write any number of tables with different schemas as CSV with headers, in a single job.

Sheet names are arbitrary user input, so names and headers are never collected to the driver.
``headers`` has one row per ``table_name``; data rows use the schema of ``decode_workbooks``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    map_from_arrays,
    md5,
    nullifzero,
    pmod,
    replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from starforge.operators.joins import skew_join
from starforge.sinks.files import get_overwrite_writer
from starforge.sources.csv_files import create_string_reader

# Longer names are truncated and suffixed with a hash to fit any file system's name length limit.
_MAX_NAME_LENGTH = 40


def write_raw_csv_tables(rows: DataFrame, headers: DataFrame, path: str) -> None:
    """Write each table to the partition ``table=<name>_raw``, with a header line in every file."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = rows.withColumn("part", pmod(F.hash("workbook_id"), lit(num_partitions)))
    cells = transform("headers", lambda header: get_cell_by_header([header]))
    file_key = ["table_name", "part"]
    data_lines = skew_join(bucketed, headers, ["table_name"]).select(
        *file_key, struct("workbook_id", "row_no").alias("place"), _to_csv_line(cells)
    )
    # Empty tables still get a file. A null "place" sorts the header before the data lines.
    default_partition = pmod(F.hash("table_name"), lit(num_partitions))
    files = (
        bucketed.select(*file_key)
        .union(headers.select("table_name", default_partition))
        .distinct()
    )
    header_lines = files.join(headers, "table_name").select(
        *file_key, lit(None), _to_csv_line("headers")
    )
    lines = data_lines.union(header_lines).withColumn("table", _partition_name())
    sorted_lines = lines.repartitionById(num_partitions, "part").sortWithinPartitions(
        "table", "place"
    )
    get_overwrite_writer(sorted_lines.select("table", "line"), path).save(
        format="text", partitionBy="table"
    )


def read_sheet_cells(headers: DataFrame, path: str) -> DataFrame:
    """Read the written cells back in long format: ``table_name``, ``column_name`` and ``value``."""
    max_columns = headers.agg(F.max(size("headers"))).first()[0] or 1
    cell_cols = [f"cell_{i}" for i in range(max_columns)]
    records = create_string_reader(headers.sparkSession, [*cell_cols, "table"]).load(
        path
    )
    with_headers = skew_join(
        records, headers.withColumn("table", _partition_name()), ["table"]
    )
    cells_by_header = map_from_arrays(
        "headers", F.slice(array(*cell_cols), 1, size("headers"))
    )
    return with_headers.select(
        "table_name", explode(cells_by_header).alias("column_name", "value")
    )


def get_cell_by_header(headers: list) -> Column:
    """Return a row's cell for the first of ``headers`` that exists in its sheet."""
    positions = [
        nullifzero(array_position("column_names", header)) for header in headers
    ]
    return try_element_at("cells", coalesce(*positions, lit(None)).cast("int"))


def _to_csv_line(values: Column | str) -> Column:
    def quote_value(value: Column) -> Column:
        quote_char = lit('"')
        return concat_ws(
            "", quote_char, replace(value, quote_char, lit('""')), quote_char
        )

    return array_join(transform(values, quote_value), ",").alias("line")


def _partition_name() -> Column:
    name = col("table_name")
    digest = when(length(name) > _MAX_NAME_LENGTH, md5(name))
    return concat_ws("_", substring(name, 1, _MAX_NAME_LENGTH), digest, lit("raw"))
