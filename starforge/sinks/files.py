"""Parquet and CSV writers. Each write creates its output directory."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from starforge.sources.csv_files import CSV_OPTIONS
from starforge.storage import list_names

# Spark's CSV writer trims values by default.
CSV_WRITE_DIALECT = CSV_OPTIONS | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so read parallelism depends on the file count.
CSV_ROWS_PER_FILE = 2_000_000

# Matches what Spark writes to a table directory: part files, partitions and metadata.
_TABLE_FILE_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``. Raise if it holds non-table files."""
    for name in list_names(frame.sparkSession, path):
        if not _TABLE_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} is not a table to replace: it holds {name}.")
    return frame.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    get_overwrite_writer(frame, path).save(format="parquet")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def append_rejects(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to the next ``load`` partition and read that partition back."""
    matches = (
        re.fullmatch(r"load=(\d+)", name)
        for name in list_names(rejects.sparkSession, path)
    )
    load_number = 1 + max((int(match[1]) for match in matches if match), default=0)
    return write_parquet(rejects, f"{path}/load={load_number}")


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV with a header, preserving values exactly, including surrounding whitespace."""
    get_overwrite_writer(frame, path).options(
        **CSV_WRITE_DIALECT,
        lineSep="\n",
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
        # A null in a single-column table would otherwise become a blank line, which readers skip.
        quoteAll=len(frame.columns) == 1,
    ).save(format="csv")
