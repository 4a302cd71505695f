"""Queryable tables in the session's catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.storage import exists, make_folder, qualify_path


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables are stored under ``location``.

    The tables are external, so a new session with an empty catalog can re-register their data.
    """

    namespace: str
    location: str

    def ensure_table(self, spark: SparkSession, name: str, schema: StructType) -> str:
        """Create the namespace and table if missing, and return the qualified table name.

        Raises ``FileExistsError`` if the name is taken by a table stored at another location.
        """
        table = f"{self.namespace}.{name}"
        root = qualify_path(spark, self.location)
        if not spark.catalog.tableExists(table):
            spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :root",
                args={"namespace": self.namespace, "root": root},
            )
            make_folder(spark, f"{root}/{name}")
            spark.catalog.createTable(table, f"{root}/{name}", "parquet", schema)
        elif (actual_location := _get_table_location(spark, table)) != f"{root}/{name}":
            raise FileExistsError(
                f"{table} is stored at {actual_location}, not under {root}. "
                "Choose another namespace, or drop that table."
            )
        return table

    def loaded_table(
        self, spark: SparkSession, name: str, schema: StructType
    ) -> DataFrame:
        """Return a previously loaded table, registering it in the session's catalog if needed."""
        if not exists(spark, f"{self.location}/{name}"):
            raise FileNotFoundError(f"{name} has not been loaded into {self.location}.")
        return spark.table(self.ensure_table(spark, name, schema))

    def rejects_path(self, name: str) -> str:
        """Return the path that stores the rows rejected while loading a table."""
        return f"{self.location}/rejected/{name}"


def _get_table_location(spark: SparkSession, table: str) -> str:
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", args={"table": table}
    )
    return qualify_path(
        spark, {row.col_name: row.data_type for row in metadata.collect()}["Location"]
    )
