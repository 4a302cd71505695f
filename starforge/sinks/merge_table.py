"""A merge-on-read Parquet table that accepts changes without rewriting existing files."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.session import small_frame
from starforge.sinks.files import write_parquet
from starforge.storage import get_folder_size, list_names, write_marker

_CHANGES = "changes"
_SNAPSHOT = "snapshot"

# (version, kind), where kind is _CHANGES or _SNAPSHOT.
Commit = tuple[int, str]


@dataclass(frozen=True)
class MergeOnReadTable:
    """Versioned change directories, which ``merge`` combines into the current rows at read time.

    A directory is committed once its marker exists and is then immutable, so an interrupted write
    leaves the previous state readable. Only one writer at a time is supported. Without ``merge``,
    the table is append-only. ``layout`` arranges the rows before each write.

    Every ``weigh_every`` versions, the table is compacted into a new snapshot if the changes are
    at least as large as the last one. Reads start from the latest snapshot. This keeps write
    amplification low over the table's lifetime. For append-only tables, compaction combines the
    small files of many commits into a few.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    weigh_every: int = 16
    layout: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.merge(self.unmerged()) if self.merge else self.unmerged()

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the stored rows of versions below ``before``, so callers can filter pre-merge."""
        return self._scan(self._in_force(before))

    def commit(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``changes`` as ``version`` (by default the next one) and return the stored rows.

        Commits are idempotent: an existing version is unchanged, so a stream can replay a batch.
        """
        if version is None:
            version = self.next_version()
        if (version, _CHANGES) in self._commits():
            # Force evaluation: a stateful stream only commits its state when the batch is computed.
            changes.write.format("noop").mode("overwrite").save()
        else:
            self._write(changes, version, _CHANGES)
            if (version + 1) % self.weigh_every == 0 and self._outgrown():
                self._write(self.read(), version, _SNAPSHOT)
        return self._scan([(version, _CHANGES)])

    def next_version(self) -> int:
        """Return the version of the next commit, or 0 for a new table."""
        commits = self._commits()
        return commits[-1][0] + 1 if commits else 0

    def _in_force(self, before: int | None = None) -> list[Commit]:
        commits = [
            commit for commit in self._commits() if before is None or commit[0] < before
        ]
        snapshot_index = max(
            (i for i, (_, kind) in enumerate(commits) if kind == _SNAPSHOT), default=0
        )
        return commits[snapshot_index:]

    def _outgrown(self) -> bool:
        bytes_by_kind = Counter()
        for version, kind in self._in_force():
            bytes_by_kind[kind] += get_folder_size(
                self.spark, f"{self.path}/{_format_commit_name(version, kind)}"
            )
        return bytes_by_kind[_CHANGES] >= bytes_by_kind[_SNAPSHOT]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return small_frame(self.spark, [], self.schema)
        paths = [f"{self.path}/{_format_commit_name(*commit)}" for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.select(*self.schema.names)
        output_df = self.layout(df) if self.layout else df
        write_parquet(output_df, f"{self.path}/{_format_commit_name(version, kind)}")
        write_marker(
            self.spark, f"{self.path}/_commits/{_format_commit_name(version, kind)}"
        )

    def _commits(self) -> list[Commit]:
        markers = (
            name.split("-") for name in list_names(self.spark, f"{self.path}/_commits")
        )
        return [(int(version), kind) for version, kind in markers]


def _format_commit_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"
