"""Upserts and atomic overwrites for tables in plain Parquet directories."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from alertloom import folders, schemas
from alertloom.sinks.tables import empty_table, publish_atomically
from alertloom.sources.versions import (
    VERSION,
    MergeRule,
    Part,
    list_current_parts,
    next_version,
    read_parts,
)

REWRITE_BELOW_BYTES = 64 * 2**20


class VersionedTable:
    """A single-writer table that commits each change atomically as a new directory.

    Merging requires a ``rule``. Small tables are rewritten on every merge. Large tables use
    merge-on-read: deltas are stored alongside older parts and compacted once they match them in
    size, so the amortized cost of a merge is roughly proportional to its changes.
    ``read_parquet`` supports both layouts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        rule: MergeRule | None = None,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._columns = schemas.column_names(schema)
        self._rule = rule
        self._alive = ~expr(rule.removed) if rule else lit(True)
        self._written: dict[Part, folders.OwnedFolder] = {}

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if the table has not been written yet."""
        parts = list_current_parts(self._spark, self._location)
        return parts[-1].label if parts else None

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. ``prefilter`` selects the required keys before any shuffle."""
        parts = list_current_parts(self._spark, self._location)
        if not parts:
            return empty_table(self._spark, self._schema)
        rows = prefilter(self._read_parts(parts))
        if len(parts) > 1:
            rows = self._rule.combine(rows)
        return rows.filter(self._alive).select(*self._columns)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        parts = list_current_parts(self._spark, self._location)
        self._write(rows, Part(next_version(parts), 0, label), parts)

    def merge(self, changes: DataFrame, label: str) -> bool:
        """Merge ``changes`` into the table, or return False if the latest commit has this label."""
        parts = list_current_parts(self._spark, self._location)
        if parts and parts[-1].label == label:
            return False
        version = next_version(parts)
        to_compact = self._worth_rewriting(parts)
        part = Part(version, to_compact[0].first if to_compact else version, label)

        df = changes.select(*self._columns).withColumn(VERSION, lit(version))
        rows = self._rule.combine(
            df.unionByName(self._read_parts(to_compact)) if to_compact else df
        )
        # Keep tombstones as long as an older part may still contain the deleted row.
        self._write(rows.filter(self._alive) if part.first == 0 else rows, part, parts)
        return True

    def _worth_rewriting(self, parts: list[Part]) -> list[Part]:
        """Return the trailing parts to compact.

        Compaction starts at the first part that is small or no larger than all later ones combined.
        """
        locations = (folders.join_path(self._location, part.name) for part in parts)
        sizes = [
            folders.get_content_summary(self._spark, location).bytes
            for location in locations
        ]
        for index, size in enumerate(sizes):
            if size <= max(REWRITE_BELOW_BYTES, sum(sizes[index + 1 :])):
                return parts[index:]
        return []

    def _write(self, rows: DataFrame, part: Part, previous_parts: list[Part]) -> None:
        """Commit a part and delete this run's older parts that the previous version doesn't use."""
        rows = rows.select(*self._columns)
        if self._rule:
            rows = self._rule.attach(rows)
        part_dir = publish_atomically(rows, self._location, part.name)
        for stale_part in self._written.keys() - set(previous_parts):
            self._written.pop(stale_part).remove()
        self._written[part] = part_dir

    def _read_parts(self, parts: list[Part]) -> DataFrame:
        return read_parts(self._spark, self._location, self._schema, parts)


@contextmanager
def new_version(spark: SparkSession, location: str, label: str) -> Iterator[str]:
    """Yield a staging directory and, on success, commit it as the latest version at ``location``.

    A rerun atomically supersedes earlier output without deleting it. See
    ``resolve_latest_version``.
    """
    staging_dir = folders.OwnedFolder(spark, location, "_writing")
    yield staging_dir.location
    part = Part(next_version(list_current_parts(spark, location)), 0, label)
    staging_dir.rename(folders.join_path(location, part.name))
