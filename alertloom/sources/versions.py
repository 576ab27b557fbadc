"""Resolve and read the directories that make up a versioned table's current snapshot."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from alertloom import folders

VERSION = "table_version"

_PART_NAME = re.compile(r"v(\d{8,})-(\d{8,})-(.+)")
_RULE = "merge_rule"


class Part(NamedTuple):
    """A directory holding the compacted changes of versions ``first`` through ``last``."""

    last: int
    first: int
    label: str

    @property
    def name(self) -> str:
        """The part's directory name under the table root."""
        return f"v{self.last:08d}-{self.first:08d}-{self.label}"


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key merge. Stored with the data so any reader can apply it.

    ``totals`` maps column names to SQL aggregates. Other columns come from the latest row, ordered
    by ``newest_by``. Merged rows that match the SQL predicate ``removed`` are deleted.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = (VERSION,)
    totals: Mapping[str, str] = field(default_factory=dict)
    removed: str = "false"

    @classmethod
    def stored_in(cls, df: DataFrame) -> Self:
        """Load the rule that ``attach`` stored in the schema metadata."""
        return cls(**json.loads(df.schema[0].metadata[_RULE]))

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with this rule in its schema metadata, which Parquet preserves."""
        return df.withMetadata(df.columns[0], {_RULE: json.dumps(asdict(self))})

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key, retaining tombstones."""
        aggregates = [F.expr(expr).alias(name) for name, expr in self.totals.items()]
        value_columns = df.drop(*self.keys, *self.totals, VERSION).columns
        if not value_columns:
            return df.groupBy(*self.keys).agg(*aggregates)
        latest_values = max_by(struct(*value_columns), struct(*self.newest_by)).alias(
            "newest"
        )
        merged_df = df.groupBy(*self.keys).agg(latest_values, *aggregates)
        return merged_df.select(*self.keys, "newest.*", *self.totals)


def list_stored_parts(spark: SparkSession, location: str) -> list[Part]:
    """List all parts of a table, including superseded ones, oldest first."""
    matches = map(_PART_NAME.fullmatch, folders.list_names(spark, location, "v[0-9]*"))
    return sorted(
        Part(int(match[1]), int(match[2]), match[3]) for match in matches if match
    )


def list_current_parts(spark: SparkSession, location: str) -> list[Part]:
    """List the parts covering each version exactly once, oldest first. Empty if unversioned."""
    current_parts: list[Part] = []
    for part in reversed(list_stored_parts(spark, location)):
        if not current_parts or part.last < current_parts[0].first:
            current_parts.insert(0, part)
    return current_parts


def next_version(parts: Sequence[Part]) -> int:
    """Return the next version number after the current parts."""
    return parts[-1].last + 1 if parts else 0


def resolve_latest_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest version, or ``location`` itself if it is unversioned."""
    parts = list_current_parts(spark, location)
    return folders.join_path(location, parts[-1].name) if parts else location


def read_parts(
    spark: SparkSession, location: str, schema: str, parts: Sequence[Part]
) -> DataFrame:
    """Union one or more parts without merging, tagging each row with its part's ``VERSION``."""

    def read_part(part: Part) -> DataFrame:
        df = spark.read.schema(schema).parquet(folders.join_path(location, part.name))
        return df.withColumn(VERSION, lit(part.last))

    return reduce(DataFrame.unionByName, map(read_part, parts))


def read_merged(spark: SparkSession, location: str, parts: Sequence[Part]) -> DataFrame:
    """Read the current snapshot of a multi-part table by applying its stored merge rule."""
    latest_part_df = spark.read.parquet(folders.join_path(location, parts[-1].name))
    rule = MergeRule.stored_in(latest_part_df)
    merged_df = rule.combine(
        read_parts(spark, location, latest_part_df.schema.toDDL(), parts)
    )
    return merged_df.filter(~F.expr(rule.removed))
