"""Match misspelt place names by exact edit distance, without an all-pairs comparison.

Each known name is split into ``PARTS`` parts. Two edits affect at most two of them, so the rest
appear unchanged in the misspelling, shifted by any preceding insertions and deletions. Names are
indexed by one signature per combination of intact parts, and each misspelling probes the index
once per edit pattern. Levenshtein distance is computed only for candidates from this equi-join.
"""

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    posexplode,
    struct,
    substr,
    when,
    xxhash64,
)

from alertloom.operators.geocoding import Gazetteer, unresolved_posts
from alertloom.scaling.joins import lookup_join, measure_table_bytes
from alertloom.scaling.reuse import materialize

MAX_EDITS = 2
PARTS = 5
_MIN_INTACT_PARTS = PARTS - MAX_EDITS


class SpellingIndex:
    """Fuzzy-match index over a gazetteer's ``names``, built once and reused across lookups."""

    def __init__(self, names: DataFrame, gazetteer: Gazetteer):
        self._names = names
        self._gazetteer = gazetteer
        unshifted_patterns = [
            pattern
            for pattern in _edit_patterns()
            if not any(pattern[_MIN_INTACT_PARTS:])
        ]
        signatures = _with_signatures(names.select("name"), "name", unshifted_patterns)
        self._filed = materialize(signatures.drop("pattern_no"))
        self._bytes = measure_table_bytes(self._filed)

    def closest(self, spellings: DataFrame, column: str) -> DataFrame:
        """Return the closest name's ``edits`` and ``entry`` per distinct spelling, or nulls."""
        # Spark sizes tasks by input bytes, but each spelling explodes into dozens of probes.
        num_partitions = spellings.sparkSession.sparkContext.defaultParallelism
        distinct_spellings = (
            spellings.select(column).distinct().repartition(num_partitions)
        )
        probes = _with_signatures(distinct_spellings, column, _edit_patterns())

        # Keep the first probe even if it is unmatched, so that every spelling has a row.
        candidates = (
            lookup_join(probes, self._filed, ["signature"], "left", self._bytes)
            .filter(col("name").isNotNull() | (col("pattern_no") == 0))
            .select(
                column, "name", levenshtein(column, "name", MAX_EDITS).alias("edits")
            )
        )
        match = when(col("edits") >= 0, struct("edits", "entry"))
        return (
            self._gazetteer.join(candidates, self._names, ["name"], "left")
            .groupBy(column)
            .agg(F.min(match).alias("best"))
            .select(column, "best.*")
        )


def locate_misspelt(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Match each unresolved place line to the closest gazetteer entry within two edits."""
    unresolved = unresolved_posts(posts, gazetteer).select(col("name").alias("place"))
    spelling_index = SpellingIndex(gazetteer.names(), gazetteer)
    matched = spelling_index.closest(unresolved.filter(col("place") != ""), "place")
    return matched.select(
        "place",
        "edits",
        "entry.place_id",
        coalesce("entry.lat", lit(0.0)).alias("lat"),
        coalesce("entry.lng", lit(0.0)).alias("lng"),
    )


def _edit_patterns() -> list[tuple[int, ...]]:
    """Enumerate all edit patterns as (intact parts..., their shifts..., length delta)."""
    patterns = set()
    for edited in combinations(range(PARTS), MAX_EDITS):
        intact = [part for part in range(PARTS) if part not in edited]
        for length_deltas in product(
            range(-MAX_EDITS, MAX_EDITS + 1), repeat=MAX_EDITS
        ):
            if sum(map(abs, length_deltas)) <= MAX_EDITS:
                part_deltas = list(zip(edited, length_deltas, strict=True))
                shifts = [
                    sum(delta for i, delta in part_deltas if i < part)
                    for part in intact
                ]
                patterns.add((*intact, *shifts, sum(length_deltas)))
    return sorted(patterns)


def _with_signatures(
    df: DataFrame, column: str, patterns: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per text and pattern, with a hash of the original length and intact parts."""
    pattern_array = from_json(lit(json.dumps(patterns)), "array<array<int>>")
    pattern = col("pattern")
    original_length = col("text_length") - pattern[2 * _MIN_INTACT_PARTS]

    def extract_intact_part(position: int) -> list[Column]:
        part = pattern[position]
        shift = pattern[_MIN_INTACT_PARTS + position]
        start, end = (
            floor(boundary * original_length / PARTS) for boundary in (part, part + 1)
        )
        return [part, substr(column, start + shift + 1, end - start)]

    hash_inputs = [
        expr
        for position in range(_MIN_INTACT_PARTS)
        for expr in extract_intact_part(position)
    ]
    signature = xxhash64(original_length, *hash_inputs).alias("signature")
    return (
        df.withColumn("text_length", length(column))
        .select("*", posexplode(pattern_array).alias("pattern_no", "pattern"))
        .select(*df.columns, "pattern_no", signature)
    )
