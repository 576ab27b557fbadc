"""Geocode free-form addresses with house numbers, reversed intersections, city names or typos."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    split,
    struct,
    substring_index,
    when,
)

from alertloom.functions.addresses import (
    INTERSECTION_SEPARATOR,
    address_words,
    swap_intersection_streets,
)
from alertloom.functions.geo import haversine_meters
from alertloom.operators.geocoding import Gazetteer, NameFinder
from alertloom.operators.spelling import SpellingIndex
from alertloom.scaling.joins import lookup_join, salted_join
from alertloom.scaling.reuse import materialize, stored

# Match methods by descending confidence. 'street' matches only the street and uses its center.
METHODS = ("exact", "reworded", "misspelt", "contained", "street")
UNRESOLVED = "unresolved"

# A fuzzy match requires at least this many characters per unit of edit distance.
_LETTERS_PER_EDIT = 6

_CLAUSE_END = r"[,:;(|]|\. | - "


class FreeFormGazetteer(Gazetteer):
    """A gazetteer that falls back to fuzzy matching when a place line has no exact match.

    Matching runs once per distinct line, so the input must be a static table or a micro-batch.
    """

    # Each intersection is indexed under both street orders.
    _ENTRY_GROWTH = 2 * Gazetteer._ENTRY_GROWTH

    def __init__(self, places: DataFrame):
        super().__init__(places)
        self._addresses = materialize(
            _with_reversed_intersections(self.names(address_words))
        )
        self._streets = materialize(self._street_middles().toDF("reading", "entry"))
        self._spellings = SpellingIndex(self._addresses, self)
        self._finder = NameFinder(self._addresses, self)
        self._keep = materialize

    @contextmanager
    def for_one_batch(self) -> Iterator[None]:
        """Scope lookups to one batch, releasing their intermediate results on exit.

        Uses ``stored`` instead of caching because nested caches slow down query planning.
        """
        with ExitStack() as stack:
            self._keep = lambda df: stack.enter_context(stored(df))
            try:
                yield
            finally:
                self._keep = materialize

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the ``entry`` for each row's ``name`` (null if unmatched) and its match ``method``."""
        lines = self._keep(super().look_up(df.groupBy("name").count()))
        fuzzy_matches = self._guess(lines.filter(col("entry").isNull()))

        match_rank = when(col("entry").isNotNull(), 0).otherwise(col("guess.looseness"))
        match_cols = {
            "method": coalesce(get(lit(list(METHODS)), match_rank), lit(UNRESOLVED)),
            "entry": coalesce("entry", "guess.entry"),
        }
        resolved = self._keep(
            lines.join(fuzzy_matches, "name", "left")
            .withColumns(match_cols)
            .drop("guess")
        )
        return lookup_join(df, resolved, ["name"], "left", rows_per_key="count").drop(
            "count"
        )

    def _guess(self, unmatched: DataFrame) -> DataFrame:
        """Return each line's best candidate match as ``guess``, omitting lines with no match."""
        candidates = self.join(
            _address_candidates(unmatched), self._streets, ["reading"], "left"
        )
        street_matches = candidates.filter(col("entry").isNotNull()).select(
            "*", _method_rank("street")
        )
        remaining = candidates.filter(col("entry").isNull()).drop("entry")

        texts = remaining.select("reading").distinct()
        phrase_matches = self._finder.longest(texts, "reading", "reading").select(
            "*", _method_rank("contained")
        )
        match_rank = when(col("edits") == 0, _method_rank("reworded")).otherwise(
            _method_rank("misspelt")
        )
        spelling_matches = (
            self._spellings.closest(texts, "reading")
            .filter(col("edits") * _LETTERS_PER_EDIT <= length("reading"))
            .withColumn("looseness", match_rank)
        )
        matches = spelling_matches.unionByName(phrase_matches, allowMissingColumns=True)
        return (
            salted_join(remaining, matches, ["reading"])
            .unionByName(street_matches, allowMissingColumns=True)
            .groupBy("name")
            .agg(F.min(struct("looseness", "edits", "entry")).alias("guess"))
        )

    def _street_middles(self) -> DataFrame:
        """Return the ``entry`` nearest the median position of each street's intersections."""
        intersections = self._addresses.filter(
            col("name").contains(INTERSECTION_SEPARATOR)
        ).select(
            substring_index("name", INTERSECTION_SEPARATOR, 1).alias("street"), "entry"
        )
        medians = intersections.groupBy("street").agg(
            *(
                percentile_approx(f"entry.{axis}", 0.5).alias(axis)
                for axis in ("lat", "lng")
            )
        )
        distance = haversine_meters(*map(col, ("lat", "lng", "entry.lat", "entry.lng")))
        nearest = min_by("entry", struct(distance, "entry")).alias("entry")
        return (
            self.join(intersections, medians, ["street"]).groupBy("street").agg(nearest)
        )


def _method_rank(method: str) -> Column:
    return lit(METHODS.index(method)).alias("looseness")


def _address_candidates(lines: DataFrame) -> DataFrame:
    """Normalize each line and its clauses as addresses; splitting removes cities and preambles."""
    clauses = array_union(array("name"), split("name", _CLAUSE_END))
    exploded = lines.select("name", explode(clauses).alias("clause"))
    return exploded.select("name", address_words(col("clause")).alias("reading"))


def _with_reversed_intersections(names: DataFrame) -> DataFrame:
    """Add each intersection with its streets swapped; existing names take precedence."""
    variants = array("name", swap_intersection_streets(col("name")))
    return (
        names.select("entry", posexplode(variants).alias("reversed", "name"))
        .groupBy("name")
        .agg(min_by("entry", struct("reversed", "entry")).alias("entry"))
    )
