"""Registry of all named queries, used by the CLI and by tests that cover every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from alertloom.plans import (
    archive,
    dashboard,
    index,
    ingest,
    live,
    places,
    scoring,
    training,
    wording,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        archive,
        places,
        wording,
        training,
        scoring,
        index,
        dashboard,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
