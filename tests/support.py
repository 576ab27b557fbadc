"""Helpers for building test tables and comparing results against SQL or Python references."""

import math
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertloom import schemas
from alertloom.plans.statements import expand_chains, load_statement
from alertloom.sources.tables import table_path


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, **tables):
    """Write all standard tables to the folder as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(expand_chains(sql)).to_arrow_table().to_pylist()


def run_reference_query(data_dir, name):
    """Run the named query's reference SQL in DuckDB and return the rows."""
    return run_sql(data_dir, load_statement(name))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles with a floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_timestamps, collect_rows(r)), key=_row_sort_key)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, job):
    """Run a job and return Spark's metrics for each of its stages.

    Long sessions evict skipped stages from the status store first, so only those may be missing.
    """
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    status_store = context.statusStore()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    jobs = map(status_store.job, range(first_job_id, scheduler.nextJobId()))
    n_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert n_completed == sum(job_data.numCompletedStages() for job_data in jobs)
    return stages


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when their executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _normalize_timestamps(row):
    return {
        name: (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )
        for name, value in row.items()
    }


def _row_sort_key(row):
    """Return a sort key with doubles last, so rounding errors do not change how rows are paired."""

    def is_inexact(value):
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    values = [row[name] for name in sorted(row)]
    exact = [repr(value) for value in values if not is_inexact(value)]
    return exact, [repr(value) for value in values if is_inexact(value)]


def _is_close(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[name], b[name]) for name in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
