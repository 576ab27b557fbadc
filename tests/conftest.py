import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from alertloom import folders
from tests.odd_data import write_edge_case_tables
from tests.support import simulate_executor_loss, get_physical_plan

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A fractional-hour UTC offset exposes any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        # The tests run many short jobs, for which the JVM's optimizing compiler never pays off.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and checkpoint in a list."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(dataframe_cls, "checkpoint", lambda df: df)
    return plans


@pytest.fixture
def losing_after_every_step(spark, monkeypatch):
    def with_executor_loss(method):
        def wrapper(*args):
            result = method(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for cls, name in (
        (type(spark.range(0)), "checkpoint"),
        (folders.OwnedFolder, "rename"),
    ):
        monkeypatch.setattr(cls, name, with_executor_loss(getattr(cls, name)))


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda *parts: str(tmp_path.joinpath(*parts))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
