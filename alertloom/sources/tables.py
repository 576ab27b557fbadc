"""Read Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from alertloom import folders, schemas
from alertloom.sources.versions import list_current_parts, read_merged

# Smaller tables are not worth the shuffle, and larger ones already have enough row groups.
MIN_SPREAD_BYTES = 256 * 2**10
MAX_SPREAD_BYTES = 256 * 2**20

# Below this size, Spark creates too few splits for the row group count to matter.
MIN_SPLIT_BYTES = 16 * 2**20

# A medium-sized table cannot saturate more cores than this, even on a large cluster.
MAX_SCAN_REPARTITIONS = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a directory."""
    return folders.join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the standard tables from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name], spread)


def read_parquet(
    spark: SparkSession, location: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table with the given schema, using the latest version if it is versioned.

    Set ``spread`` before expensive per-row processing; see ``repartition_if_few_tasks``.
    """
    match list_current_parts(spark, location):
        case [single_part]:
            location = folders.join_path(location, single_part.name)
        case [_, *_] as parts:
            return read_merged(spark, location, parts).to(StructType.fromDDL(schema))
    df = (
        spark.read.schema(schema)
        .parquet(location)
        .select(*schemas.column_names(schema))
    )
    return repartition_if_few_tasks(df, location) if spread else df


def repartition_if_few_tasks(rows: DataFrame, location: str) -> DataFrame:
    """Repartition the rows read from ``location`` if the scan would leave most cores idle.

    Each Parquet row group is read by one task, so a medium-sized table in a single file would
    otherwise be processed on one core. Large tables are returned unchanged, without a shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if folders.has_min_files(spark, location, cores):
        return rows
    size_bytes = folders.get_content_summary(spark, location).bytes
    if not MIN_SPREAD_BYTES <= size_bytes <= MAX_SPREAD_BYTES:
        return rows
    if (
        size_bytes > MIN_SPLIT_BYTES
        and 2 * _count_nonempty_scan_tasks(spark, location) > cores
    ):
        return rows
    return rows.repartition(min(cores, MAX_SCAN_REPARTITIONS))


def _count_nonempty_scan_tasks(spark: SparkSession, location: str) -> int:
    """Count the scan tasks assigned a row group. With an empty schema, only footers are read."""
    scan = (
        spark.read.schema(StructType())
        .option("recursiveFileLookup", "true")
        .parquet(location)
    )
    return scan.select(spark_partition_id()).distinct().count()
