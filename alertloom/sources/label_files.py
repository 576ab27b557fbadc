"""Ingestion of hand-labelled messages from CSV files with a header row."""

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    when,
)

from alertloom import folders, schemas
from alertloom.sinks.tables import empty_table
from alertloom.sources.versions import resolve_latest_version

# Quoted fields may span lines and escape quotes by doubling them; backslashes are literal.
_CSV_DIALECT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

_QUOTED_OR_CARRIAGE_RETURN = r'("[^"]*+")|\r(?=\n)'

# With more than 32 subdirectories, Spark lists their contents in a single parallel job.
_MIN_SHARDS = 40

# Hadoop's local file system writes a checksum per file and then rejects files edited by hand.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Defaults that the session can override. Spark's 4 MB file open cost packs so few label files
# into each task that task startup takes longer than reading them.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# The CSV parser allocates a buffer per file, one million characters by default.
_SMALL_BUFFER_CHARS = 128 * 2**10


def land_label_files(label_files: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` as one file under ``shelf=*/file_id=*`` in a new directory.

    Sharding by ``shelf`` keeps directories small, which distributes commit and listing work.
    Record separators are normalized to LF because the CSV reader expects consistent line endings
    within a file; line breaks inside quotes are preserved.
    """
    num_tasks = label_files.sparkSession.sparkContext.defaultParallelism
    num_shards = num_tasks * math.ceil(_MIN_SHARDS / num_tasks)
    files = (
        label_files.filter(col("csv_text") != "")
        .withColumn("shelf", pmod(F.hash("file_id"), lit(num_shards)))
        .repartition(num_tasks, "file_id")
        .select(
            "shelf",
            "file_id",
            regexp_replace("csv_text", _QUOTED_OR_CARRIAGE_RETURN, "$1"),
        )
    )
    files.write.options(**_NO_CHECKSUM_FILES).partitionBy("shelf", "file_id").text(
        folder
    )


def read_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all CSV records, including invalid ones, from a path or its latest version.

    Missing fields, empty fields and labels that are not 32-bit integers become null.
    ``file_id`` is parsed from the parent ``file_id=N`` directory, if any. Multi-line CSV files are
    not splittable, so ``record_no`` increases within each file. For the same reason, records are
    repartitioned across all cores when there are only a few files.
    """
    folder = resolve_latest_version(spark, folder)
    columns = schemas.column_names(schemas.LABELS)
    string_schema = ", ".join(f"{name} string" for name in columns)
    label = col("sentiment")
    # The union binds the result to the caller's session; only the scan keeps its own settings.
    records = (
        empty_table(spark, f"file_id bigint, {string_schema}")
        .union(_scan(spark, folder, string_schema))
        .withColumn("record_no", monotonically_increasing_id())
        .withColumn(
            "sentiment", when(label.rlike(r"\A[+-]?\d+\z"), label.try_cast("int"))
        )
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        records
        if folders.has_min_files(spark, folder, cores)
        else records.repartition(cores)
    )


def _scan(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the file ID and fields of every CSV record.

    The small buffer is used only for files that fit in it entirely, because the parser handles
    NUL characters and mixed line endings differently at buffer boundaries.
    """

    def read_csv(**options: int) -> DataFrame:
        reader = _small_file_reader(spark).options(**_CSV_DIALECT, **options)
        return reader.csv(folder, schema, recursiveFileLookup=True)

    file_id = regexp_extract("_metadata.file_path", r"/file_id=(-?\d+)/[^/]*\z", 1)
    columns = file_id.try_cast("bigint"), *schemas.column_names(schema)
    is_uncompressed = col("_metadata.file_name").rlike(r"\.(csv|txt)\z")
    fits_buffer = is_uncompressed & (col("_metadata.file_size") < _SMALL_BUFFER_CHARS)

    scan_df = read_csv(inputBufferSize=_SMALL_BUFFER_CHARS)
    small_files_df = scan_df.filter(fits_buffer).select(*columns)
    # Metadata filters prune the file list, so this check reads no data and each file is read once.
    if not scan_df.filter(~fits_buffer).rdd.getNumPartitions():
        return small_files_df
    return small_files_df.union(read_csv().filter(~fits_buffer).select(*columns))


def _small_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader on a cloned session, since scans resolve their config at execution time."""
    session = spark.newSession()
    for key, value in (
        _SCAN_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session.read
