"""Split the files of a micro-batch into chunks with a maximum number of records.

A file stream cannot read part of a file, so the files are read in place by row range, and the
range in progress is stored under the checkpoint directory.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from alertloom import folders
from alertloom.scaling.reuse import cached

FILE_COLUMN = "_file"

# Sentinel end offset for a chunk that covers a whole batch without counting its rows.
UNLIMITED_ROWS = 2**63 - 1


class Chunk(NamedTuple):
    """The row range ``[start, end)`` over a batch's concatenated files."""

    batch_no: int
    start: int
    end: int


class ChunkCheckpoint:
    """Stores the current chunk as a folder's only subdirectory name; an empty range means done."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def resume(self, batch_no: int) -> Chunk:
        """Return the batch's checkpointed chunk, or an empty chunk at row 0 if there is none."""
        for name in folders.list_names(self._spark, self._folder):
            if (chunk := Chunk(*map(int, name.split("-")))).batch_no == batch_no:
                return chunk
        return Chunk(batch_no, 0, 0)

    def move_to(self, chunk: Chunk) -> None:
        """Atomically record ``chunk`` as the current chunk."""
        target = folders.join_path(self._folder, "-".join(map(str, chunk)))
        match folders.list_names(self._spark, self._folder):
            case []:
                folders.make_folder(self._spark, target)
            case [name] if folders.join_path(self._folder, name) != target:
                folders.rename(
                    self._spark, folders.join_path(self._folder, name), target
                )


def split_into_chunks(
    batch: DataFrame,
    schema: str,
    order_by: Sequence[str],
    resume_from: Chunk,
    max_rows: int,
) -> Iterator[tuple[Chunk, DataFrame]]:
    """Yield ``resume_from`` if it is unfinished, then the rest in chunks of up to ``max_rows``.

    ``batch`` needs only ``FILE_COLUMN`` and the ``order_by`` columns, whose minimum values
    determine the file order. A file that extends past the end of a chunk stays cached until the
    next such file replaces it.
    """
    spark = batch.sparkSession
    files = _files_in_order(batch, order_by)
    offsets = list(accumulate((row_count for _, row_count in files), initial=0))

    def read_files(*paths: str) -> DataFrame:
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*paths).withColumn("_row", col("_metadata.row_index"))

    start = resume_from.start
    end = resume_from.end
    cached_files = {}
    with ExitStack() as cache_stack:
        while start < offsets[-1]:
            end = end if end > start else min(start + max_rows, offsets[-1])
            whole_files, slices = [], []
            for (path, row_count), offset in zip(files, offsets, strict=False):
                if start <= offset and offset + row_count <= end:
                    whole_files.append(path)
                elif start < offset + row_count and offset < end:
                    if offset + row_count > end and path not in cached_files:
                        cache_stack.close()
                        cached_files = {
                            path: cache_stack.enter_context(cached(read_files(path)))
                        }
                    df = (
                        cached_files[path] if path in cached_files else read_files(path)
                    )
                    slices.append(
                        df.filter(col("_row").between(start - offset, end - offset - 1))
                    )
            df = reduce(
                DataFrame.union,
                [*slices, read_files(*whole_files)] if whole_files else slices,
            )
            yield Chunk(resume_from.batch_no, start, end), df.drop("_row")
            start = end


def _files_in_order(batch: DataFrame, order_by: Sequence[str]) -> list[tuple[str, int]]:
    """Return each file's glob-escaped path and row count, sorted by minimum ``order_by`` value."""
    file_stats = batch.groupBy(FILE_COLUMN).agg(
        count("*"), F.min(struct(*order_by, FILE_COLUMN)).alias("least")
    )
    return [
        (re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)), row_count)
        for uri, row_count in file_stats.orderBy("least").drop("least").collect()
    ]
