"""Rate-limited stream readers, and streaming queries that can be stopped and resumed."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alertloom import folders, schemas
from alertloom.sinks.tables import publish_atomically
from alertloom.sinks.versioned_table import VersionedTable
from alertloom.sources.kafka import KafkaTopic, as_bus_records
from alertloom.sources.tables import repartition_if_few_tasks
from alertloom.sources.versions import list_current_parts
from alertloom.streaming.portions import (
    UNLIMITED_ROWS,
    FILE_COLUMN,
    ChunkCheckpoint,
    Chunk,
    split_into_chunks,
)

BatchHandler = Callable[[DataFrame, str], object]

# Defaults that let state grow beyond executor memory. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, the file source skips new files dated more than a week before the newest one.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# How often a query polls its relay folder.
_POLL_INTERVAL = "100 milliseconds"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limits for a stream.

    With ``interval_seconds``, a job triggers a batch at that interval until stopped; otherwise it
    processes the available data and exits. ``max_records`` limits the records per batch, and
    ``max_files`` the files read from a folder per trigger. All may change between restarts.
    """

    max_records: int | None = None
    interval_seconds: float | None = None
    max_files: int = 2_000


CATCH_UP = Pace()


class StreamJob:
    """Manages a job's streaming queries, which share one root checkpoint folder."""

    def __init__(self, spark: SparkSession, checkpoint: str, pace: Pace):
        self.spark = spark
        self._checkpoint = checkpoint
        self._pace = pace
        self._queries: list[StreamingQuery] = []
        self._stopped = threading.Event()
        self._relay = folders.join_path(checkpoint, "relay")
        self._bus_to_relay: str | None = None

    def follow_bus(self, name: str, location: str, handler: BatchHandler) -> None:
        """Stream a folder or ``kafka://host:port/topic`` to ``handler``, as in ``start``."""
        if KafkaTopic.at(location):
            self.start(name, self.read_bus(location), handler)
        else:
            self.follow_folder(
                name, location, schemas.BUS_RECORDS, handler, schemas.SENDING_ORDER
            )

    def follow_folder(
        self,
        name: str,
        location: str,
        schema: str,
        handler: BatchHandler,
        order_by: Sequence[str] = (),
    ) -> None:
        """Stream a folder to ``handler``, as in ``start``, in batches of at most ``max_records``.

        No data is copied. Files that arrive together are ordered by their minimum ``order_by``
        values. When the limit changes, only a batch interrupted by a stop keeps its original size.
        """
        max_records, stream_id = self._pace.max_records, self._stream_id(name)
        chunk_checkpoint = ChunkCheckpoint(
            self.spark, folders.join_path(self._checkpoint, name, "portion")
        )
        next_trigger_at = 0.0

        def process_chunk(chunk: Chunk, chunk_df: DataFrame) -> None:
            chunk_checkpoint.move_to(chunk)
            handler(chunk_df, f"{stream_id}-{chunk.batch_no:08d}-{chunk.start}")
            chunk_checkpoint.move_to(chunk._replace(start=chunk.end))

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            nonlocal next_trigger_at
            resume_from, full_range = chunk_checkpoint.resume(batch_no), Chunk(
                batch_no, 0, UNLIMITED_ROWS
            )
            if resume_from == full_range or not (max_records or resume_from.end):
                process_chunk(full_range, batch.drop(FILE_COLUMN))
                return
            with closing(
                split_into_chunks(
                    batch, schema, order_by, resume_from, max_records or UNLIMITED_ROWS
                )
            ) as chunks:
                for chunk, chunk_df in chunks:
                    if self._stopped.wait(next_trigger_at - time.monotonic()):
                        raise InterruptedError(
                            "the job was stopped between two batches"
                        )
                    next_trigger_at = time.monotonic() + (
                        self._pace.interval_seconds or 0
                    )
                    process_chunk(chunk, chunk_df)

        file_stream = self._files(location, schema).withColumn(
            FILE_COLUMN, col("_metadata.file_path")
        )
        df = (
            file_stream.select(FILE_COLUMN, *order_by)
            if max_records
            else self._spread(file_stream, location)
        )
        self._launch(name, df.writeStream.foreachBatch(process_batch))

    def read_bus(self, location: str) -> DataFrame:
        """Read a bus from its earliest record, as a stream for the next ``start`` call.

        A stateful query can only read whole files, so with ``max_records`` a folder's records are
        staged in a relay folder one batch at a time. The route (relay or direct) is fixed on the
        first run, because switching would reprocess old records as new.
        """
        if topic := KafkaTopic.at(location):
            parallelism = self.spark.sparkContext.defaultParallelism
            options = topic.read_options(self._pace.max_records, parallelism)
            return as_bus_records(
                self.spark.readStream.format("kafka").options(**options).load()
            )
        max_records = self._pace.max_records
        if (
            self.remembered("bus-route", lambda: "relay" if max_records else "direct")
            == "relay"
        ):
            folders.make_folder(self.spark, self._relay)
            self._bus_to_relay, location = location, self._relay
        elif max_records:
            raise ValueError(
                "this job began without max_records; cap it with max_files instead"
            )
        return self.read_folder(location, schemas.BUS_RECORDS)

    def read_folder(self, location: str, schema: str) -> DataFrame:
        """Recursively read existing and new Parquet files under ``location`` as a stream."""
        return self._spread(self._files(location, schema), location)

    def start(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Start a query that calls ``handler`` with each batch of ``df`` and its label.

        Without a trigger interval, this blocks until the available data has been processed.

        A retried batch has the same rows and label. Labels are otherwise unique, even across jobs
        with different checkpoints, so sinks can use them for idempotent writes.
        """
        stream_id = self._stream_id(name)

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            handler(batch, f"{stream_id}-{batch_no:08d}")

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self._bus_to_relay:
            self._feed(
                f"{name}-relay",
                self._begin(name, writer.trigger(processingTime=_POLL_INTERVAL)),
            )
        else:
            self._launch(name, writer)

    def remembered(self, name: str, value_factory: Callable[[], str]) -> str:
        """Return a value that is computed on the first run and checkpointed across restarts."""
        folder = folders.join_path(self._checkpoint, name)
        if not folders.count_entries(self.spark, folder):
            folders.make_folder(self.spark, folders.join_path(folder, value_factory()))
        return folders.list_names(self.spark, folder)[0]

    def wait(self) -> None:
        """Block until the job terminates. If one query fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        except StreamingQueryException:
            if not self._stopped.is_set():
                raise
        finally:
            self.stop()

    def process_available(self) -> None:
        """Block until a running job has processed all available data."""
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job. Starting it again with the same checkpoint resumes it."""
        self._stopped.set()
        for query in self._queries:
            query.stop()

    def _stream_id(self, name: str) -> str:
        return self.remembered(f"{name}/stream-id", lambda: uuid.uuid4().hex[:12])

    def _files(self, location: str, schema: str) -> DataFrame:
        if list_current_parts(self.spark, location):
            raise ValueError(
                f"{location} is rewritten in versions, so a stream cannot follow it"
            )
        reader = self.spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS)
        return reader.option("maxFilesPerTrigger", self._pace.max_files).parquet(
            location
        )

    def _spread(self, df: DataFrame, location: str) -> DataFrame:
        """Repartition catch-up runs only, as current files do not predict future batch sizes."""
        return (
            df
            if self._pace.interval_seconds is not None
            else repartition_if_few_tasks(df, location)
        )

    def _feed(self, name: str, query: StreamingQuery) -> None:
        """Stage each size-limited batch in the relay folder and wait for ``query`` to consume it."""
        bus, self._bus_to_relay, staged_batches = self._bus_to_relay, None, []

        def relay_batch(batch: DataFrame, label: str) -> None:
            # Keep each batch until the next one starts, so that a retry can be detected.
            while staged_batches:
                staged_batches.pop().remove()
            if not folders.exists(self.spark, folders.join_path(self._relay, label)):
                staged_batches.append(publish_atomically(batch, self._relay, label))
            # The first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError("the job was stopped within a batch")

        try:
            self.follow_bus(name, bus, relay_batch)
        finally:
            if self._pace.interval_seconds is None:
                query.stop()

    def _begin(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        with _temporary_session_defaults(self.spark, _STATE_SETTINGS):
            query = writer.start(
                checkpointLocation=folders.join_path(self._checkpoint, name)
            )
        self._queries.append(query)
        return query

    def _launch(self, name: str, writer: DataStreamWriter) -> None:
        interval = self._pace.interval_seconds
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{interval * 1000:.0f} milliseconds"
            )
        query = self._begin(name, writer)
        if interval is None:
            query.awaitTermination()


def require_same_stream(table: VersionedTable, label: str) -> None:
    """Refuse to add to counts that a job with another checkpoint began, as they would double."""
    last_label = table.last_label()
    if (
        last_label is not None
        and last_label.partition("-")[0] != label.partition("-")[0]
    ):
        raise ValueError(
            "the table was filled under another checkpoint; use that or a new table"
        )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset keys only temporarily, since a query copies the config at start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
