"""Sink for the message bus, backed by a Kafka topic or a directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from alertloom import folders
from alertloom.sinks.append_table import AppendTable
from alertloom.sources.kafka import KafkaTopic

# The bus topic that carries the alerts.
DEFAULT_TOPIC = "congestion"

# monotonically_increasing_id() stores the per-partition row number in its lower 33 bits.
ROWS_PER_TASK = 2**33


def send_records(
    messages: DataFrame, bus: str, label: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Send one null-keyed record per row. Rows must have a JSON ``payload`` and a ``sent_at``.

    Directory writes are exactly-once per batch label, preserve extra columns, and assign
    broker-style offsets that are unique within a partition and increase across batches.
    Kafka writes are at-least-once.
    """
    records = messages.withColumns(
        {
            "record_key": lit(None).cast("binary"),
            "payload": col("payload").cast("binary"),
        }
    )
    if kafka := KafkaTopic.at(bus):
        kafka_df = records.select(
            col("record_key").alias("key"), col("payload").alias("value")
        )
        kafka_df.write.format("kafka").options(**kafka.write_options()).save()
        return

    spark = records.sparkSession
    base_offset = folders.count_entries(spark, bus) * ROWS_PER_TASK
    bus_df = records.withColumns(
        {
            "topic": lit(topic),
            "partition_no": spark_partition_id(),
            "offset_no": base_offset + monotonically_increasing_id() % ROWS_PER_TASK,
            "timestamp_type": lit(0),
        }
    )
    AppendTable(spark, bus, bus_df.schema.toDDL()).append(bus_df, label)
