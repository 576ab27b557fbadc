"""Kafka backend for the message bus. Requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_SCHEME = "kafka://"

_KAFKA_TO_BUS_COLUMNS = {
    "key": "record_key",
    "value": "payload",
    "topic": "topic",
    "partition": "partition_no",
    "offset": "offset_no",
    "timestamp": "sent_at",
    "timestampType": "timestamp_type",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, addressed as ``kafka://host:port[,host:port]/topic``."""

    servers: str
    name: str

    @classmethod
    def at(cls, location: str) -> Self | None:
        """Parse a Kafka URL, or return None if the location is a directory."""
        if not location.startswith(_SCHEME):
            return None
        servers, _, name = location.removeprefix(_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {_SCHEME}host:port/topic, got {location}")
        return cls(servers, name)

    def read_options(
        self, max_records: int | None, min_partitions: int
    ) -> dict[str, str]:
        """Return options to read from the earliest offsets, splitting large partitions up."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(min_partitions),
        }
        if max_records:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return options

    def write_options(self) -> dict[str, str]:
        """Return writer options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }


def as_bus_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the bus table schema."""
    return kafka_df.select(
        *(col(old).alias(new) for old, new in _KAFKA_TO_BUS_COLUMNS.items())
    )
