"""Decoding and quarantining, the first step of jobs that must account for every bus record."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from alertloom import schemas
from alertloom.operators.messages import (
    filter_accepted,
    decode_records,
    filter_rejected,
)
from alertloom.operators.preprocessing import KEPT, Preprocessor
from alertloom.scaling.reuse import cached
from alertloom.sinks.append_table import AppendTable


@contextmanager
def good_messages(
    batch: DataFrame,
    quarantine: str,
    label: str,
    needs_id: bool = False,
    preprocessor: Preprocessor | None = None,
) -> Iterator[DataFrame]:
    """Quarantine a batch's invalid records and yield the valid, decoded messages.

    Records dropped by ``preprocessor`` are also quarantined, with the outcome as the reason, and
    the rest get the cleaned text. The batch is decoded only once. After validation, only rejected
    records retain their payload.
    """
    decoded = decode_records(batch, needs_id).drop("key_text")
    if preprocessor:
        cache_context = preprocessor.judge(
            decoded, "text", reused_as=_apply_cleaning_outcome
        )
    else:
        cache_context = cached(_keep_payload_if_rejected(decoded))
    with cache_context as records:
        quarantine_table = AppendTable(
            batch.sparkSession, quarantine, schemas.REJECTED_RECORDS
        )
        quarantine_table.append(filter_rejected(records), label)
        yield filter_accepted(records).drop("payload")


def _apply_cleaning_outcome(judged: DataFrame) -> DataFrame:
    status = col("status")
    outcome = col("outcome")
    final_status = when((status == "ok") & (outcome != KEPT), outcome).otherwise(status)
    records = judged.withColumns({"status": final_status, "text": col("clean_text")})
    return _keep_payload_if_rejected(records.drop("outcome", "clean_text"))


def _keep_payload_if_rejected(records: DataFrame) -> DataFrame:
    return records.withColumn("payload", when(col("status") != "ok", col("payload")))
