"""Quarantine sink that separates invalid messages from accepted events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from footfall.model import EVENT_FIELDS


class ValidationResult(NamedTuple):
    """Accepted events, and quarantined messages with their raw payload and rejection reason."""

    accepted: DataFrame
    quarantined: DataFrame


def write_validated_messages(validated_df: DataFrame, path: str) -> ValidationResult:
    """Write validated messages to the `verdict=accepted` and `verdict=quarantined` partitions of a new path.

    Quarantined messages keep their raw payload and rejection reason. A single write produces both partitions, so
    each message is parsed once and lands in exactly one of them. Returns both partitions, read back from `path`.
    """
    is_valid = col("reason").isNull()
    output_df = validated_df.select(
        "message_id",
        "broker_time",
        *(when(is_valid, col(name)).alias(name) for name in EVENT_FIELDS),
        when(~is_valid, col("value")).alias("value"),
        "reason",
        when(is_valid, "accepted").otherwise("quarantined").alias("verdict"),
    )
    output_df.write.partitionBy("verdict").parquet(path)
    written_df = output_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return ValidationResult(
        written_df.where(col("verdict") == "accepted").select(
            "message_id", "broker_time", *EVENT_FIELDS
        ),
        written_df.where(col("verdict") == "quarantined").select(
            "message_id", "broker_time", "value", "reason"
        ),
    )
