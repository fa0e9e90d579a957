"""Convert between topic messages and typed events, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, inline, struct, to_json

from footfall.functions.payloads import json_fields, may_contain
from footfall.functions.times import date_key, parse_time, format_time
from footfall.model import ENRICHED_FIELDS, EVENT_FIELDS

# The event timestamp format used by clients.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def prefilter_messages(messages: DataFrame, *values: str) -> DataFrame:
    """Drop messages in which no field can equal one of `values`, without parsing them.

    False positives are possible, so apply this before decoding and still apply the exact filter afterwards.
    """
    return messages.where(may_contain(col("value"), values))


def _decode(
    messages: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    # Catalyst inlines a projection's expressions into every filter it pushes down, which would parse a message
    # once per predicate. Pushdown stops at generators, so each step ends in one.
    parsed = messages.select(*keep, json_fields(col("value"), fields).alias("fields"))
    raw_fields = parsed.select(*keep, inline(array("fields")))
    typed_cols = [
        parse_time(col(name)).alias(name) if name.endswith("_time") else name
        for name in fields
    ]
    return raw_fields.select(*keep, inline(array(struct(*typed_cols))))


def decode_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a row with the `keep` columns, the four event fields and `event_date`.

    Malformed messages are not dropped and do not fail the job. Unparseable values become null.
    """
    return _decode(messages, EVENT_FIELDS, keep).withColumn(
        "event_date", date_key("event_time")
    )


def decode_enriched(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each enriched message into a row with the `keep` columns, the event fields and `processing_time`."""
    return _decode(messages, ENRICHED_FIELDS, keep)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events in the client JSON format, omitting null fields. The inverse of `decode_events`."""
    return events.select(
        to_json(struct(*EVENT_FIELDS), _JSON_TIMESTAMP_OPTIONS).alias("value")
    )


def enrich(
    events: DataFrame, processing_time: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize events for the enriched topic, adding `processing_time` (by default the batch's wall-clock time)."""
    timestamp = current_timestamp() if processing_time is None else processing_time
    formatted = events.withColumns(
        {
            "event_time": format_time("event_time"),
            "processing_time": format_time(timestamp),
        }
    )
    return formatted.select(*keep, to_json(struct(*ENRICHED_FIELDS)).alias("value"))
