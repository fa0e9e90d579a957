"""Predicates on event rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from footfall.model import (
    CLICK,
    EVENT_FIELDS,
    MARKER_TYPES,
    PAGE_VIEW,
    SESSION_END,
    SESSION_START,
)


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_blank() -> Column:
    """Check whether all event fields are null, as they are when a message fails to parse."""
    return reduce(and_, (col(name).isNull() for name in EVENT_FIELDS))


def is_view() -> Column:
    return col("event_type") == PAGE_VIEW


def is_view_of(*page_urls: str) -> Column:
    return is_view() & col("page_url").isin(*page_urls)


def is_click() -> Column:
    return col("event_type") == CLICK


def is_session_start() -> Column:
    return col("event_type") == SESSION_START


def is_end() -> Column:
    return col("event_type") == SESSION_END


def is_marker() -> Column:
    return col("event_type").isin(*MARKER_TYPES)
