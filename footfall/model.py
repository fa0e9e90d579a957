"""The clickstream data model: event fields and types, default durations and serving tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The event types that clients send.
PAGE_VIEW = "page_view"
CLICK = "click"
SESSION_START = "session_start"
SESSION_END = "session_end"
EVENT_TYPES = (PAGE_VIEW, CLICK, SESSION_START, SESSION_END)
MARKER_TYPES = (SESSION_START, SESSION_END)

# The JSON fields of the two topics, in serialization order.
EVENT_FIELDS = ("event_time", "user_id", "page_url", "event_type")
ENRICHED_FIELDS = (*EVENT_FIELDS, "processing_time")

# Watermark, window and timeout settings for the serving tables.
ALLOWED_LATENESS = timedelta(minutes=2)
PAGE_VIEW_WINDOW = timedelta(minutes=1)
ACTIVE_WINDOW = timedelta(minutes=5)
ACTIVE_SLIDE = timedelta(minutes=1)
SESSION_TIMEOUT = timedelta(minutes=15)

# An inactivity gap longer than this starts a new visit for the user.
VISIT_GAP = timedelta(minutes=15)

# The pages of the checkout funnel.
BASKET_PAGE = "/basket"
PAYMENT_PAGE = "/pay"
CHECKOUT_PATH = ("/start", "/catalog", BASKET_PAGE, PAYMENT_PAGE)

TEXT = StringType()
TIME = TimestampType()
COUNT = LongType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LAKE_SCHEMA = schema(
    event_time=TIME, user_id=TEXT, page_url=TEXT, event_type=TEXT, event_date=TEXT
)


@dataclass(frozen=True)
class TableSpec:
    """A table with a primary key. Upserting an existing key overwrites only the `update` columns.

    The key and `required` columns are NOT NULL in the database.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    update: tuple[str, ...]
    required: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        upsert_cols = [*self.key, *self.update]
        if (
            not self.key
            or len(set(upsert_cols)) < len(upsert_cols)
            or not set(upsert_cols) <= set(self.columns)
        ):
            raise ValueError(
                f"{self.name} needs a key, and distinct key and update columns of its schema"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]

    @property
    def insert_only(self) -> list[str]:
        """The non-key columns that are set on insert and never updated."""
        return [
            name
            for name in self.columns
            if name not in self.key and name not in self.update
        ]


PAGE_VIEW_COUNTS = TableSpec(
    "page_view_counts",
    schema(window_start=TIME, window_end=TIME, page_url=TEXT, view_count=COUNT),
    key=("window_start", "page_url"),
    update=("window_end", "view_count"),
    required=("window_end",),
)
ACTIVE_USERS = TableSpec(
    "active_users",
    schema(window_start=TIME, window_end=TIME, active_user_count=COUNT),
    key=("window_start",),
    update=("window_end", "active_user_count"),
    required=("window_end",),
)
USER_SESSIONS = TableSpec(
    "user_sessions",
    schema(
        user_id=TEXT,
        session_start_time=TIME,
        session_end_time=TIME,
        session_duration_seconds=COUNT,
    ),
    key=("user_id",),
    update=("session_start_time", "session_end_time", "session_duration_seconds"),
)
SERVING_TABLES = (PAGE_VIEW_COUNTS, ACTIVE_USERS, USER_SESSIONS)
