"""Generate small test exports with many edge cases. All data is synthetic, including the corrupt messages."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from footfall.model import (
    ACTIVE_USERS,
    COUNT,
    ENRICHED_FIELDS,
    LAKE_SCHEMA,
    PAGE_VIEW_COUNTS,
    TEXT,
    TIME,
    USER_SESSIONS,
    schema,
)
from footfall.sources.topics import MESSAGE_SCHEMA
from tests.support import Event, create_arrow_table, at, encode_payload

_UPDATE_SCHEMA = schema(update_id=COUNT, batch_id=COUNT)
SCHEMAS = {
    "lake_events": LAKE_SCHEMA,
    "activity_messages": MESSAGE_SCHEMA,
    "enriched_messages": schema(message_id=COUNT, broker_time=TIME, value=TEXT),
    "stored_page_views": PAGE_VIEW_COUNTS.schema,
    "stored_active_users": ACTIVE_USERS.schema,
    "stored_sessions": USER_SESSIONS.schema,
    "page_view_updates": StructType([*_UPDATE_SCHEMA, *PAGE_VIEW_COUNTS.schema]),
    "active_user_updates": StructType([*_UPDATE_SCHEMA, *ACTIVE_USERS.schema]),
    "session_updates": StructType([*_UPDATE_SCHEMA, *USER_SESSIONS.schema]),
}

# Near-duplicates that must remain distinct, and strings whose code point order differs from their UTF-16 order.
USERS = ["guest"] * 5 + [None, "", "ann", "Ann", "ann ", "é", "é", "7", "x" * 600]
PAGES = ["/start", "/catalog", "/basket", "/pay"] * 5
PAGES += [
    None,
    "",
    "/Start",
    "/start ",
    '/"q"\\\t\n\x01',
    "/\U0001f600",
    "/Ａ",
    "/" + "y" * 4100,
]
EVENT_TYPES = (
    ["page_view"] * 12
    + ["session_start", "session_end", "click"] * 2
    + [None, "", "PAGE_VIEW"]
)

CORRUPT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b"not json",
    b"\xff\xfe",
    b'{"user_id": "\xc3("}',
    b'{"user_id": "cut',
    b'{"user_id": "ann"} trailing',
    b"{'user_id': 'ann'}",
    b'[{"user_id": "ann"}]',
    b'{"USER_ID": "ann", "": true, "nested": {"user_id": "inner"}, "list": [1, "2"], "price": -1.5e3}',
    b'{"event_time": "soon", "user_id": 7, "page_url": "/pay", "event_type": "page_view"}',
    b'{"event_time": 1741035600, "user_id": "ann", "page_url": "/pay", "event_type": "session_start"}',
    b'{"event_time": "2025-02-30T10:00:00Z", "user_id": "ann", "page_url": null, "event_type": "click"}',
    b'{"event_time": "2025-03-04", "user_id": "ann", "page_url": "/pay", "event_type": "page_view"}',
    b'{"event_time": "2025-03-04T01:30:00+02:00", "\\u0075ser_id": "ann", "event_type": "session\\u005fend"}',
]


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every export as Parquet. Exports missing from `tables` are written as empty tables."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    lake_rows = _generate_lake_rows(rng)
    return {
        "lake_events": lake_rows,
        "activity_messages": _generate_activity_messages(rng),
        "enriched_messages": _generate_enriched_messages(
            rng, [row[:4] for row in lake_rows]
        ),
        **_generate_serving_tables(rng),
    }


def generate_invalid_tables() -> dict[str, list[tuple]]:
    """Return non-empty tables in which almost every row is invalid."""
    now = at("10:00", "2025-03-03")
    return {
        "lake_events": [
            (None,) * 5,
            (now, None, None, None, None),
            (None, "ann", "/pay", "page_view", None),
        ],
        "activity_messages": [
            (1, now, None),
            (2, now + timedelta(days=1), b"not json"),
        ],
        "stored_sessions": [("ann", None, None, None)],
        "page_view_updates": [(1, 0, now, now, None, 1)],
        "session_updates": [(1, 0, None, now, None, 900)],
    }


def _generate_boundary_time(rng: Random, origin: datetime, minutes: int) -> datetime:
    """Return a random timestamp, usually on or near a minute boundary, to exercise ties and exact thresholds."""
    microseconds = rng.choice([0, 0, 0, 1, -1, 999, 1000, 30_500_000])
    return origin + timedelta(minutes=rng.randrange(minutes), microseconds=microseconds)


def _generate_event(rng: Random, event_time: datetime) -> Event:
    return (
        event_time if rng.random() > 0.02 else None,
        rng.choice(USERS),
        rng.choice(PAGES),
        rng.choice(EVENT_TYPES),
    )


def _generate_lake_rows(rng: Random) -> list[tuple]:
    days = [
        "1969-12-31",
        "2001-01-01",
        "2025-02-11",
        "2025-02-12",
        "2025-02-18",
        "2025-02-23",
        "2025-03-01",
    ]
    rows = [(None,) * 5] * 3
    for day in days:
        for _ in range(rng.choice([40, 300])):
            event = _generate_event(
                rng, _generate_boundary_time(rng, at("23:20", day), 80)
            )
            partition_date = rng.choices(
                [event[0] and f"{event[0]:%Y-%m-%d}", day, "", None], [20, 2, 1, 1]
            )[0]
            rows += [(*event, partition_date)] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_activity_messages(rng: Random) -> list[tuple]:
    messages = []
    for hour in (0, 2, 3, 4):
        for _ in range(120):
            broker_time = _generate_boundary_time(
                rng, at("21:50", "2025-03-03") + timedelta(hours=hour), 9
            ) + timedelta(seconds=1)
            lag = timedelta(
                minutes=rng.choice(
                    [0] * 8 + [-3, 1, 2, 3, 5, 17, 58, 60, 62, 120, 123, 182]
                ),
                seconds=1,
            )
            messages += [
                (broker_time, encode_payload(_generate_event(rng, broker_time - lag)))
            ] * rng.choice([1] * 30 + [2, 2, 20])
    messages += [(rng.choice(messages)[0], payload) for payload in CORRUPT_PAYLOADS]
    return [(3 * i, *message) for i, message in enumerate(messages)]


def _generate_enriched_messages(
    rng: Random, archived_events: Sequence[Event]
) -> list[tuple]:
    retention_start = at("23:50", "2025-02-23")
    messages = [
        (retention_start, payload)
        for payload in (None, "", "oops", '{"event_time":"2025-', "[]")
    ]
    unarchived_events = [
        _generate_event(rng, _generate_boundary_time(rng, retention_start, 90))
        for _ in range(200)
    ]
    for event in [*archived_events, *unarchived_events]:
        if rng.random() < (0.9 if event[0] and event[0] >= retention_start else 0.03):
            processing_time = max(event[0] or retention_start, retention_start)
            processing_time += timedelta(
                milliseconds=rng.choice([-1500.5, 0, 0.9, 40, 120_000, 120_001, 9e6])
            )
            fields = {
                name: value
                for name, value in zip(ENRICHED_FIELDS, (*event, processing_time))
                if value is not None
            }
            json_payload = json.dumps(
                fields, default=lambda timestamp: str(timestamp.replace(tzinfo=None))
            )
            messages += [
                (max(processing_time, retention_start), json_payload)
            ] * rng.choice([1, 1, 1, 2])
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _generate_serving_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_window(minutes: int) -> tuple[datetime, datetime]:
        window_start = at("20:00", "2025-02-02") + timedelta(minutes=rng.randrange(12))
        return window_start, window_start + timedelta(
            minutes=rng.choice([minutes, minutes, 9])
        )

    def generate_session() -> tuple:
        start_time, end_time = (
            _generate_boundary_time(rng, at("20:00", "2025-02-02"), 30)
            for _ in range(2)
        )
        return (
            rng.choice(USERS),
            start_time,
            rng.choice([end_time, None]),
            rng.randrange(-30, 901),
        )

    row_factories = (
        (
            PAGE_VIEW_COUNTS,
            "page_view",
            lambda: (*generate_window(1), rng.choice(PAGES), rng.randrange(50)),
        ),
        (ACTIVE_USERS, "active_user", lambda: (*generate_window(5), rng.randrange(50))),
        (USER_SESSIONS, "session", generate_session),
    )
    tables = {}
    for spec, entity, make_row in row_factories:
        candidate_rows = [
            (*make_row()[:-1], rng.choice([None, 1, 99])) for _ in range(14)
        ]
        rows_by_key = {
            tuple(row[spec.columns.index(name)] for name in spec.key): row
            for row in candidate_rows
        }
        tables[f"stored_{entity}s"] = [
            row for key, row in rows_by_key.items() if None not in key
        ]
        updates = [
            (update_id, rng.choice([0, 1, 2, 5, 40]), *make_row())
            for update_id in rng.sample(range(999), 30)
        ]
        tables[f"{entity}_updates"] = updates + rng.choices(updates, k=10)
    return tables
