"""Tests for message decoding, encoding and validation. The corrupt payloads are synthetic."""

import json
from datetime import UTC, datetime
from time import monotonic

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.operators.codec import (
    decode_enriched,
    decode_events,
    encode_events,
    enrich,
    prefilter_messages,
)
from footfall.operators.validation import build_field_inventory, validate
from footfall.sinks.quarantine import write_validated_messages
from tests.support import (
    assert_rows,
    at,
    click,
    create_events_df,
    messages,
    encode_payload,
    view,
)

DAY = "2024-01-01"
NULL_ROW = (None,) * 5


def test_decodes_message_to_typed_event(spark):
    payload = b'{"event_time":"2024-01-01T10:00:05.120000Z","user_id":"u1","page_url":"/home","event_type":"click"}'
    assert_rows(
        decode_events(messages(spark, payload)),
        [(at("10:00:05.12"), "u1", "/home", "click", DAY)],
    )


@pytest.mark.parametrize(
    ("text", "clock"),
    [
        ("2024-01-01T12:00:05+02:00", "10:00:05"),
        ("2023-12-31T23:30:00-01:00", "00:30"),
        ("2024-01-01 10:00:05.5", "10:00:05.5"),
        ("2024-01-01T10:00:05.123456789Z", "10:00:05.123456"),
        ("2024-01-01T10:00", "10:00"),
        ("2024-01-01T10:00Z", "10:00"),
        ("2024-01-01T10:00+01:00", "09:00"),
        ("2024-01-01", "00:00"),
    ],
)
def test_parses_iso_timestamps_to_utc(spark, text, clock):
    payload = json.dumps({"event_time": text}).encode()
    assert_rows(
        decode_events(messages(spark, payload)), [(at(clock), None, None, None, DAY)]
    )


def test_invalid_timestamp_preserves_other_fields(spark):
    invalid_timestamps = [
        "soon",
        "now",
        "",
        "1704103205",
        1704103205,
        "2024",
        "10:00:05",
        "2024-02-30",
        "2024-01-01T25:00:00Z",
    ]
    payloads = (
        json.dumps({"event_time": timestamp, "user_id": "u"}).encode()
        for timestamp in invalid_timestamps
    )
    assert_rows(
        decode_events(messages(spark, *payloads)),
        [(None, "u", None, None, None)] * len(invalid_timestamps),
    )


def test_invalid_payloads_decode_to_null_rows(spark):
    payloads = [
        None,
        b"",
        b"oops",
        b"null",
        b"{}",
        b'[{"user_id":"u"}]',
        b'{"user_id":"u"',
        b'{"USER_ID":"u"}',
    ]
    payloads += [
        b'{"user_id":"u"} x',
        b'{"user_id":"u"},{"user_id":"v"}',
        b"{'user_id':'u'}",
        b'{"user_id":"\xff"}',
    ]
    assert_rows(decode_events(messages(spark, *payloads)), [NULL_ROW] * len(payloads))


def test_rejects_json_with_trailing_array_terminator(spark):
    suffixes = [
        b",{}]",
        b",null] junk",
        b"]",
        b',{"event_time":""}]',
        b',{"end":null}]',
    ]
    messages_df = messages(
        spark, *(encode_payload(view("10:00")) + suffix for suffix in suffixes)
    )
    assert_rows(decode_events(messages_df), [NULL_ROW] * len(suffixes))
    assert_rows(
        validate(messages_df).select("reason"), [("not_object",)] * len(suffixes)
    )
    assert_rows(build_field_inventory(messages_df), [])


@pytest.mark.parametrize(
    ("sent", "user"),
    [
        (b'{"user_id": 7, "extra": 1}', "7"),
        (b'{"user_id": true}', "true"),
        (b'{"user_id": {"a":[1]}}', '{"a":[1]}'),
        (b'{"user_id": " \\u00e9\\n"}', " é\n"),
        (b'{"user_id": "first", "user_id": "last"}', "last"),
        (b'{"user_id": "first", "user_id": null}', None),
    ],
)
def test_decodes_field_values_as_strings(spark, sent, user):
    assert_rows(decode_events(messages(spark, sent)).select("user_id"), [(user,)])


def test_prefilter_keeps_unicode_escaped_matches(spark):
    messages_df = messages(
        spark,
        encode_payload(view("10:00")),
        encode_payload(click("10:00")),
        b'{"event_type":"page\\u005fview"}',
        None,
    )
    assert_rows(
        prefilter_messages(messages_df, "page_view").select("message_id"), [(0,), (2,)]
    )


def test_enriched_messages_use_fixed_json_format(spark):
    decoded_df = decode_events(
        messages(
            spark, encode_payload(click("10:00:05.12", '/"\\\n\x1fé', "")), b"oops"
        )
    )
    expected_json = (
        '{"event_time":"2024-01-01 10:00:05.12","user_id":"","page_url":"/\\"\\\\\\n\\u001Fé",'
        '"event_type":"click","processing_time":"2024-01-01 12:00:00"}'
    )
    assert_rows(
        enrich(decoded_df, lit(at("12:00"))),
        [(expected_json,), ('{"processing_time":"2024-01-01 12:00:00"}',)],
    )


texts = st.none() | st.text()
times = st.none() | st.datetimes(
    datetime(1700, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


@given(st.lists(st.tuples(times, texts, texts, texts), min_size=30))
def test_activity_and_enriched_messages_round_trip(spark, rows):
    assert_rows(
        decode_events(encode_events(create_events_df(spark, *rows))).drop("event_date"),
        rows,
    )
    assert_rows(
        decode_enriched(enrich(create_events_df(spark, *rows))).drop("processing_time"),
        rows,
    )


def test_messages_are_accepted_or_quarantined_with_raw_payload(spark, tmp_path):
    rejection_reasons = {
        None: "empty",
        b"": "empty",
        b"\xff[]": "not_object",
        b'{"event_time": null}': "missing_time",
        b'{"event_time": "soon"}': "bad_time",
        encode_payload(view("10:00", None, None)): "missing_user",
        encode_payload(view("10:00", None)): "missing_url",
        encode_payload((at("10:00"), "u", "/a", "PAGE_VIEW")): "unknown_type",
    }
    valid_event = view("10:00", "", "")
    result = write_validated_messages(
        validate(messages(spark, encode_payload(valid_event), *rejection_reasons)),
        str(tmp_path / "triage"),
    )
    assert_rows(result.accepted.drop("message_id", "broker_time"), [valid_event])
    assert_rows(result.quarantined.select("value", "reason"), rejection_reasons.items())


def test_field_inventory_detects_json_types_and_keeps_last_duplicate_key(spark):
    payloads = [
        b'{"a": "7", "b": "{x", "c\\"": "true", "d": {"a": 1}}',
        b'{"a": "x", "a": 7, "b": [], "d": null}',
        b"[1]",
    ]
    inventory_df = build_field_inventory(
        messages(spark, *payloads, b'{"user_id": false}')
    )
    expected = {
        "a": ["string", "number"],
        "b": ["string", "array"],
        'c"': ["string"],
        "d": ["object", "null"],
    }
    assert_rows(
        inventory_df.drop("first_seen", "last_seen"),
        [("user_id", "boolean", True, 1)]
        + [
            (name, json_type, False, 1)
            for name in expected
            for json_type in expected[name]
        ],
    )


def test_field_inventory_scales_to_wide_message_with_duplicate_key(spark):
    members = ",".join(f'"k{i}":1' for i in range(50_000))
    inventory_df = build_field_inventory(
        messages(spark, f'{{{members},"k0":"last"}}'.encode())
    )
    start_time = monotonic()
    assert_rows(
        inventory_df.groupBy("json_type").count(), [("number", 49_999), ("string", 1)]
    )
    assert monotonic() - start_time < 30
