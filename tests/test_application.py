"""Tests for the application, its five outputs and its CLI. Hosts and credentials are fake, and failures are simulated."""

import gzip
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.cli import main
from footfall.operators.codec import decode_enriched
from footfall.plans.application import activity_stream_app_live
from footfall.plans.catalog import get_all_jobs
from footfall.plans.messages import DECODED_EVENTS_SQL, stream_enriched_topic
from footfall.sinks.lake import write_lake
from footfall.sources.topics import KafkaTopic
from footfall.streaming.app import ActivityApp, AppConfig
from tests.support import (
    assert_rows,
    at,
    end,
    create_events_df,
    create_df,
    encode_payload,
    collect_sorted_rows,
    run_sql,
    session,
    start,
    view,
)


def test_live_job_resumes_from_footfall_home(spark, feed, monkeypatch):
    feed.send(view("10:00"), start("10:00"), end("10:01"))
    monkeypatch.setenv("LAKE_PATH", feed.path("elsewhere"))
    with pytest.raises(ValueError, match="FOOTFALL_HOME"):
        activity_stream_app_live(spark, feed.data_dir)
    monkeypatch.setenv("FOOTFALL_HOME", feed.home)
    initial_summary = collect_sorted_rows(
        activity_stream_app_live(spark, feed.data_dir)
    )
    assert [row_count for _, row_count, *_ in initial_summary] == [6, 3, 3, 1, 1]
    assert_rows(activity_stream_app_live(spark, feed.data_dir), initial_summary)


def test_cli_lists_expired_parts(spark, tmp_path, monkeypatch, capsys):
    table = ActivityApp(spark, AppConfig(str(tmp_path))).sessions
    with monkeypatch.context() as time_patch:
        time_patch.setattr("footfall.sinks.parquet.time", Mock(time=lambda: 0.0))
        for seconds in (1, 2):
            table.replace(
                create_df(spark, [session("10:00", None, seconds)], table.spec.schema)
            )
    main(["expired", str(tmp_path)])
    assert_rows(
        spark.read.parquet(*capsys.readouterr().out.split()),
        [session("10:00", None, 1)],
    )


def test_backfill_skips_windows_starting_before_since_date(spark, tmp_path):
    app = ActivityApp(spark, AppConfig(str(tmp_path)))
    wrong_partition_row = (
        at("23:59", "2023-12-31"),
        "v",
        "/a",
        "page_view",
        "2024-01-01",
    )
    write_lake(
        create_events_df(spark, wrong_partition_row, (*view("00:01"), "2024-01-01")),
        app.lake,
    )
    main(["backfill", str(tmp_path), "--since", "2024-01-01"])
    assert_rows(app.page_views.read(), [(at("00:01"), at("00:02"), "/a", 1)])
    assert_rows(
        app.active_users.read().drop("window_end"), [(at("00:00"), 1), (at("00:01"), 1)]
    )


def test_sink_failure_stops_all_queries(spark, feed, monkeypatch):
    app = ActivityApp(spark, AppConfig(feed.home, feed.topic))
    monkeypatch.setattr(
        app.active_users, "upsert", Mock(side_effect=OSError("made-up outage"))
    )
    feed.send(view("10:00"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        app.run(every=timedelta(seconds=1))
    assert not spark.streams.active

    restarted_app = ActivityApp(spark, AppConfig(feed.home, feed.topic))
    restarted_app.run()
    assert [
        row_count for _, row_count, *_ in collect_sorted_rows(restarted_app.summary())
    ] == [5, 1, 1, 1, 0]


def test_republishes_every_message_with_batch_timestamp(spark, data_dir):
    def format_timestamp(timestamp: datetime | None) -> str | None:
        return timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")

    start_time = datetime.now(UTC).replace(microsecond=0)
    published_df = stream_enriched_topic(spark, data_dir)
    decoded_rows = collect_sorted_rows(run_sql(data_dir, DECODED_EVENTS_SQL))
    assert_rows(
        published_df.drop("processing_time"),
        [
            (format_timestamp(event_time), *fields)
            for _, event_time, *fields, _ in decoded_rows
        ],
    )
    processing_times = collect_sorted_rows(
        published_df.select("processing_time").distinct()
    )
    assert len(processing_times) == bool(decoded_rows)
    assert all(
        format_timestamp(start_time)
        <= processing_time
        <= format_timestamp(datetime.now(UTC))
        for (processing_time,) in processing_times
    )


def test_kafka_topic_reads_from_earliest_offset_and_writes_without_keys(spark):
    """Check the options passed to a mocked Kafka connector and the conversion of its records to messages."""
    topic = KafkaTopic("broker.example:9092", "clicks")
    kafka_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    records = [(partition, 5, at("10:00"), b"{}") for partition in (0, 1)]
    mock_connector = Mock()
    mock_reader_options = mock_connector.readStream.format.return_value.options
    mock_reader_options.return_value.load.return_value = create_df(
        spark, records, "partition int, offset long, timestamp timestamp, value binary"
    )
    assert_rows(
        topic.stream(mock_connector),
        [(5, at("10:00"), b"{}"), (2**48 + 5, at("10:00"), b"{}")],
    )
    mock_connector.readStream.format.assert_called_with("kafka")
    mock_reader_options.assert_called_with(
        **kafka_options, subscribe="clicks", startingOffsets="earliest"
    )

    topic.stream_writer(mock_connector)
    mock_connector.select.assert_called_with("value")
    mock_connector.select().writeStream.format().options.assert_called_with(
        **kafka_options, topic="clicks"
    )


def test_application_requires_source(spark, tmp_path):
    with pytest.raises(ValueError, match="KAFKA_BOOTSTRAP_SERVERS"):
        main(["run", str(tmp_path)])


def test_cli_runs_application_and_shows_tables(feed, capsys, caplog):
    feed.send(view("10:00", "/from-the-command-line"))
    main(["run", feed.home, "--source", feed.topic.path, "--once"])
    main(["status", feed.home])
    assert "/from-the-command-line" in capsys.readouterr().out
    assert "batch 0: 1 messages" in caplog.text


def test_application_reads_compressed_log_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/0.json.gz").write_bytes(
        gzip.compress(encode_payload(view("10:00")) + b"\n\xff corrupt\n")
    )
    main(["run", str(tmp_path / "home"), "--logs", str(tmp_path / "logs"), "--once"])
    summary_df = ActivityApp(spark, AppConfig(str(tmp_path / "home"))).summary()
    assert [row_count for _, row_count, *_ in collect_sorted_rows(summary_df)] == [
        5,
        2,
        2,
        1,
        0,
    ]


def test_cli_passes_options_to_job(spark, odd_data, tmp_path):
    main(
        [
            "job",
            "top_pages_per_day",
            odd_data,
            "--places",
            "2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).agg(F.max("place")).first()[0] == 2
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []
