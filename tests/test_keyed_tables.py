"""Tests for upserts into Parquet and an embedded database. Credentials are fake, and outages are simulated."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest

from footfall.model import COUNT, TEXT, TableSpec, schema
from footfall.plans.recovery import LAST_SESSION_UPDATES_SQL, stream_upsert_recovery
from footfall.sinks.parquet import MERGE_WIDTH, ParquetLog, ParquetTable
from footfall.sinks.upsert import Batch
from tests.support import (
    assert_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)

PAGES_SPEC = TableSpec(
    "pages", schema(url=TEXT, views=COUNT, source=TEXT), key=("url",), update=("views",)
)


@pytest.fixture
def pages(spark):
    return lambda *rows: create_df(spark, rows, PAGES_SPEC.schema)


@pytest.mark.parametrize(("crash_in", "delivered"), [(0, "001"), (1, "011")])
def test_restart_replays_only_uncommitted_batch(
    spark, odd_data, caplog, crash_in, delivered
):
    with caplog.at_level("INFO", "footfall"):
        result = stream_upsert_recovery(spark, odd_data, batches=2, crash_in=crash_in)
    assert re.findall(r"user_sessions, batch (\d)", caplog.text) == list(delivered)
    assert_rows(
        result, collect_sorted_rows(run_sql(odd_data, LAST_SESSION_UPDATES_SQL))
    )


def test_compacts_batches_into_fewer_parts(spark, tmp_path, pages):
    table = ParquetTable(spark, str(tmp_path), PAGES_SPEC)
    for batch_id in range(MERGE_WIDTH + 2):
        table.upsert(
            pages((f"/{batch_id % 2}", batch_id, str(batch_id))),
            batch=Batch("stream", batch_id),
        )
    assert_rows(table.read(), [("/0", MERGE_WIDTH, "0"), ("/1", MERGE_WIDTH + 1, "1")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_read_after_small_upserts_avoids_shuffle(spark, tmp_path, pages):
    table = ParquetTable(
        spark, str(tmp_path), replace(PAGES_SPEC, update=("views", "source"))
    )
    table.upsert(pages(("/a", 1), ("/b", 1)))
    table.upsert(pages(("/a", 2)))
    assert_rows(table.read(), [("/a", 2, None), ("/b", 1, None)])
    assert "hashpartitioning" not in get_query_plan(table.read())


def test_log_append_is_idempotent_per_batch(spark, tmp_path, pages):
    for batch_id in (0, 0, 1):
        ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema).append(
            pages(("/a", 1)), Batch("stream", batch_id)
        )
    assert ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema).read().count() == 2


def test_writer_deletes_only_its_own_parts(spark, tmp_path, pages):
    ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema).replace(pages(("/earlier", 1)))
    log = ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema, retention=timedelta(0))
    for url in ("/replaced", "/current"):
        log.replace(pages((url, 1)))
    assert_rows(
        spark.read.parquet(str(tmp_path / "part-*")).select("url"),
        [("/earlier",), ("/current",)],
    )


def test_lists_parts_from_previous_writers_after_retention_expires(
    spark, tmp_path, pages
):
    for url in ("/first", "/second", "/current"):
        ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema).replace(pages((url, 1)))
    assert ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema).expired() == []
    expired_paths = ParquetLog(
        spark, str(tmp_path), PAGES_SPEC.schema, retention=timedelta(0)
    ).expired()
    assert_rows(
        spark.read.parquet(*expired_paths).select("url"), [("/first",), ("/second",)]
    )


def test_writer_prunes_its_old_versions_and_readers_see_latest(
    spark, tmp_path, pages, monkeypatch
):
    monkeypatch.setattr("footfall.versions.VERSIONS_PER_GROUP", 2)
    first_writer, second_writer = (
        ParquetLog(spark, str(tmp_path), PAGES_SPEC.schema, retention=timedelta(0))
        for _ in range(2)
    )
    for version, writer in enumerate([first_writer] * 2 + [second_writer] * 7):
        writer.replace(pages(("/a", version)))
    assert sorted(int(file.stem) for file in tmp_path.glob("_versions/*/*.json")) == [
        0,
        1,
        2,
        3,
        8,
    ]
    assert sorted(Path(path).name[:5] for path in second_writer.expired()) == [
        "00000",
        "00000",
        "part-",
    ]
    assert_rows(first_writer.read(), [("/a", 8, None)])


@pytest.mark.parametrize(
    ("key", "update"),
    [((), ("views",)), (("url",), ("url",)), (("url",), ("unknown",))],
)
def test_table_spec_rejects_invalid_key_or_update_columns(key, update):
    with pytest.raises(ValueError):
        TableSpec("pages", PAGES_SPEC.schema, key, update)
