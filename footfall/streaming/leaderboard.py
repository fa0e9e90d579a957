"""Streaming top-N ranking of the most viewed pages per sliding window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from footfall.files import staged
from footfall.functions.events import all_not_null
from footfall.functions.times import timestamp_literal
from footfall.model import (
    ACTIVE_SLIDE,
    ACTIVE_WINDOW,
    COUNT,
    ALLOWED_LATENESS,
    TEXT,
    TIME,
    TableSpec,
    schema,
)
from footfall.operators.traffic import page_view_counts, rank_pages
from footfall.sinks.upsert import Batch, KeyedTable
from footfall.streaming.runner import QueryRunner
from footfall.streaming.windows import get_watermarked_views, restore_timestamps

TOP_PAGES = TableSpec(
    "top_pages",
    schema(
        window_start=TIME,
        window_end=TIME,
        place=IntegerType(),
        page_url=TEXT,
        view_count=COUNT,
    ),
    key=("window_start", "place"),
    update=("window_end", "page_url", "view_count"),
)


def start_leaderboard(
    runner: QueryRunner,
    messages: DataFrame,
    table: KeyedTable,
    lateness: timedelta = ALLOWED_LATENESS,
    places: int = 5,
) -> StreamingQuery:
    """Upsert the top pages per sliding window into a `TOP_PAGES` table.

    The table is keyed by window and rank, so a page that moves up overwrites the one it displaces.
    Counts only increase, so an unchanged page cannot enter the ranking. Only the stored top pages and the
    batch's updated pages need to be reranked; all other counts stay in the state store.
    """

    def rerank(updated_counts: DataFrame, batch: Batch) -> None:
        observation = Observation()
        min_start = unix_micros(F.min("window_start")).alias("oldest")
        with staged(
            rank_pages(updated_counts, "window_start", places).observe(
                observation, min_start
            )
        ) as batch_top:
            recent_top = table.read().where(
                col("window_start") >= timestamp_literal(observation.get["oldest"])
            )
            stored_top = recent_top.join(batch_top, "window_start", "left_semi")
            candidates = (
                batch_top.unionByName(stored_top)
                .groupBy("window_start", "window_end", "page_url")
                .agg(F.max("view_count").alias("view_count"))
            )
            table.upsert(rank_pages(candidates, "window_start", places), batch=batch)

    counts = page_view_counts(
        get_watermarked_views(messages, lateness).where(all_not_null("page_url")),
        ACTIVE_WINDOW,
        ACTIVE_SLIDE,
    )
    return runner.each_batch(table.spec.name, restore_timestamps(counts), rerank)
