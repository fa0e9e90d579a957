from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from footfall.llm.scratch import ScratchSpace
from footfall.session import settings


@pytest.fixture(params=["broadcast", "routed"])
def any_table_size(request, spark):
    """Run a test twice: with the default broadcast threshold, and with tables treated as too large to broadcast."""
    with settings(
        spark,
        {"spark.footfall.maxBroadcastBytes": "0"} if request.param == "routed" else {},
    ):
        yield


@pytest.fixture
def watch_tables(monkeypatch):
    """Spy on scratch table writes with a given label, recording `callback(df, written_df)` for each."""

    def watch(target_label: str, callback: Callable) -> list:
        results, original_table = [], ScratchSpace.table

        def table_spy(scratch, df, label, **options):
            written_df = original_table(scratch, df, label, **options)
            if label == target_label:
                results.append(callback(df, written_df))
            return written_df

        monkeypatch.setattr(ScratchSpace, "table", table_spy)
        return results

    return watch


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run `func(session, case)` for all cases concurrently, since Spark scheduling overhead dominates each run."""

    def run(func: Callable, cases: Iterable[Hashable]) -> dict[Hashable, Future]:
        with ThreadPoolExecutor() as pool:
            return {case: pool.submit(func, spark.newSession(), case) for case in cases}

    return run
