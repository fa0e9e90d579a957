"""Shared upsert logic for keyed tables: batch identification, deduplication by key and write metrics."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit, when

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import all_not_null
from footfall.model import TableSpec
from footfall.operators.groups import latest_values

logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A micro-batch identifier. Numbering restarts with each new checkpoint, so `stream` identifies the checkpoint."""

    stream: str
    number: int


class UpsertReport(NamedTuple):
    """The number of keys written by an upsert and the number of rows skipped because of a null key column."""

    written: int
    skipped: int


class KeyedTable(ABC):
    """A table with one row per key."""

    spec: TableSpec

    def upsert(
        self,
        updates_df: DataFrame,
        order_by: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> UpsertReport:
        """Insert new keys and update existing ones. The operation is atomic and idempotent.

        If `updates_df` can contain duplicate keys, `order_by` must list the columns that determine the latest
        row. Rows with a null key column are skipped and counted. Errors always propagate to the caller.
        """
        spec = self.spec
        has_valid_key = all_not_null(*self.spec.key)
        if order_by:
            value_cols = [name for name in spec.columns if name not in spec.key]
            agg_exprs = latest_values(value_cols, order_by, keep_first=spec.insert_only)
            updates_df = updates_df.groupBy(*spec.key).agg(
                *agg_exprs, count("*").alias("_rows")
            )
        else:
            updates_df = updates_df.withColumn("_rows", lit(1))
        # Collect the counts during the write to avoid a second pass over the batch.
        observation = Observation()
        observed_df = updates_df.observe(
            observation,
            count_if(has_valid_key).alias("written"),
            sum_or_zero(when(~has_valid_key, col("_rows"))).alias("skipped"),
        )
        typed_cols = [col(column.name).cast(column.dataType) for column in spec.schema]
        self._apply(observed_df.where(has_valid_key).select(*typed_cols), batch)
        report = UpsertReport(**observation.get)
        log_label = f"batch {batch.number}" if batch else "upsert"
        logger.info(
            "%s, %s: %d rows written, %d with a null key skipped",
            spec.name,
            log_label,
            *report,
        )
        return report

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def _apply(self, df: DataFrame, batch: Batch | None) -> None:
        """Evaluate `df` exactly once and merge it atomically. Its keys are unique and non-null."""
