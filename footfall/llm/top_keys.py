"""Select a table's most frequent keys, capped so that the result is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

_BINS_PER_DOUBLING = 8


def most_frequent(df: DataFrame, frequency_col: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest positive `frequency_col`, keeping only whole frequency bins.

    Unlike a sort and limit, no single task has to process all of these rows: only a histogram of about 500
    log-scale bins is collected.
    """
    frequency_bin = floor(log2(frequency_col) * _BINS_PER_DOUBLING)
    for bin_index, row_count in sorted(
        df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return df.where(frequency_bin > bin_index)
    return df
