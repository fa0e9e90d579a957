"""Aggregate expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, struct, when

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest positive count, breaking ties by the smallest value."""
    is_eligible = col(value_col).isNotNull() & (col(count_col) > 0)
    return F.min(when(is_eligible, struct((-col(count_col)).alias("rank"), value_col)))[
        value_col
    ]


def percentiles(value_col: str, percents: tuple[int, ...], suffix: str) -> list[Column]:
    """Return approximate percentile columns `p<percent>_<suffix>` from a single mergeable, bounded-size sketch."""
    sketch = percentile_approx(
        value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return [
        sketch[index].alias(f"p{percent}_{suffix}")
        for index, percent in enumerate(percents)
    ]
