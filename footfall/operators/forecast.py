"""Seasonal forecasting of hourly page views."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    median,
    percentile,
    posexplode,
    weekday,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import is_view
from footfall.functions.times import (
    DAY,
    HOUR,
    bucket,
    bucket_start,
    floor_time,
    shift,
    utc_date,
    utc_hour,
)

# The age at which a day has about a quarter of yesterday's weight. Weights never decay to zero.
_DECAY_DAYS = 56
_WEIGHT_STEPS = 10**6
# Weekdays below roughly this share of total weight (e.g. seen only through clock skew) shrink to the overall median.
_SHRINKAGE = 0.01


def forecast_views(
    events: DataFrame, start: datetime, horizon: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return actual and forecast views for each hour of the `horizon` beginning at `start`.

    The forecast is the weekday's total times the hour's share of daily views, both estimated as weighted
    medians over all complete days before `start` so that one-off spikes are not projected forward. A day's
    weight decays with age and scales with its view count, capped at the median day's count: outages are
    downweighted, and traffic spikes weigh no more than a normal day.
    """
    origin = lit(start)
    event_time = col("event_time")
    hour_start = col("hour_start")
    first_day = floor_time(origin, DAY)
    hourly_views = materialize(
        events.where(is_view() & (event_time < shift(origin, horizon)))
        .groupBy(floor_time(event_time, HOUR).alias("hour_start"))
        .agg(count("*").alias("views")),
        "hourly-views",
    )
    hourly_sums = [
        sum_or_zero(when(col("hour") == hour, col("views"))) for hour in range(24)
    ]
    daily_views = (
        hourly_views.where(hour_start < first_day)
        .withColumn("hour", utc_hour(hour_start))
        .groupBy(utc_date(hour_start).alias("day"))
        .agg(F.sum("views").alias("total"), array(*hourly_sums).alias("by_hour"))
    )
    recency_weight = (1 + datediff(utc_date(first_day), "day") / _DECAY_DAYS) ** -2
    volume_weight = least(
        col("total") / daily_views.agg(median("total")).scalar(), lit(1.0)
    )
    daily_views = daily_views.withColumn(
        "weight", ceil(_WEIGHT_STEPS * recency_weight * volume_weight)
    )

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("weight"))

    total = col("total")
    weight = col("weekday_weight")
    prior_weight = col("day_weight") * _SHRINKAGE
    weekday_profile = daily_views.groupBy(weekday("day").alias("weekday")).agg(
        weighted_median(total).alias("weekday_total"),
        F.sum("weight").alias("weekday_weight"),
    )
    hourly_profile = (
        daily_views.select(
            "total", "weight", posexplode("by_hour").alias("hour", "views")
        )
        .groupBy("hour")
        .agg(
            weighted_median(col("views") / total).alias("share"),
            weighted_median(total).alias("day_total"),
            F.sum("weight").alias("day_weight"),
        )
    )
    smoothed_total = (
        weight * col("weekday_total") + prior_weight * col("day_total")
    ) / (weight + prior_weight)
    forecast = coalesce(smoothed_total, "day_total") * col("share")
    return (
        events.sparkSession.range(0, horizon // HOUR, numPartitions=1)
        .select(
            bucket_start(bucket(origin, HOUR) + col("id"), HOUR).alias("hour_start")
        )
        .withColumns(
            {"hour": utc_hour(hour_start), "weekday": weekday(utc_date(hour_start))}
        )
        .join(hourly_views, "hour_start", "left")
        .join(hourly_profile, "hour", "left")
        .join(weekday_profile, "weekday", "left")
        .select(
            "hour_start",
            col("views").alias("actual_views"),
            forecast.alias("forecast_views"),
        )
        .fillna(0)
    )
