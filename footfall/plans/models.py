"""Jobs that train and apply models on historical events in the lake."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.forecast import forecast_views
from footfall.operators.propensity import predict_checkout
from footfall.operators.segments import segment_users
from footfall.operators.users import aggregate_user_activity
from footfall.sources.exports import ExportReader

# Models are trained on data before this cutoff and make predictions for the period after it.
TRAINING_END = datetime(2025, 2, 24, tzinfo=UTC)


def forecast_hourly_page_views(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Fit daily and weekly seasonality, and forecast one week of hourly page views starting at `split`."""
    return forecast_views(ExportReader(spark, data_dir).lake(), split)


def predict_session_checkout(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Train on sessions before `split` and predict, at session start, whether each later one will reach payment."""
    return predict_checkout(ExportReader(spark, data_dir).lake(), split)


def user_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Group users into segments of similar activity, from one-time visitors to the most active users."""
    return segment_users(
        aggregate_user_activity(ExportReader(spark, data_dir).lake()), segments=segments
    )
