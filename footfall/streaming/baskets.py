"""Abandoned basket detection: basket views with no payment view within the allowed wait.

Joining the two view types directly would match every basket of a high-volume user with every nearby payment.
Instead, events are grouped into time buckets as long as the allowed wait. A basket is matched by the last payment
in its own bucket or the first one in the next, so only those two payment timestamps need to be kept in state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, window

from footfall.functions.events import all_not_null, is_view_of
from footfall.functions.times import format_interval, shift
from footfall.model import BASKET_PAGE, ALLOWED_LATENESS, PAYMENT_PAGE
from footfall.streaming.windows import with_shifted_watermark, restore_timestamps

PAYMENT_WAIT = timedelta(minutes=15)

_NUM_SALT_BUCKETS = 16


def aggregate_baskets_and_payments(
    events: DataFrame,
    wait: timedelta = PAYMENT_WAIT,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate the stream by user and time bucket into one row per basket view and one row for all payments.

    Each window spans its own bucket and the next, so in append mode its rows are emitted together, once no
    on-time payment can still match its baskets.
    """
    views = events.where(
        is_view_of(BASKET_PAGE, PAYMENT_PAGE) & all_not_null("user_id")
    )
    event_time = col("event_time")
    is_payment = col("page_url") == PAYMENT_PAGE
    in_first_bucket = event_time < shift("window.start", wait)
    return (
        with_shifted_watermark(views, lateness)
        .withColumn(
            "window",
            window(event_time, format_interval(2 * wait), format_interval(wait)),
        )
        .where(is_payment | in_first_bucket)
        .withColumn("basket_time", when(~is_payment, event_time))
        .groupBy("user_id", "window", "basket_time")
        .agg(
            F.max(when(is_payment & in_first_bucket, event_time)).alias("last_payment"),
            F.min(when(is_payment & ~in_first_bucket, event_time)).alias(
                "next_payment"
            ),
        )
    )


def abandoned_baskets(totals: DataFrame, wait: timedelta = PAYMENT_WAIT) -> DataFrame:
    """Return basket views with no matching payment, given complete windows from `aggregate_baskets_and_payments`.

    Each user and time bucket has a single payment row. It is replicated across salt values so that the join
    for a skewed user is spread over many tasks. `totals` is read twice.
    """
    baskets = totals.where(all_not_null("basket_time")).select(
        "user_id",
        "window",
        "basket_time",
        pmod(F.hash("basket_time"), lit(_NUM_SALT_BUCKETS)).alias("salt"),
    )
    payments = totals.where(~all_not_null("basket_time")).drop("basket_time")
    salted_payments = payments.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    is_paid = (col("last_payment") >= col("basket_time")) | (
        col("next_payment") <= shift("basket_time", wait)
    )
    abandoned = baskets.join(
        salted_payments, ["user_id", "window", "salt"], "left"
    ).where(~is_paid.eqNullSafe(True))
    return restore_timestamps(abandoned.select("user_id", "basket_time"))
