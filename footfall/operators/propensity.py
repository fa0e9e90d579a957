"""Predict at session start whether a session will reach the payment page."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    when,
)

from footfall.files import materialize
from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import is_session_start, is_view_of
from footfall.model import BASKET_PAGE, PAYMENT_PAGE
from footfall.operators.sessions import (
    SESSION_KEY,
    aggregate_completed_sessions,
    assign_events_to_sessions,
)
from footfall.operators.timeline import RunningAggregate

# URL prefix that identifies the site section: "/item/" for "/item/lamp-3", "/find?" for "/find?q=lamp".
_URL_SECTION_PATTERN = r"^/?[^/?]*[/?]?"
# Feature hashing keeps the model size fixed regardless of section cardinality.
_NUM_SECTION_BUCKETS = 512
_HISTORY_FEATURES = ("log_starts", "log_baskets", "log_payments", "payment_rate")


def session_features(events: DataFrame) -> DataFrame:
    """Return the `reached_pay` label and point-in-time features for each completed session.

    Features are the landing section and the user's prior session starts, basket views and payment views.
    The counts are running totals as of the session start, which prevents leakage from later events.
    """
    conditions = {
        "starts": is_session_start(),
        "baskets": is_view_of(BASKET_PAGE),
        "payments": is_view_of(PAYMENT_PAGE),
    }
    history_aggs = {
        name: RunningAggregate(F.sum, when(condition, 1))
        for name, condition in conditions.items()
    }
    section = pmod(
        F.hash(regexp_extract("page_url", _URL_SECTION_PATTERN, 0)),
        lit(_NUM_SECTION_BUCKETS),
    )
    sessions = aggregate_completed_sessions(
        assign_events_to_sessions(
            events, is_view_of(BASKET_PAGE, PAYMENT_PAGE), history_aggs
        ),
        (count_if(is_view_of(PAYMENT_PAGE)) > 0).alias("reached_pay"),
        F.min(when(is_session_start(), section)).alias("section"),
        *(
            F.min(when(is_session_start(), col(name))).alias(name)
            for name in conditions
        ),
    ).fillna(0, list(conditions))
    return sessions.select(
        *SESSION_KEY,
        "session_end_time",
        "reached_pay",
        "section",
        *(F.round(log1p(name), 1).alias(f"log_{name}") for name in conditions),
        F.round(
            (col("payments") + 0.5) / (greatest("starts", "payments") + 2), 2
        ).alias("payment_rate"),
    )


def predict_checkout(events: DataFrame, split_time: datetime) -> DataFrame:
    """Train a logistic regression on sessions ending before `split_time` and score those starting at or after it."""
    sessions = materialize(session_features(events), "session-features")
    probability = fit_payment_model(
        sessions.where(col("session_end_time") < split_time)
    )
    scoring_sessions = sessions.where(col("session_start_time") >= split_time)
    return scoring_sessions.select(
        *SESSION_KEY, "reached_pay", probability.alias("pay_probability")
    )


def fit_payment_model(sessions: DataFrame) -> Column:
    """Train on `session_features` output and return the predicted probability as a column expression."""
    # Rounding makes many feature rows identical. Collapse them into weighted examples so each iteration reads less.
    label = col("reached_pay").cast("int").alias("label")
    examples = materialize(
        sessions.groupBy("section", *_HISTORY_FEATURES, label).count(),
        "session-examples",
    )
    total_count, positive_count = examples.agg(
        sum_or_zero("count"), sum_or_zero(col("count") * col("label"))
    ).first()
    if positive_count in (0, total_count):
        # Fall back to a smoothed base rate when the training data has fewer than two classes.
        return lit((positive_count + 1) / (total_count + 2))

    section = col("section")
    one_hot = array_insert(
        array_repeat(lit(0.0), _NUM_SECTION_BUCKETS - 1), section + 1, lit(1.0)
    )
    features = array_to_vector(concat(array(*_HISTORY_FEATURES), one_hot))
    regression = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count")
    model = regression.fit(examples.withColumn("features", features))

    weights = model.coefficients.toArray().tolist()
    history_term = sum(
        col(name) * weight for name, weight in zip(_HISTORY_FEATURES, weights)
    )
    section_term = lit(weights[len(_HISTORY_FEATURES) :])[section]
    return 1 / (1 + exp(-(model.intercept + history_term + section_term)))
