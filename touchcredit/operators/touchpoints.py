"""Conversions and their touchpoints.

A touch is a session of the converting user that started at or before the
conversion. Session starts never decrease with the session number (events are
numbered in time order, untimed events last), so the touches of a conversion are
exactly sessions 1..n of its user, where n is the number of sessions started at or
before the conversion time (``sessions_by_ts`` from sessionisation), and the touch
order is the session number. Touchpoints are therefore generated per conversion
with ``sequence(1, n)`` and the entry channel is fetched by an equi-join on
(user_id, session_num): no inequality join, no per-user all-pairs step, and the
join key spreads a heavy user's sessions over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.schemas import CONVERSION_TYPES, ENTRY, UTM

CONVERSION_COLUMNS = ("conversion_id", "user_id", "session_id", "event_ts", "conversion_type", "revenue")
TOUCHPOINT_COLUMNS = ("conversion_id", "user_id", "session_id", "conversion_ts", "utm_source",
                      "utm_medium", "utm_campaign", "touch_order", "total_touches")


def lists_from_touches(touches: DataFrame) -> DataFrame:
    """Per-conversion touch lists from touch rows."""
    touch = F.struct("touch_order", "session_id", "session_start", "utm_source", "utm_medium", "utm_campaign")
    return (touches.groupBy("conversion_id", "user_id", "conversion_ts", "conversion_type", "revenue", "total_touches")
            .agg(F.array_sort(F.collect_list(touch)).alias("_touches")))


def conversion_events(tagged: DataFrame) -> DataFrame:
    """Signup and purchase events (exact, case-sensitive match) with their own session.

    Besides the mart columns it keeps what the attribution models use: ``total_touches``
    (NULL when the conversion has no user or time and so no touches) and the events that
    opened its first and last touch.
    """
    timed = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    return (
        tagged.filter(F.col("event_type").isin(*CONVERSION_TYPES))
        .select(
            F.col("event_id").alias("conversion_id"),
            "user_id",
            F.when(timed, F.col("session_id")).alias("session_id"),
            "event_ts",
            F.col("event_type").alias("conversion_type"),
            "revenue",
            F.when(timed, F.col("sessions_by_ts")).alias("total_touches"),
            *(c for c in ("first_touch", "last_touch") if c in tagged.columns),
        )
    )


def _session_lookup(sessions: DataFrame, order_col: str) -> DataFrame:
    return sessions.select(
        "user_id",
        F.col("session_num").alias(order_col),
        F.col("session_id").alias("touch_session_id"),
        "session_start",
        F.col("entry_source").alias("utm_source"),
        F.col("entry_medium").alias("utm_medium"),
        F.col("entry_campaign").alias("utm_campaign"),
    )


def _context(conversions: DataFrame) -> DataFrame:
    return conversions.filter(F.col("total_touches").isNotNull()).select(
        "conversion_id", "user_id", F.col("event_ts").alias("conversion_ts"),
        "conversion_type", "revenue", "total_touches",
    )


def conversion_touchpoints(conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every (conversion, earlier-or-same session) pair with touch_order 1..n.

    Keeps conversion context (type, revenue, session_start) for the models.
    """
    exploded = _context(conversions).withColumn(
        "touch_order", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("total_touches"))))
    return (
        exploded.join(_session_lookup(sessions, "touch_order"), ["user_id", "touch_order"], "inner")
        .withColumnRenamed("touch_session_id", "session_id")
    )


def touches_of_marks(marks: DataFrame) -> DataFrame:
    """``conversion_touchpoints`` from the marks of ``running_credit.journey_marks``."""
    starts = marks.filter("is_session_start").select(
        "user_id", "session_num", "session_id", F.col("event_ts").alias("session_start"),
        *(F.col("channel")[c].alias(e) for c, e in zip(UTM, ENTRY)))
    conversions = marks.filter("converts").select(
        F.col("event_id").alias("conversion_id"), "user_id", "event_ts", F.col("event_type").alias("conversion_type"), "revenue",
        F.col("sessions_by_ts").alias("total_touches"))
    return conversion_touchpoints(conversions, starts)


def touch_at(conversions: DataFrame, which: str) -> DataFrame:
    """The single first (``which='first'``) or last touch of each conversion, as the session pass carried it along."""
    order = {"first": F.lit(1).cast("bigint"), "last": F.col("total_touches")}[which]
    opener = F.col(f"{which}_touch")
    return conversions.filter(F.col("total_touches").isNotNull()).select(
        "conversion_id", "user_id", F.col("event_ts").alias("conversion_ts"), "conversion_type", "revenue", "total_touches",
        order.alias("touch_order"), opener["event_ts"].alias("session_start"), *(opener[c].alias(c) for c in UTM))
