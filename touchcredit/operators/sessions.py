"""Sessionisation of the event log: session starts, numbering and the sessions mart.

Events of one user are ordered by ``event_ts`` (NULL last), then ``event_id``. An
event opens a session when it is the user's first, when the previous event has no
time, when it comes more than ``timeout_minutes`` after the previous event, or when
its campaign differs from the previous event's (NULL equal to NULL).

A bot or shared id can hold a large share of all rows, and a window over a whole user
is a single task. So every user's events are cut into hours that are worked on in
parallel. One small record per hour carries across the borders what the next hour must
know: the last event, the number of sessions so far, and the events that opened the
user's first and current session. One join hands the records on. The plan is the same for
every user and every size of the log, and both of its branches read one shuffle of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.dates import minutes_since_epoch
from touchcredit.schemas import CONVERSION_TYPES, ENTRY, UTM

# Width of a time bucket: visits mostly fall into one, and a dense user still spreads over many.
BUCKET_MINUTES = 60

SESSION_COLUMNS = ("session_id", "user_id", "session_num", "session_start", "session_end",
                   "entry_source", "entry_medium", "entry_campaign")

_NULL_TS_BUCKET = 2**62  # sorts after every real time bucket
_PAST_BUCKET = -(2**62)  # sorts before every real time bucket


def _timeout(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def _opens_session(ts: Column, camp: Column, prev_ts: Column, prev_camp: Column, timeout_minutes: int) -> Column:
    """Start rule given the previous event's time and campaign (prev_ts NULL covers 'first')."""
    late = F.coalesce(ts > prev_ts + _timeout(timeout_minutes), F.lit(False))
    return prev_ts.isNull() | late | ~camp.eqNullSafe(prev_camp)


def assign_sessions(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Events with ``is_session_start``, ``session_num``, ``session_id`` and what a conversion needs.

    ``sessions_by_ts`` is the number of the user's sessions that started at or before the
    event's time (ties on time included); it is the touch count of a conversion and NULL for
    untimed events. ``first_touch`` and ``last_touch`` are the time and channel at which the
    first and the last of these sessions opened.
    """
    return _assign(events, timeout_minutes).drop("goes_on")


def continue_sessions(events: DataFrame, past: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """``assign_sessions`` over events that are all later than those of the ``past`` sessions, which are counted on.

    ``goes_on`` marks the events that belong to a user's last past session. All events of a
    session share its campaign, so the past sessions tell all that is needed: they come in as
    one more record per user that is carried on, and the events are worked on only once.
    """
    return _assign(events, timeout_minutes, past)


def _assign(events: DataFrame, timeout_minutes: int, past: DataFrame | None = None) -> DataFrame:
    ts, event = F.col("event_ts"), F.struct(*events.columns)
    keys = ["_user", "_bucket", "_spread"]
    cut = events.select(
        _user_key(),
        # Never NULL, or the planner would filter one branch for the join and no longer share the shuffle.
        F.coalesce(F.floor(minutes_since_epoch(ts) / BUCKET_MINUTES).cast("bigint"), F.lit(_NULL_TS_BUCKET)).alias("_bucket"),
        # Untimed events are spread by the start of their id, which keeps id order.
        F.when(ts.isNull(), F.coalesce(F.substring("event_id", 1, 2), F.lit(""))).otherwise(F.lit("")).alias("_spread"),
        ts.alias("_ts"), F.col("event_id").alias("_id"), event.alias("_e"))

    in_bucket = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_ts"), "_id")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_ties = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before, first = F.col("_before"), F.col("_is_first")
    opens = before.isNotNull() & _follows(F.col("_e"), before, timeout_minutes)
    local = (
        cut.select("*", F.lag("_e").over(in_bucket).alias("_before"))
        .select(*cut.columns, before.isNull().alias("_is_first"), opens.alias("_opens"))
        .select("*", F.sum(F.col("_opens").cast("bigint")).over(so_far).alias("_n"),
                F.last(F.when(F.col("_opens") | first, _entry()), True).over(so_far).alias("_opener"))
        # Apart, so that callers who need no touches do not carry them.
        .select("*", F.max("_n").over(with_ties).alias("_n_by_ts"), F.max(F.struct("_n", "_opener")).over(with_ties).alias("_by_ts"))
    )
    carried = _carry(local, keys, timeout_minutes, past)
    num = lambda n: F.col("_base") + n
    # The sessions of a bucket count from the one that is open at its start.
    opener = F.when((F.col("_n_by_ts") == 0) & ~F.col("_first_opens"), F.col("_open")).otherwise(F.col("_by_ts._opener"))
    timed = F.col("_ts").isNotNull()
    return (
        local.join(carried, keys)
        .select("_e.*", F.when(first, F.col("_first_opens")).otherwise(F.col("_opens")).alias("is_session_start"),
                num(F.col("_n")).alias("session_num"),
                F.when(timed, num(F.col("_n_by_ts"))).alias("sessions_by_ts"),
                F.when(timed, F.col("_origin")).alias("first_touch"), F.when(timed, opener).alias("last_touch"),
                (num(F.col("_n")) <= F.col("_had")).alias("goes_on"))
        .withColumn("session_id", _session_id())
    )


def _user_key() -> Column:
    return F.coalesce(F.concat(F.lit("u"), "user_id"), F.lit("")).alias("_user")


def _entry() -> Column:
    """What is kept of an event that opens a session."""
    return F.struct(*(F.col("_e")[c].alias(c) for c in ("event_ts", *UTM)))


def _follows(event: Column, before: Column, timeout_minutes: int) -> Column:
    """Whether ``event`` opens a session when ``before`` is the event before it."""
    return _opens_session(event["event_ts"], event["utm_campaign"], before["event_ts"], before["utm_campaign"], timeout_minutes)


def _carry(local: DataFrame, keys: list[str], timeout_minutes: int, past: DataFrame | None) -> DataFrame:
    """What each bucket must know of its user's earlier ones and ``past`` sessions.

    ``_first_opens``: whether its first event opens a session; ``_base``: the number of the
    session that this event is in; ``_open``: the event that opened the session going on at
    the bucket's start; ``_origin``: the user's first event; ``_had``: the number of past sessions.
    """
    order = F.struct(F.col("_ts").isNull(), "_ts", "_id")
    # Of the events at a bucket's borders only what the start rule reads is carried, not the whole rows.
    buckets = local.groupBy(*keys).agg(
        F.max_by(F.struct(F.col("_e.event_ts").alias("event_ts"), F.col("_e.utm_campaign").alias("utm_campaign")), order).alias("_last"),
        F.max_by("_opener", order).alias("_opener"), F.min_by(_entry(), order).alias("_entry"), F.max("_n").alias("_starts"),
        F.lit(0).cast("bigint").alias("_had"))
    if past is not None:
        buckets = buckets.unionByName(_past_buckets(past))
    in_user = Window.partitionBy("_user").orderBy("_bucket", "_spread")
    earlier = in_user.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("_last").over(in_user)
    opened = F.col("_first_opens").cast("bigint")
    return (
        buckets.select("*", (before.isNull() | _follows(F.col("_entry"), before, timeout_minutes)).alias("_first_opens"))
        .select(*keys, "_first_opens",
                (F.coalesce(F.sum(opened + F.col("_starts")).over(earlier), F.lit(0)) + opened).alias("_base"),
                F.last(F.when(F.col("_first_opens") | (F.col("_starts") > 0), F.col("_opener")), True).over(earlier).alias("_open"),
                F.first("_entry").over(so_far).alias("_origin"), F.first("_had").over(so_far).alias("_had"))
    )


def _past_buckets(past: DataFrame) -> DataFrame:
    """The past sessions of each user as one bucket before all others."""
    entry = F.struct(F.col("session_start").alias("event_ts"), *(F.col(e).alias(c) for e, c in zip(ENTRY, UTM)))
    last = F.struct(F.col("session_end").alias("event_ts"), F.col("entry_campaign").alias("utm_campaign"))
    return past.groupBy(_user_key()).agg(
        F.lit(_PAST_BUCKET).alias("_bucket"), F.lit("").alias("_spread"), F.max_by(last, "session_num").alias("_last"),
        F.max_by(entry, "session_num").alias("_opener"), F.min_by(entry, "session_num").alias("_entry"),
        (F.max("session_num") - 1).alias("_starts"), F.max("session_num").alias("_had"))


def _session_id() -> Column:
    return F.concat(F.coalesce(F.col("user_id"), F.lit("")), F.lit("_"), F.col("session_num").cast("string"))


def flag_session_starts(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Events with ``is_session_start``."""
    return assign_sessions(events, timeout_minutes).drop("session_num", "session_id", "sessions_by_ts", "first_touch", "last_touch")


def user_sessions(tagged: DataFrame) -> DataFrame:
    """One row per session: bounds and the entry channel of its first event (NULLs kept).

    ``converting`` tells whether the session is the session of some conversion, and ``opened``
    whether its first event is among those given.

    Grouping by (user_id, session_num) hash-partitions the sessions on the key the
    touchpoint lookups use, so those joins reuse this shuffle.
    """
    entry = F.struct(F.col("utm_source").alias("s"), F.col("utm_medium").alias("m"),
                     F.col("utm_campaign").alias("c"))
    return (
        tagged.groupBy("user_id", "session_num")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.max(F.when(F.col("is_session_start"), entry)).alias("_entry"),
            F.max("is_session_start").alias("opened"),
            F.max(F.coalesce(F.col("event_type").isin(*CONVERSION_TYPES), F.lit(False))
                  & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).alias("converting"),
            F.max(F.coalesce(F.col("event_type") == "page_view", F.lit(False))).alias("has_view"),
            F.max(F.coalesce(F.col("event_type") == "signup", F.lit(False))).alias("has_signup"),
            F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("has_purchase"),
        )
        .select(
            _session_id().alias("session_id"),
            "user_id", "session_num", "session_start", "session_end",
            F.col("_entry.s").alias("entry_source"),
            F.col("_entry.m").alias("entry_medium"),
            F.col("_entry.c").alias("entry_campaign"),
            "converting", "has_view", "has_signup", "has_purchase", "opened",
        )
    )
