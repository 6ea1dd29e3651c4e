"""Credit per day and channel from running session counts, without a row for each touch.

Under a positional model every touch of a conversion but the first and the last weighs the
same, and this weight depends only on the number of touches. So a channel's share of a
conversion is that weight times the number of the channel's sessions so far, put right for
the first and the last touch. Summed over conversions this takes three parts:

* first and last touches: two rows for each conversion;
* sessions of the conversion's own day: each earns the weights of the day's conversions that
  come after its start, one running sum over the user's day;
* sessions of earlier days: all of them earn the day's whole weight, so sessions are counted
  by user, day and channel first and meet one row for each later day with conversions.

The work of a busy user grows with their sessions and with the calendar, not with the pairs
of conversions and sessions. Weights are whole numbers of 1e-18 and revenue of 1e-22, so
sums equal those over touch rows to the last digit.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.numbers import decimal_from_units
from touchcredit.schemas import CONVERSION_TYPES, UTM


class Weights(NamedTuple):
    """A model's weights in 1e-18 units, from the number of touches n: of every touch, and what the first and the last get beside."""

    each: str
    first: str
    last: str


_WHOLE = "1000000000000000000"
# U-shaped: all or half for one or two touches, else a fifth shared by those in the middle.
_MIDDLE = f"CASE n WHEN 1 THEN {_WHOLE} WHEN 2 THEN {_WHOLE} div 2 ELSE ({_WHOLE} * 2 div 5 + n - 2) div (2 * (n - 2)) END"
_END = f"IF(n > 2, {_WHOLE} * 2 div 5 - {_MIDDLE}, 0)"

MODELS = {
    "first_touch": Weights("0", _WHOLE, "0"),
    "last_touch": Weights("0", "0", _WHOLE),
    "position_based": Weights(_MIDDLE, _END, _END),
    "linear": Weights(f"({_WHOLE} * 2 + n) div (2 * n)", "0", "0"),
}

_CONVERSIONS = """
WITH conversion AS (
  SELECT user_id, date(event_ts) AS date, n, first_touch, last_touch, event_type = 'purchase' AS bought,
         cast(coalesce(revenue, 0) * 10000 AS decimal(18,0)) AS money, bigint({each}) AS each, bigint({first}) AS first, bigint({last}) AS last
  FROM (SELECT *, sessions_by_ts AS n FROM {marks} WHERE converts)),
"""
_ENDS = """
ends AS (
  SELECT date, channel, cast(w AS decimal(38,0)) AS c, cast(IF(bought, w, 0) AS decimal(38,0)) AS p, cast(cast(w AS decimal(19,0)) * money AS decimal(38,0)) AS r
  FROM (SELECT date, bought, money, inline(array(struct(first_touch AS channel, first AS w), struct(last_touch AS channel, last AS w))) FROM conversion)
  WHERE w != 0)
"""
_EVERY_TOUCH = """,
earned AS (
  SELECT user_id, date, n, sum(cast(each AS decimal(38,0))) AS c, sum(cast(IF(bought, each, 0) AS decimal(38,0))) AS p,
         sum(cast(cast(each AS decimal(19,0)) * money AS decimal(38,0))) AS r
  FROM conversion GROUP BY user_id, date, n),
start AS (SELECT user_id, date(event_ts) AS date, session_num AS n, channel FROM {marks} WHERE is_session_start),
same_day AS (
  SELECT date, channel, sum(c) OVER later AS c, sum(p) OVER later AS p, sum(r) OVER later AS r
  FROM (SELECT user_id, date, n, channel, NULL AS c, NULL AS p, NULL AS r FROM start UNION ALL SELECT user_id, date, n, NULL, c, p, r FROM earned)
  WINDOW later AS (PARTITION BY user_id, date ORDER BY n DESC RANGE UNBOUNDED PRECEDING)),
begun AS (SELECT user_id, date, channel, count(*) AS sessions FROM start GROUP BY user_id, date, channel),
paid AS (SELECT user_id, date, sum(c) AS c, sum(p) AS p, sum(r) AS r FROM earned GROUP BY user_id, date),
before AS (
  SELECT paid.date, channel, c * sessions AS c, p * sessions AS p, r * sessions AS r
  FROM begun JOIN paid ON begun.user_id = paid.user_id AND begun.date < paid.date)
"""
_SUMS = "SELECT date, channel, sum(c) AS conversions, sum(p) AS customers, sum(r) AS revenue FROM ({rows}) GROUP BY date, channel"


def journey_marks(tagged: DataFrame) -> DataFrame:
    """The events that credit depends on: those that open a session or convert, of known users and times.

    Only conversions keep their id and their first and last touch, which take up most of a row.
    """
    converts = F.coalesce(F.col("event_type").isin(*CONVERSION_TYPES), F.lit(False))
    channel = lambda touch: F.when(converts, F.struct(*(F.col(touch)[c].alias(c) for c in UTM))).alias(touch)
    return (tagged.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & (F.col("is_session_start") | converts))
            .select(F.when(converts, F.col("event_id")).alias("event_id"), "user_id", "event_ts", "event_type", "revenue", "is_session_start", converts.alias("converts"),
                    "session_num", "session_id", "sessions_by_ts", F.struct(*UTM).alias("channel"), channel("first_touch"), channel("last_touch")))


def daily_credit(marks: DataFrame, model: str = "position_based") -> DataFrame:
    """Sums of one model's credit per conversion date and channel, from ``journey_marks``.

    ``customers`` is fractional purchase credit, not a count of people. Rows and values are
    those of summing the model's touch rows.
    """
    weights = MODELS[model]
    rows = "SELECT * FROM ends"
    if weights.each != "0":
        rows += " UNION ALL SELECT * FROM same_day WHERE channel IS NOT NULL AND c IS NOT NULL UNION ALL SELECT * FROM before"
    query = _CONVERSIONS + _ENDS + (_EVERY_TOUCH if weights.each != "0" else "") + _SUMS.replace("{rows}", rows)
    for name, weight in weights._asdict().items():
        query = query.replace("{%s}" % name, weight)
    scales = {"conversions": 18, "customers": 18, "revenue": 22}
    return marks.sparkSession.sql(query, marks=marks).select("date", "channel.*", *(decimal_from_units(F.col(c), s).alias(c) for c, s in scales.items()))


def daily_credit_by_model(marks: DataFrame, models: tuple[str, ...] = schemas.MODELS) -> DataFrame:
    """``daily_credit`` of several models, with a ``model`` column."""
    return functools.reduce(DataFrame.unionByName, (daily_credit(marks, m).select(F.lit(m).alias("model"), "*") for m in models))
