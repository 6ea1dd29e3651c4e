"""Attribution marts brought forward month by month, without rebuilding earlier months.

Credit only looks back, so everything that a month adds to the marts can be appended. The
one exception is a session that is still open at a month's end and may go on in the next.
Such sessions are kept apart until the next month settles them. Each month has its own
``month=<label>-<id>`` folder, which also keeps the month's rows. Rows without a date come
after all months, as their users' last events do.

Each month's counts and hash sums are compared with the published ones before anything is
written. A month whose rows have changed is done again together with all that follow it, and
so are the rows without a date whenever a month is added. Earlier months stay as they are.
A ``marts=<id>`` list names the folders that make up the marts. It is replaced only when all
that was published before is there again, so readers never miss a month, and a run that stops
part way is never read.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from itertools import takewhile
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchcredit import schemas
from touchcredit.operators.keys import _row_hashes, keyed_events, keyed_hashes
from touchcredit.operators.sessions import SESSION_COLUMNS, assign_sessions, continue_sessions, user_sessions
from touchcredit.operators.touchpoints import conversion_events
from touchcredit.plans.marts import MARTS, mart_columns, show_views, view_tables, write_credit
from touchcredit.sources.sinks import filesystem, latest_complete, mark_complete, new_version_id, scratch_path

_PREFIX = "month="
_LIST_PREFIX = "marts="
#: Label of the rows without a date. It sorts after every month.
_UNDATED = "undated"
#: The rows of a month's events: the keyed events with the hashes that later runs compare.
_STAGED = StructType([*schemas.RAW_WEB_EVENTS.fields, StructField("_h1", LongType()), StructField("_h2", LongType())])
_SUMMARY = ("month date, events bigint, spend_lines bigint, sessions_opened bigint, sessions_extended bigint, "
            "conversions bigint, touchpoints bigint")


def _label(day: Column) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(_UNDATED))


def _hashes(columns: Iterable[str]) -> list[Column]:
    return [h.alias(name) for h, name in zip(_row_hashes(columns), ("_h1", "_h2"))]


def _by_month(rows: DataFrame, day: Column, since: str, path: str) -> DataFrame:
    """``rows`` from the month ``since`` on, written in one folder a month, so that each month reads only its own."""
    labelled = rows.withColumn("_label", _label(day)).filter(F.col("_label") >= since)
    labelled.write.partitionBy("_label").parquet(path)
    return rows.sparkSession.read.schema(labelled.schema).parquet(path)


class _Month(NamedTuple):
    label: str
    rows: str  # counts and hash sums of its events and spend lines
    folder: str


def _published(spark: SparkSession, out: str) -> list[_Month]:
    """The months that make up the marts, in order."""
    found = latest_complete(spark, out, _LIST_PREFIX)
    rows = spark.read.parquet(found).orderBy("label").collect() if found else []
    return [_Month(r.label, r.rows, os.path.join(out, r.folder)) for r in rows]


def _publish(spark: SparkSession, out: str, months: list[_Month]) -> None:
    folder = os.path.join(out, _LIST_PREFIX + new_version_id())
    rows = [(m.label, m.rows, os.path.basename(m.folder)) for m in months]
    spark.createDataFrame(rows, "label string, rows string, folder string").coalesce(1).write.parquet(folder)
    mark_complete(spark, folder)
    if months:
        show_views(monthly_marts(spark, out))


def _contents(events: DataFrame, spend: DataFrame) -> dict[str, str]:
    """Counts and hash sums of the events and spend lines that each month has, from their row hashes."""
    found: dict[str, list[str]] = {}
    sums = [F.sum(F.col(h).cast("decimal(20,0)")) for h in ("_h1", "_h2")]
    for k, (rows, day) in enumerate([(events, F.to_date("event_ts")), (spend, F.col("date"))]):
        for label, *values in rows.groupBy(_label(day)).agg(F.count(F.lit(1)), *sums).collect():
            found.setdefault(label, []).append(" ".join(map(str, (k, *values))))
    return {label: ", ".join(found[label]) for label in sorted(found)}


def _events_now(keyed: DataFrame, given: DataFrame, months: list[_Month]) -> DataFrame:
    """``keyed`` rows of the ``given`` events, and the published ones of ``months`` that these do not replace."""
    if not months:
        return keyed
    had = given.sparkSession.read.schema(keyed.schema).parquet(*(os.path.join(m.folder, "events") for m in months))
    return keyed.unionByName(had.join(given.select("event_id").distinct(), "event_id", "left_anti"))


def _spend_now(spend: DataFrame, months: list[_Month]) -> DataFrame:
    """The ``spend`` lines given, and the published ones of the months for which none are given."""
    spend = spend.select(*(F.col(f.name).cast(f.dataType) for f in schemas.AD_SPEND.fields))
    if not months:
        return spend
    given = spend.select(_label(F.col("date")).alias("_given")).distinct()
    had = spend.sparkSession.read.parquet(*(os.path.join(m.folder, "spend") for m in months))
    return spend.unionByName(had.join(given, _label(F.col("date")) == F.col("_given"), "left_anti"))


def _sessions(spark: SparkSession, months: list[str]) -> DataFrame:
    return spark.read.parquet(*(os.path.join(m, "sessions") for m in months), os.path.join(months[-1], "open_sessions"))


def monthly_marts(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The marts and views over all months published under ``out``."""
    months = [m.folder for m in _published(spark, out)]
    if not months:
        raise FileNotFoundError(f"no complete month under {out}")
    tables = {name: spark.read.parquet(*(os.path.join(m, name) for m in months)) for name in MARTS if name != "sessions"}
    tables["sessions"] = _sessions(spark, months)
    return mart_columns(tables) | view_tables(tables)


def append_months(events: DataFrame, spend: DataFrame, out: str, timeout_minutes: int = 30) -> DataFrame:
    """Bring the marts under ``out`` up to date with ``events`` and ``spend``; one row of counts per month.

    Both may hold all history or only what is new. An event replaces the published one of its
    id. Spend lines have no key, so the lines given for a month replace all that it had.
    """
    spark = events.sparkSession
    shown, staged = _published(spark, out), os.path.join(out, f"staged-{new_version_id()}")

    def stage(since: str) -> DataFrame:
        rows = _events_now(keyed_events(events, schemas.EVENT_COLUMNS), events, [m for m in shown if m.label >= since])
        return _by_month(rows.select("*", *_hashes(schemas.EVENT_COLUMNS)), F.to_date("event_ts"), since, os.path.join(staged, "events"))

    # The first time every month has to be written, so there is nothing to find out before that.
    hashed, lines = _events_now(keyed_hashes(events), events, shown) if shown else stage(""), _spend_now(spend, shown)
    contents = list(_contents(hashed, lines.select("date", *_hashes(lines.columns))).items())
    months = [m for m, _ in takewhile(lambda pair: pair[0][:2] == pair[1], zip(shown, contents))]
    if len(contents) > len(months):
        since = contents[len(months)][0]
        if shown:
            stage(since)
        spend = _by_month(lines, F.col("date"), since, os.path.join(staged, "spend"))
    for label, rows in contents[len(months):]:
        this = F.col("_label") == label
        folder = _append(os.path.join(staged, "events", f"_label={label}"), spend.filter(this).drop("_label"), out, label, [m.folder for m in months], timeout_minutes)
        months.append(_Month(label, rows, folder))
        if label == contents[-1][0] or all(m.label <= label for m in shown):
            _publish(spark, out, months)
            shown = months[:]
    if months != shown:  # the last months have lost all their rows
        _publish(spark, out, months)
    if not months:
        return spark.createDataFrame([], _SUMMARY)
    return spark.read.schema(_SUMMARY).parquet(*(os.path.join(m.folder, "summary") for m in months))


def _move_events(spark: SparkSession, staged: str, to: str) -> DataFrame:
    """The events of a month, moved from where this run has staged them; a month without events has no such folder."""
    fs, source = filesystem(spark, staged)
    if fs.exists(source):
        fs.mkdirs(filesystem(spark, os.path.dirname(to))[1])
        if not fs.rename(source, filesystem(spark, to)[1]):
            raise OSError(f"cannot move {staged} to {to}")
    else:
        spark.createDataFrame([], _STAGED).write.parquet(to)
    return spark.read.schema(_STAGED).parquet(to)


def _append(staged_events: str, spend: DataFrame, out: str, label: str, months: list[str], timeout_minutes: int) -> str:
    """Write one month's folder from its staged events, which are moved there, and its spend lines."""
    spark = spend.sparkSession
    month = None if label == _UNDATED else dt.date.fromisoformat(f"{label}-01")
    folder = os.path.join(out, f"{_PREFIX}{label}-{new_version_id()}")
    place = lambda name: os.path.join(folder, name)
    events = _move_events(spark, staged_events, place("events"))
    spend.write.parquet(place("spend"))
    journeys = events.select(*schemas.JOURNEY_COLUMNS)
    tagged = continue_sessions(journeys, _sessions(spark, months), timeout_minutes) if months else assign_sessions(journeys, timeout_minutes)
    tagged = tagged.drop("first_touch", "last_touch", "goes_on").persist(StorageLevel.MEMORY_AND_DISK)

    seen = user_sessions(tagged).select(*SESSION_COLUMNS, "opened").persist(StorageLevel.MEMORY_AND_DISK)
    opened, carried = seen.filter("opened").drop("opened"), seen.filter("NOT opened")
    rows = opened
    if months:
        ends = carried.select(F.col("user_id").alias("_user"), F.col("session_num").alias("_num"), F.col("session_end").alias("_end"))
        same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("session_num") == F.col("_num"))
        waiting = spark.read.parquet(os.path.join(months[-1], "open_sessions")).join(ends, same, "left")
        rows = opened.unionByName(waiting.withColumn("session_end", F.greatest("session_end", "_end")).select(*SESSION_COLUMNS))
    # Only an event within the timeout can still change a session's end.
    month_end = F.add_months(F.lit(month).cast("date"), 1).cast("timestamp_ntz")
    is_open = F.coalesce(F.col("session_end") >= month_end - F.expr(f"INTERVAL {int(timeout_minutes)} MINUTES"), F.lit(False))
    rows.filter(~is_open).write.parquet(place("sessions"))
    rows.filter(is_open).write.parquet(place("open_sessions"))
    conversion_events(tagged).write.parquet(place("conversions"))
    conversions = spark.read.parquet(place("conversions"))
    touches = write_credit(conversions, _sessions(spark, [*months, folder]), spend, folder)
    counts = [df.count() for df in (events, spend, opened, carried, conversions, touches)]
    tagged.unpersist()
    seen.unpersist()
    spark.createDataFrame([(month, *counts)], _SUMMARY).coalesce(1).write.parquet(place("summary"))
    return folder
