"""Loading the raw tables and rebuilding the attribution marts.

A build writes every mart of one run into its own ``build=<id>`` folder and marks
the folder complete only after all marts and the raw tables are written. Readers
(``current_marts``) take the newest complete build, so they never mix marts from
two builds; a build that stops part way is ignored, and rerunning it writes a new
folder with identical contents. Between steps the build reads back what it wrote,
which cuts lineage: a lost executor recomputes from the last written table, not
from the raw exports.
"""

from __future__ import annotations

import functools
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators import attribution, roi
from touchcredit.operators.keys import judged_events
from touchcredit.operators.sessions import SESSION_COLUMNS, assign_sessions, user_sessions
from touchcredit.operators.touchpoints import CONVERSION_COLUMNS, TOUCHPOINT_COLUMNS, conversion_events, conversion_touchpoints
from touchcredit.sources.sinks import _VERSION_PREFIX, counting, latest_complete, mark_complete, new_version_id

log = logging.getLogger(__name__)

MARTS = ("sessions", "conversions", "touchpoints", "attribution_first_touch", "attribution_last_touch",
         "attribution_position", "channel_roi")
VIEWS = ("v_attribution", "v_roi")
RAW = ("raw_web_events", "ad_spend")
BUILD_PREFIX = "build="


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantined_events(events: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Rows withheld from the raw table: NULL ids, and the ``bad_ids`` shared by rows that differ."""
    return (events.filter(F.col("event_id").isNull())
            .unionByName(events.join(bad_ids, "event_id", "left_semi").select(*schemas.EVENT_COLUMNS)))


@dataclass
class LoadResult:
    table: DataFrame
    rows: int
    path: str


def load_raw_events(events: DataFrame, folder: str) -> LoadResult:
    """Check the event_id key, write the keyed rows, quarantine violators beside the table.

    The rows are shuffled once, for both the check and the table. The ids that fail are written
    first, so that the planner knows how few they are when it fetches their rows.
    """
    judged = judged_events(events).persist(StorageLevel.MEMORY_AND_DISK)
    keyed, seen = counting(judged.filter("agrees").drop("agrees"))
    table = _write(keyed, os.path.join(folder, "raw_web_events"))
    bad_ids = _write(judged.filter("NOT agrees").select("event_id"), os.path.join(folder, "_quarantine", "event_ids"))
    judged.unpersist()
    _write(quarantined_events(events, bad_ids), os.path.join(folder, "_quarantine", "raw_web_events"))
    rows = seen.get["rows"]
    log.info("loaded raw_web_events: %d rows", rows)
    return LoadResult(table, rows, os.path.join(folder, "raw_web_events"))


def load_raw_spend(spend: DataFrame, folder: str) -> LoadResult:
    """Write spend lines as given (no key): repeats, NULLs and negative costs stay."""
    lines, seen = counting(spend.select(*[F.col(f.name).cast(f.dataType) for f in schemas.AD_SPEND.fields]))
    table = _write(lines, os.path.join(folder, "ad_spend"))
    rows = seen.get["rows"]
    log.info("loaded ad_spend: %d rows", rows)
    return LoadResult(table, rows, os.path.join(folder, "ad_spend"))


def publish_load(load: Callable[[DataFrame, str], LoadResult], rows: DataFrame, target: str) -> DataFrame:
    """Run a loader into a new version of ``target``, which becomes current once it is complete."""
    folder = os.path.join(target, _VERSION_PREFIX + new_version_id())
    result = load(rows, folder)
    mark_complete(rows.sparkSession, folder)
    return result.table


@dataclass
class Build:
    folder: str
    tables: dict[str, DataFrame]
    counts: dict[str, int]

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(self.counts[name])) for name in (*RAW, *MARTS, *VIEWS)]
        return spark.createDataFrame(rows, "relation string, row_count bigint")


def build_marts(events: DataFrame, spend: DataFrame, out: str, timeout_minutes: int = 30) -> Build:
    """Load both raw tables and rebuild the seven marts and two views into a new build folder."""
    spark = events.sparkSession
    folder = os.path.join(out, BUILD_PREFIX + new_version_id())
    raw_events = load_raw_events(events, folder)
    raw_spend = load_raw_spend(spend, folder)

    # Sessions and conversions both come from one sessionisation pass.
    tagged = assign_sessions(raw_events.table.select(*schemas.JOURNEY_COLUMNS), timeout_minutes).drop("first_touch", "last_touch").persist(StorageLevel.MEMORY_AND_DISK)
    sessions = _write(user_sessions(tagged), os.path.join(folder, "sessions"))
    conversions = _write(conversion_events(tagged), os.path.join(folder, "conversions"))
    tagged.unpersist()
    write_credit(conversions, sessions, raw_spend.table, folder)
    tables = open_marts(spark, folder)
    counts = {r.relation: r.row_count for r in row_counts(spark, folder).collect()}
    mark_complete(spark, folder)
    show_views(tables)
    log.info("published build %s: %s", folder, counts)
    return Build(folder, tables, counts)


def write_credit(conversions: DataFrame, sessions: DataFrame, spend: DataFrame, folder: str) -> DataFrame:
    """Write touchpoints, the three models' credit and channel ROI of ``conversions``; returns the touchpoints.

    Each mart is written once, and the next one is derived from the written table.
    """
    touches = _write(conversion_touchpoints(conversions, sessions), os.path.join(folder, "touchpoints"))
    credits = {
        "attribution_first_touch": attribution.single_touch(touches.filter("touch_order = 1"), "first_touch"),
        "attribution_last_touch": attribution.single_touch(touches.filter("touch_order = total_touches"), "last_touch"),
        "attribution_position": attribution.position_based(touches),
    }
    for mart, rows in credits.items():
        credits[mart] = _write(rows, os.path.join(folder, mart))
    _write(roi.channel_roi(roi.daily_channel_credit(credits["attribution_position"]), spend),
           os.path.join(folder, "channel_roi"))
    return touches


#: Columns of the marts whose files also carry what later steps of the build need.
_MART_COLUMNS = {
    "sessions": SESSION_COLUMNS, "conversions": CONVERSION_COLUMNS, "touchpoints": TOUCHPOINT_COLUMNS,
    "attribution_first_touch": attribution.CREDIT_COLUMNS, "attribution_last_touch": attribution.CREDIT_COLUMNS,
    "attribution_position": attribution.CREDIT_COLUMNS,
}


def mart_columns(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with the marts cut to their published columns."""
    return tables | {name: tables[name].select(*columns) for name, columns in _MART_COLUMNS.items()}


def open_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables and views in a build's folder; fails if one of them is missing."""
    tables = {name: spark.read.parquet(os.path.join(folder, name)) for name in (*RAW, *MARTS)}
    return mart_columns(tables) | view_tables(tables)


def view_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """v_attribution (three models stacked, dated by conversion) and v_roi over the marts as written.

    The files of the credit marts hold the conversion's date, so the view needs no join.
    """
    stacked = [tables[name].select(*attribution.VIEW_COLUMNS) for name in MARTS if name.startswith("attribution_")]
    return {"v_attribution": functools.reduce(DataFrame.unionByName, stacked), "v_roi": tables["channel_roi"]}


def show_views(tables: dict[str, DataFrame]) -> None:
    """Point the session's views at a build; call it only once the build is complete."""
    for name in VIEWS:
        tables[name].createOrReplaceTempView(name)


def current_marts(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The marts and views of the newest complete build under ``out``."""
    folder = latest_complete(spark, out, BUILD_PREFIX)
    if folder is None:
        raise FileNotFoundError(f"no complete build under {out}")
    tables = open_marts(spark, folder)
    show_views(tables)
    return tables


#: The column that dates the rows of a relation; the credit tables have none.
_DATED_BY = {"sessions": "session_start", "conversions": "event_ts", "touchpoints": "conversion_ts",
             "channel_roi": "date", "v_attribution": "date", "v_roi": "date"}


def coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first and last date of every mart and view, to check what was published."""
    def covered(name: str) -> DataFrame:
        day = F.to_date(_DATED_BY[name]) if name in _DATED_BY else F.lit(None).cast("date")
        return tables[name].agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
            F.lit(name).alias("relation"), "row_count", "first_date", "last_date")

    return functools.reduce(DataFrame.unionByName, map(covered, (*MARTS, *VIEWS)))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table and view of the build in ``folder``, from the footers of its Parquet files.

    Conversion ids are unique, so v_attribution has as many rows as the three credit tables together.
    """
    # Counts reach the footers only by settings that other queries of the session should not see.
    apart = spark.newSession()
    apart.conf.set("spark.sql.sources.useV1SourceList", "")
    apart.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    stored = {name: [name] for name in (*RAW, *MARTS)}
    stored |= {"v_attribution": [name for name in MARTS if name.startswith("attribution_")], "v_roi": ["channel_roi"]}

    def counted(relation: str) -> DataFrame:
        files = apart.read.parquet(*(os.path.join(folder, name) for name in stored[relation]))
        return files.agg(F.coalesce(F.count(F.lit(1)), F.lit(0)).alias("row_count")).select(F.lit(relation).alias("relation"), "row_count")

    return functools.reduce(DataFrame.unionByName, map(counted, stored))
