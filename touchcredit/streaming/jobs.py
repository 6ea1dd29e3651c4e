"""Streaming jobs over the event log.

The event source is a folder of Parquet files read with Structured Streaming
(new files are picked up as they land). Results are correct for late rows:

* ``event_dedup`` -- native streaming ``dropDuplicates`` on event_id; its state
  remembers every id, so an id is emitted once across restarts. For very large id
  sets use the RocksDB state store provider.
* ``sessions`` and ``conversion_counts`` -- each micro-batch is landed, the users
  (or days) it can affect are found, and only those are recomputed under the
  event key rule. Results are kept in parts, and only the parts that hold them are
  written again.
* ``channel_roi`` -- a batch recomputes the credit rows of the users it touches, and
  the daily credit of the days that these rows fall on.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators import attribution, roi
from touchcredit.operators.keys import keyed_events
from touchcredit.operators.sessions import SESSION_COLUMNS, assign_sessions, user_sessions
from touchcredit.plans.journeys import Journeys
from touchcredit.sources.sinks import _exists, write_scratch
from touchcredit.streaming.landing import Landing, ResultTable

STREAM_COUNT_COLUMNS = ("date", "utm_source", "utm_medium", "utm_campaign", "signups", "purchases", "revenue")


def event_stream(spark: SparkSession, folder: str, glob: str = "web_events*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Events as a stream, in file order, from the Parquet files or folders of part files in ``folder`` that match ``glob``."""
    reader = spark.readStream.schema(schemas.RAW_WEB_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, glob))


def _run(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def event_dedup(stream: DataFrame, root: str) -> DataFrame:
    """Each non-NULL event_id once, with the columns of the first row seen for it."""
    out = os.path.join(root, "events")
    query = (stream.filter(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    spark = stream.sparkSession
    if not _exists(spark, out):  # nothing has come yet
        return spark.createDataFrame([], schemas.RAW_WEB_EVENTS)
    return spark.read.schema(schemas.RAW_WEB_EVENTS).parquet(out)


def _affected(earlier: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """Distinct keys touched by the batch: its own rows and earlier rows sharing an id with it."""
    ids = batch.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    sharing = earlier.join(ids, "event_id", "left_semi")
    return batch.select(key.alias("_akey")).unionByName(sharing.select(key.alias("_akey"))).distinct()


def _keyed_for(landed: DataFrame, affected: DataFrame, key: Column, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of the keyed events whose key is affected, judged over every landed row of their ids.

    All rows of a keyed event are the same, so one affected row of its id tells that it is affected.
    They are written once, because the session pass reads them in two branches.
    """
    rows = landed.withColumn("_key", key).join(affected, F.col("_key").eqNullSafe(F.col("_akey")), "left_semi")
    ids = rows.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    return write_scratch(keyed_events(landed, columns, ids), "keyed_events")


def _land(landing: Landing, batch: DataFrame, batch_id: int, key: Column) -> tuple[DataFrame, DataFrame]:
    """Land the batch; returns the keys that it affects, persisted, and their keyed events.

    With nothing landed before, every row is affected, so no row has to be looked up.
    """
    spark = batch.sparkSession
    landing.append(batch, batch_id)
    landed, earlier = landing.table(spark, schemas.RAW_WEB_EVENTS), landing.table(spark, schemas.RAW_WEB_EVENTS, before=batch_id)
    if earlier is None:
        return landed.select(key.alias("_akey")).distinct().persist(), keyed_events(landed, schemas.JOURNEY_COLUMNS)
    affected = _affected(earlier, batch, key).persist()
    return affected, _keyed_for(landed, affected, key, schemas.JOURNEY_COLUMNS)


def _revise(stream: DataFrame, root: str, compute: Callable[[DataFrame], DataFrame], key: Column, result: ResultTable) -> DataFrame:
    """Run the stream; each batch recomputes the result rows of the keys that it touches."""
    landing = Landing(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        affected, keyed = _land(landing, batch, batch_id, key)
        result.replace(affected, compute(keyed), batch_id)
        affected.unpersist()

    _run(stream, root, handle)
    return result.current(stream.sparkSession)


def sessions(stream: DataFrame, root: str) -> DataFrame:
    """Sessions kept current: a batch recomputes the sessions of the users it touches."""
    def compute(keyed: DataFrame) -> DataFrame:
        return user_sessions(assign_sessions(keyed.select(*schemas.JOURNEY_COLUMNS))).select(*SESSION_COLUMNS)

    schema = ("session_id string, user_id string, session_num bigint, session_start timestamp_ntz, "
              "session_end timestamp_ntz, entry_source string, entry_medium string, entry_campaign string")
    return _revise(stream, root, compute, F.col("user_id"), ResultTable(root, "sessions", "user_id", schema))


def conversion_counts_for(keyed: DataFrame) -> DataFrame:
    """Daily signups, purchases and purchase revenue per event channel."""
    conv = keyed.filter(F.col("event_ts").isNotNull() & F.col("event_type").isin(*schemas.CONVERSION_TYPES))
    return conv.groupBy(F.to_date("event_ts").alias("date"), *schemas.UTM).agg(
        F.count(F.when(F.col("event_type") == "signup", 1)).alias("signups"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase",
                                F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY)))),
                   F.lit(0)).cast(schemas.SUM_MONEY).alias("revenue"),
    ).select(*STREAM_COUNT_COLUMNS)


def conversion_counts(stream: DataFrame, root: str) -> DataFrame:
    """Daily conversion counts kept current: a batch recomputes the days it touches."""
    schema = ("date date, utm_source string, utm_medium string, utm_campaign string, signups bigint, "
              "purchases bigint, revenue decimal(38,4)")
    return _revise(stream, root, conversion_counts_for, F.to_date("event_ts"), ResultTable(root, "counts", "date", schema))


#: What daily credit needs of a credit row. Conversion ids, which do not compress, stay behind.
CREDIT_SCHEMA = ("user_id string, date date, conversion_type string, utm_source string, "
                 "utm_medium string, utm_campaign string, weight decimal(19,18), "
                 "credit_conversions decimal(19,18), credit_revenue decimal(38,22)")


def channel_roi(stream: DataFrame, spend: DataFrame, root: str) -> DataFrame:
    """Aggregated channel ROI kept current as events stream in.

    Late events can split, extend or merge sessions of their users, which moves the
    credit of those users' conversions. Each batch therefore recomputes the
    position-based credit rows of the affected users only (under the event key rule
    over all landed rows), and then the daily credit of the days on which they had or
    now have credit. Spend is joined as it stands when the result is read.
    """
    spark = stream.sparkSession
    landing, user = Landing(root), F.col("user_id")
    credit = ResultTable(root, "credit", "user_id", CREDIT_SCHEMA)
    daily = ResultTable(root, "daily", "date", roi.daily_channel_credit(spark.createDataFrame([], CREDIT_SCHEMA)).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        affected, keyed = _land(landing, batch, batch_id, user)
        credit.replace(affected, attribution.position_based(Journeys(keyed).touches), batch_id)
        before, now = credit.current(spark, before=batch_id), credit.current(spark)
        theirs = before.unionByName(now).join(affected, user.eqNullSafe(F.col("_akey")), "left_semi")
        days = theirs.select(F.col("date").alias("_day")).distinct().persist()
        daily.replace(days, roi.daily_channel_credit(now.join(days, F.col("date").eqNullSafe(F.col("_day")), "left_semi")), batch_id)
        affected.unpersist()
        days.unpersist()

    _run(stream, root, handle)
    return roi.channel_roi(daily.current(spark), spend, aggregate_spend=True)
