"""The event_id primary key of the raw events table.

A key violation is an event_id that is NULL or carried by rows that differ. Exact
repeats (resent rows) are not violations; they load once.

Rows are compared through two 64-bit hashes of the whole row (NULL markers included, so
NULL placement changes the hash) per event_id, with map-side partial min/max, so a hot
id or a huge group of copies costs one row per map task. Rows of ids whose hashes all agree are identical; two different
rows agreeing on both 64-bit hashes has probability around 2^-128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit import schemas


def _row_hashes(cols) -> tuple[Column, Column]:
    parts = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts), F.xxhash64(F.lit("touchcredit-row"), *reversed(parts))


#: Whether all rows of an id are the same, from what ``_per_id`` gives.
_AGREE = "_a = _b AND _c = _d"


def _rest() -> list[Column]:
    return [F.max(c).alias(c) for c in schemas.EVENT_COLUMNS if c != "event_id"]


def _per_id(events: DataFrame, *values: Column, ids: DataFrame | None = None) -> DataFrame:
    """``values`` and the extremes of both row hashes for each event_id, or for each of the distinct ``ids``."""
    h1, h2 = _row_hashes(schemas.EVENT_COLUMNS)
    hashed = events.filter(F.col("event_id").isNotNull()).select(*schemas.EVENT_COLUMNS, h1.alias("_h1"), h2.alias("_h2"))
    if ids is not None:
        # A semi join would be moved before the hashes, and then shuffle every column that they read.
        hashed = hashed.join(ids, "event_id")
    return hashed.groupBy("event_id").agg(
        F.min("_h1").alias("_a"), F.max("_h1").alias("_b"), F.min("_h2").alias("_c"), F.max("_h2").alias("_d"), *values)


def _agreeing(events: DataFrame, *values: Column, ids: DataFrame | None = None) -> DataFrame:
    """``values`` and row hashes (_a, _c) of each event_id whose rows are all the same."""
    return _per_id(events, *values, ids=ids).filter(_AGREE)


def keyed_hashes(events: DataFrame) -> DataFrame:
    """Id, time and row hashes of the rows that ``keyed_events`` keeps; no other column is shuffled."""
    found = _agreeing(events, F.max("event_ts").alias("event_ts"))
    return found.select("event_id", "event_ts", F.col("_a").alias("_h1"), F.col("_c").alias("_h2"))


def judged_events(events: DataFrame) -> DataFrame:
    """One row per event_id with ``agrees``; where this is true, it is the row that ``keyed_events`` keeps."""
    return _per_id(events, *_rest()).select(*schemas.EVENT_COLUMNS, F.expr(_AGREE).alias("agrees"))


def keyed_events(events: DataFrame, columns: tuple[str, ...] | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Rows that satisfy the event_id key: exact repeats loaded once, violators withheld.

    One aggregation by event_id both checks the hashes and keeps the row. The rows of an
    id that passes are identical, so the maximum of each column is that row's value, and
    columns that the caller does not use are never shuffled. With ``columns``, exactly
    these are carried, as one value: branches of a plan that use different columns then
    still share one scan and one shuffle. With ``ids``, distinct event_ids in one column, only their rows are judged.
    """
    if columns:
        return _agreeing(events, F.max(F.struct(*columns)).alias("_row"), ids=ids).select(*[F.col("_row")[c].alias(c) for c in columns])
    return _agreeing(events, *_rest(), ids=ids).select(*schemas.EVENT_COLUMNS)


def event_key_violations(events: DataFrame) -> DataFrame:
    """event_id values that are NULL or carried by two or more rows.

    distinct_rows compares all ten columns with NULL equal to NULL, through the row
    hashes: (event_id, hash pair) groups collapse copies map-side and shuffle only
    narrow rows, then a second partial aggregation counts rows and distinct rows per
    id, so neither a hot id nor a huge group of copies lands whole on one task.
    """
    h1, h2 = _row_hashes(schemas.EVENT_COLUMNS)
    per_row = (events.select("event_id", h1.alias("_h1"), h2.alias("_h2"))
               .groupBy("event_id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies")))
    per_id = per_row.groupBy("event_id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_id.filter(F.col("event_id").isNull() | (F.col("row_count") > 1))
