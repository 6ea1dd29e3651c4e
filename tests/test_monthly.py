"""Marts brought forward month by month equal one full build."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from touchcredit.plans import marts, monthly
from touchcredit.sources.tables import ad_spend, web_events
from tests.conftest import normalized_rows, sf_dir


def test_months_equal_a_full_build_after_a_stop(spark, tmp_path, monkeypatch):
    events, spend = web_events(spark, sf_dir("odd")), ad_spend(spark, sf_dir("odd"))
    # Made up for the test: users active around midnight at a month's end, and again without a time.
    visits = [("a", "2024-03-31 23:50:00", "x"), ("a", "2024-04-01 00:10:00", "x"), ("a", None, "x"), ("b", "2024-03-31 23:50:00", "x"),
              ("b", "2024-04-01 00:10:00", "y"), (None, "2024-04-30 23:31:00", None), (None, "2024-05-01 00:01:00", None), ("c", "2024-04-30 23:29:00", "x"),
              ("c", "2024-05-01 00:00:00", "x")]
    added = spark.createDataFrame([(f"added-{i}", *v, "purchase") for i, v in enumerate(visits)], "event_id string, user_id string, ts string, utm_campaign string, event_type string")
    events = events.unionByName(added.withColumn("event_ts", F.col("ts").cast("timestamp_ntz")).drop("ts"), allowMissingColumns=True)
    full = marts.build_marts(events, spend, str(tmp_path / "full")).tables

    out = str(tmp_path / "monthly")
    keys = events.groupBy("event_id").agg(F.max("event_ts").alias("_latest"), F.count(F.when(F.col("event_ts").isNull(), 1)).alias("_untimed"))
    early = events.join(keys.filter("_latest < '2024-05-01' AND _untimed = 0"), "event_id").drop("_latest", "_untimed")
    first = monthly.append_months(early, spend.filter("date < '2024-05-01'"), out)
    assert [str(r.month) for r in first.orderBy("month").collect()] == ["2024-03-01", "2024-04-01"]
    (tmp_path / "monthly" / "month=2024-05-stopped" / "sessions").mkdir(parents=True)  # a month that stopped part way
    counts = monthly.append_months(events, spend, out)
    got = monthly.monthly_marts(spark, out)
    for name in (*marts.MARTS, *marts.VIEWS):
        assert normalized_rows(got[name].collect()) == normalized_rows(full[name].select(*got[name].columns).collect()), name

    rows = counts.collect()
    assert len(rows) == len({r.month for r in rows}) == 4
    assert sum(r.sessions_opened for r in rows) == full["sessions"].count()
    assert sum(r.touchpoints for r in rows) == full["touchpoints"].count()
    opened = {r.month: r.n for r in full["sessions"].groupBy(F.trunc(F.to_date("session_start"), "month").alias("month")).agg(F.count("*").alias("n")).collect()}
    assert {r.month: r.sessions_opened for r in rows if r.sessions_opened} == opened
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *_: pytest.fail("nothing has changed, so nothing may be written"))
    assert normalized_rows(monthly.append_months(events, spend, out).collect()) == normalized_rows(rows)


def test_later_deliveries_after_undated_rows(spark, tmp_path):
    # Made up for the test: one user's visits, with late, undated and newly dated ones.
    visits = {"e1": "2024-03-05 10:00:00", "e2": None, "e3": "2024-05-05 10:00:00", "e4": "2024-06-01 09:00:00", "e5": "2024-03-05 09:00:00", "e6": None}
    costs = [("2024-03-05", 1), (None, 2), ("2024-05-05", 3), ("2024-06-01", 4)]

    def tables(ids, lines, dated=()):
        events = [(k, "a", "2024-06-02 08:00:00" if k in dated else visits[k], "x", "purchase", 10) for k in ids]
        events = spark.createDataFrame(events, "event_id string, user_id string, ts string, utm_campaign string, event_type string, revenue int")
        events = web_events(spark, sf_dir("odd")).limit(0).unionByName(
            events.withColumn("event_ts", F.col("ts").cast("timestamp_ntz")).withColumn("revenue", F.col("revenue").cast("decimal(18,4)")).drop("ts"), allowMissingColumns=True)
        spend = spark.createDataFrame([(d, "x", c) for d, c in lines], "day string, utm_campaign string, c int")
        spend = spend.select(F.col("day").cast("date").alias("date"), F.lit(None).cast("string").alias("utm_source"), F.lit(None).cast("string").alias("utm_medium"),
                             "utm_campaign", F.col("c").cast("decimal(18,4)").alias("cost"))
        return events, spend

    out = str(tmp_path / "monthly")
    deliveries = [
        (tables(["e1", "e2"], costs[:2]), tables(["e1", "e2"], costs[:2]), ["2024-03-01", "None"]),
        (tables(["e1", "e2", "e3"], costs[:3]), tables(["e1", "e2", "e3"], costs[:3]), ["2024-03-01", "2024-05-01", "None"]),
        (tables(["e4", "e5", "e6"], costs[3:]), tables(visits, costs), ["2024-03-01", "2024-05-01", "2024-06-01", "None"]),  # only what is new
        (tables(visits, costs, ["e2"]), tables(visits, costs, ["e2"]), ["2024-03-01", "2024-05-01", "2024-06-01", "None"]),
    ]
    for k, (given, all_rows, months) in enumerate(deliveries):
        counts = monthly.append_months(*given, out).collect()
        assert sorted(str(r.month) for r in counts) == months
        full = marts.build_marts(*all_rows, str(tmp_path / f"full-{k}")).tables
        got = monthly.monthly_marts(spark, out)
        for name in (*marts.MARTS, *marts.VIEWS):
            assert normalized_rows(got[name].collect()) == normalized_rows(full[name].select(*got[name].columns).collect()), (k, name)
