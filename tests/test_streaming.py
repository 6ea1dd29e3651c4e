"""Streaming jobs over several micro-batches, with a stop and restart in between."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators.keys import keyed_events
from touchcredit.operators.sessions import SESSION_COLUMNS
from touchcredit.plans.journeys import Journeys
from touchcredit.sources.tables import ad_spend, web_events
from touchcredit.streaming import jobs
from tests.conftest import normalized_rows, sf_dir


@pytest.fixture(scope="module")
def split_log():
    """The odd event table cut into five files in its delivered order, so late rows cross batches."""
    table = pq.read_table(os.path.join(sf_dir("odd"), "web_events.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    for i in range(5):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(staged, f"web_events-{i}.parquet"))
    return folder, staged


def _feed(src, staged, parts):
    for i in parts:
        os.link(os.path.join(staged, f"web_events-{i}.parquet"), os.path.join(src, f"web_events-{i}.parquet"))


def test_sessions_and_counts_survive_restart(spark, split_log):
    src, staged = split_log
    root_s = tempfile.mkdtemp(prefix="stream-sessions-")
    root_c = tempfile.mkdtemp(prefix="stream-counts-")
    root_d = tempfile.mkdtemp(prefix="stream-dedup-")
    _feed(src, staged, [0, 1])
    jobs.sessions(jobs.event_stream(spark, src, max_files_per_trigger=1), root_s)
    jobs.conversion_counts(jobs.event_stream(spark, src, max_files_per_trigger=1), root_c)
    jobs.event_dedup(jobs.event_stream(spark, src, max_files_per_trigger=1), root_d)
    _feed(src, staged, [2, 3, 4])
    got_s = jobs.sessions(jobs.event_stream(spark, src, max_files_per_trigger=1), root_s)
    got_c = jobs.conversion_counts(jobs.event_stream(spark, src, max_files_per_trigger=1), root_c)
    got_d = jobs.event_dedup(jobs.event_stream(spark, src, max_files_per_trigger=1), root_d)

    raw = web_events(spark, sf_dir("odd"))
    j = Journeys(keyed_events(raw))
    assert normalized_rows(got_s.select(*SESSION_COLUMNS).collect()) == normalized_rows(
        j.sessions.select(*SESSION_COLUMNS).collect())
    want_c = jobs.conversion_counts_for(keyed_events(raw))
    assert normalized_rows(got_c.collect()) == normalized_rows(want_c.select(*got_c.columns).collect())
    ids = raw.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count()
    assert got_d.count() == ids == got_d.select("event_id").distinct().count()
    # Every delivered row is one of the input rows with that id.
    assert got_d.subtract(raw).count() == 0


def test_channel_roi_stream_equals_batch(spark, split_log):
    src, staged = split_log
    folder = tempfile.mkdtemp(prefix="stream-roi-src-")
    for i in range(5):
        os.link(os.path.join(staged, f"web_events-{i}.parquet"), os.path.join(folder, f"web_events-{i}.parquet"))
    spend = ad_spend(spark, sf_dir("odd"))
    got = jobs.channel_roi(jobs.event_stream(spark, folder, max_files_per_trigger=2), spend,
                           tempfile.mkdtemp(prefix="stream-roi-"))
    from touchcredit.plans import queries
    want = queries.channel_roi_aggregated(spark, sf_dir("odd"))
    assert normalized_rows(got.collect()) == normalized_rows(want.select(*got.columns).collect())


def test_streaming_queries_read_folders_and_resume(spark, tmp_path):
    """A table written by Spark is a folder of part files; a second run picks up where the first ended."""
    from touchcredit.plans import queries
    raw, target = web_events(spark, sf_dir("odd")), tmp_path / "web_events.parquet"
    parts = raw.randomSplit([0.5, 0.5], seed=4)
    ad_spend(spark, sf_dir("odd")).write.parquet(str(tmp_path / "ad_spend.parquet"))
    raw.limit(0).write.parquet(str(target))
    assert queries.streaming_sessions(spark, str(tmp_path)).count() == 0
    for part in parts:
        part.repartition(3).write.mode("append").parquet(str(target))
        got = queries.streaming_sessions(spark, str(tmp_path))
    want = queries.user_sessions(spark, str(tmp_path))
    assert normalized_rows(got.select(*want.columns).collect()) == normalized_rows(want.collect())


def test_empty_log_gives_empty_results(spark, tmp_path):
    raw = web_events(spark, sf_dir("odd")).limit(0)
    (tmp_path / "in").mkdir()
    raw.write.parquet(str(tmp_path / "in" / "web_events.parquet"))
    stream = lambda: jobs.event_stream(spark, str(tmp_path / "in"))
    assert jobs.event_dedup(stream(), str(tmp_path / "a")).count() == 0
    assert jobs.conversion_counts(stream(), str(tmp_path / "b")).count() == 0
    assert jobs.channel_roi(stream(), ad_spend(spark, sf_dir("odd")), str(tmp_path / "c")).count() == 0


def test_a_second_load_replaces_the_first(spark, tmp_path):
    from touchcredit.plans import queries
    from touchcredit.sources.sinks import latest_complete, target_path
    folder = sf_dir("sf0.001")
    first = queries.load_raw_spend(spark, folder).count()
    before = latest_complete(spark, target_path(spark, "raw_ad_spend", folder))
    assert queries.load_raw_spend(spark, folder).count() == first
    assert latest_complete(spark, target_path(spark, "raw_ad_spend", folder)) > before


def test_a_batch_writes_only_the_parts_it_changes(spark, tmp_path):
    from touchcredit.streaming.landing import ResultTable
    table = ResultTable(str(tmp_path), "result", "user", "user string, n int")
    rows = lambda pairs: spark.createDataFrame(pairs, "user string, n int")
    keys = lambda *users: spark.createDataFrame([(u,) for u in users], "changed string")
    first = [(f"u{i}", i) for i in range(500)] + [(None, -1)]
    table.replace(keys(*(u for u, _ in first)), rows(first), 0)
    for _ in range(2):  # a batch may run again
        table.replace(keys("u7", None), rows([("u7", 70), ("u7", 71)]), 1)
        want = [r for r in first if r[0] not in ("u7", None)] + [("u7", 70), ("u7", 71)]
        assert normalized_rows(table.current(spark).collect()) == normalized_rows(want)
    newest = max((tmp_path / "result").iterdir())
    assert 1 <= len(list((newest / "rows").glob("part=*"))) <= 2
    assert normalized_rows(table.current(spark, before=1).collect()) == normalized_rows(first)
    table.replace(keys(*(u for u, _ in first)), rows([]), 2)
    assert table.current(spark).count() == 0


def test_affected_events_are_keyed_once(spark):
    # Made-up rows for the test: id "b" is on two users' rows, so it counts for neither.
    rows = [("a", "u1"), ("a", "u1"), ("b", "u1"), ("b", "u2"), ("c", "u2"), ("d", "u3")]
    landed = spark.createDataFrame(rows, "event_id string, user_id string").select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_WEB_EVENTS if f.name not in ("event_id", "user_id")))
    affected = spark.createDataFrame([("u1",), ("u3",)], "_akey string")
    keyed = jobs._keyed_for(landed, affected, F.col("user_id"), ("event_id", "user_id"))
    assert sorted(map(tuple, keyed.collect())) == [("a", "u1"), ("d", "u3")]
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_a_first_batch_looks_nothing_up(spark, tmp_path, monkeypatch):
    """Whatever comes first is all that is known, so only later batches search the landed rows for what they affect."""
    monkeypatch.setattr(jobs, "_affected", lambda *_: pytest.fail("no rows were landed before"))
    # Made-up rows for the test: "b" comes twice, and "d" with two users, so it counts for neither.
    rows = [("a", "u1", 1, "page_view", "x"), ("b", "u1", 2, "purchase", "y"), ("b", "u1", 2, "purchase", "y"), ("c", "u2", 3, "signup", "x"),
            ("d", "u1", 4, "purchase", "x"), ("d", "u2", 4, "purchase", "x"), (None, "u2", 5, "purchase", "x")]
    events = spark.createDataFrame(rows, "event_id string, user_id string, day int, event_type string, utm_source string").select(
        "*", F.expr("timestamp_ntz'2024-03-01 08:00:00' + make_dt_interval(day)").alias("event_ts"))
    given = set(events.columns)
    events = events.select(*(F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_WEB_EVENTS))
    events.write.parquet(str(tmp_path / "in" / "web_events.parquet"))
    got = jobs.channel_roi(jobs.event_stream(spark, str(tmp_path / "in")), spark.createDataFrame([], schemas.AD_SPEND), str(tmp_path / "roi"))
    assert sorted((str(r.date), r.utm_source, float(r.conversions)) for r in got.collect()) == [
        ("2024-03-03", "x", 0.5), ("2024-03-03", "y", 0.5), ("2024-03-04", "x", 1.0)]
