"""Jobs without reference SQL, checked against exact counts and brute-force versions."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchcredit.operators import  propensity
from touchcredit.operators.keys import keyed_events
from touchcredit.plans import queries
from touchcredit.plans.journeys import Journeys
from touchcredit.sources.sinks import replace_table
from touchcredit.sources.tables import web_events
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _brute_markov(sessions):
    """Paths cut in Python and absorption found by value iteration."""
    by_user = defaultdict(list)
    for r in sessions:
        if r.user_id is not None:
            by_user[r.user_id].append(r)
    trans = defaultdict(int)
    for rows in by_user.values():
        rows.sort(key=lambda r: (r.session_start is None, r.session_start, r.session_num))
        prev = "START"
        for r in rows:
            state = "/".join(x if x is not None else "(none)" for x in (r.entry_source, r.entry_medium, r.entry_campaign))
            trans[(prev, state)] += 1
            if r.converting:
                trans[(state, "CONV")] += 1
                prev = "START"
            else:
                prev = state
        if prev != "START":
            trans[(prev, "NULL")] += 1
    out = defaultdict(float)
    for (a, _), n in trans.items():
        out[a] += n

    def p(removed):
        value = defaultdict(float)
        for _ in range(3000):
            new = defaultdict(float)
            for (a, b), n in trans.items():
                if b == "CONV":
                    new[a] += n / out[a]
                elif b not in ("NULL", removed):
                    new[a] += n / out[a] * value[b]
            value = new
        return value["START"]

    base = p(None)
    channels = {b for (_, b) in trans if b not in ("CONV", "NULL")}
    return {c: 1 - p(c) / base for c in channels}


def test_next_month_buyers_rank_later_purchases(spark):
    data = sf_dir("sf0.1")
    scores = {r.user_id: r.score for r in queries.next_month_buyers(spark, data).collect()}
    later = keyed_events(web_events(spark, data)).filter(
        "event_type = 'purchase' and event_ts >= timestamp_ntz'2024-05-01' and event_ts < timestamp_ntz'2024-05-31'")
    buyers = {r.user_id for r in later.select("user_id").distinct().collect()}
    won = [s for u, s in scores.items() if u in buyers]
    rest = [s for u, s in scores.items() if u not in buyers]
    area = np.mean([(w > r) + (w == r) / 2 for w in won for r in rest])
    assert area >= 0.68 and all(0 <= s <= 1 for s in scores.values())


def test_propensity_scores_every_held_out_session(spark):
    j = Journeys.from_tables(spark, sf_dir("sf0.01"))
    feats = propensity.session_features(j.tagged, j.sessions)
    scored = propensity.conversion_propensity(feats).collect()
    held = feats.filter(F.col("user_id").endswith("7")).count()
    assert len(scored) == held == len({r.session_id for r in scored})
    assert all(0.0 <= r.score <= 1.0 for r in scored)


def test_lower_median_exact_on_large_skewed_group(spark):
    # Made-up values: one hot group of 30,000 values with many ties and a small group.
    from touchcredit.operators.reports import lower_median
    rows = [("hot", float((i * 7919) % 1000) / 10.0) for i in range(30000)] + [("small", v) for v in (5.0, 1.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median_v for r in lower_median(df, ["k"], "v", accuracy=100).collect()}
    for key in ("hot", "small"):
        vals = sorted(v for k, v in rows if k == key)
        assert got[key] == vals[(len(vals) + 1) // 2 - 1]


def _visits(spark):
    # Made-up visits of 40 users over two months; every third user buys in each month.
    rows = [(f"e{u}-{m}-{k}", f"u{u}", f"2024-0{m}-{10 + k:02d} 08:00:00", "purchase" if u % 3 == 0 and k == 2 else "page_view")
            for u in range(40) for m in (3, 4) for k in range(3 + u % 4)]
    return spark.createDataFrame(rows, "event_id string, user_id string, event_ts string, event_type string").withColumn(
        "event_ts", F.col("event_ts").cast("timestamp_ntz"))


def test_buyers_are_scored_in_a_session_that_has_observed_a_write(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    scores = {r.user_id: r.score for r in propensity.next_buyers(_visits(spark), "2024-05-01 00:00:00").collect()}
    assert len(scores) == 40 and scores["u0"] > 0.5 > scores["u1"]


def test_buyers_are_scored_from_one_row_per_visitor(spark):
    scores = propensity.next_buyers(_visits(spark), "2024-05-01 00:00:00")
    assert "Exchange" not in scores._jdf.queryExecution().executedPlan().toString()
