"""Sessionisation rules, golden journeys and the split plan for heavy users."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators import attribution, roi
from touchcredit.operators.keys import keyed_events
from touchcredit.operators.sessions import assign_sessions, continue_sessions, user_sessions
from touchcredit.operators.touchpoints import conversion_events, conversion_touchpoints
from touchcredit.plans.journeys import Journeys
from touchcredit.sources.tables import web_events
from tests.conftest import normalized_rows, sf_dir


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


# Hand-made journeys: each row pins one rule (gap of exactly 30:00, 30:01, campaign
# change, NULL user, NULL time, ties, A->B->A campaign runs).
GOLDEN = [
    ("e01", "u1", T("2024-01-01 09:00:00"), "page_view", "google", "cpc", "brand", None),
    ("e02", "u1", T("2024-01-01 09:30:00"), "page_view", "meta", "cpc", "brand", None),
    ("e03", "u1", T("2024-01-01 10:00:01"), "page_view", "meta", "cpc", "brand", None),
    ("e04", "u1", T("2024-01-01 10:05:00"), "signup", "newsletter", "email", "promo", None),
    ("e05", "u1", T("2024-01-02 08:00:00"), "page_view", "linkedin", "cpc", "b2b", None),
    ("e06", "u1", T("2024-01-02 12:00:00"), "purchase", "google", "cpc", "brand", "100"),
    ("e07", "u1", T("2024-01-02 15:00:00"), "page_view", "meta", "cpc", "promo", None),
    ("e08", "u2", T("2024-01-01 23:50:00"), "page_view", None, None, None, None),
    ("e09", "u2", T("2024-01-02 00:10:00"), "purchase", "google", "cpc", None, "50"),
    ("e10", "u3", T("2024-01-01 10:00:00"), "page_view", "meta", "cpc", "promo", None),
    ("e11", "u3", T("2024-01-01 11:00:00"), "purchase", "meta", "cpc", "promo", "40"),
    ("e12", None, T("2024-01-01 12:00:00"), "purchase", "google", "cpc", "brand", "70"),
    ("e13", "u4", T("2024-01-01 10:00:00"), "page_view", "direct", "direct", "unknown_campaign", None),
    ("e14", "u4", None, "signup", "direct", "direct", "unknown_campaign", None),
    # A -> B -> A within one visit gives three sessions.
    ("f01", "u5", T("2024-01-03 10:00:00"), "page_view", "google", "cpc", "a", None),
    ("f02", "u5", T("2024-01-03 10:01:00"), "page_view", "google", "cpc", "b", None),
    ("f03", "u5", T("2024-01-03 10:02:00"), "page_view", "google", "cpc", "a", None),
    # Tied timestamps: a new campaign starting at the conversion time counts as a touch.
    ("g01", "u6", T("2024-01-04 10:00:00"), "page_view", "meta", "cpc", "x", None),
    ("g02", "u6", T("2024-01-04 10:05:00"), "purchase", "meta", "cpc", "x", "-5"),
    ("g03", "u6", T("2024-01-04 10:05:00"), "page_view", "google", "cpc", "y", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(e, u, ts, et, s, m, c, None, None, Decimal(r) if r else None)
            for e, u, ts, et, s, m, c, r in GOLDEN]
    return spark.createDataFrame(rows, schemas.RAW_WEB_EVENTS)


def test_golden_sessions(golden):
    sessions = {r.session_id: r for r in user_sessions(assign_sessions(golden)).collect()}
    assert set(sessions) == {"u1_1", "u1_2", "u1_3", "u1_4", "u1_5", "u1_6", "u2_1", "u3_1", "u3_2",
                             "_1", "u4_1", "u5_1", "u5_2", "u5_3", "u6_1", "u6_2"}
    assert sessions["u1_1"].entry_source == "google"
    assert sessions["u1_1"].session_end == T("2024-01-01 09:30:00")
    assert sessions["u2_1"].entry_source is None
    assert sessions["u4_1"].session_start == sessions["u4_1"].session_end == T("2024-01-01 10:00:00")


def test_golden_touches_and_weights(golden):
    tagged = assign_sessions(golden)
    conv = conversion_events(tagged)
    touches = conversion_touchpoints(conv, user_sessions(tagged))
    by_conv = {}
    for r in touches.collect():
        by_conv.setdefault(r.conversion_id, []).append((r.touch_order, r.total_touches, r.utm_source))
    assert sorted(by_conv["e04"]) == [(1, 3, "google"), (2, 3, "meta"), (3, 3, "newsletter")]
    assert [t[0] for t in sorted(by_conv["e06"])] == [1, 2, 3, 4, 5]
    assert sorted(by_conv["e09"]) == [(1, 1, None)]
    assert "e12" not in by_conv and "e14" not in by_conv
    # The session opened at the conversion's own timestamp is a touch.
    assert sorted(by_conv["g02"]) == [(1, 2, "meta"), (2, 2, "google")]
    pos = attribution.position_based(touches)
    weights = {(r.conversion_id, r.touch_order): r.weight for r in pos.collect()}
    assert weights[("e06", 2)] == Decimal("0.066666666666666667")
    assert weights[("e04", 1)] == Decimal("0.4")
    assert weights[("e11", 1)] == Decimal("0.5")


def test_golden_roi(spark, golden):
    spend_rows = [
        (dt.date(2024, 1, 1), "google", "cpc", "brand", Decimal(10)),
        (dt.date(2024, 1, 1), "meta", "cpc", "promo", Decimal(8)),
        (dt.date(2024, 1, 1), "meta", "cpc", "promo", Decimal(12)),
        (dt.date(2024, 1, 2), "google", "cpc", "brand", Decimal(20)),
        (dt.date(2024, 1, 2), None, None, None, Decimal(5)),
        (dt.date(2024, 1, 3), "google", "cpc", "brand", Decimal(30)),
    ]
    spend = spark.createDataFrame(spend_rows, schemas.AD_SPEND)
    j = Journeys(golden.filter(F.col("event_id").startswith("e")))
    daily = j.daily_credit
    plain = roi.channel_roi(daily, spend)
    agg = roi.channel_roi(daily, spend, aggregate_spend=True)
    assert plain.count() == 10 and agg.count() == 9
    promo = agg.filter((F.col("utm_source") == "meta") & (F.col("utm_campaign") == "promo")).collect()[0]
    assert promo.cost == Decimal(20) and promo.cpa == Decimal(20) and promo.roas == Decimal(2)
    kpi = roi.rollup(agg, []).collect()[0]
    assert kpi.cost == Decimal(50)
    assert kpi.cac == Decimal("16.6667") and kpi.roas == Decimal("3.8") and kpi.cpa == Decimal("12.5")


def _one_window_per_user(events):
    """The session rules stated over whole users, to compare the bucketed plan with."""
    w = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("event_ts"), F.asc("event_id"))
    last = F.lag("event_ts").over(w)
    late = F.coalesce(F.col("event_ts") > last + F.expr("INTERVAL 30 MINUTES"), F.lit(False))
    start = last.isNull() | late | ~F.col("utm_campaign").eqNullSafe(F.lag("utm_campaign").over(w))
    return (events.withColumn("is_session_start", start)
            .withColumn("session_num", F.sum(F.col("is_session_start").cast("bigint")).over(w)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buckets_give_the_sessions_of_whole_users(spark, folder):
    """A tenth of the rows belong to one user here."""
    events = keyed_events(web_events(spark, sf_dir(folder)))
    cols = ["event_id", "is_session_start", "session_num"]
    assert normalized_rows(assign_sessions(events).select(*cols).collect()) == normalized_rows(_one_window_per_user(events).select(*cols).collect())


def test_plan_does_not_depend_on_size(spark):
    import re
    plans = []
    for folder in ("sf0.001", "sf0.1"):
        plan = assign_sessions(keyed_events(web_events(spark, sf_dir(folder))))._jdf.queryExecution().optimizedPlan().toString()
        plans.append(re.sub(r"#\d+L?", "", plan))
    assert plans[0] == plans[1]


def test_touches_are_the_sessions_started_by_the_conversion(spark):
    events = keyed_events(web_events(spark, sf_dir("odd")))
    j = Journeys(events)
    starts = {}
    for r in j.sessions.collect():
        starts.setdefault(r.user_id, []).append((r.session_num, r.session_start))
    want = [(c.conversion_id, n) for c in j.conversions.collect() if c.user_id is not None and c.event_ts is not None
            for n, t in starts[c.user_id] if t is not None and t <= c.event_ts]
    assert sorted(want) == sorted((r.conversion_id, r.touch_order) for r in j.touches.collect())


def test_later_events_go_on_from_past_sessions_in_one_pass(spark, golden):
    """Cut at a midnight that one visit crosses, later events get the sessions and touches of an undivided log."""
    is_late = F.coalesce(F.col("event_ts") >= "2024-01-02", F.lit(True))
    whole, past = assign_sessions(golden), user_sessions(assign_sessions(golden.filter(~is_late)))
    past = spark.createDataFrame(past.collect(), past.schema)
    late = continue_sessions(golden.filter(is_late), past)
    assert normalized_rows(late.select(*whole.columns).collect()) == normalized_rows(whole.filter(is_late).collect())
    assert sorted(r.event_id for r in late.filter("goes_on").collect()) == ["e09", "e14"]
    windows = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    assert windows(late) == windows(whole)
