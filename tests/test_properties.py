"""Random event logs: Spark jobs against a plain-Python statement of the rules."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchcredit import schemas
from touchcredit.plans.journeys import Journeys

BASE = dt.datetime(2024, 3, 1, 9, 0, 0)

# Made-up events: few users and campaigns and coarse times, so ties, exact 30-minute
# gaps, NULL users, NULL times and campaign switches are frequent.
event = st.tuples(
    st.sampled_from(["u1", "u2", "u3", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40).map(lambda m: BASE + dt.timedelta(minutes=15 * m))),
    st.sampled_from(["page_view", "signup", "purchase", "Purchase", None]),
    st.sampled_from(["google", "meta", None]),
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=50).map(Decimal)),
)


def python_sessions(rows):
    """Rules as plain Python: returns {event_id: (session_num, is_start)} and touches per conversion."""
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[1]].append(r)
    tag, sessions = {}, defaultdict(list)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[2] is None, r[2] or BASE, r[0]))
        num, prev = 0, None
        for r in evs:
            if prev is None or prev[2] is None:
                start = True
            elif r[2] is not None and r[2] - prev[2] > dt.timedelta(minutes=30):
                start = True
            else:
                start = r[6] != prev[6]
            num += int(start)
            tag[r[0]] = (num, start)
            if start:
                sessions[user].append((num, r[2], r[4]))
            prev = r
    touches = {}
    for r in rows:
        if r[3] in ("signup", "purchase") and r[1] is not None and r[2] is not None:
            touches[r[0]] = [(n, src) for n, start, src in sessions[r[1]] if start is not None and start <= r[2]]
    return tag, touches


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_sessions_and_touches_match_rules(spark, evs):
    rows = [(f"e{i:03d}", u, ts, et, src, "cpc", camp, None, None, rev)
            for i, (u, ts, et, src, camp, rev) in enumerate(evs)]
    df = spark.createDataFrame(rows, schemas.RAW_WEB_EVENTS)
    j = Journeys(df)
    tag, touches = python_sessions(rows)
    got = {r.event_id: (r.session_num, r.is_session_start) for r in j.tagged.collect()}
    assert got == tag
    got_t = defaultdict(list)
    for r in j.touches.collect():
        got_t[r.conversion_id].append((r.touch_order, r.utm_source, r.total_touches))
    assert set(got_t) == set(touches)
    for cid, want in touches.items():
        assert sorted((o, s) for o, s, _ in got_t[cid]) == want
        assert all(n == len(want) for _, _, n in got_t[cid])
    # Position weights of a conversion sum to 1 within n x 1e-18; the three models credit equally.
    totals = defaultdict(Decimal)
    for r in j.attribution_view.collect():
        totals[(r.model, r.conversion_id)] += r.weight
    for (model, cid), w in totals.items():
        assert abs(w - 1) <= Decimal(len(touches[cid])) * Decimal("1e-18")
