"""Credit from running counts equals the sum over touch rows, also for a user with thousands of conversions."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from touchcredit import schemas
from touchcredit.operators import running_credit
from touchcredit.plans.journeys import Journeys

UNIT = 10**18


def _events(conversions: int):
    """Made-up journeys: one shared id that buys all the time, a few people, and rows without user or time."""
    rng = random.Random(5)
    start, rows = dt.datetime(2024, 3, 1), []
    for user, n in (("guest", 2 * conversions), *((f"u{i}", 12) for i in range(30)), (None, 5)):
        for _ in range(n):
            ts = start + dt.timedelta(minutes=rng.randrange(20 * 1440))
            kind = rng.choice(["page_view", "signup", "purchase"])
            revenue = rng.choice([None, Decimal("-3.5"), Decimal("19.9901")])
            rows.append((f"e{len(rows):06}", user, ts, kind, rng.choice(["google", "meta", None]), "cpc", rng.choice("abc"), None, None, revenue))
    return rows + [("late", "guest", None, "purchase", "google", "cpc", "a", None, None, None)]


def _expected(events, weight):
    """Plain statement of the rules: sessions of each user in order, and a weight for every earlier one."""
    users, out = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for e in sorted((e for e in events if e[1] and e[2]), key=lambda e: (e[2], e[0])):
        users[e[1]].append(e)
    for mine in users.values():
        starts, before = [], None
        for e in mine:
            if before is None or e[2] - before[2] > dt.timedelta(minutes=30) or e[6] != before[6]:
                starts.append((e[2], e[4:7]))
            before = e
        for e in mine:
            if e[3] in schemas.CONVERSION_TYPES:
                touches = [channel for ts, channel in starts if ts <= e[2]]
                for k, channel in enumerate(touches, 1):
                    w, row = weight(k, len(touches)), out[(e[2].date(), *channel)]
                    row[0] += w
                    row[1] += w * (e[3] == "purchase")
                    row[2] += w * int((e[9] or 0) * 10_000)
    return {k: (Fraction(c, UNIT), Fraction(p, UNIT), Fraction(r, UNIT * 10_000)) for k, (c, p, r) in out.items()}


def _u_shape(k, n):
    if n < 3:
        return UNIT // n
    return 2 * UNIT // 5 if k in (1, n) else (2 * UNIT // 5 + n - 2) // (2 * (n - 2))


WEIGHTS = {"position_based": _u_shape, "linear": lambda k, n: (2 * UNIT + n) // (2 * n),
           "first_touch": lambda k, n: UNIT * (k == 1), "last_touch": lambda k, n: UNIT * (k == n)}


@pytest.fixture(scope="module")
def events():
    return _events(1000)


@pytest.mark.parametrize("model", WEIGHTS)
def test_credit_of_a_busy_user(spark, events, model):
    marks = Journeys(spark.createDataFrame(events, schemas.RAW_WEB_EVENTS)).marks
    got = {tuple(r)[:4]: tuple(map(Fraction, tuple(r)[4:])) for r in running_credit.daily_credit(marks, model).collect()}
    want = {k: v for k, v in _expected(events, WEIGHTS[model]).items() if v[0]}
    assert got == want


def test_no_touch_rows_and_no_events_is_no_credit(spark):
    empty = Journeys(spark.createDataFrame([], schemas.RAW_WEB_EVENTS))
    assert empty.daily_credit.count() == 0
    assert "sequence(" not in empty.daily_credit._jdf.queryExecution().optimizedPlan().toString()
