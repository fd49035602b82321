"""The latest event before a day against a direct search; all rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from couponlens.operators.asof import latest_before

START = date(2016, 1, 1)


@pytest.fixture
def tables(spark):
    """Rows with days asked for, some twice or without a user or day, and events of which several share a day."""
    draw = Random(5)
    day = lambda: START + timedelta(draw.randrange(60))
    user = lambda: draw.choice([None, 1, 1, 1, 1, *range(2, 30)])
    rows = [(n, user(), day() if n % 20 else None) for n in range(80)]
    events = [(user(), day(), None if draw.random() < 0.05 else (draw.randrange(2), draw.choice([None, "a", "b"]))) for _ in range(900)]
    return rows + rows[:9], events, latest_before(
        spark.createDataFrame(rows + rows[:9], "n int, user int, asked_on date"),
        spark.createDataFrame(events, "user int, day date, event struct<source: int, coupon: string>"), "user", "asked_on")


def test_latest_event_before_each_row(tables):
    rows, events, found = tables
    wanted = Counter()
    for n, user, asked_on in rows:
        earlier = [(day, event) for other, day, event in events
                   if event and None not in (user, asked_on) and other == user and day < asked_on]
        last = max((day for day, _ in earlier), default=None)
        wanted[n, min((event for day, event in earlier if day == last), key=lambda e: (e[0], e[1] or ""), default=None)] += 1
    assert Counter((r.n, r.latest and tuple(r.latest)) for r in found.collect()) == wanted


def test_only_days_asked_for_are_joined(spark, tables):
    rows, _, found = tables
    plan = found._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    joined = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, plan.right()).count()
    assert 0 < joined <= len({row[1:] for row in rows})
