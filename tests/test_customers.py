"""Estimates about customers against direct computations; all rows are made up unless a test reads the tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlens.operators.influence import influence
from couponlens.operators.intervals import rate_intervals
from couponlens.plans import customers, redemption
from couponlens.schemas import FEATURES, OFFLINE_SCHEMA
from datafolders import data_dir
from test_model import newton_logistic

START = date(2016, 1, 1)


def test_intervals_match_resampling_customer_by_customer(spark):
    draw = np.random.default_rng(4)
    users = [(float(n % 2), n, int(size), int(draw.binomial(size, p)))
             for n, (size, p) in enumerate(zip(draw.integers(1, 9, 600), draw.beta(1, 3, 600)))]
    rows = [(key, n, int(i < ones)) for key, n, size, ones in users for i in range(size)]
    table = spark.createDataFrame(rows, "key double, user long, label int")
    found = {r.key: r for r in rate_intervals(table.repartition(5), "key", "user", "label").collect()}
    again = {r.key: r for r in rate_intervals(table.orderBy("label").coalesce(1), "key", "user", "label").collect()}
    assert found == again
    for key, r in found.items():
        size, ones = (np.array([u[k] if u[0] == key else 0 for u in users]) for k in (2, 3))
        taken = draw.integers(0, len(users), (6000, len(users)))
        low, high = np.percentile(ones[taken].sum(1) / size[taken].sum(1), [2.5, 97.5])
        assert (r.rows, r.clusters, r.rate) == (size.sum(), 300, pytest.approx(ones.sum() / size.sum()))
        assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)


def test_intervals_cover_a_known_rate(spark):
    # 300 made-up discounts whose customers redeem with a chance of 0.3 on average
    draw = np.random.default_rng(8)
    rows = [(float(key), 1000 * key + n, int(draw.random() < p)) for key in range(300)
            for n, p in enumerate(draw.beta(3, 7, 60)) for _ in range(4)]
    found = rate_intervals(spark.createDataFrame(rows, "key double, user long, label int"), "key", "user", "label")
    assert 0.9 < found.select(F.avg((F.col("low") <= 0.3).cast("int") * (F.col("high") >= 0.3).cast("int"))).first()[0] < 0.985


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_users_of_every_range_of_months(spark, folder):
    root = data_dir(folder)
    bought = [(r.merchant_id, r.used_on, r.user_id) for r in customers.purchases(spark, root).collect()]
    months = sorted({f"{day:%Y-%m}" for _, day, _ in bought})
    want = defaultdict(set)
    for merchant, day, user in bought:
        for first in months:
            for last in months:
                if first <= f"{day:%Y-%m}" <= last:
                    want[merchant, first, last].add(user)
    found = {tuple(r)[:3]: r.users_est for r in customers.distinct_users_any_period(spark, root).collect()}
    assert found.keys() == want.keys()
    for key, users in want.items():
        assert abs(found[key] - len(users)) <= (0 if len(users) <= 100 else 0.05 * len(users))


def direct_influence(visits):
    """The walk's long-run shares from its whole matrix."""
    first = {}
    for user, place, day in visits:
        first[user, place] = min(day, first.get((user, place), day))
    places = sorted({p for _, p, _ in visits})
    moves = np.zeros((len(places), len(places)))
    for user in {u for u, _ in first}:
        days = sorted({d for (u, _), d in first.items() if u == user})
        for day, following in zip(days, days[1:]):
            for a in [p for (u, p), d in first.items() if u == user and d == day]:
                for b in [p for (u, p), d in first.items() if u == user and d == following]:
                    moves[places.index(a), places.index(b)] += 1
    out = moves.sum(1, keepdims=True)
    walk = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(places), 1 / len(places))
    score = np.linalg.matrix_power(walk, 2000)[0]
    return dict(zip(places, score))


def test_influence_matches_the_walk_of_a_small_graph(spark):
    draw = np.random.default_rng(6)
    visits = [(int(u), int(p), START + timedelta(int(d))) for u, p, d in zip(draw.integers(0, 60, 400), draw.zipf(1.4, 400) % 25, draw.integers(0, 9, 400))]
    visits += [(99, p, START + timedelta(p % 3)) for p in range(20, 45)] + [(100, 77, START)]  # many at once; a dead end
    table = spark.createDataFrame(visits, "user long, place long, day date")
    found = dict(influence(table, "user", "place", "day").collect())
    want = direct_influence(visits)
    assert found.keys() == want.keys() and sum(found.values()) == pytest.approx(1)
    for place, score in want.items():
        assert found[place] == pytest.approx(score, rel=1e-3)


def test_merchant_influence_counts_customers(spark):
    root = data_dir("sf0.001")
    bought = [tuple(r) for r in customers.purchases(spark, root).select("user_id", "merchant_id", "used_on").collect()]
    want = direct_influence(bought)
    for r in customers.merchant_influence(spark, root).collect():
        assert r.customers == len({u for u, m, _ in bought if m == r.merchant_id})
        assert r.score == pytest.approx(want[r.merchant_id], rel=1e-3)


def test_coupon_effect_is_not_fooled_by_loyal_customers(spark, scratch):
    # loyal customers get more coupons and come back more often; a coupon itself changes nothing
    draw, rows = np.random.default_rng(3), []
    for user in range(4000):
        loyal = user % 2
        rows += [(user, 1, None, None, None, None, "20160105")] * (6 if loyal else 1)
        if draw.random() < (0.7 if loyal else 0.2):
            rows.append((user, 1, "c", "0.9", "1", "20160210", None))
        if draw.random() < (0.6 if loyal else 0.1):
            rows.append((user, 1, None, None, None, None, "20160315"))
    rows.append((9999, 1, "c", "0.9", "1", "20160301", "2016031"))
    spark.createDataFrame(rows, OFFLINE_SCHEMA).write.parquet(f"{scratch}/offline_log.parquet")
    found = customers.coupon_effect(spark, scratch).collect()
    assert [r.month for r in found] == ["2016-02"] and found[0].treated + found[0].untreated == 4000
    assert found[0].effect == pytest.approx(1, abs=0.12) and found[0].plain_effect > 1.6


def test_coupon_effect_weights_follow_the_penalised_model(spark):
    from couponlens.model.counted import fit_counted
    counts = customers.monthly_customers(spark, data_dir("sf0.001"))
    rows = counts.toPandas()
    features = ["ln_receipts", "ln_purchases"]
    fitted = fit_counted(counts, "month", features)
    assert fitted.keys() == set(rows["month"])
    for month, own in rows.groupby("month"):
        x = np.repeat(own[features].to_numpy(float), own["ones"] + own["zeros"], axis=0)
        y = np.concatenate([[1] * a + [0] * b for a, b in zip(own["ones"], own["zeros"])])
        x = np.column_stack([x, np.zeros(len(x))])  # the direct solver names three features
        want = newton_logistic(x, y)
        got = fitted[month]
        assert got["intercept"] == pytest.approx(want["intercept"], abs=1e-6)
        assert [got[f] for f in features] == pytest.approx([want[f] for f in FEATURES[:2]], abs=1e-6)


def test_reports_of_redemption_timing_on_an_empty_log(spark, scratch):
    for name in ("offline_log", "online_log"):
        spark.createDataFrame([], OFFLINE_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    for report in (redemption.redemption_survival, redemption.redemption_rate_intervals, redemption.unusual_redemption_days,
                   redemption.last_purchase_before_receipt, customers.distinct_users_any_period, customers.merchant_influence,
                   customers.coupon_effect):
        assert report(spark, scratch).count() == 0
