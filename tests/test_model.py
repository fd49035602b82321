"""The redemption model against a direct solver, and the AUCs against pair counting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlens.model import evaluate as ev
from couponlens.model.fit import coefficients, fit_model
from couponlens.model.split import keyed_split, random_split
from couponlens.plans import model
from couponlens.schemas import FEATURES
from datafolders import data_dir

REG = 0.01


def newton_logistic(x: np.ndarray, y: np.ndarray, reg: float = REG) -> dict[str, float]:
    """Minimises mean log loss + reg/2 * |w * sd|^2 (intercept free) by Newton steps."""
    sd = x.std(axis=0, ddof=1)
    keep = sd > 0
    z = np.where(keep, (x - x.mean(axis=0)) / np.where(keep, sd, 1.0), 0.0)
    a = np.hstack([np.ones((len(z), 1)), z])
    w = np.zeros(a.shape[1])
    penalty = np.diag([0.0] + [reg] * z.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-a @ w))
        grad = a.T @ (p - y) / len(y) + penalty @ w
        hess = (a.T * (p * (1 - p))) @ a / len(y) + penalty
        w -= np.linalg.solve(hess, grad)
    coef = np.where(keep, w[1:] / np.where(keep, sd, 1.0), 0.0)
    intercept = w[0] - float(np.sum(coef * x.mean(axis=0)))
    return {"intercept": intercept, **dict(zip(FEATURES, coef))}


def pair_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def keyed(spark):
    root = data_dir("sf0.001")
    split = keyed_split(model.redemption_features(spark, root))
    return root, split


def test_fit_matches_direct_solver(keyed):
    _, split = keyed
    train = split.where(F.col("side") == "train").select("label", *FEATURES).toPandas()
    want = newton_logistic(train[list(FEATURES)].to_numpy(float), train["label"].to_numpy(float))
    got = coefficients(fit_model(split.where(F.col("side") == "train")))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-4), term


def test_exact_auc_matches_pair_count(spark, keyed):
    root, _ = keyed
    scores = model.validation_scores(spark, root).select("use_prob", "label").toPandas()
    want = pair_auc(scores["use_prob"].to_numpy(), scores["label"].to_numpy())
    got = model.keyed_validation_auc(spark, root).first()
    assert got["auc"] == pytest.approx(want, abs=1e-12)
    assert got["positives"] == int((scores["label"] == 1).sum())
    assert got["negatives"] == int((scores["label"] == 0).sum())


def test_binned_auc_close_to_exact(spark):
    root = data_dir("sf0.01")
    exact = model.keyed_validation_auc(spark, root).first()["auc"]
    binned = model.validation_auc_binned(spark, root).first()
    assert 1 <= binned["bins"] <= 1000
    assert binned["auc"] == pytest.approx(exact, abs=0.005)


def test_exact_auc_handles_ties_and_empty_class(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0), (0.5, 1)],
                               "use_prob double, label int")
    got = ev.exact_auc(df).first()
    assert got["auc"] == pytest.approx(pair_auc(np.array([0.5, 0.5, 0.9, 0.1, 0.5]),
                                                np.array([1, 0, 1, 0, 1])))
    only_pos = ev.exact_auc(df.where("label = 1")).first()
    assert only_pos["auc"] is None


def test_random_split_covers_every_row_once(spark):
    root = data_dir("sf0.01")
    features = model.redemption_features(spark, root)
    split = random_split(features)
    counts = {r.side: r.n for r in split.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = features.count()
    assert sum(counts.values()) == total
    assert abs(counts["train"] / total - 0.8) <= (0.01 if total >= 10000 else 0.1)


def test_saved_model_scores_like_memory(spark):
    root = data_dir("sf0.001")
    saved = {tuple(r) for r in model.saved_model_scoring(spark, root).collect()}
    direct = {tuple(r) for r in model.keyed_predictions(spark, root).collect()}
    assert saved == direct


def test_validation_auc_above_chance(spark):
    got = model.redemption_validation_auc(spark, data_dir("sf0.01")).first()
    assert got["auc"] > 0.5
    assert 0 < got["positives"] < got["validation_rows"]


def test_backtest_fits_only_on_labels_known_before_the_month(spark):
    root = data_dir("sf0.001")
    rows = model.redemption_features(spark, root).toPandas()
    received = rows["received_on"].astype("datetime64[s]")
    found = {r.month: r for r in model.redemption_backtest(spark, root).collect()}
    assert found
    for month in sorted(set(received.dt.strftime("%Y-%m"))):
        start = np.datetime64(f"{month}-01")
        train = rows[(start - received).dt.days >= 16]
        test = rows[received.dt.strftime("%Y-%m") == month]
        assert (month in found) == (train["label"].nunique() == 2)
        if month in found:
            row, fit = found[month], newton_logistic(train[list(FEATURES)].to_numpy(float), train["label"].to_numpy(float))
            prob = 1 / (1 + np.exp(-fit["intercept"] - sum(fit[f] * test[f].to_numpy(float) for f in FEATURES)))
            assert (row.train_rows, row.receipts, row.redeemed) == (len(train), len(test), test["label"].sum())
            assert row.mean_prob == pytest.approx(prob.mean(), abs=1e-3)
            assert row.auc == pytest.approx(pair_auc(prob.round(9), test["label"].to_numpy()), abs=5e-3)


def test_auc_of_each_key(spark):
    scored = spark.createDataFrame([("a", 0.9, 1), ("a", 0.1, 0), ("a", 0.1, 1), ("b", 0.2, 0), ("b", 0.4, 0),
                                    ("b", 0.3, 1), ("c", 0.5, 1)], "key string, use_prob double, label int")
    assert dict(ev.exact_auc_by(scored, "key").collect()) == {"a": 0.75, "b": 0.5, "c": None}
