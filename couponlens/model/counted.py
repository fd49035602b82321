"""Logistic models fitted on counts of equal rows, several at once.

Few distinct feature values make few distinct rows.  Once those are counted, a fit no longer depends on how
large the log is.  Every Newton step is one aggregation that serves all models.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.model.fit import REG_PARAM

MOST_STEPS, SETTLED = 50, 1e-10


def fit_counted(counts: DataFrame, model: str, features: Sequence[str], reg: float = REG_PARAM) -> dict[object, dict[str, float]]:
    """Intercept and coefficients of each ``model``: mean log loss plus an L2 penalty on standardised coefficients.

    ``counts`` has one row for each model and combination of ``features``, with the number of rows that have label 1 (``ones``)
    and 0 (``zeros``).  A feature that does not vary has coefficient 0.
    """
    n = F.col("ones") + F.col("zeros")
    sums = counts.groupBy(model).agg(F.sum(n).alias("n"), *[F.sum(n * F.col(f)).alias(f) for f in features]).collect()
    size = {r[model]: r["n"] for r in sums}
    mean = {r[model]: np.array([r[f] / r["n"] for f in features]) for r in sums}

    def by_model(values: dict[object, np.ndarray]) -> Column:
        """An array for each row: its model's values."""
        pairs = [item for key, found in values.items() for item in (F.lit(key), F.lit([float(v) for v in found]))]
        return F.create_map(*pairs)[F.col(model)]

    if not size:
        return {}
    centred = counts.select("*", by_model(mean).alias("_mean"))
    squares = centred.groupBy(model).agg(*[F.sum(n * (F.col(f) - F.col("_mean")[k]) ** 2).alias(f) for k, f in enumerate(features)])
    spread = {r[model]: np.sqrt(np.array([r[f] for f in features]) / max(size[r[model]] - 1, 1)) for r in squares.collect()}
    scale = {key: np.where(sd > 0, 1 / np.where(sd > 0, sd, 1), 0) for key, sd in spread.items()}
    rows = centred.select(model, "ones", "zeros", F.lit(1.0).alias("_z0"), by_model(scale).alias("_scale"), "_mean", *features)
    rows = rows.select(model, "ones", "zeros", "_z0", *[((F.col(f) - F.col("_mean")[k]) * F.col("_scale")[k]).alias(f"_z{k + 1}")
                                                        for k, f in enumerate(features)])
    terms = [f"_z{k}" for k in range(len(features) + 1)]
    weights = {key: np.zeros(len(terms)) for key in size}
    for _ in range(MOST_STEPS):
        held = by_model(weights)
        margin = sum((held[k] * F.col(t) for k, t in enumerate(terms)), F.lit(0.0))
        scored = rows.withColumn("_p", 1 / (1 + F.exp(-margin)))
        slopes = [F.sum((n * F.col("_p") - F.col("ones")) * F.col(t)) for t in terms]
        bends = [F.sum(n * F.col("_p") * (1 - F.col("_p")) * F.col(a) * F.col(b)) for a in terms for b in terms]
        largest = 0.0
        for key, *found in scored.groupBy(model).agg(*slopes, *bends).collect():
            penalty = np.diag([0.0] + [reg] * len(features))
            slope = np.array(found[:len(terms)]) / size[key] + penalty @ weights[key]
            bend = np.array(found[len(terms):]).reshape(len(terms), -1) / size[key] + penalty
            step = np.linalg.lstsq(bend, slope, rcond=None)[0]
            weights[key] = weights[key] - step / max(1.0, np.abs(step).max() / 4)  # no leap beyond what the curve shows
            largest = max(largest, np.abs(step).max())
        if largest < SETTLED:
            break
    fitted = {}
    for key, found in weights.items():
        slopes = found[1:] * scale[key]
        fitted[key] = {"intercept": float(found[0] - slopes @ mean[key]), **dict(zip(features, slopes.tolist()))}
    return fitted
