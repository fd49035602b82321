"""Intervals for rates whose rows come in clusters, such as receipts of the same customer."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
TAIL = 2.5


def resampled_interval(rows: np.ndarray, marked: np.ndarray, clusters: np.ndarray, total: int, seed: int,
                       draws: int = DRAWS, tail: float = TAIL) -> tuple[float, float]:
    """Percentiles of the rate when ``total`` clusters are drawn with replacement from ``total``.

    ``clusters`` clusters have ``rows`` rows each, of which ``marked`` count.  Clusters of equal counts
    are drawn together, so the work does not grow with their number.
    """
    draw, own = np.random.default_rng(seed), int(clusters.sum())
    taken = draw.multinomial(draw.binomial(total, own / total, draws), clusters / own)
    found = taken @ rows
    rates = (taken @ marked)[found > 0] / found[found > 0]
    low, high = np.percentile(rates, [tail, 100 - tail]) if len(rates) else (0.0, 1.0)
    return float(low), float(high)


def rate_intervals(rows: DataFrame, key: str, cluster: str, mark: str) -> DataFrame:
    """``key, rows, clusters, rate, low, high``: the share of marked rows and its 95% interval.

    Clusters are resampled, each with all its rows.  First each
    cluster's rows are counted, then the clusters with equal counts, which leaves a small table for each key
    whatever the data's size.  The draws depend on the counts alone, so equal rows give equal intervals.
    """
    counted = rows.groupBy(key, cluster).agg(F.count("*").alias("rows"), F.sum(mark).alias("marked"))
    alike = counted.groupBy(key, "rows", "marked").agg(F.count("*").alias("clusters"))
    total = rows.agg(F.count_distinct(cluster).alias("total"))

    def interval(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["rows", "marked"])
        n, k, m = (table[c].to_numpy() for c in ("rows", "marked", "clusters"))
        seed = int.from_bytes(struct.pack("<d", table[key].iloc[0]), "little")
        low, high = resampled_interval(n, k, m, int(table["total"].iloc[0]), seed)
        return pd.DataFrame({key: table[key].iloc[:1], "rows": (n * m).sum(), "clusters": m.sum(),
                             "rate": (k * m).sum() / (n * m).sum(), "low": low, "high": high})

    return alike.crossJoin(F.broadcast(total)).groupBy(key).applyInPandas(
        interval, f"{key} double, rows long, clusters long, rate double, low double, high double")
