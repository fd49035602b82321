"""DuckDB SQL stating what the exact queries return.

Each ``sql/<query>.sql`` file beside this module computes one query over
views named after the tables (``online_log``, ``offline_log``, ...).  The
tests run them with DuckDB and compare the rows with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file shipped with the plans."""
    folder = resources.files("couponlens.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
