"""Every query that has reference SQL returns the same rows as that SQL.

The SQL beside the queries states each result independently of the Spark
code; DuckDB runs it over the same Parquet tables.  The small scale and the
dirty copy (nulls, repeated rows and keys, junk values) are both checked.
"""

from __future__ import annotations

import pytest

from couponlens.plans import approx, customers, history, landings, lines, model, offline, online, quality, redemption
from couponlens.plans.oracle import oracle_queries
from datafolders import data_dir
from rowcompare import assert_same_rows

MODULES = (online, offline, lines, model, approx, quality, history, landings, redemption, customers)
SQL = oracle_queries()


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same_rows(query_function(name)(spark, root), root, SQL[name])
