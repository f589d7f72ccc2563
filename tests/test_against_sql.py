"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import inspect

import pytest

from medallion.plans import job_runs, on_tables, stream_runs
from tests.sql_check import compare, duckdb_over

NAMES = sorted(
    n
    for n, f in inspect.getmembers(on_tables, inspect.isfunction)
    if f.__module__ == on_tables.__name__ and hasattr(on_tables, n.upper() + "_SQL")
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    import os

    from tests.conftest import tables_root

    tables_dir = os.path.join(tables_root(), folder)
    con = duckdb_over(tables_dir)
    df = getattr(on_tables, name)(spark, tables_dir)
    problem = compare(df, con, getattr(on_tables, name.upper() + "_SQL"))
    assert problem is None, problem


def _with_sql(module):
    return sorted(
        n
        for n, f in inspect.getmembers(module, inspect.isfunction)
        if f.__module__ == module.__name__ and hasattr(module, n.upper() + "_SQL")
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module, name",
    [(job_runs, n) for n in _with_sql(job_runs)] + [(stream_runs, n) for n in _with_sql(stream_runs)],
)
def test_job_matches_sql(spark, module, name, folder):
    import os

    from tests.conftest import tables_root

    tables_dir = os.path.join(tables_root(), folder)
    df = getattr(module, name)(spark, tables_dir)
    problem = compare(df, duckdb_over(tables_dir), getattr(module, name.upper() + "_SQL"))
    assert problem is None, problem
