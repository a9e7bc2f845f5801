"""Every analysis with reference SQL matches DuckDB on the shared tables and
on the odd copy (NULLs, repeated rows, corrected versions, changed keys)."""

import os

import pytest

from tests.compare import diff_rows, duckdb_rows
from tillroll import jobs
from tillroll.plans.reference_sql import SQL_PACKAGES, reference_sql_for


def _names():
    from importlib import resources

    names = set()
    for package in SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        names |= {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(names)


NAMES = _names()


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    rows = df.collect()
    cols, expected = duckdb_rows(root, reference_sql_for(name))
    assert list(df.columns) == cols
    assert rows, "an empty result proves nothing"
    problems = diff_rows(rows, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.01", name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, data_dir, name):
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd copy of the tables")
    _check(spark, root, name)
