"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from starmart import jobs
from starmart.plans.sql import reference_names, reference_sql

JOB_NAMES = {"translate_category": "translate_category_job", "default_category": "default_category_job"}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, small_dir, duck_small, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    ours = job(spark, small_dir).collect()
    expected = duck_small.execute(reference_sql(name)).fetchall()
    assert _bag(ours) == _bag(expected)


@pytest.mark.parametrize(
    "name", ["build_sales_fact", "review_answer_times", "stage_reviews", "check_code_domains", "reconcile_payments"]
)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    ours = getattr(jobs, name)(spark, odd_dir).collect()
    expected = _duck(odd_dir).execute(reference_sql(name)).fetchall()
    assert _bag(ours) == _bag(expected)
