"""Every job that has a reference statement returns exactly its rows.

The statements live beside the jobs (``linemill/plans/*_sql.py``); each ``NAME_SQL``
constant states what the job ``name`` of the same module returns.  They run in DuckDB
over the same Parquet tables, on the smallest scale and on the set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

import oracle
from datasets import data_root, table_sets

MODULES = ["prose", "keyed", "family", "integers", "weather", "loans"]


def _cases():
    for m in MODULES:
        sql_mod = importlib.import_module(f"linemill.plans.{m}_sql")
        job_mod = importlib.import_module(f"linemill.plans.{m}")
        for const in sorted(dir(sql_mod)):
            if not const.endswith("_SQL"):
                continue
            name = const[: -len("_SQL")].lower()
            if callable(getattr(job_mod, name, None)):
                yield m, name, const


CASES = list(_cases())


@pytest.fixture(scope="module", params=table_sets())
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, oracle.connect(d)


@pytest.mark.parametrize("module,name,const", CASES, ids=[f"{m}.{n}" for m, n, _ in CASES])
def test_job_matches_reference_sql(spark, tables, module, name, const):
    data_dir, con = tables
    job = getattr(importlib.import_module(f"linemill.plans.{module}"), name)
    sql = getattr(importlib.import_module(f"linemill.plans.{module}_sql"), const)
    oracle.assert_same(job(spark, data_dir), con, sql)


def test_every_module_has_cases():
    assert {m for m, _, _ in CASES} == set(MODULES)
