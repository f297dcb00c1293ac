"""Every job with a SQL statement of its result agrees with DuckDB on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from oracle import mismatch

MODULES = ["corpus", "clickstream", "documents", "platforms", "posts", "reviews"]


def _cases():
    for mod in MODULES:
        sql_mod = importlib.import_module(f"logtally.plans.{mod}_sql")
        for const in sorted(c for c in dir(sql_mod) if c.endswith("_SQL")):
            yield mod, const[:-4].lower(), getattr(sql_mod, const)


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, mod, name, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    job = getattr(importlib.import_module(f"logtally.plans.{mod}"), name)
    problem = mismatch(job(spark, base), sql, base)
    assert problem is None, problem


def test_every_sql_names_a_job():
    for mod, name, _ in CASES:
        assert hasattr(importlib.import_module(f"logtally.plans.{mod}"), name), name
