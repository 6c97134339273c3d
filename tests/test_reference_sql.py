"""Each query with reference SQL is compared with DuckDB over the same tables at sf0.01."""

import datetime
import decimal
import math

import duckdb
import pytest

from cartlens import jobs
from cartlens.sql import reference_sql

TABLES = ("shop_events", "landing_lines", "model_scores")
# Areas are summed in a different order by the two engines.
LOOSE = {"ranking_metrics", "compare_models", "best_model"}


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def same(a, b, loose):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9 if loose else 1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, duck, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    ours = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    theirs = sorted((tuple(norm(v) for v in r) for r in duck.execute(reference_sql()[name]).fetchall()), key=repr)
    assert len(ours) == len(theirs)
    assert [d[0] for d in duck.execute(reference_sql()[name]).description] == df.columns
    for a, b in zip(ours, theirs):
        assert all(same(x, y, name in LOOSE) for x, y in zip(a, b)), (name, a, b)
