"""Every job with a DuckDB statement returns the same bag of rows as the statement."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from cardlake import entrypoints as E
from cardlake.oracle import ORACLE_SQL
from tests.conftest import data_dir

TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "account_snap", "card_snap", "client_snap"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_statement(spark, duck, folder, name):
    root = data_dir(folder)
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = duck.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    expected = Counter(tuple(norm(v) for v in row) for row in rel.fetchall())
    job = getattr(E, name)(spark, root)
    assert job.columns == cols
    got = Counter(tuple(norm(r[c]) for c in cols) for r in job.collect())
    assert got == expected
