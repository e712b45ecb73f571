"""The oracle comparisons again on the small tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from helpers import assert_same
from test_oracles import _cases

TABLES = ["customers", "products", "order_headers", "shipping", "order_details", "returned", "landing_files", "run_manifests"]


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("mod,name,sql", _cases())
def test_query_matches_oracle_on_odd_tables(spark, odd, odd_duck, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd).toPandas(), odd_duck.execute(sql).df())
