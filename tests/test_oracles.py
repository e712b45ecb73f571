"""Each query with oracle SQL equals its DuckDB result on the sf0.01 tables.

A module constant ``NAME_SQL`` is the oracle of the module's query function
``name(spark, source_dir)``.
"""

import importlib

import pytest

from helpers import assert_same

MODULES = ["sales", "star", "quality", "raw_files", "snapshots", "baskets", "models"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"starload.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.endswith("_SPARK_SQL"):
                out.append(pytest.param(mod, attr[:-4].lower(), getattr(mod, attr), id=f"{m}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("mod,name,sql", _cases())
def test_query_matches_oracle(spark, sf, duck, mod, name, sql):
    got = getattr(mod, name)(spark, sf).toPandas()
    assert_same(got, duck.execute(sql).df())
