"""Jobs against the DuckDB statements of ``larder.plans.reference_sql``."""

from __future__ import annotations

import os

import duckdb
import pytest
from conftest import data_root
from helpers import model_rows, spark_rows

from larder.plans import jobs, reference_sql

TABLES = [
    "raw_recipes", "pantries", "food_catalog", "lexicon_senses", "lexicon_links", "lexicon_exceptions",
    "ingredient_families", "ingredient_aliases",
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def con(request):
    d = f"{data_root()}/{request.param}"
    if not os.path.isdir(d):
        pytest.skip(f"{d} is missing")
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, c


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_matches_sql(spark, con, name):
    d, c = con
    df = getattr(jobs, name)(spark, d)
    cur = c.execute(reference_sql.ALL[name])
    cols = [x[0] for x in cur.description]
    want_rows = cur.fetchall()
    assert set(cols) == set(df.columns)
    want = model_rows([dict(zip(cols, r)) for r in want_rows], df.columns)
    got = spark_rows(df, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"
