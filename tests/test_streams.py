"""Streaming jobs equal their batch jobs, whatever the batches and restarts.

The input tables are cut into several shard files in ingestion order; the
stream consumes one file per batch, is stopped after the first half of the
files and restarted from its checkpoint for the rest.  Pantry shards repeat
some rows of earlier shards, as repeated deliveries would.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_root
from helpers import spark_rows
from pyspark.errors import AnalysisException

from larder.operators import recommend
from larder.plans import jobs
from larder.plans.inputs import Inputs
from larder.sources.master_table import MasterTable
from larder.streaming import jobs as streams


def _write_shards(src: str, out_dir: str, name: str, order: str, parts: int, repeat_previous: bool = False):
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if repeat_previous and i > 0:
            prev = table.slice(bounds[i - 1], min(5, bounds[i] - bounds[i - 1]))
            piece = pa.concat_tables([piece, prev])
        path = f"{out_dir}/{name}_{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _run_in_two_parts(start, landing, names):
    """Copy the first half of the shards in, run, then the rest, and run again."""
    half = len(names) // 2
    for p in names[:half]:
        shutil.copy(p, landing)
    start().awaitTermination()
    for p in names[half:]:
        shutil.copy(p, landing)
    start().awaitTermination()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folders(request):
    data_dir = f"{data_root()}/{request.param}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is missing")
    root = tempfile.mkdtemp(prefix="larder-stream-")
    return data_dir, root


def test_stream_prepare_master_equals_upsert(spark, folders):
    data_dir, root = folders
    shards = _write_shards(f"{data_dir}/raw_recipes.parquet", tempfile.mkdtemp(dir=root), "raw_recipes", "ingested_at", 6)
    landing = tempfile.mkdtemp(dir=root)
    table_dir, ckpt = f"{root}/master", f"{root}/master-ckpt"

    def start():
        return streams.start_prepare_master(spark, f"{landing}/raw_recipes*.parquet", table_dir, ckpt, max_files=1)

    _run_in_two_parts(start, landing, shards)
    got = MasterTable(spark, table_dir).master(Inputs(spark, data_dir).aliases)
    want = jobs.upsert_master_recipes(spark, data_dir)
    cols = want.columns
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_stream_recommend_equals_batch(spark, folders):
    data_dir, root = folders
    shards = _write_shards(
        f"{data_dir}/pantries.parquet", tempfile.mkdtemp(dir=root), "pantries", "received_at", 4, repeat_previous=True
    )
    landing = tempfile.mkdtemp(dir=root)
    out, ckpt = f"{root}/answers", f"{root}/answers-ckpt"

    def start():
        return streams.start_recommend_recipes(spark, data_dir, f"{landing}/pantries*.parquet", out, ckpt, max_files=1)

    _run_in_two_parts(start, landing, shards)
    got = spark.read.parquet(out).drop("batch")
    want = jobs.recommend_recipes(spark, data_dir)
    cols = ["pantry_id", "rank", "recipe_id", "match_score", "matched_ingredients", "matched_relationships"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_stream_picks_current_recipes_once(spark, small_dir, tmp_path, monkeypatch):
    masters, terms_of = [], recommend.recipe_terms
    monkeypatch.setattr(recommend, "recipe_terms", lambda master, aliases: masters.append(master) or terms_of(master, aliases))
    out, ckpt = str(tmp_path / "answers"), str(tmp_path / "ckpt")
    streams.start_recommend_recipes(spark, small_dir, f"{small_dir}/pantries.parque[t]", out, ckpt).awaitTermination()
    plans = [m._jdf.queryExecution().optimizedPlan().toString() for m in masters]
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_stream_lookup_nutrition_equals_batch(spark, folders):
    data_dir, root = folders
    shards = _write_shards(
        f"{data_dir}/pantries.parquet", tempfile.mkdtemp(dir=root), "pantries", "received_at", 4, repeat_previous=True
    )
    landing = tempfile.mkdtemp(dir=root)
    out, ckpt = f"{root}/nutrition", f"{root}/nutrition-ckpt"

    def start():
        return streams.start_lookup_nutrition(spark, data_dir, f"{landing}/pantries*.parquet", out, ckpt, max_files=1)

    _run_in_two_parts(start, landing, shards)
    totals = streams.nutrition_totals_of(spark, out)
    want = jobs.total_nutrition(spark, data_dir)
    assert spark_rows(totals, want.columns) == spark_rows(want, want.columns)
    items = spark.read.parquet(f"{out}/items").drop("batch")
    want_items = jobs.lookup_nutrition(spark, data_dir)
    assert spark_rows(items, want_items.columns) == spark_rows(want_items, want_items.columns)


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    schema = "pantry_id long"
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        assert streams._read_batches(spark, str(tmp_path / name), schema).isEmpty()
    (tmp_path / "clash").mkdir()
    pq.write_table(pa.table([[1], [2]], names=["item", "ITEM"]), tmp_path / "clash" / "rows.parquet")
    with pytest.raises(AnalysisException):
        streams._read_batches(spark, str(tmp_path / "clash"), schema)
