"""Merges into an existing table, alias circles, missing measures and whole numbers in CSV cells."""

from __future__ import annotations

import os
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.functions.aliases import AliasLookup
from larder.operators import catalog, lexicon, prepare
from larder.plans.inputs import Inputs
from larder.session import new_table_path
from larder.sources.batch_table import BatchTable
from larder.sources.csv import scan_csv
from larder.sources.master_table import MasterTable


def test_merges_in_turn_equal_one_merge(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    halves, whole = (MasterTable(spark, new_table_path(spark, "merge")) for _ in range(2))
    early = F.pmod(F.xxhash64("id", "ingested_at"), F.lit(2)) == 0
    for part in (inputs.raw.where(early), inputs.raw.where(~early), inputs.raw.where(early)):
        halves.merge(part)
    whole.merge(inputs.raw)
    got, want = halves.master(inputs.aliases), whole.master(inputs.aliases)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_current_master_is_that_of_whole_versions(spark, small_dir):
    """Slow and quick versions that tie on their first fields, empty cells and repeated rows."""
    times, names, minutes, texts = (1, 2), (None, "soup"), (None, 5, 90), (None, "['a']", "['b']")
    rows = [
        (recipe, *cells)
        for recipe in range(60)
        for k, cells in enumerate(product(times, names, minutes, texts, texts))
        if (k * 7 + recipe * 11) % 29 < 2
    ]
    columns = "id long, at int, name string, minutes long, steps string, ingredients string"
    raw = spark.createDataFrame(rows + rows[::3], columns).withColumn("source_file", F.lit("a.csv"))
    raw = raw.withColumn("ingested_at", F.timestamp_seconds("at"))
    aliases = Inputs(spark, small_dir).aliases
    got = prepare.current_master(raw, aliases)
    whole = prepare.filter_max_minutes(prepare.current_versions(raw), aliases.cfg.max_minutes)
    want = prepare.build_master(whole, aliases, keep=["ingested_at"])
    assert 0 < want.count() < 60
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_reads_stay_level_over_many_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "sums"), "k long, n long", lambda rows: rows.groupBy("k").agg(F.max("n").alias("n")), 4)
    assert table.read().isEmpty()
    files = []
    for b in range(14):
        table.write(spark.createDataFrame([(b % 3, b), (100 + b, b)], "k long, n long").coalesce(1), b)
        files.append(len(table.read().inputFiles()))
    want = {(0, 12), (1, 13), (2, 11), *((100 + b, b) for b in range(14))}

    def current():
        return {tuple(r) for r in table.combine(table.read()).collect()}

    assert current() == want and max(files) <= 4 + 8
    # A replay of a batch that a base covers already, and of one that is still open.
    for b in (2, 13):
        table.write(spark.createDataFrame([(b % 3, b), (100 + b, b)], "k long, n long"), b)
    assert current() == want
    assert {r.n for r in table.read(before=13).collect()} == set(range(13))


def test_compacted_master_equals_one_merge(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    often, once = (MasterTable(spark, new_table_path(spark, "merge"), 2) for _ in range(2))
    for k in (0, 1, 2, 3, 4, 1):
        often.merge(inputs.raw.where(F.pmod(F.xxhash64("id", "ingested_at"), F.lit(5)) == k), k)
    once.merge(inputs.raw)
    got, want = often.state(), once.state()
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_alias_circle_raises(spark):
    aliases = spark.createDataFrame([("corn", "maize"), ("maize", "corn")], "alias string, canonical string")
    foods = spark.createDataFrame([(10, "corn"), (20, "rice")], "food_order long, food_normalized string")
    with pytest.raises(ValueError, match="circle"):
        catalog.canonical_fixpoint(foods, AliasLookup.of(aliases))
    ends = catalog.canonical_fixpoint(foods, AliasLookup.of(aliases.limit(1))).collect()
    assert {(r.food_order, r.fixpoint, r.passes) for r in ends} == {(10, "maize", 1), (20, "rice", 0)}


def test_closure_reaches_every_depth_and_survives_cycles(spark):
    links = [(n, n + 1, "is_a") for n in range(12)] + [(12, 3, "is_a")]
    lex = lexicon.Lexicon(None, spark.createDataFrame(links, "child_id long, parent_id long, link string"), None)
    senses = spark.createDataFrame([("oat", 0)], "term string, synset_id long")
    got = {r.ancestor_id: r.depth for r in lexicon.ancestor_closure(senses, lex).collect()}
    assert got == {n: n for n in range(1, 13)}


def test_nan_measure_is_null(spark):
    row = spark.createDataFrame([(1, float("nan"), 1.255)], "food_order long, protein_g_per_100g double, fat_g_per_100g double")
    got = catalog.project_nutrients(row).first()
    assert got.protein is None and got.fat == 1.25 and got.iron == 0


def test_whole_numbers_with_a_fraction_sign(spark, tmp_path):
    schema = StructType([StructField("time", LongType())])
    for name, cell in (("good", "30.0"), ("bad", "30.5")):
        with open(os.path.join(tmp_path, name), "w", encoding="utf-8") as file:
            file.write(f"time\n{cell}\nNA\n7\n")
    assert [r.time for r in scan_csv(spark, str(tmp_path / "good"), schema).collect()] == [30, None, 7]
    with pytest.raises(Exception, match="not a whole number"):
        scan_csv(spark, str(tmp_path / "bad"), schema).collect()
