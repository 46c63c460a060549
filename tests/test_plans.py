"""Plan shape checks and the pruned fuzzy join against exhaustive scoring."""

from __future__ import annotations

from helpers import spark_rows
from pyspark.sql import functions as F

from larder.functions import similarity
from larder.operators import fuzzy
from larder.plans import jobs
from larder.plans.inputs import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_plan_is_native_without_cartesian(spark, small_dir):
    plan = _plan(jobs.recommend_recipes(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_texts_of_other_recipes_are_left_out_before_versions_are_picked(spark, small_dir):
    plan = jobs.recommend_recipes(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.rpartition("Aggregate [id#")[2]


def test_top_recipes_uses_group_limit(spark, small_dir):
    plan = _plan(jobs.top_recipes(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_current_recipe_ids_are_found_without_their_texts(spark, small_dir):
    plan = _plan(Inputs(spark, small_dir).current_master.select("recipe_id"))
    assert "minutes" in plan and "steps" not in plan and "ingredients" not in plan


def test_pruned_fuzzy_join_equals_exhaustive_scoring(spark, small_dir):
    inp = Inputs(spark, small_dir)
    terms = jobs._nutrition_terms(inp).select(F.col("expanded").alias("term")).distinct()
    pruned = fuzzy.fuzzy_join(terms, inp.catalog, 80.0)
    # Exhaustive side: every term against every name, scored without pruning.
    names = inp.catalog.select("food_normalized", "food_order")
    everything = similarity.token_set_score(terms.crossJoin(names), "term", "food_normalized").where(
        F.col("score") >= 80.0
    )
    cols = ["term", "food_normalized", "food_order", "score"]
    assert spark_rows(pruned, cols) == spark_rows(everything, cols)


def test_approx_fuzzy_join_is_a_subset_with_all_perfect_pairs(spark, small_dir):
    exact = jobs.token_set_similarity(spark, small_dir)
    approx = jobs.approx_fuzzy_catalog_join(spark, small_dir)
    cols = ["term", "food_normalized", "food_order", "score"]
    e, a = spark_rows(exact, cols), spark_rows(approx, cols)
    assert not (a - e)
    perfect = {k for k in e if k[3] == 100.0}
    assert perfect <= set(a)
    assert sum(a.values()) >= 0.95 * sum(e.values())


def test_coverage_in_cells_equals_the_plain_join(spark, small_dir):
    from larder.config import MatchConfig
    from larder.operators import recommend

    inp = Inputs(spark, small_dir)
    plain = recommend.coverage(inp.pantry_terms, inp.recipe_terms)
    # A broadcast limit of 0 rows forces the shuffled join; with cells of 5 rows most terms are cut.
    cut = recommend.coverage(inp.pantry_terms, inp.recipe_terms, MatchConfig(join_cell_rows=5, max_broadcast_rows=0))
    cols = ["pantry_id", "recipe_id", "matched", "total", "match_score"]
    assert spark_rows(plain, cols) == spark_rows(cut, cols)
