"""The service's jobs, one function per job, each taking (spark, data_dir).

``data_dir`` is the folder holding the service's Parquet tables.  Jobs that
write a table put it under the cluster's shared folder
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.config import DEFAULT_CONFIG, NUTRIENTS, RECIPE_EXPORT_COLUMNS
from larder.functions.aliases import AliasLookup
from larder.operators import catalog as catalog_ops
from larder.operators import fuzzy, lexicon, meal_plan, nutrition, pantry, prepare, recipe_sets, recommend, suggest, waiting
from larder.plans.inputs import Inputs
from larder.session import materialize, new_table_path
from larder.sources.csv import scan_csv, scan_csv_shards, sink_csv
from larder.sources.master_table import MasterTable
from larder.sources.tables import RAW_RECIPES

# Recipe preparation -----------------------------------------------------------


def prepare_master_recipes(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Read all shards, remove repeats, keep quick recipes, clean and write the master table.

    The preparation counts are taken in the same pass and written beside it (``<path>_stats``).
    """
    inp = Inputs(spark, data_dir)
    path = output_path or new_table_path(spark, "master")
    limit = inp.cfg.max_minutes
    counts = Observation("preparation")
    rows = prepare.dedup_rows(inp.raw).observe(counts, *prepare.stats_columns(len(inp.raw.columns), limit))
    master = prepare.build_master(prepare.filter_max_minutes(rows, limit), inp.aliases)
    master.write.mode("overwrite").parquet(path)
    schema = "raw_rows long, raw_columns int, distinct_rows long, skipped_rows long, kept_rows long"
    spark.createDataFrame([counts.get], schema).write.mode("overwrite").parquet(f"{path}_stats")
    return spark.read.parquet(path)


def prepare_master_csv(spark: SparkSession, shards: str, aliases: DataFrame, output_path: str) -> DataFrame:
    """Whole preparation from CSV to CSV: reads every shard that the glob ``shards`` names, overwrites the
    master file ``output_path`` and returns it read back, with the ingredient lists parsed.

    Empty cells and NA markers are null at both reads.
    """
    lookup = AliasLookup.of(aliases, DEFAULT_CONFIG)
    exported = StructType([f for f in RAW_RECIPES.fields if f.name in RECIPE_EXPORT_COLUMNS])
    master = prepare.prepare_recipes(scan_csv_shards(spark, shards, exported), lookup).drop("ingredients_list")
    sink_csv(master, output_path)
    return lookup.with_ingredient_list(scan_csv(spark, output_path, master.schema), "ingredients", "ingredients_list").select(
        *prepare.MASTER_COLUMNS
    )


def prep_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.prep_stats(inp.raw, inp.cfg.max_minutes)


def upsert_master_recipes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the raw table into a master table keyed by recipe id and read it back."""
    inp = Inputs(spark, data_dir)
    table = MasterTable(spark, table_path or new_table_path(spark, "master-upsert"))
    table.merge(inp.raw)
    return table.master(inp.aliases)


def master_recipe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each recipe with the time in which it was current, so that past states can be read again."""
    inp = Inputs(spark, data_dir)
    return prepare.master_history(inp.raw, inp.aliases)


def normalize_basic_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.basic_titles(inp.raw, inp.cfg)


def normalize_delimited_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.delimited_ingredients(inp.raw, inp.cfg)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.clean_text_columns(prepare.distinct_rows(inp.raw))


def dedup_raw_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dedup_rows(Inputs(spark, data_dir).raw)


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.shard_summary(prepare.union_shards([inp.raw]))


def filter_max_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.filter_max_minutes(prepare.distinct_rows(inp.raw), inp.cfg.max_minutes).select(
        "id", "name", "minutes"
    )


def project_master(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return prepare.project_master(prepare.filter_max_minutes(prepare.distinct_rows(inp.raw), inp.cfg.max_minutes))


def parse_ingredient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).master.select("recipe_id", "title", "ingredients_list")


def preview_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.preview(Inputs(spark, data_dir).master)


def duplicate_recipe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.duplicate_versions(Inputs(spark, data_dir).master)


def explode_recipe_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).recipe_terms


def group_similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current recipes made of nearly the same ingredients, as groups."""
    inp = Inputs(spark, data_dir)
    return recipe_sets.similar_groups(inp.current_master, inp.recipe_terms)


def ingredient_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ingredients recipes combine, and how much more often than by chance."""
    return recipe_sets.pairings(Inputs(spark, data_dir).recipe_terms)


# Catalog ----------------------------------------------------------------------


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).catalog


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return catalog_ops.clean_column_names(spark, inp.catalog_raw.columns)


def project_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.project_nutrients(Inputs(spark, data_dir).catalog_raw)


def normalize_canonical_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return catalog_ops.canonical_names(inp.catalog_raw, inp.aliases)


def first_row_per_food(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return catalog_ops.first_row_per_food(inp.catalog_raw, inp.aliases)


def strip_plural(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return catalog_ops.plural_rule(inp.catalog_raw, inp.aliases)


def normalize_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return catalog_ops.canonical_fixpoint(inp.catalog_raw, inp.aliases)


# Pantries and lexicon ---------------------------------------------------------


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pantry.alias_items(inp.pantries, inp.aliases)


def parse_pantry_items_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return pantry.nutrition_items(Inputs(spark, data_dir).pantries)


def parse_pantry_items_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).recommend_items


def lookup_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lexicon.lookup_senses(inp.recommend_items.select("term"), inp.lexicon)


def _term_senses(inp: Inputs) -> DataFrame:
    return lexicon.lookup_senses(inp.recommend_items.select("term"), inp.lexicon)


def expand_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lexicon.expand_synonyms(_term_senses(inp), inp.lexicon)


def expand_hyponyms(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lexicon.expand_hyponyms(_term_senses(inp), inp.lexicon)


def expand_hypernyms(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lexicon.expand_hypernyms(_term_senses(inp), inp.lexicon)


def expand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).pantry_expansions


def lexicon_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lexicon.ancestor_closure(_term_senses(inp), inp.lexicon)


# Recommendation ---------------------------------------------------------------


def resolve_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.resolve_priority(inp.recommend_items, inp.pantry_expansions)


def match_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.match_rows(inp.matching_terms, inp.recipe_terms)


def coverage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.coverage(inp.matching_terms, inp.recipe_terms)


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.explain(recommend.match_rows(inp.matching_terms, inp.recipe_terms))


def top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.best_recipes(inp.matching_terms, inp.recipe_terms, inp.cfg.top_n)


def scored_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.scored_recipes(inp.matching_terms, inp.recipe_terms, inp.current_master)


def recommend_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return recommend.recommend(inp.matching_terms, inp.recipe_terms, inp.current_master, inp.cfg.top_n)


def recipe_missing_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to buy for each recommended recipe."""
    return recommend.missing_ingredients(recommend_recipes(spark, data_dir))


def rank_ingredients_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pantry, the single purchases that complete most recipes."""
    inp = Inputs(spark, data_dir)
    return recommend.completing_terms(inp.matching_terms, inp.recipe_terms)


def plan_meals_from_pantry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pantry, recipes one after another, each the best for what the earlier ones left."""
    inp = Inputs(spark, data_dir)
    return meal_plan.plan_meals(inp.recommend_items, inp.matching_expansions, inp.recipe_terms, inp.current_master)


def suggest_pantry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest ingredient that recipes use for every typed one that none does."""
    inp = Inputs(spark, data_dir)
    return suggest.corrections(inp.recommend_items, inp.matching_expansions, inp.recipe_terms, inp.cfg.fuzzy_threshold)


def suggest_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a pantry has that could replace the missing ingredients of its recommended recipes."""
    inp = Inputs(spark, data_dir)
    recommended = recommend.recommend(inp.matching_terms, inp.recipe_terms, inp.current_master, inp.cfg.top_n)
    return suggest.substitutes(recommended, inp.recommend_items, inp.aliases, inp.lexicon)


def use_up_waiting_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user still has, since when, and the recipe that uses it up and fits the rest of the pantry best."""
    inp = Inputs(spark, data_dir)
    kept = materialize(waiting.waiting_items(inp.pantries, inp.recommend_items))
    latest = inp.recommend_items.join(kept.select("pantry_id").distinct(), "pantry_id", "left_semi")
    uses = materialize(waiting.best_uses(latest, inp.matching_expansions, inp.recipe_terms, inp.cfg))
    titled = uses.join(inp.current_master.select("recipe_id", "title"), "recipe_id")
    return kept.join(titled, ["pantry_id", "item"], "left").select(
        "user_id", "item", "pantry_id", "requests", "waiting_since", "recipe_id", "title", "match_score"
    )


def pantry_expansion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of query expansion: which expanded words any recipe or catalog name uses."""
    inp = Inputs(spark, data_dir)
    return recommend.expansion_report(inp.recommend_items, inp.pantry_expansions, inp.recipe_terms, inp.catalog)


# Nutrition --------------------------------------------------------------------


def _nutrition_norms(inp: Inputs) -> DataFrame:
    return inp.nutrition_items.select("item_norm").distinct()


def lookup_family(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return nutrition.lookup_family(_nutrition_norms(inp), inp.families)


def lookup_food(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return nutrition.lookup_food(_nutrition_norms(inp), inp.catalog)


def family_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return nutrition.family_nutrition(inp.families, inp.catalog)


def _nutrition_terms(inp: Inputs) -> DataFrame:
    return lexicon.expand_terms(_nutrition_norms(inp).select(F.col("item_norm").alias("term")), inp.lexicon)


def token_set_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    terms = _nutrition_terms(inp).select(F.col("expanded").alias("term")).distinct()
    return fuzzy.fuzzy_join(terms, inp.catalog, inp.cfg.fuzzy_threshold)


def best_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best catalog name per normalized nutrition item, accepted or not."""
    inp = Inputs(spark, data_dir)
    best = fuzzy.best_overall(_nutrition_terms(inp), inp.catalog)
    return best.select(
        "item_norm",
        "term",
        "relation",
        "food_normalized",
        "score",
        (F.col("score") >= F.lit(inp.cfg.fuzzy_threshold)).alias("accepted"),
    )


def approx_fuzzy_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    terms = _nutrition_terms(inp).select(F.col("expanded").alias("term")).distinct()
    return fuzzy.fuzzy_join(terms, inp.catalog, inp.cfg.fuzzy_threshold, blocking="qgram")


def _lookup_rows(inp: Inputs) -> DataFrame:
    return inp.nutrition_rows


def lookup_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _lookup_rows(Inputs(spark, data_dir))
    return rows.select("pantry_id", "item_pos", F.col("item").alias("ingredient"), "match", *NUTRIENTS)


def resolve_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _lookup_rows(Inputs(spark, data_dir))
    return rows.select("pantry_id", "item_pos", "source", "match")


def total_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return nutrition.totals(_lookup_rows(inp), ["pantry_id"], inp.pantry_ids)


def pantry_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _lookup_rows(Inputs(spark, data_dir))
    return rows.groupBy("item_norm").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("pantry_id").alias("pantries"),
        F.count("match").alias("matched"),
    )


def _recipe_nutrition(inp: Inputs) -> DataFrame:
    entries = inp.recipe_entry_norms()
    resolved = nutrition.resolve(entries.select("item_norm"), inp.catalog, inp.families, inp.lexicon)
    rows = nutrition.lookup_items(entries, materialize(resolved))
    # The lists were parsed for their terms already; recipes with an empty one have no terms.
    lengths = inp.recipe_terms.where("pos = 0").select("recipe_id", F.col("total").alias("entries"))
    recipes = inp.current_master.select("recipe_id").join(lengths, "recipe_id", "left").select("recipe_id", F.coalesce("entries", F.lit(0)).alias("entries"))
    out = nutrition.totals(rows, ["recipe_id"], recipes)
    return out.select(
        "recipe_id", "entries", F.col("matched_items").alias("matched_entries"), *NUTRIENTS
    )


def recipe_nutrition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recipe_nutrition(Inputs(spark, data_dir))


def recommend_with_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    recs = recommend.recommend(inp.matching_terms, inp.recipe_terms, inp.current_master, inp.cfg.top_n)
    recs = recs.select("pantry_id", "rank", "recipe_id", "match_score")
    rn = _recipe_nutrition(inp).select(
        "recipe_id", F.col("calories").alias("recipe_calories"), F.col("protein").alias("recipe_protein")
    )
    pn = nutrition.totals(_lookup_rows(inp), ["pantry_id"], inp.pantry_ids).select(
        "pantry_id", F.col("calories").alias("pantry_calories"), F.col("protein").alias("pantry_protein")
    )
    return recs.join(rn, "recipe_id", "left").join(pn, "pantry_id", "left").select(
        "pantry_id", "rank", "recipe_id", "match_score", "recipe_calories", "recipe_protein",
        "pantry_calories", "pantry_protein",
    )


# Term statistics --------------------------------------------------------------


def ingredient_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    counts = inp.recipe_terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("recipe_id").alias("recipes")
    )
    names = inp.catalog.select(F.col("food_normalized").alias("term"), F.lit(True).alias("in_catalog"))
    return counts.join(names, "term", "left").select(
        "term", "occurrences", "recipes", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def approx_distinct_recipe_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = Inputs(spark, data_dir).recipe_terms
    return terms.agg(F.approx_count_distinct("term", 0.01).cast("bigint").alias("distinct_terms"))


def approx_top_ingredient_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms: partial counts per task, then a top-k cut."""
    terms = Inputs(spark, data_dir).recipe_terms
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(k)

