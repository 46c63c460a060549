"""Shared inputs of the jobs: tables of one data folder and derived frames.

Derived frames are built lazily and once per ``Inputs`` object, so a job that
needs the catalog, the lexicon and the current master builds each one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, MatchConfig
from larder.functions.aliases import AliasLookup
from larder.operators import catalog as catalog_ops
from larder.operators import lexicon as lexicon_ops
from larder.operators import nutrition, pantry, prepare, recommend
from larder.session import materialize
from larder.sources.tables import read_catalog_as_stored, read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: MatchConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_recipes")

    @cached_property
    def pantries(self) -> DataFrame:
        return self.table("pantries")

    @cached_property
    def catalog_raw(self) -> DataFrame:
        return read_catalog_as_stored(self.spark, self.data_dir)

    @cached_property
    def families(self) -> DataFrame:
        return self.table("ingredient_families")

    @cached_property
    def aliases(self) -> AliasLookup:
        return AliasLookup.of(self.table("ingredient_aliases"), self.cfg)

    @cached_property
    def lexicon(self) -> lexicon_ops.Lexicon:
        return lexicon_ops.Lexicon(
            self.table("lexicon_senses"), self.table("lexicon_links"), self.table("lexicon_exceptions"), self.cfg
        )

    @cached_property
    def catalog(self) -> DataFrame:
        return materialize(catalog_ops.prepare_catalog(self.catalog_raw, self.aliases))

    # Recipes -----------------------------------------------------------------
    @cached_property
    def master(self) -> DataFrame:
        """Master table of whole preparation (recipe ids may repeat)."""
        return prepare.prepare_recipes(self.raw, self.aliases)

    @cached_property
    def current_master(self) -> DataFrame:
        """One master row per recipe id from its current version.

        Not materialized: jobs on entries read ``recipe_terms``, and the texts are only joined to results.
        """
        return prepare.current_master(self.raw, self.aliases)

    @cached_property
    def recipe_terms(self) -> DataFrame:
        return materialize(recommend.recipe_terms(self.current_master, self.aliases))

    # Pantries: recommendation -------------------------------------------------
    @cached_property
    def recommend_items(self) -> DataFrame:
        return materialize(pantry.recommend_items(self.pantries, self.aliases))

    @cached_property
    def pantry_expansions(self) -> DataFrame:
        return materialize(lexicon_ops.expand_terms(self.recommend_items.select("term"), self.lexicon))

    @cached_property
    def pantry_terms(self) -> DataFrame:
        return materialize(recommend.resolve_priority(self.recommend_items, self.pantry_expansions))

    @cached_property
    def matching_expansions(self) -> DataFrame:
        """``pantry_expansions`` to words that some recipe uses; no other word can match an entry."""
        used = self.recipe_terms.select("term").distinct()
        return materialize(lexicon_ops.expand_terms(self.recommend_items.select("term"), self.lexicon, used))

    @cached_property
    def matching_terms(self) -> DataFrame:
        """``pantry_terms`` that some recipe uses."""
        return materialize(recommend.resolve_priority(self.recommend_items, self.matching_expansions))

    # Pantries: nutrition ------------------------------------------------------
    @cached_property
    def nutrition_items(self) -> DataFrame:
        items = pantry.nutrition_items(self.pantries)
        return materialize(self.aliases.with_canonical(items, "item", "item_norm"))

    @cached_property
    def nutrition_resolved(self) -> DataFrame:
        return materialize(nutrition.resolve(self.nutrition_items.select("item_norm"), self.catalog, self.families, self.lexicon))

    @cached_property
    def nutrition_rows(self) -> DataFrame:
        return nutrition.lookup_items(self.nutrition_items, self.nutrition_resolved)

    @cached_property
    def pantry_ids(self) -> DataFrame:
        return self.pantries.select("pantry_id").distinct()

    def recipe_entry_norms(self) -> DataFrame:
        """Recipe entries keyed like pantry items: item_norm = canonical_form(entry)."""
        return self.recipe_terms.select("recipe_id", "pos", F.col("term").alias("item_norm"))
