"""Help for pantries that recipes do not match: spelling corrections and substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG
from larder.functions.aliases import AliasLookup
from larder.operators.fuzzy import fuzzy_join
from larder.operators.lexicon import Lexicon, lookup_senses
from larder.session import materialize


def corrections(items: DataFrame, expansions: DataFrame, terms: DataFrame, threshold: float = DEFAULT_CONFIG.fuzzy_threshold) -> DataFrame:
    """For each typed term that no recipe uses, even after expansion, the closest term that recipes do use.

    Returns term, pantries (how many hold it), suggestion and score.  Equal scores go to the term found in more recipes,
    then to the smaller one.  Terms without a name at ``threshold`` keep their row, with nulls.
    """
    used = materialize(terms.where("term != ''").groupBy("term").agg(F.countDistinct("recipe_id").alias("recipes")))
    known = expansions.join(used.select(F.col("term").alias("expanded")), "expanded", "left_semi").select("term").distinct()
    typed = items.where("term != ''").groupBy("term").agg(F.countDistinct("pantry_id").alias("pantries"))
    lost = materialize(typed.join(known, "term", "left_anti"))
    names = used.select(F.col("term").alias("food_normalized"), (-F.col("recipes")).alias("food_order"))
    # More recipes come first, as the order of names does in a catalog.
    best = fuzzy_join(lost.select("term"), names, threshold).groupBy("term")
    best = best.agg(F.min(F.struct((-F.col("score")).alias("low"), "food_order", "food_normalized")).alias("b"))
    return lost.join(best, "term", "left").select(
        "term", "pantries", F.col("b.food_normalized").alias("suggestion"), (-F.col("b.low")).alias("score")
    )


def kinds(terms: DataFrame, lex: Lexicon) -> DataFrame:
    """(term, parent_id): the senses that a noun sense of the term is a direct kind of."""
    links = lex.is_a().select(F.col("child_id").alias("synset_id"), "parent_id")
    return lookup_senses(terms, lex).join(links, "synset_id").select("term", "parent_id").distinct()


def substitutes(recommended: DataFrame, items: DataFrame, aliases: AliasLookup, lex: Lexicon) -> DataFrame:
    """Pantry items of the same kind as an entry that a recommended recipe lacks.

    Returns pantry_id, rank, recipe_id, pos, entry and substitute.  Kinds are compared within a pantry only, so a parent
    with very many children costs no more than the items and entries that are really there.
    """
    entries = recommended.select(
        "pantry_id", "rank", "recipe_id", "matched_relationships", F.posexplode("ingredients_list").alias("pos", "entry")
    ).where(~F.map_contains_key("matched_relationships", F.col("entry")))
    lacking = materialize(aliases.with_canonical(entries.drop("matched_relationships"), "entry", "term"))
    of_term = materialize(kinds(lacking.select("term").union(items.select("term")), lex))
    owned = items.select("pantry_id", "term", F.col("item").alias("substitute")).distinct().join(of_term, "term").drop("term")
    found = lacking.join(of_term, "term").join(owned.distinct(), ["pantry_id", "parent_id"])
    return found.select("pantry_id", "rank", "recipe_id", F.col("pos").cast("int").alias("pos"), "entry", "substitute").distinct()
