"""Nutrition lookup: free text to a catalog food or an ingredient family.

Every distinct normalized text is resolved once, then joined back to the rows
that carry it (pantry items or recipe entries):

1. Family rule: the first family (by order) whose name or a member equals the
   text and which has a member in the catalog gives the whole family's sum.
2. Otherwise the text is expanded through the lexicon and every expanded word
   is fuzzy-joined to catalog names; the best pair scoring at least the
   threshold gives that food's measures.
3. Otherwise there is no match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, NUTRIENTS
from larder.functions.numeric import guarded_sum2
from larder.operators import fuzzy, lexicon
from larder.operators.dimension import small_side
from larder.session import materialize


def unique_families(families: DataFrame) -> DataFrame:
    return families.select("family", "family_order", "member").dropDuplicates(["family", "member"])


def lookup_family(norms: DataFrame, families: DataFrame) -> DataFrame:
    """(item_norm, family, family_order) where the family name or a member equals the text."""
    fam = unique_families(families)
    keys = fam.select(F.col("family").alias("key"), "family", "family_order").unionByName(
        fam.select(F.col("member").alias("key"), "family", "family_order")
    ).distinct()
    return norms.select(F.col("item_norm")).distinct().join(keys, norms["item_norm"] == keys["key"]).select(
        "item_norm", "family", "family_order"
    ).distinct()


def lookup_food(norms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact catalog rows of the normalized texts."""
    cat = catalog.withColumnRenamed("food_normalized", "item_norm")
    return norms.select("item_norm").distinct().join(cat, "item_norm").select("item_norm", "food_order", *NUTRIENTS)


def family_nutrition(families: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per family with a member in the catalog: members found and summed measures."""
    fam = unique_families(families)
    found = fam.join(catalog, fam["member"] == catalog["food_normalized"]).select("family", "family_order", *NUTRIENTS)
    return found.groupBy("family", "family_order").agg(
        F.count(F.lit(1)).alias("members_found"), *[guarded_sum2(n).alias(n) for n in NUTRIENTS]
    )


def resolve(norms: DataFrame, catalog: DataFrame, families: DataFrame, lex: lexicon.Lexicon) -> DataFrame:
    """Per distinct item_norm: source ('family', 'fuzzy' or 'none'), match and measures.

    The distinct texts, the family hits and the fuzzy winners are each
    materialized once, since later steps read them several times.
    """
    threshold = lex.cfg.fuzzy_threshold
    distinct_norms = materialize(norms.select("item_norm").distinct())

    fam_totals = family_nutrition(families, catalog)
    fam_hits = lookup_family(distinct_norms, families).join(small_side(fam_totals.drop("family_order")), "family")
    fam_best = fam_hits.groupBy("item_norm").agg(
        F.min(F.struct("family_order", "family", *NUTRIENTS)).alias("b")
    )
    by_family = materialize(
        fam_best.select(
            "item_norm",
            F.lit("family").alias("source"),
            F.concat(F.col("item_norm"), F.lit(" family")).alias("match"),
            *[F.col(f"b.{n}").alias(n) for n in NUTRIENTS],
        )
    )

    rest = distinct_norms.join(by_family.select("item_norm"), "item_norm", "left_anti")
    expansions = materialize(lexicon.expand_terms(rest.select(F.col("item_norm").alias("term")), lex))
    best = fuzzy.best_reaching(expansions, catalog, threshold)
    by_fuzzy = materialize(
        best.join(small_side(catalog.select("food_normalized", *NUTRIENTS)), "food_normalized").select(
            "item_norm",
            F.lit("fuzzy").alias("source"),
            F.col("food_normalized").alias("match"),
            *NUTRIENTS,
        )
    )
    resolved = by_family.unionByName(by_fuzzy)
    unresolved = distinct_norms.join(resolved.select("item_norm"), "item_norm", "left_anti").select(
        "item_norm",
        F.lit("none").alias("source"),
        F.lit(None).cast("string").alias("match"),
        *[F.lit(None).cast("double").alias(n) for n in NUTRIENTS],
    )
    return resolved.unionByName(unresolved)


def lookup_items(items: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach resolution results to item rows carrying ``item_norm``.

    ``resolved`` has one row per distinct text, a vocabulary far smaller than
    the item rows; it is broadcast when its row count allows, so the item rows
    (skewed towards common words) are not shuffled by text.
    """
    return items.join(small_side(resolved), "item_norm", "left")


def totals(rows: DataFrame, keys: list[str], all_keys: DataFrame) -> DataFrame:
    """Per key: matched rows and the nine measures summed over matched rows.

    A measure is null when any matched row lacks it, 0 when nothing matched.
    """
    matched = rows.where(F.col("match").isNotNull())
    n_matched = F.count(F.lit(1))
    agg = matched.groupBy(*keys).agg(
        n_matched.alias("matched_items"), *[guarded_sum2(n, n_matched).alias(n) for n in NUTRIENTS]
    )
    out = all_keys.join(agg, keys, "left")
    extra = [c for c in all_keys.columns if c not in keys]
    return out.select(
        *keys,
        *extra,
        F.coalesce(F.col("matched_items"), F.lit(0)).cast("bigint").alias("matched_items"),
        *[F.when(F.col("matched_items").isNull(), F.lit(0.0)).otherwise(F.col(n)).alias(n) for n in NUTRIENTS],
    )
