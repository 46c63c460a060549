"""Recipe recommendation for a whole table of pantries.

Plan shape (one job for all pantries):

1. Pantry pieces are expanded once per distinct term and every expanded word
   keeps the strongest relation, then the earliest item (``resolve_priority``).
2. Recipe list entries are exploded once (``recipe_terms``).  Reports on every
   covered pair equi-join them to the expanded words (``coverage``).
3. The best recipes of a pantry are found without counting every covered pair
   (``best_recipes``): a few recipes per word give a score that the
   pantry reaches anyway, and only recipes that may reach it are counted.
4. Only these winners are explained and joined back to the recipe text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG
from larder.functions.aliases import AliasLookup
from larder.operators.dimension import fits, small_side
from larder.operators.skew import spread_join
from larder.session import materialize

RELATIONSHIP_TYPE = "map<string,struct<user_item:string,relation:string>>"


def resolve_priority(items: DataFrame, expansions: DataFrame) -> DataFrame:
    """(pantry_id, expanded) -> user item and relation of the strongest, earliest piece."""
    joined = items.join(expansions, "term").select(
        "pantry_id", "expanded", "item_pos", "item", "relation", "priority"
    )
    best = joined.groupBy("pantry_id", "expanded").agg(
        F.min(F.struct((-F.col("priority")).alias("np"), "item_pos", "item", "relation")).alias("b")
    )
    return best.select(
        "pantry_id",
        "expanded",
        F.col("b.item").alias("user_item"),
        F.col("b.item_pos").cast("int").alias("item_pos"),
        F.col("b.relation").alias("relation"),
    )


def recipe_terms(master: DataFrame, aliases: AliasLookup) -> DataFrame:
    """One row per list entry: recipe_id, pos, ingredient, term, total."""
    exploded = master.select(
        "recipe_id",
        F.size("ingredients_list").cast("int").alias("total"),
        F.posexplode("ingredients_list").alias("pos", "ingredient"),
    )
    with_term = aliases.with_canonical(exploded, "ingredient", "term")
    return with_term.select(F.col("recipe_id"), F.col("pos").cast("int"), "ingredient", "term", "total")


def term_join(terms: DataFrame, pantry_terms: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Equi-join of recipe entries to pantry words on the term, safe for hot terms.

    A pantry side that passes the broadcast size check is sent to the recipe entries, which then stay
    where they are.  Otherwise both sides are shuffled, and hot terms are cut into cells of bounded size.
    """
    if fits(pantry_terms, cfg.max_broadcast_rows):
        return terms.join(F.broadcast(pantry_terms), terms["term"] == pantry_terms["expanded"])
    return spread_join(terms, pantry_terms, "term", "expanded", "recipe_id", "pantry_id", cfg.join_cell_rows)


def match_rows(pantry_terms: DataFrame, terms: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """Every (pantry, recipe, pos) whose entry's term is an expanded word of the pantry."""
    return term_join(terms, pantry_terms, cfg).select(
        "pantry_id", "recipe_id", "pos", F.col("ingredient").alias("entry"), "user_item", "relation", "total"
    )


def coverage(pantry_terms: DataFrame, terms: DataFrame, cfg=DEFAULT_CONFIG) -> DataFrame:
    """matched, total and match_score per (pantry, recipe) with at least one match.

    Only keys and counts travel through the join; the count per pair is a
    partial aggregation, so rows of one pair are combined before the shuffle.
    """
    return _scored(term_join(terms.select("term", "recipe_id", "total"), pantry_terms.select("pantry_id", "expanded"), cfg))


def _scored(matches: DataFrame) -> DataFrame:
    """matched, total and match_score per pair, from one row per matched entry."""
    counted = matches.groupBy("pantry_id", "recipe_id").agg(
        F.count(F.lit(1)).alias("matched"), F.max("total").alias("total")
    )
    return counted.select(
        "pantry_id",
        "recipe_id",
        "matched",
        F.col("total").cast("int"),
        F.coalesce(F.try_divide(F.col("matched").cast("double"), F.col("total").cast("double")), F.lit(0.0)).alias(
            "match_score"
        ),
    )


def top_recipes(scored: DataFrame, top_n: int = DEFAULT_CONFIG.top_n) -> DataFrame:
    """The ``top_n`` highest scores per pantry, ties by smaller recipe id."""
    w = Window.partitionBy("pantry_id").orderBy(F.col("match_score").desc(), F.col("recipe_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(top_n)).select(
        "pantry_id", F.col("rank").cast("int"), "recipe_id", "match_score"
    )


def _without(pairs: DataFrame, passed_over: DataFrame | None) -> DataFrame:
    return pairs if passed_over is None else pairs.join(passed_over, ["pantry_id", "recipe_id"], "left_anti")


def asked_lists(asked: DataFrame, terms: DataFrame) -> DataFrame:
    """Per recipe the terms that any pantry matches: recipe_id, total, asked, asked_of_recipe and entries.

    ``asked`` has a ``number`` for each term and how many pantries match it.  ``entries`` are the numbers of a recipe's
    matched entries, repeats included, from the most asked one, and ``asked`` is how many pantries match each.
    ``asked_of_recipe`` sums these.
    """
    lists = (
        terms.select("term", "recipe_id", "total")
        .join(small_side(asked), "term")
        .groupBy("recipe_id")
        .agg(
            F.max("total").alias("total"),
            F.sum("asked").alias("asked_of_recipe"),
            F.array_sort(F.collect_list(F.struct((-F.col("asked")).alias("rare"), "number"))).alias("sorted"),
        )
    )
    asked_each = F.transform("sorted", lambda entry: -entry["rare"])
    return lists.select("recipe_id", "total", "asked_of_recipe", asked_each.alias("asked"), F.col("sorted.number").alias("entries"))


def each_entry(lists: DataFrame) -> DataFrame:
    """``asked_lists`` with a row for each different ``number`` of a list, the ``place`` of its last entry and its ``copies``."""
    placed = lists.select("*", F.posexplode("entries").alias("pos", "number"))
    last = ~F.get("entries", F.col("pos") + 1).eqNullSafe(F.col("number"))
    place = F.col("pos") + 1
    copies = place - F.array_position("entries", F.col("number")).cast("int") + 1
    return placed.where(last).select(
        "recipe_id",
        "total",
        "asked_of_recipe",
        "entries",
        (F.size(F.array_distinct("entries")) < F.size("entries")).alias("repeats"),
        "number",
        F.get("asked", F.col("pos")).alias("asked"),
        place.alias("place"),
        copies.alias("copies"),
    )


def matched_entries() -> Column:
    """The elements of ``entries`` that are in ``owned``, repeats included."""
    one_by_one = F.filter("entries", lambda entry: F.array_contains("owned", entry))
    return F.when(F.col("repeats"), one_by_one).otherwise(F.array_intersect("entries", "owned"))


def _scored_once(found: DataFrame) -> DataFrame:
    """Adds ``match_score`` to joined pantries (``owned``) and recipes (``entries``), each pair only at its last matched entry."""
    hits = matched_entries()
    once = found.where(F.try_element_at(hits, F.lit(-1)) == F.col("number"))
    return once.withColumn("match_score", F.size(hits) / F.col("total"))


def reached_scores(
    words: DataFrame, entries: DataFrame, pantries: int, top_n: int, tries: int = 4, passed_over: DataFrame | None = None
) -> DataFrame:
    """Per pantry a recipe that its ``top_n`` best ones equal or beat: (pantry_id, reached, reached_id).

    It comes from scoring ``tries * top_n`` recipes of every word, those that an average pantry with that
    word covers best.  A pantry with fewer than ``top_n`` recipes among them has no row.
    """
    promise = (pantries + F.col("asked_of_recipe") - F.col("asked")) / F.col("total")
    likely = Window.partitionBy("number").orderBy(promise.desc(), "recipe_id")
    tried = entries.withColumn("turn", F.row_number().over(likely)).where(F.col("turn") <= tries * top_n)
    best = top_recipes(_without(_scored_once(words.join(tried, "number")), passed_over), top_n)
    return best.where(F.col("rank") == top_n).select(
        "pantry_id", F.col("match_score").alias("reached"), F.col("recipe_id").alias("reached_id")
    )


def _reaches(score: Column) -> Column:
    """Whether a recipe with this score may be one of the pantry's best; a pantry without a reached score takes every recipe."""
    earlier = (score == F.col("reached")) & (F.col("recipe_id") <= F.col("reached_id"))
    return F.col("reached_id").isNull() | (score > F.col("reached")) | earlier


def covered_recipes(pantries: DataFrame, lists: DataFrame) -> DataFrame:
    """Recipes that a pantry covers whole, for pantries that reach a score of 1 anyway.

    Only recipes up to ``reached_id`` count there, and the more recipes there are, the smaller is their share.  So recipes
    meet pantries on the least asked term and on a range of ids: a recipe stands in each range that it is early
    enough for, which is one for most of them.
    """
    whole = lists.where(F.size("entries") == F.col("total"))
    limits = whole.agg(F.percentile_approx("recipe_id", [0.5**k for k in range(1, 13)])).first()[0] or []

    def earliness(recipe_id: str) -> Column:
        return sum(((F.col(recipe_id) <= limit).cast("int") for limit in limits), F.lit(0))

    ranged = whole.select(
        "recipe_id", "entries", F.element_at("entries", -1).alias("number"), F.explode(F.sequence(F.lit(0), earliness("recipe_id"))).alias("range")
    )
    words = pantries.select("pantry_id", "owned", "reached_id", F.explode("owned").alias("number"), earliness("reached_id").alias("range"))
    found = words.join(ranged, ["number", "range"]).where(F.col("recipe_id") <= F.col("reached_id"))
    return found.where(F.size(F.array_except("entries", "owned")) == 0).select("pantry_id", "recipe_id", F.lit(1.0).alias("match_score"))


def partly_covered_recipes(pantries: DataFrame, lists: DataFrame, most: int) -> DataFrame:
    """Recipes that reach the score of pantries which cover hardly any recipe whole.

    If a single term of a recipe matches, the recipe is among the ``most`` best ones of that term, or others beat it.  If
    more match, it is found through the two least asked of them.  With the other one in place p, all
    matches but those of the least asked term are among the first p entries, which bounds the score.
    """
    entries = each_entry(lists)
    alone = F.col("copies") / F.col("total")
    best = Window.partitionBy("number").orderBy(alone.desc(), "recipe_id")
    first = entries.withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= most)
    words = pantries.withColumn("number", F.explode("owned"))
    hits = matched_entries()
    score = F.size("hits") / F.col("total")
    single = words.join(first, "number").where(_reaches(alone)).withColumn("hits", hits).where(F.size("hits") == F.col("copies"))

    two = entries.select("*", F.posexplode(F.slice("entries", F.lit(1), F.col("place") - F.col("copies"))).alias("pos", "other"))
    two = two.where(F.get("entries", F.col("pos") + 1) != F.col("other"))
    bound = (F.col("pos") + 1 + F.col("copies")) / F.col("total")
    two = two.select(
        "recipe_id",
        "total",
        "entries",
        "repeats",
        "number",
        "other",
        "copies",
        bound.alias("bound"),
        F.least("number", "other").alias("low"),
        F.greatest("number", "other").alias("high"),
    )
    both = words.withColumnRenamed("number", "low").withColumn("high", F.explode(F.filter("owned", lambda x: x > F.col("low"))))
    met = two.join(small_side(both), ["low", "high"]).where(_reaches(F.col("bound"))).withColumn("hits", hits)
    once = (F.element_at("hits", -1) == F.col("number")) & (F.get("hits", F.size("hits") - F.col("copies") - 1) == F.col("other"))
    found = [rows.select("pantry_id", "recipe_id", "reached", "reached_id", score.alias("match_score")) for rows in (single, met.where(once))]
    return found[0].unionByName(found[1]).where(_reaches(F.col("match_score"))).select("pantry_id", "recipe_id", "match_score")


def promising_pairs(
    pantry_terms: DataFrame, terms: DataFrame, top_n: int, tries: int = 4, passed_over: DataFrame | None = None
) -> DataFrame:
    """(pantry_id, recipe_id, match_score) of pairs that hold the ``top_n`` best recipes of every pantry.

    Each pantry first gets a score that its best recipes reach anyway.  Where that is 1, only recipes that the
    pantry covers whole are looked for; they are joined on their least asked term.  Other pairs are joined on
    two terms at once.  So the pairs that are compared grow with pantries and recipes, and not with their product.
    """
    common = terms.select("term").distinct()
    asked = pantry_terms.groupBy(F.col("expanded").alias("term")).agg(F.count(F.lit(1)).alias("asked")).join(common, "term", "left_semi")
    asked = materialize(asked.withColumn("number", F.monotonically_increasing_id()))
    known = small_side(asked.select(F.col("term").alias("expanded"), "number"))
    owned = materialize(
        pantry_terms.select("pantry_id", "expanded").join(known, "expanded").groupBy("pantry_id").agg(F.collect_set("number").alias("owned"))
    )
    lists = materialize(asked_lists(asked, terms))
    words = owned.select("pantry_id", "owned", F.explode("owned").alias("number"))
    reached = reached_scores(words, each_entry(lists), owned.count(), top_n, tries, passed_over)
    bounded = materialize(owned.join(reached, "pantry_id", "left"))
    most = top_n
    if passed_over is not None:
        most += passed_over.groupBy("pantry_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    whole = F.coalesce(F.col("reached") == 1, F.lit(False))
    best = covered_recipes(bounded.where(whole), lists).unionByName(partly_covered_recipes(bounded.where(~whole), lists, most))
    return _without(best, passed_over)


def best_recipes(
    pantry_terms: DataFrame, terms: DataFrame, top_n: int = DEFAULT_CONFIG.top_n, tries: int = 4, passed_over: DataFrame | None = None
) -> DataFrame:
    """``top_recipes`` of the full ``coverage``, scored for promising pairs only.

    Pairs in ``passed_over`` (pantry_id, recipe_id) are left out, and the next best ones take their places.
    """
    return top_recipes(promising_pairs(pantry_terms, terms, top_n, tries=tries, passed_over=passed_over), top_n)


def completing_terms(pantry_terms: DataFrame, terms: DataFrame, cell_rows: int = DEFAULT_CONFIG.join_cell_rows) -> DataFrame:
    """Single terms whose purchase completes recipes that a pantry covers in part, most useful first.

    Returns ``pantry_id``, ``term``, ``recipes`` (how many it completes) and ``rank``.  A pantry that lacks one
    term of a recipe has all but one of its three least asked terms.  So each recipe leaves out one of the three in turn, and
    meets the pantries that have both others.  Recipes with the same terms are counted together.
    """
    asked = pantry_terms.groupBy(F.col("expanded").alias("term")).agg(F.count(F.lit(1)).alias("asked"))
    used = terms.select("term").distinct().join(asked, "term", "left").select("term", F.coalesce("asked", F.lit(0)).alias("asked"))
    numbers = materialize(used.orderBy("asked", "term").select("term", "asked", F.monotonically_increasing_id().alias("number")))
    known = small_side(numbers)
    never = F.size(F.collect_set(F.when(F.col("asked") == 0, F.col("number"))))
    lists = terms.join(known, "term").groupBy("recipe_id").agg(F.array_sort(F.collect_set("number")).alias("terms"), never.alias("never"))
    lists = lists.where((F.col("never") <= 1) & (F.size("terms") > 1)).groupBy("terms").agg(F.count(F.lit(1)).alias("same"))
    rare = F.slice("terms", 1, 3)
    recipes = materialize(lists).select("terms", "same", F.posexplode(rare).alias("place", "left_out"))
    recipes = recipes.withColumn("others", F.array_remove(rare, F.col("left_out")))

    words = pantry_terms.select("pantry_id", F.col("expanded").alias("term")).join(known, "term")
    owned = materialize(words.groupBy("pantry_id").agg(F.array_sort(F.collect_set("number")).alias("owned")))
    after = F.slice("owned", F.col("pos") + 2, F.size("owned"))
    both = F.concat(F.array(F.array("one")), F.transform(after, lambda other: F.array(F.col("one"), other)))
    pantries = owned.select("pantry_id", "owned", F.posexplode("owned").alias("pos", "one")).select("pantry_id", F.explode(both).alias("has"))

    met = spread_join(recipes, pantries, "others", "has", "terms", "pantry_id", cell_rows).select("pantry_id", "terms", "same", "place", "left_out")
    lacking = met.join(owned, "pantry_id").withColumn("missing", F.array_except("terms", "owned")).where(F.size("missing") == 1)
    # A pantry with all three meets the recipe three times, and counts where the last one is left out.
    once = lacking.withColumn("number", F.get("missing", F.lit(0))).where((F.col("number") == F.col("left_out")) | (F.col("place") == 2))
    counted = once.groupBy("pantry_id", "number").agg(F.sum("same").alias("recipes"))
    named = counted.join(small_side(numbers.select("number", "term")), "number").where("term != ''").select("pantry_id", "term", "recipes")
    useful = Window.partitionBy("pantry_id").orderBy(F.col("recipes").desc(), "term")
    return named.withColumn("rank", F.row_number().over(useful))


def missing_ingredients(recommended: DataFrame) -> DataFrame:
    """The list entries of each recommended recipe that the pantry does not cover, in list order."""
    missing = F.filter("ingredients_list", lambda e: ~F.map_contains_key(F.col("matched_relationships"), e))
    return recommended.select("pantry_id", "rank", "recipe_id", "title", missing.alias("missing_ingredients"))


def expansion_report(items: DataFrame, expansions: DataFrame, terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every expanded word of each pantry item, and whether a recipe entry or a catalog name is that word."""
    in_recipes = terms.select(F.col("term").alias("expanded")).distinct().withColumn("in_recipes", F.lit(True))
    in_catalog = catalog.select(F.col("food_normalized").alias("expanded")).distinct().withColumn("in_catalog", F.lit(True))
    words = expansions.join(in_recipes, "expanded", "left").join(in_catalog, "expanded", "left")
    return items.join(words, "term").select(
        "pantry_id",
        "item_pos",
        "item",
        "expanded",
        "relation",
        F.coalesce("in_recipes", F.lit(False)).alias("in_recipes"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def explain(matches: DataFrame) -> DataFrame:
    """Matched entries in list order and entry -> (user_item, relation) per pair."""
    grouped = matches.groupBy("pantry_id", "recipe_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "entry"))).alias("__m"),
        F.array_distinct(
            F.collect_list(
                F.struct(
                    F.col("entry").alias("key"),
                    F.struct(F.col("user_item"), F.col("relation")).alias("value"),
                )
            )
        ).alias("__r"),
    )
    return grouped.select(
        "pantry_id",
        "recipe_id",
        F.transform("__m", lambda s: s["entry"]).alias("matched_ingredients"),
        F.map_from_entries("__r").cast(RELATIONSHIP_TYPE).alias("matched_relationships"),
    )


def explain_pairs(pairs: DataFrame, pantry_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Explanations for chosen (pantry_id, recipe_id) pairs only."""
    entries = pairs.select("pantry_id", "recipe_id").join(terms, "recipe_id")
    matches = entries.join(
        pantry_terms, (entries["pantry_id"] == pantry_terms["pantry_id"]) & (entries["term"] == pantry_terms["expanded"])
    ).select(
        entries["pantry_id"], "recipe_id", "pos", F.col("ingredient").alias("entry"), "user_item", "relation"
    )
    return explain(matches)


def recommend(
    pantry_terms: DataFrame, terms: DataFrame, master: DataFrame, top_n: int = DEFAULT_CONFIG.top_n
) -> DataFrame:
    """Ranked, explained recommendations per pantry.

    The winners (at most ``top_n`` rows per pantry) are materialized: both the
    explanation step and the output read them, and finding them is the costly
    step that should run once.  Entries and texts of other recipes are left out
    before they are shuffled.
    """
    winners = materialize(best_recipes(pantry_terms, terms, top_n))
    chosen = materialize(winners.select("recipe_id").distinct())
    if fits(chosen):
        # Unlike a semi-join, this filter also applies below the step that picks each recipe's current version.
        chosen = F.broadcast(chosen)
        texts = master.where(F.col("recipe_id").isin(chosen))
    else:
        texts = master.join(chosen, "recipe_id", "left_semi")
    explained = explain_pairs(winners, pantry_terms, terms.join(chosen, "recipe_id", "left_semi"))
    recipes = texts.select("recipe_id", "title", "time", "instructions", "ingredients_list")
    out = winners.join(explained, ["pantry_id", "recipe_id"]).join(recipes, "recipe_id")
    return out.select(
        "pantry_id",
        "rank",
        "recipe_id",
        "title",
        "time",
        "instructions",
        "ingredients_list",
        "match_score",
        "matched_ingredients",
        "matched_relationships",
    )


def scored_recipes(pantry_terms: DataFrame, terms: DataFrame, master: DataFrame) -> DataFrame:
    """Every covered (pantry, recipe) with result columns and no cut-off.

    The score is the number of matched entries over the length of the list, so entries are joined once.
    """
    recipes = master.select("recipe_id", "title", "ingredients_list", "time", "instructions")
    out = explain(match_rows(pantry_terms, terms)).join(recipes, "recipe_id")
    score = F.size("matched_ingredients").cast("double") / F.size("ingredients_list").cast("double")
    return out.withColumn("match_score", score).select(
        "pantry_id",
        "recipe_id",
        "title",
        "ingredients_list",
        "time",
        "instructions",
        "match_score",
        "matched_ingredients",
        "matched_relationships",
    )
