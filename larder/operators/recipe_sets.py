"""Recipes compared as sets of ingredients: dishes posted many times, and ingredients that go together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG
from larder.operators.components import components
from larder.operators.dimension import small_side
from larder.operators.skew import spread_join
from larder.session import materialize


def ingredient_sets(terms: DataFrame) -> DataFrame:
    """(recipe_id, terms): the distinct non-empty terms of each recipe in code point order."""
    filled = terms.where("term != ''")
    return filled.groupBy("recipe_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def rare_first(sets: DataFrame) -> DataFrame:
    """``sets`` (set_id, terms) with numbers for terms, which rise from the rarest term to the most common one."""
    words = sets.select("set_id", F.explode("terms").alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    numbers = materialize(counts.orderBy("n", "term").select("term", F.monotonically_increasing_id().alias("number")))
    return words.join(small_side(numbers), "term").groupBy("set_id").agg(F.array_sort(F.collect_list("number")).alias("terms"))


def choices(terms: Column, k: Column) -> Column:
    """Every way to take ``k`` elements of an array, each in the order of the array."""
    none = F.array(F.array().cast("array<bigint>"))
    grown = F.aggregate(terms, none, lambda got, x: F.concat(got, F.transform(F.filter(got, lambda c: F.size(c) < k), lambda c: F.array_append(c, x))))
    return F.filter(grown, lambda c: F.size(c) == k)


def similar_sets(sets: DataFrame, percent: int, cell_rows: int = DEFAULT_CONFIG.join_cell_rows) -> DataFrame:
    """Pairs (a, b) of different sets that share at least ``percent`` percent of their terms taken together.

    The sizes of two sets tell how many terms they must share.  If all are ordered alike, the first k shared terms are
    among the first few of either one, so sets meet on their sizes and k terms at once.  Rare terms come first and k is up to
    four, so hardly any sets meet that are not similar, however many there are.  Sets that may differ in many terms
    have more choices of k terms, and take a smaller k.  Keys of many sets are cut into cells.
    """
    ranked = materialize(rare_first(sets).withColumn("size", F.size("terms")))
    larger, smaller = F.col("larger"), F.col("smaller")
    least = F.ceil(percent * (larger + smaller) / F.lit(100 + percent)).cast("int")
    apart = larger - F.col("least")
    k = F.least("least", F.when(apart <= 2, 4).when(apart <= 4, 3).when(apart <= 12, 2).otherwise(1))

    def keyed(sizes: DataFrame, set_id: str, terms: str, key: str) -> DataFrame:
        # Equal sets were put together before, so two sets of one size differ.
        open_sizes = sizes.withColumn("least", least).where((F.col("least") <= smaller) & (F.col("least") < larger)).withColumn("k", k)
        first = F.slice("terms", F.lit(1), F.col("size") - F.col("least") + F.col("k"))
        found = open_sizes.select("set_id", "terms", "larger", "smaller", F.explode(choices(first, F.col("k"))).alias("shared"))
        return found.select(F.col("set_id").alias(set_id), F.col("terms").alias(terms), F.struct("larger", "smaller", "shared").alias(key))

    size = F.col("size")
    down = F.sequence(F.ceil(size * percent / F.lit(100)).cast("int"), size)
    up = F.sequence(size, F.floor(size * 100 / F.lit(percent)).cast("int"))
    large = keyed(ranked.withColumn("larger", size).withColumn("smaller", F.explode(down)), "a", "of_a", "key_a")
    small = keyed(ranked.withColumn("smaller", size).withColumn("larger", F.explode(up)), "b", "of_b", "key_b")
    shared = F.array_intersect("of_a", "of_b")
    together = F.size("of_a") + F.size("of_b") - F.size(shared)
    once = F.slice(shared, F.lit(1), F.size("key_a.shared")) == F.col("key_a.shared")
    met = spread_join(large, small, "key_a", "key_b", "a", "b", cell_rows)
    return met.where((F.col("a") != F.col("b")) & once & (100 * F.size(shared) >= percent * together)).select("a", "b")


def similar_groups(recipes: DataFrame, terms: DataFrame, percent: int = 80, cell_rows: int = DEFAULT_CONFIG.join_cell_rows) -> DataFrame:
    """Groups of recipes made of nearly the same ingredients: recipe_id, group_id and group_size.

    Two recipes are similar if they share at least ``percent`` percent of the terms of both; chains of similar recipes are
    one group, named by its smallest id.  Recipes with equal sets count as one set, so a dish posted very often is
    compared once.  A recipe without terms stays alone.
    """
    sets = materialize(ingredient_sets(terms))
    equal = sets.groupBy("terms").agg(F.min("recipe_id").alias("set_id"))
    equal = materialize(equal)
    joined = components(similar_sets(equal, percent, cell_rows))
    named = equal.join(joined, F.col("set_id") == F.col("id"), "left").select("terms", F.coalesce("component", "set_id").alias("group_id"))
    groups = sets.join(named, "terms").select("recipe_id", "group_id")
    placed = materialize(
        recipes.select("recipe_id").join(groups, "recipe_id", "left").select("recipe_id", F.coalesce("group_id", "recipe_id").alias("group_id"))
    )
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return placed.join(sizes, "group_id").select("recipe_id", "group_id", "group_size")


def pairings(terms: DataFrame) -> DataFrame:
    """How often two ingredients occur in one recipe, and how much more often than by chance.

    Returns term_a, term_b (the later one in code point order), recipes with both, recipes_a and recipes_b with each,
    and lift, which is 1 for terms that meet as often as chance has it.  Pairs are formed within each recipe's own list,
    without a join, and counted before they are shuffled.
    """
    sets = materialize(ingredient_sets(terms))
    total = sets.count()
    first = sets.select("terms", F.posexplode("terms").alias("pos", "term_a"))
    pairs = first.select("term_a", F.explode(F.expr("slice(terms, pos + 2, size(terms))")).alias("term_b"))
    both = pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("recipes"))
    single = materialize(sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    single = small_side(single)
    counted = both.join(single.toDF("term_a", "recipes_a"), "term_a").join(single.toDF("term_b", "recipes_b"), "term_b")
    lift = F.col("recipes").cast("double") * total / (F.col("recipes_a").cast("double") * F.col("recipes_b"))
    return counted.select("term_a", "term_b", "recipes", "recipes_a", "recipes_b", lift.alias("lift"))
