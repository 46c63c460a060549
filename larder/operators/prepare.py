"""Recipe preparation: raw export rows to the five-column master table.

Raw rows are deduplicated on the twelve export columns before any cleaning,
quick recipes are kept, and names and ingredient texts are normalized.  The
only shuffle is the deduplication; every text step is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, RECIPE_EXPORT_COLUMNS, MatchConfig
from larder.functions import text
from larder.functions.aliases import AliasLookup

EXPORT_COLUMNS = list(RECIPE_EXPORT_COLUMNS)
MASTER_COLUMNS = ["recipe_id", "title", "ingredients", "instructions", "time", "ingredients_list"]
# Fields of a raw row that a master row is built from, in the order that picks
# the current version of a recipe (greatest wins, nulls lowest).
VERSION_FIELDS = ["ingested_at", "source_file", "name", "minutes", "steps", "ingredients"]


def dedup_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the export columns, with its copy count.

    Values are compared as stored (no lowering first); nulls equal nulls.
    """
    return raw.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with exact repeats of the export columns removed."""
    return raw.select(*EXPORT_COLUMNS).distinct()


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Fill, lower-case and strip name and ingredient texts."""
    return df.select(
        "id",
        text.lower_strip(F.coalesce(F.col("name"), F.lit(""))).alias("name_clean"),
        text.lower_strip(F.coalesce(F.col("ingredients"), F.lit(""))).alias("ingredients_clean"),
    )


def filter_max_minutes(df: DataFrame, limit: int = DEFAULT_CONFIG.max_minutes) -> DataFrame:
    """Keep rows whose minutes is null or at most ``limit`` (zero and negatives stay)."""
    return df.where(F.col("minutes").isNull() | (F.col("minutes") <= F.lit(limit)))


def project_master(df: DataFrame) -> DataFrame:
    """Rename the raw columns into the master layout without cleaning text."""
    return df.select(
        F.col("id").alias("recipe_id"),
        F.col("name").alias("name_raw"),
        F.coalesce(F.col("steps"), F.lit("")).alias("instructions"),
        F.col("minutes").alias("time"),
        F.col("ingredients").alias("ingredients_raw"),
    )


def build_master(df: DataFrame, aliases: AliasLookup, keep: list[str] | None = None) -> DataFrame:
    """Master rows from raw rows carrying id, name, minutes, steps and ingredients."""
    cfg = aliases.cfg
    keep = keep or []
    staged = df.select(
        F.col("id").alias("recipe_id"),
        text.basic_form(F.col("name"), cfg).alias("title"),
        text.normalize_delimited(F.col("ingredients"), cfg).alias("ingredients"),
        F.coalesce(F.col("steps"), F.lit("")).alias("instructions"),
        F.col("minutes").alias("time"),
        *[F.col(k) for k in keep],
    )
    with_list = aliases.with_ingredient_list(staged, "ingredients", "ingredients_list")
    return with_list.select(*MASTER_COLUMNS, *keep)


def prepare_recipes(raw: DataFrame, aliases: AliasLookup, max_minutes: int | None = None) -> DataFrame:
    """Whole preparation: dedup, keep quick recipes, clean texts."""
    limit = aliases.cfg.max_minutes if max_minutes is None else max_minutes
    return build_master(filter_max_minutes(distinct_rows(raw), limit), aliases)


def stats_columns(raw_columns: int, max_minutes: int) -> list[Column]:
    """Aggregates over ``dedup_rows`` that tell what the preparation does."""
    slow = F.col("minutes").isNotNull() & (F.col("minutes") > F.lit(max_minutes))
    return [
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.max(F.lit(raw_columns)), F.lit(raw_columns)).cast("int").alias("raw_columns"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(slow).cast("bigint").alias("skipped_rows"),
        F.count_if(~slow).cast("bigint").alias("kept_rows"),
    ]


def prep_stats(raw: DataFrame, max_minutes: int = DEFAULT_CONFIG.max_minutes) -> DataFrame:
    """Raw size, distinct rows, rows skipped as too slow and rows kept, in one pass."""
    return dedup_rows(raw).agg(*stats_columns(len(raw.columns), max_minutes))


def current_versions(raw: DataFrame, with_texts: Column | None = None) -> DataFrame:
    """The current raw row of every recipe id.

    Latest ``ingested_at`` wins, then greatest ``source_file``, then greatest
    (name, minutes, steps, ingredients) with nulls lowest.  ``max`` over a
    struct is a partial aggregate, so repeats are combined before the shuffle.

    ``with_texts`` is a condition on the fields before ``steps``.  Rows that fail it lose their long texts before the
    shuffle, and callers that use no texts at all shuffle none: the first fields of the greatest row are the greatest
    first fields, so they are found without the texts.
    """
    whole = F.struct(*VERSION_FIELDS)
    if with_texts is None:
        best = raw.groupBy("id").agg(F.max(whole).alias("v"))
        return best.select("id", *[F.col("v")[f].alias(f) for f in VERSION_FIELDS])
    short = VERSION_FIELDS[: VERSION_FIELDS.index("steps")]
    best = raw.groupBy("id").agg(F.max(F.struct(*short)).alias("s"), F.max(F.when(with_texts, whole)).alias("v"))
    return best.select("id", *[F.col("s" if f in short else "v")[f].alias(f) for f in VERSION_FIELDS])


def current_master(raw: DataFrame, aliases: AliasLookup, max_minutes: int | None = None) -> DataFrame:
    """One master row per recipe id from its current version, plus ``ingested_at``.

    A current version that is too slow removes the recipe, so texts of slow versions are not needed.
    """
    limit = aliases.cfg.max_minutes if max_minutes is None else max_minutes
    versions = current_versions(raw, with_texts=F.col("minutes").isNull() | (F.col("minutes") <= F.lit(limit)))
    return build_master(filter_max_minutes(versions, limit), aliases, keep=["ingested_at"])


def master_history(raw: DataFrame, aliases: AliasLookup, max_minutes: int | None = None) -> DataFrame:
    """Every version of each recipe and when it was current.

    Of the rows that a recipe got at one time, the one that ``current_versions`` would choose counts.  Neighbours in time
    with equal title, ingredients, instructions and time are one version.  ``valid_to`` is null for the last one.  Slow
    versions are kept with ``in_master`` false, since the recipe is absent while they are current.
    """
    limit = aliases.cfg.max_minutes if max_minutes is None else max_minutes
    best = raw.groupBy("id", "ingested_at").agg(F.max(F.struct(*VERSION_FIELDS[1:])).alias("v"))
    rows = build_master(best.select("id", "ingested_at", "v.*"), aliases, keep=["ingested_at"]).drop("ingredients_list")
    content = F.struct("title", "ingredients", "instructions", "time")
    in_time = Window.partitionBy("recipe_id").orderBy("ingested_at")
    changes = rows.withColumn("same", F.lag(content).over(in_time).eqNullSafe(content)).where("not same")
    return changes.select(
        "recipe_id",
        F.row_number().over(in_time).alias("version"),
        "title",
        "ingredients",
        "instructions",
        "time",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"),
        (F.col("time").isNull() | (F.col("time") <= limit)).alias("in_master"),
    )


def preview(master: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` master rows in recipe order."""
    return master.orderBy(
        F.col("recipe_id").asc(),
        F.col("title").asc(),
        F.col("time").asc_nulls_first(),
        F.col("ingredients").asc(),
        F.col("instructions").asc(),
    ).limit(n)


def union_shards(shards: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column a shard lacks becomes null."""
    out = shards[0]
    for s in shards[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def shard_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids and ingestion span per source shard."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def duplicate_versions(master: DataFrame) -> DataFrame:
    """Recipe ids holding several different master rows."""
    return (
        master.groupBy("recipe_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("title").alias("distinct_titles"),
            (F.countDistinct("time") + F.max(F.when(F.col("time").isNull(), 1).otherwise(0))).cast("bigint").alias(
                "distinct_times"
            ),
        )
        .where(F.col("versions") > 1)
    )


def basic_titles(raw: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    return raw.select("id", "name", text.basic_form(F.col("name"), cfg).alias("title"))


def delimited_ingredients(raw: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    return raw.select("id", "ingredients", text.normalize_delimited(F.col("ingredients"), cfg).alias("master_ingredients"))
