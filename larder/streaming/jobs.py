"""Streaming jobs: the master table and pantry answers kept up to date.

Each job reads its input folder as a file stream with an explicit schema and
handles every micro-batch with ``foreachBatch``.  Results are written as one
Parquet partition per batch id with dynamic partition overwrite, so a batch
that is replayed after a failure replaces its own output instead of adding
to it; together with the stream checkpoint this gives exactly-once results
across restarts.

* ``stream_prepare_master`` merges each batch into a ``MasterTable``.  The
  current version of a recipe is a maximum over a total order, so the result
  does not depend on batch boundaries, arrival order or repeated deliveries.
* ``stream_recommend_recipes`` and ``stream_lookup_nutrition`` drop repeated
  deliveries of a pantry id with the stream's own stateful de-duplication,
  then answer only the new pantries of each batch against fixed recipe,
  catalog and lexicon tables prepared once before the stream starts.

The registered jobs run the stream until the input is consumed
(``availableNow``) and return the resulting table; ``start_*`` functions
return the running query for continuous use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.config import NUTRIENTS
from larder.operators import lexicon as lexicon_ops
from larder.operators import nutrition, pantry, recommend
from larder.plans.inputs import Inputs
from larder.session import materialize, new_table_path
from larder.sources.batch_table import BATCH, BatchTable, write_batch
from larder.sources.master_table import MasterTable
from larder.sources.tables import PANTRIES, RAW_RECIPES, shard_glob


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All written batches; empty if none yet.  A table that cannot be read raises."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without rows
            raise
        return spark.createDataFrame([], schema)
    return df.drop(BATCH)


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


# Master table -------------------------------------------------------------------


def start_prepare_master(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream raw recipe rows from ``source`` and upsert each batch into ``table_dir``."""
    table = MasterTable(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = _stream(spark, source, RAW_RECIPES, max_files).writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_prepare_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current master table from the raw recipe stream; return it when consumed."""
    inp = Inputs(spark, data_dir)
    base = new_table_path(spark, "stream-master")
    q = start_prepare_master(spark, shard_glob(data_dir, "raw_recipes"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return MasterTable(spark, f"{base}/table").master(inp.aliases)


# Pantry answers -------------------------------------------------------------------

_RECOMMEND_SCHEMA = (
    "pantry_id bigint, rank int, recipe_id bigint, title string, time bigint, instructions string, "
    "ingredients_list array<string>, match_score double, matched_ingredients array<string>, "
    f"matched_relationships {recommend.RELATIONSHIP_TYPE}"
)


def start_recommend_recipes(
    spark: SparkSession,
    data_dir: str,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Answer pantry requests from ``source`` with their top recipes into ``output``."""
    inp = Inputs(spark, data_dir)
    # Current versions are picked once, for the terms as well as for the texts.
    inp.current_master = materialize(inp.current_master)
    recipe_terms, master, lex, aliases = inp.recipe_terms, inp.current_master, inp.lexicon, inp.aliases
    used = materialize(recipe_terms.select("term").distinct())

    def answer(batch: DataFrame, batch_id: int) -> None:
        items = materialize(pantry.recommend_items(batch, aliases))
        expansions = lexicon_ops.expand_terms(items.select("term"), lex, used)
        pantry_terms = materialize(recommend.resolve_priority(items, expansions))
        recs = recommend.recommend(pantry_terms, recipe_terms, master, inp.cfg.top_n)
        write_batch(recs, output, batch_id)

    new_pantries = _stream(spark, source, PANTRIES, max_files).dropDuplicates(["pantry_id"])
    writer = new_pantries.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_recommend_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the pantry stream with top recipes; return all answers when consumed."""
    base = new_table_path(spark, "stream-recommend")
    q = start_recommend_recipes(
        spark, data_dir, shard_glob(data_dir, "pantries"), f"{base}/answers", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return _read_batches(spark, f"{base}/answers", _RECOMMEND_SCHEMA)


_ITEM_SCHEMA = (
    "pantry_id bigint, item_pos int, ingredient string, match string, "
    + ", ".join(f"{n} double" for n in NUTRIENTS)
)
_RESOLVED_SCHEMA = "item_norm string, source string, match string, " + ", ".join(f"{n} double" for n in NUTRIENTS)


def start_lookup_nutrition(
    spark: SparkSession,
    data_dir: str,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Resolve nutrition of pantry requests from ``source`` into tables under ``output``.

    ``output/items`` holds per-item results, ``output/pantries`` the ids of
    answered pantries and ``output/resolved`` every normalized text resolved
    so far: a batch resolves only texts no earlier batch resolved.  It is compacted as it grows.
    """
    inp = Inputs(spark, data_dir)
    catalog, families, lex, aliases = inp.catalog, inp.families, inp.lexicon, inp.aliases
    texts = BatchTable(spark, f"{output}/resolved", _RESOLVED_SCHEMA)

    def answer(batch: DataFrame, batch_id: int) -> None:
        items = materialize(aliases.with_canonical(pantry.nutrition_items(batch), "item", "item_norm"))
        known = texts.read(before=batch_id)
        fresh = items.select("item_norm").distinct().join(known.select("item_norm"), "item_norm", "left_anti")
        texts.write(nutrition.resolve(fresh, catalog, families, lex), batch_id)
        rows = nutrition.lookup_items(items, texts.read(before=batch_id + 1)).select(
            "pantry_id", "item_pos", F.col("item").alias("ingredient"), "match", *NUTRIENTS
        )
        write_batch(rows, f"{output}/items", batch_id)
        write_batch(batch.select("pantry_id"), f"{output}/pantries", batch_id)

    new_pantries = _stream(spark, source, PANTRIES, max_files).dropDuplicates(["pantry_id"])
    writer = new_pantries.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def nutrition_totals_of(spark: SparkSession, output: str) -> DataFrame:
    """Per-pantry totals over the item table of ``start_lookup_nutrition``."""
    items = _read_batches(spark, f"{output}/items", _ITEM_SCHEMA)
    ids = _read_batches(spark, f"{output}/pantries", "pantry_id bigint").distinct()
    return nutrition.totals(items, ["pantry_id"], ids)


def stream_lookup_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nutrition of the pantry stream; return per-pantry totals when consumed."""
    base = new_table_path(spark, "stream-nutrition")
    q = start_lookup_nutrition(
        spark, data_dir, shard_glob(data_dir, "pantries"), f"{base}/out", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return nutrition_totals_of(spark, f"{base}/out")
