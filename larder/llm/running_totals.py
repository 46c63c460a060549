"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, key: str, order: str, size: str, name: str, per_cell: int = 20_000) -> DataFrame:
    """Adds ``name``: the sum of ``size`` over the rows of the same ``key`` that come before.

    Rows are ordered by a hash of the unique column ``order``, which deals each key's rows into
    cells. The total before each cell comes from one small row per key and cell, so no task sorts
    more than about ``per_cell`` rows, even if one key holds most of the table. Null keys form one
    group. ``rows`` is read three times and should be materialized.
    """
    cells = rows.count() // per_cell + 1
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)))
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
    totals = dealt.groupBy(key, "_cell").agg(F.sum(size).alias("_sum"))
    totals = totals.select(F.col(key).alias("_key"), F.col("_cell").alias("_in"), before.alias("_before"))
    within = Window.partitionBy(key, "_cell").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(totals, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_cell") == F.col("_in")))
        .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_cell", "_within", "_key", "_in", "_before")
    )
