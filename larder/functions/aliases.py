"""Alias substitution with a size-checked strategy.

A small alias dictionary becomes one map value (a scalar subquery evaluated
once and shipped with the plan).  A dictionary above
``MatchConfig.max_alias_map_entries`` is joined instead, so its size never
limits the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, MatchConfig
from larder.functions import text


@dataclass
class AliasLookup:
    aliases: DataFrame
    alias_map: Column | None
    cfg: MatchConfig = DEFAULT_CONFIG

    @classmethod
    def of(cls, aliases: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> "AliasLookup":
        table = aliases.select(F.col("alias").cast("string"), F.col("canonical").cast("string")).where(
            F.col("alias").isNotNull()
        )
        # Only the row count is brought to the driver, never the entries.
        small = table.limit(cfg.max_alias_map_entries + 1).count() <= cfg.max_alias_map_entries
        return cls(table, text.alias_map_column(table) if small else None, cfg)

    @property
    def inline(self) -> bool:
        return self.alias_map is not None

    def with_canonical(self, df: DataFrame, src: str, out: str) -> DataFrame:
        """Add ``out`` = canonical_form(``src``)."""
        pre = f"__pre_{out}"
        # The pre-alias value is its own projection: the substitution reads it
        # twice, and inlining would compute the whole chain twice.
        staged = df.withColumn(pre, text.canonical_pre_alias(F.col(src), self.cfg))
        if self.inline:
            return staged.withColumn(out, text.substitute_alias(F.col(pre), self.alias_map)).drop(pre)
        table = self.aliases.select(F.col("alias").alias(f"__a_{out}"), F.col("canonical").alias(f"__c_{out}"))
        joined = staged.join(table, staged[pre] == table[f"__a_{out}"], "left")
        return joined.withColumn(out, F.coalesce(F.col(f"__c_{out}"), F.col(pre))).drop(
            pre, f"__a_{out}", f"__c_{out}"
        )

    def with_ingredient_list(self, df: DataFrame, src: str, out: str) -> DataFrame:
        """Add ``out`` = ordered canonical list parsed from master ingredient text.

        When the alias table is too large to inline, each distinct text is
        parsed once and joined back on the text itself, which keeps the result
        deterministic if a task is recomputed.
        """
        if self.inline:
            # Subqueries may not sit inside lambdas: bind the map to a column first.
            staged = df.withColumn("__alias_map", self.alias_map)
            parsed = staged.withColumn(out, text.parse_ingredient_list(F.col(src), F.col("__alias_map"), self.cfg))
            return parsed.drop("__alias_map")
        texts = df.select(F.col(src).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        pieces = texts.select("__k", F.posexplode(text.list_text_pieces(F.col("__k"))).alias("__p", "__v"))
        canon = self.with_canonical(pieces, "__v", "__t")
        lists = canon.groupBy("__k").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("__p", "__t"))), lambda s: s["__t"]).alias(out)
        )
        joined = df.join(lists, df[src] == lists["__k"], "left").drop("__k")
        return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
