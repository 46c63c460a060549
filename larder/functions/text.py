"""Native Column expressions for the text forms used by every job.

All functions build Catalyst expressions only (no Python UDFs), so they run
inside whole-stage codegen wherever the surrounding operator allows it.

Forms:

* ``basic_form``: lower case, strip, delete punctuation, delete the seven basic
  stop words as substrings one after another, strip again.  Titles and master
  ingredient text use it.
* ``canonical_form``: the same with nine stop words, then the single final
  ``s`` rule, a strip and one whole-string alias substitution.  It is the
  matching key of recipes, pantries and the catalog.  It is not idempotent, so
  callers that need two passes apply it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, MatchConfig

# Python's str.strip() white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = r"(?U)^" + _WS_CLASS + r"+|" + _WS_CLASS + r"+\z"
_SPLIT_WS_PATTERN = r"(?U)" + _WS_CLASS + r"+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's strip() does."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def lower_strip(c: Column | str) -> Column:
    return py_strip(F.lower(_col(c)))


def _delete_words(c: Column, words: tuple[str, ...]) -> Column:
    for w in words:
        c = F.replace(c, F.lit(w), F.lit(""))
    return c


def basic_form(c: Column | str, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Basic form of a name; null becomes ''."""
    x = lower_strip(F.coalesce(_col(c), F.lit("")))
    x = F.translate(x, cfg.deleted_characters, "")
    x = _delete_words(x, cfg.basic_stop_words)
    return py_strip(x)


def strip_plural(c: Column | str) -> Column:
    """Drop one final 's' when the value is longer than three characters."""
    return F.regexp_replace(_col(c), r"(?s)^(.{3,})s\z", "$1")


def canonical_pre_alias(c: Column | str, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Canonical form up to, but not including, the alias substitution."""
    x = lower_strip(_col(c))
    x = F.translate(x, cfg.deleted_characters, "")
    x = _delete_words(x, cfg.canonical_stop_words)
    x = strip_plural(x)
    return py_strip(x)


def substitute_alias(c: Column | str, alias_map: Column | None) -> Column:
    """Whole-string substitution through a map Column; one step, not chained."""
    x = _col(c)
    if alias_map is None:
        return x
    return F.coalesce(F.try_element_at(alias_map, x), x)


def canonical_form(c: Column | str, alias_map: Column | None, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Canonical matching key; null stays null."""
    return substitute_alias(canonical_pre_alias(c, cfg), alias_map)


def alias_map_column(aliases: DataFrame) -> Column:
    """The alias table as one map value, computed once as a scalar subquery.

    Callers must bound the table's size first (see ``AliasLookup``).
    """
    return aliases.select(
        F.map_from_entries(F.collect_list(F.struct(F.col("alias"), F.col("canonical"))))
    ).scalar()


def split_tokens(c: Column | str) -> Column:
    """Distinct white-space separated tokens of a string, sorted."""
    parts = F.split(_col(c), _SPLIT_WS_PATTERN)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: t != F.lit(""))))


def normalize_delimited(c: Column | str, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Comma pieces of a lowered, stripped text, each in basic form, rejoined with ', '.

    Null becomes ''.
    """
    x = lower_strip(_col(c))
    pieces = F.split(x, ",", -1)
    joined = F.array_join(F.transform(pieces, lambda p: basic_form(p, cfg)), ", ")
    return F.when(_col(c).isNull(), F.lit("")).otherwise(joined)


def list_text_pieces(c: Column | str) -> Column:
    """Pieces of master ingredient text before canonical form.

    Null or '' gives []; leading and trailing brackets are removed, quotes are
    deleted, the text is split on commas and blank pieces are dropped.
    """
    x = _col(c)
    body = F.translate(F.btrim(x, F.lit("[]")), "'\"", "")
    pieces = F.filter(F.split(body, ",", -1), lambda p: py_strip(p) != F.lit(""))
    return F.when(x.isNull() | (x == F.lit("")), F.array().cast("array<string>")).otherwise(pieces)


def parse_ingredient_list(c: Column | str, alias_map: Column | None, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Ordered list of canonical ingredient terms from master ingredient text.

    The alias step runs in its own lambda so the pre-alias value is computed once.
    """
    pre = F.transform(list_text_pieces(c), lambda p: canonical_pre_alias(p, cfg))
    if alias_map is None:
        return pre
    return F.transform(pre, lambda q: substitute_alias(q, alias_map))
