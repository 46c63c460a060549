"""Token-set similarity as native Column expressions.

score(a, b) splits both strings into white-space token sets A and B.  It is 0
if either is empty and 100 if one contains the other.  Otherwise, with I, Da
and Db the sorted tokens of A & B, A - B and B - A joined by single spaces,
Sa = I + ' ' + Da (just Da when I is empty) and Sb likewise, the score is
r(Sa, Sb) and, when I is not empty, the larger of that and r(I, Sa), r(I, Sb),
where r(x, y) = 200 * LCS(x, y) / (len x + len y).

Two facts keep this native and cheap:

* I is a common prefix of Sa and Sb, so LCS(Sa, Sb) = len(I) + 1 + LCS(Da, Db),
  and I is a prefix of Sa, so LCS(I, Sa) = len(I).
* LCS comes from Spark's built-in Levenshtein distance.  Pad y with n = len(x)
  copies of a character that occurs in neither string, before, between and
  after its characters, giving y'.  Every unmatched character of x can then be
  substituted by a pad, so levenshtein(x, y') = len(y') - LCS(x, y).

The score is computed in stages (``with_token_set_score``): every stage names
its values, so the optimizer keeps them as separate projections instead of
repeating large sub-expressions inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import split_tokens

# Private-use characters tried in turn as the padding character.
PAD_CHARACTERS = tuple(chr(c) for c in range(0xE000, 0xE008))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_PAD_STRING = "".join(PAD_CHARACTERS)


def _pad_char(x: Column, y: Column) -> Column:
    """First padding character that occurs in neither string.

    ``translate`` deletes from the candidates every character of ``x`` and
    ``y``; with eight candidates a pair of food names never uses them all.
    """
    return F.substring(F.call_function("translate", F.lit(_PAD_STRING), F.concat(x, y), F.lit("")), 1, 1)


def _padded_lcs(x: Column, y: Column, lx: Column, ly: Column) -> Column:
    """LCS(x, y) from one Levenshtein distance (see module doc).

    ``lx`` and ``ly`` are the lengths of ``x`` and ``y``; the padded string has
    (ly + 1) * lx + ly characters.  An empty ``x`` gives 0.
    """
    pad = F.repeat(_pad_char(x, y), lx)
    padded = F.concat(pad, F.regexp_replace(y, r"(?s)(.)", F.concat(F.lit("$1"), pad)))
    return (ly + F.lit(1)) * lx + ly - F.levenshtein(x, padded)


def lcs_length(a: Column | str, b: Column | str) -> Column:
    """Length of the longest common character subsequence of two strings."""
    a, b = _col(a), _col(b)
    return _padded_lcs(a, b, F.length(a), F.length(b))


def with_token_set_score(
    df: DataFrame, ta: str, tb: str, out: str = "score", gate: Column | None = None
) -> DataFrame:
    """Add ``out``, the token-set similarity of two sorted distinct token arrays.

    ``ta`` and ``tb`` name array columns as made by ``split_tokens``.  Helper
    columns are dropped again.  Rows where ``gate`` is false get 0 without
    computing the LCS; callers pass an exact test that the score cannot reach
    their threshold.  With k = len(I) + 1 when I is not empty (else
    0), Sa and Sb have k + len(Da) and k + len(Db) characters, so
    r(Sa, Sb) = 200 * (k + LCS(Da, Db)) / (2k + len(Da) + len(Db)), and the
    larger of r(I, Sa), r(I, Sb) is 200 * len(I) / (len(I) + k + min(len(Da), len(Db))).
    Each intermediate value is referenced only a few times, so the optimizer
    may inline the stages (for example into a join condition) without the
    expression growing large.
    """
    a, b = F.col(ta), F.col(tb)
    s1 = df.select(
        "*",
        F.length(F.array_join(F.array_intersect(a, b), " ")).alias("__li"),
        F.array_join(F.array_except(a, b), " ").alias("__da"),
        F.array_join(F.array_except(b, a), " ").alias("__db"),
        ((F.size(a) == 0) | (F.size(b) == 0)).alias("__empty"),
    )
    s2 = s1.select("*", F.length("__da").alias("__lda"), F.length("__db").alias("__ldb"))
    # The padded string is built from the shorter side, which keeps it short.
    shorter_first = F.col("__lda") <= F.col("__ldb")
    lcs = F.when(
        shorter_first, _padded_lcs(F.col("__da"), F.col("__db"), F.col("__lda"), F.col("__ldb"))
    ).otherwise(_padded_lcs(F.col("__db"), F.col("__da"), F.col("__ldb"), F.col("__lda")))
    s3 = s2.select(
        "*",
        F.when(F.col("__li") > 0, F.col("__li") + 1).otherwise(F.lit(0)).alias("__k"),
        F.least("__lda", "__ldb").alias("__lmin"),
    )
    k = F.col("__k")
    r_ab = F.lit(200.0) * (k + lcs) / (F.lit(2) * k + F.col("__lda") + F.col("__ldb"))
    r_i = F.lit(200.0) * F.col("__li") / (F.col("__li") + k + F.col("__lmin"))
    score = (
        F.when(~gate if gate is not None else F.lit(False), F.lit(0.0))
        .when(F.col("__empty"), F.lit(0.0))
        .when(F.col("__lmin") == 0, F.lit(100.0))
        .otherwise(F.greatest(r_ab, r_i))
    )
    helpers = ["__li", "__da", "__db", "__empty", "__lda", "__ldb", "__k", "__lmin"]
    return s3.select("*", score.alias(out)).drop(*helpers)


def token_set_score(df: DataFrame, a: str, b: str, out: str = "score") -> DataFrame:
    """Add ``out``, the token-set similarity of string columns ``a`` and ``b``."""
    staged = df.select("*", split_tokens(F.col(a)).alias("__ta"), split_tokens(F.col(b)).alias("__tb"))
    return with_token_set_score(staged, "__ta", "__tb", out).drop("__ta", "__tb")
