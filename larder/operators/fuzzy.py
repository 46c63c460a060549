"""Fuzzy join of terms to catalog names by token-set similarity.

Scoring every term against every catalog name would be a cross join.  The
join below only generates pairs that can reach the threshold ``t``, and loses
none of them.  Let la, lb be the lengths of the sorted token strings:

* pairs sharing a token are found by an equi-join on exploded tokens; a pair
  sharing several tokens is kept only on its smallest shared token, so no
  pair appears twice;
* a pair sharing no token scores 200*LCS/(la + lb).  An LCS of l characters
  has at most la + lb - 2*l gaps, so the strings share 3*l - 1 - (la + lb)
  character pairs or more, counted with repeats.  Blocks of terms meet blocks of
  names, and only pairs of strings with enough in common leave the task;
* strings so short that this asks for no shared pair (five characters
  together at t = 80) are joined on their lengths.

The catalog is a dimension table of fixed size (it does not grow with recipes
or pantries).  Each side that is sent is measured first; above the limit the
same joins are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG
from larder.functions.similarity import with_token_set_score
from larder.functions.text import split_tokens
from larder.operators.dimension import small_side
from larder.session import materialize


def tagged_characters(s: Column) -> Column:
    """The characters of ``s`` as a set of numbers: the k-th copy of a character
    with code point c becomes c * 2**20 + k.

    The size of the intersection of two such sets is the number of characters
    the strings have in common counted with repeats, an upper bound of their
    longest common subsequence.  Numbers keep the per-pair intersection cheap.
    """
    codes = F.transform(F.regexp_extract_all(s, F.lit(r"(?s)(.)"), 1), lambda c: F.ascii(c).cast("long"))
    return F.transform(
        codes,
        lambda c, i: c * F.lit(1 << 20) + F.size(F.filter(F.slice(codes, 1, i), lambda x: x == c)),
    )


def _tokenized(df: DataFrame, col: str, prefix: str) -> DataFrame:
    staged = df.select("*", split_tokens(F.col(col)).alias(f"{prefix}_tokens"))
    joined = staged.select("*", F.array_join(F.col(f"{prefix}_tokens"), " ").alias("__joined"))
    return joined.select(
        "*",
        F.length("__joined").alias(f"{prefix}_len"),
        tagged_characters(F.col("__joined")).alias(f"{prefix}_chars"),
    ).drop("__joined")


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Catalog names with their token arrays and token-string lengths."""
    names = _tokenized(catalog.select("food_normalized", "food_order"), "food_normalized", "n")
    return materialize(names.where(F.col("n_len") > 0))


def _char_bound_reaches(threshold: Column) -> Column:
    """Whether the character bound lets a pair reach ``threshold``.

    r(Sa, Sb) = 200 * LCS(Sa, Sb) / (la + lb), and Sa, Sb hold the same
    characters as the token strings of both sides, so the tagged-character
    overlap bounds it from above.
    """
    overlap = F.size(F.array_intersect("t_chars", "n_chars"))
    return F.lit(200.0) * overlap >= threshold * (F.col("t_len") + F.col("n_len"))


def may_reach(threshold: Column) -> Column:
    """Exact upper-bound test on a tokenized pair: can its score reach ``threshold``?

    A token subset scores 100; r(I, Sa) and r(I, Sb) are at most
    200 * len(I) / (len(I) + min(la, lb)); r(Sa, Sb) is bounded by the shared
    characters (``tagged_characters``).
    """
    li = F.length(F.array_join(F.array_intersect("t_tokens", "n_tokens"), " "))
    subset = (F.size(F.array_except("t_tokens", "n_tokens")) == 0) | (
        F.size(F.array_except("n_tokens", "t_tokens")) == 0
    )
    r_i_reaches = F.lit(200.0) * li >= threshold * (li + F.least("t_len", "n_len"))
    return subset | r_i_reaches | _char_bound_reaches(threshold)


PAIR_COLUMNS = ["term", "t_tokens", "t_len", "t_chars", "food_normalized", "food_order", "n_tokens", "n_len", "n_chars"]


def tokenized_terms(terms: DataFrame) -> DataFrame:
    """Distinct terms with their token arrays, spread over all cores.

    A term costs far more time than bytes, so partitions sized by bytes would leave most cores idle.
    """
    spark = terms.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = terms.select("term").distinct().repartition(tasks, "term")
    return materialize(_tokenized(spread, "term", "t").where(F.col("t_len") > 0))


def _token_join(t: DataFrame, n: DataFrame, threshold: Column) -> DataFrame:
    """Pairs sharing a token that may reach ``threshold``, each on its smallest shared token."""
    names = small_side(n.select("*", F.explode("n_tokens").alias("token")))
    return (
        t.select("*", F.explode("t_tokens").alias("token"))
        .join(names, "token")
        .where((F.col("token") == F.array_min(F.array_intersect("t_tokens", "n_tokens"))) & may_reach(threshold))
    )


def _length_join(t: DataFrame, n: DataFrame, threshold: Column) -> DataFrame:
    """Pairs without a shared token whose lengths and characters let them reach ``threshold``, which is above 0."""
    shorter = threshold / (F.lit(200.0) - threshold)
    lengths = F.sequence(
        F.greatest(F.lit(1), F.floor(F.col("t_len") * shorter).cast("int")), F.ceil(F.col("t_len") / shorter).cast("int")
    )
    return (
        t.select("*", F.explode(lengths).alias("n_len"))
        .join(small_side(n), "n_len")
        .where(_char_bound_reaches(threshold) & ~F.arrays_overlap("t_tokens", "n_tokens"))
    )


def _numbered_pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character pairs of all texts as numbers, equal ones of a text told apart, and the text each is from."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    inside = owner[1:] == owner[:-1]
    pairs, owner = (codes[:-1] << 21 | codes[1:])[inside], owner[1:][inside]
    order = np.lexsort((pairs, owner))
    pairs, owner = pairs[order], owner[order]
    first = np.ones(len(pairs), dtype=bool)
    first[1:] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
    copy = np.arange(len(pairs)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return copy << 42 | pairs, owner


def _character_counts(texts: list[str], columns: dict[str, int]) -> np.ndarray:
    counts = np.zeros((len(texts), len(columns)), dtype=np.int32)
    places = [columns[c] for text in texts for c in text]
    np.add.at(counts, (np.repeat(np.arange(len(texts)), [len(text) for text in texts]), places), 1)
    return counts


def near_texts(terms: list[str], names: list[str], threshold: float, chunk: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Places of the terms and names that share enough character pairs and characters to score ``threshold``."""
    t_pairs, t_owner = _numbered_pairs(terms)
    n_pairs, n_owner = _numbered_pairs(names)
    order = np.argsort(n_pairs, kind="stable")
    n_pairs, n_owner = n_pairs[order], n_owner[order]
    start, end = np.searchsorted(n_pairs, t_pairs), np.searchsorted(n_pairs, t_pairs, side="right")
    met = end - start
    at = np.arange(met.sum()) + np.repeat(start - np.cumsum(met) + met, met)
    shared = np.bincount(np.repeat(t_owner, met) * len(names) + n_owner[at], minlength=len(terms) * len(names))
    found = np.flatnonzero(shared)
    i, j = np.divmod(found, len(names))
    both = np.array([len(text) for text in terms])[i] + np.array([len(text) for text in names])[j]
    # Rounded so that a bound of exactly one shared pair is not missed.
    enough = shared[found] >= np.round((3.0 * threshold / 200.0 - 1.0) * both - 1, 6)
    i, j, both = i[enough], j[enough], both[enough]
    columns = {c: k for k, c in enumerate(sorted(set("".join(terms)) | set("".join(names))))}
    of_terms, of_names = _character_counts(terms, columns), _character_counts(names, columns)
    kept = [np.zeros(0, dtype=bool)]
    for k in range(0, len(i), chunk):
        overlap = np.minimum(of_terms[i[k : k + chunk]], of_names[j[k : k + chunk]]).sum(axis=1)
        kept.append(200.0 * overlap >= threshold * both[k : k + chunk])
    kept = np.concatenate(kept)
    return i[kept], j[kept]


def _near_blocks(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                (terms, term_texts), (names, name_texts, _) = (batch.column(side)[k].values.flatten() for side in ("terms", "names"))
                i, j = near_texts(term_texts.to_pylist(), name_texts.to_pylist(), threshold)
                yield pa.RecordBatch.from_arrays([terms.take(pa.array(i)), names.take(pa.array(j))], names=["term", "food_normalized"])

    return near


def _met_blocks(t: DataFrame, n: DataFrame, term_rows: int, name_rows: int) -> DataFrame:
    """Every block of terms beside every block of names, as lists of the key, the sorted token string and, for names, food_order."""

    def blocks(rows: DataFrame, columns: list, size: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64(columns[0]), F.lit(rows.count() // size + 1))
        return rows.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct(*columns)).alias(name))

    names = small_side(blocks(n, ["food_normalized", F.array_join("n_tokens", " "), "food_order"], name_rows, "names"))
    tasks = max(t.sparkSession.sparkContext.defaultParallelism, int(t.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    terms = blocks(t, ["term", F.array_join("t_tokens", " ")], term_rows, "terms").repartition(tasks)
    return terms.crossJoin(names).select("terms", "names")


def near_pairs(t: DataFrame, n: DataFrame, threshold: float, term_rows: int = 1024, name_rows: int = 4096) -> DataFrame:
    """(term, food_normalized) of strings that share enough characters and character pairs to score ``threshold``.

    Blocks of both sides meet in a task, which counts there, so what is shuffled grows with the strings and not with
    the pairs that have something in common.
    """
    return _met_blocks(t, n, term_rows, name_rows).mapInArrow(_near_blocks(threshold), "term string, food_normalized string")


def candidate_pairs(t: DataFrame, n: DataFrame, threshold: float, blocking: str = "exact") -> DataFrame:
    """Each (term, name) pair that may score >= ``threshold``, exactly once.

    ``t`` is ``tokenized_terms``; ``n`` is ``catalog_names``, with distinct names.  The threshold must
    be above 200/3: below, character pairs bound nothing.
    With ``blocking="qgram"`` pairs without a shared token must share a
    character 3-gram instead: fewer rows to join, at the price of missing a
    few qualifying pairs.  Output columns: ``PAIR_COLUMNS``.
    """
    thr = F.lit(float(threshold))
    pairs_per_character = 3.0 * threshold / 200.0 - 1.0
    if pairs_per_character <= 0:
        raise ValueError("the threshold must be above 200/3")
    shared = _token_join(t, n, thr).select(*PAIR_COLUMNS)
    if blocking == "qgram":
        apart = _qgram_join(t, small_side(n)).where(_char_bound_reaches(thr) & ~F.arrays_overlap("t_tokens", "n_tokens"))
        return shared.unionByName(apart.select(*PAIR_COLUMNS))
    asked = F.round(F.lit(pairs_per_character) * (F.col("t_len") + F.col("n_len")) - 1, 6)
    apart = (
        near_pairs(t, n, threshold)
        .join(t, "term")
        .join(small_side(n), "food_normalized")
        .where((asked > 0) & ~F.arrays_overlap("t_tokens", "n_tokens"))
    )
    longest = int(round(1 / pairs_per_character, 6))
    short = _length_join(t.where(F.col("t_len") < longest), n.where(F.col("n_len") < longest), thr).where(asked <= 0)
    return shared.unionByName(apart.select(*PAIR_COLUMNS)).unionByName(short.select(*PAIR_COLUMNS))


def _grams(s: Column) -> Column:
    """Distinct character 3-grams of ``s`` (the whole string when shorter)."""
    n = F.length(s)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), n - F.lit(2)))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.substring(s, i, 3))))


def _qgram_join(t: DataFrame, n: DataFrame) -> DataFrame:
    """Pairs sharing a 3-gram of their token strings, each once (on its smallest shared gram)."""
    tg = t.select("*", _grams(F.array_join("t_tokens", " ")).alias("t_grams"))
    ng = n.select("*", _grams(F.array_join("n_tokens", " ")).alias("n_grams"))
    joined = tg.select("*", F.explode("t_grams").alias("__g")).join(
        ng.select("*", F.explode("n_grams").alias("__g")), "__g"
    )
    return joined.where(F.col("__g") == F.array_min(F.array_intersect("t_grams", "n_grams"))).drop(
        "__g", "t_grams", "n_grams"
    )


def _scores(pairs: DataFrame) -> DataFrame:
    """Scores of candidate pairs, which are materialized first.

    They are few, and the boundary stops the optimizer from pushing a score
    filter into the candidate join, where the score would be computed for
    every joined row.
    """
    return with_token_set_score(materialize(pairs), "t_tokens", "n_tokens")


def fuzzy_join(
    terms: DataFrame,
    catalog: DataFrame,
    threshold: float = DEFAULT_CONFIG.fuzzy_threshold,
    blocking: str = "exact",
) -> DataFrame:
    """(term, food_normalized, food_order, score) for every pair scoring >= threshold.

    ``blocking="qgram"`` gives the approximate join of ``candidate_pairs``:
    every pair scoring 100 shares a token and is still found, and returned
    scores are exact, but a few pairs without a shared 3-gram are missed.
    """
    scored = _scores(candidate_pairs(tokenized_terms(terms), catalog_names(catalog), threshold, blocking))
    return scored.where(F.col("score") >= F.lit(float(threshold))).select(
        "term", "food_normalized", "food_order", "score"
    )


def best_matches(expansions: DataFrame, matches: DataFrame) -> DataFrame:
    """Per source term: best pair by score, then priority, then term, then food_order.

    ``expansions`` holds (term, expanded, relation, priority); ``matches`` is a
    fuzzy join over the expanded words.
    """
    joined = expansions.join(matches.withColumnRenamed("term", "expanded"), "expanded")
    best = joined.groupBy("term").agg(
        F.min(
            F.struct(
                (-F.col("score")).alias("ns"),
                (-F.col("priority")).alias("np"),
                F.col("expanded"),
                F.col("food_order"),
                F.col("food_normalized"),
                F.col("relation"),
                F.col("score"),
            )
        ).alias("b")
    )
    return best.select(
        F.col("term").alias("item_norm"),
        F.col("b.expanded").alias("term"),
        F.col("b.relation").alias("relation"),
        F.col("b.food_normalized").alias("food_normalized"),
        F.col("b.food_order").alias("food_order"),
        F.col("b.score").alias("score"),
    )


def _token_choices(tokens: str) -> Column:
    """Every choice of tokens as one string, in which a space stands before each token."""
    return F.aggregate(tokens, F.array(F.lit("")), lambda got, x: F.concat(got, F.transform(got, lambda c: F.concat(c, F.lit(" "), x))))


def containing_names(t: DataFrame, n: DataFrame, most_tokens: int = 8) -> DataFrame:
    """(term, food_normalized, food_order, score): for each term the earliest name that scores 100 with it.

    These are the names that hold all tokens of the term, or no others.  They are looked up by choices of tokens, so a token
    that very many terms and names share costs nothing more.  Texts of more than ``most_tokens`` tokens have too many choices,
    and are compared with all that share a token.
    """
    name = F.struct("food_order", "food_normalized").alias("name")
    whole = F.concat(F.lit(" "), F.array_join("tokens", " ")).alias("key")
    few_t, few_n = F.size("t_tokens") <= most_tokens, F.size("n_tokens") <= most_tokens
    terms = t.where(few_t).select("term", F.col("t_tokens").alias("tokens"))
    names = n.where(few_n).select(F.col("n_tokens").alias("tokens"), name)

    def earliest(keys: Column) -> DataFrame:
        return names.select(keys.alias("key"), "name").groupBy("key").agg(F.min("name").alias("name"))

    within = terms.select("term", F.explode(_token_choices("tokens")).alias("key")).join(earliest(whole), "key")
    around = terms.select("term", whole).join(earliest(F.explode(_token_choices("tokens"))), "key")
    found = within.unionByName(around).select("term", "name")
    subset = (F.size(F.array_except("t_tokens", "n_tokens")) == 0) | (F.size(F.array_except("n_tokens", "t_tokens")) == 0)
    for long_t, long_n in ((t.where(~few_t), n), (t.where(few_t), n.where(~few_n))):
        shared = _token_join(long_t, long_n, F.lit(100.0)).where(subset)
        found = found.unionByName(shared.select("term", name))
    best = found.groupBy("term").agg(F.min("name").alias("name"))
    return best.select("term", "name.food_normalized", "name.food_order", F.lit(100.0).alias("score"))


def best_reaching(expansions: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_CONFIG.fuzzy_threshold) -> DataFrame:
    """``best_matches`` of the whole fuzzy join, without its rows.

    A source term with a name that scores 100 needs no other scores.  Only the words of the others are compared.
    """
    words = tokenized_terms(expansions.select(F.col("expanded").alias("term")))
    found = materialize(best_matches(expansions, containing_names(words, catalog_names(catalog))))
    rest = materialize(expansions.join(found.select(F.col("item_norm").alias("term")), "term", "left_anti"))
    matches = fuzzy_join(rest.select(F.col("expanded").alias("term")), catalog, threshold)
    return found.unionByName(best_matches(rest, matches))


def common_lengths(terms: list[str], names: list[str], i: np.ndarray, j: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
    """Lengths of the longest common subsequences of ``terms[i]`` and ``names[j]``, many pairs at once.

    Bit k of a pair's state stands for character k of the term, and is cleared where the subsequence grows by it.
    """
    columns = {c: k + 1 for k, c in enumerate(sorted(set("".join(terms))))}
    places = np.zeros((len(terms), len(columns) + 1), dtype=np.uint64)
    for k, term in enumerate(terms):
        for at, c in enumerate(term[:64]):
            places[k, columns[c]] |= np.uint64(1 << at)
    size = np.array([len(name) for name in names])
    letters = np.zeros((len(names), size.max(initial=0)), dtype=np.int64)
    for k, name in enumerate(names):
        letters[k, : len(name)] = [columns.get(c, 0) for c in name]
    longest = np.zeros(len(i), dtype=np.int64)
    for start in range(0, len(i), chunk):
        of_term, of_name = i[start : start + chunk], j[start : start + chunk]
        state = np.full(len(of_term), ~np.uint64(0))
        for at in range(size[of_name].max()):
            same = state & places[of_term, letters[of_name, at]]
            state = (state + same) | (state - same)
        longest[start : start + chunk] = np.bitwise_count(~state)
    # Longer terms need more bits than a machine word has.
    for pair in np.flatnonzero(np.array([len(term) > 64 for term in terms], dtype=bool)[i]):
        longest[pair] = _common_length(terms[i[pair]], names[j[pair]])
    return longest


def _common_length(term: str, name: str) -> int:
    places = {c: sum(1 << at for at, x in enumerate(term) if x == c) for c in set(term) & set(name)}
    every = state = (1 << len(term)) - 1
    for c in name:
        same = state & places.get(c, 0)
        state = ((state + same) | (state - same)) & every
    return len(term) - state.bit_count()


def best_names(terms: list[str], names: list[str], tries: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term the best name that shares no token with it, the earliest one of equals: places of both, and the score.

    Characters in common bound the score from above.  The ``tries`` names with the highest bounds are scored first, and
    then all others that may score as much.  Terms that have no character in common with such a name are left out.
    """
    columns = {c: k for k, c in enumerate(sorted(set("".join(terms)) | set("".join(names))))}
    of_terms, of_names = _character_counts(terms, columns), _character_counts(names, columns)
    overlap = np.zeros((len(terms), len(names)), dtype=np.int32)
    for k in np.flatnonzero(of_terms.any(axis=0) & of_names.any(axis=0)):
        having, held = np.flatnonzero(of_terms[:, k]), of_names[:, k]
        overlap[having] += np.minimum(of_terms[having, k, None], held)
    with_token = defaultdict(list)
    for k, name in enumerate(names):
        for token in name.split(" "):
            with_token[token].append(k)
    for k, term in enumerate(terms):
        for token in term.split(" "):
            overlap[k, with_token.get(token, [])] = 0
    both = np.array([len(x) for x in terms])[:, None] + np.array([len(x) for x in names])
    bound = 200.0 * overlap / both

    def scored(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return 200.0 * common_lengths(terms, names, i, j) / both[i, j]

    tries = min(tries, len(names))
    likely = np.argpartition(-bound, tries - 1, axis=1)[:, :tries]
    tried = scored(np.repeat(np.arange(len(terms)), tries), likely.ravel()).reshape(likely.shape)
    reached = np.where(np.take_along_axis(overlap, likely, axis=1) > 0, tried, 0.0).max(axis=1)
    i, j = np.nonzero((overlap > 0) & (bound >= reached[:, None]))
    score = scored(i, j)
    order = np.lexsort((j, -score, i))
    first = order[np.unique(i[order], return_index=True)[1]]
    return i[first], j[first], score[first]


def _best_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            terms, term_texts = batch.column("terms")[k].values.flatten()
            names = pa.Table.from_arrays(batch.column("names")[k].values.flatten(), ["food_normalized", "text", "food_order"]).sort_by("food_order")
            i, j, score = best_names(term_texts.to_pylist(), names["text"].to_pylist())
            found = names.select(["food_normalized", "food_order"]).take(pa.array(j)).combine_chunks()
            columns = [terms.take(pa.array(i)), *(c.combine_chunks() for c in found.columns), pa.array(score)]
            yield from pa.Table.from_arrays(columns, ["term", "food_normalized", "food_order", "score"]).to_batches()


def best_apart(t: DataFrame, n: DataFrame, term_rows: int = 1024, name_rows: int = 4096) -> DataFrame:
    """(term, food_normalized, food_order, score): for each term the best of every block of names without a shared token.

    Blocks are scored where they meet, so what leaves the tasks does not grow with the pairs that are compared.
    """
    order = n.schema["food_order"].dataType.simpleString()
    schema = f"term string, food_normalized string, food_order {order}, score double"
    return _met_blocks(t, n, term_rows, name_rows).mapInArrow(_best_blocks, schema)


def best_overall(
    expansions: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_CONFIG.fuzzy_threshold
) -> DataFrame:
    """Per source term, the best pair over all catalog names, whatever its score.

    A search at ``threshold`` finds every pair scoring that much, so a source
    term with any pair there has its overall best among them.  Each term still
    open gets its best name without a shared token (``best_apart``); names that
    share one are scored only if they can reach as much.
    Terms that share no character with any name score 0 with every name, so
    the ties decide: the original term itself and the catalog's first row.
    """
    expansions = materialize(expansions)
    words = expansions.select(F.col("expanded").alias("term"))
    found = materialize(best_matches(expansions, fuzzy_join(words, catalog, threshold)))
    rest = materialize(expansions.join(found.select(F.col("item_norm").alias("term")), "term", "left_anti"))

    n = catalog_names(catalog)
    t = tokenized_terms(rest.select(F.col("expanded").alias("term")))
    apart = materialize(best_apart(t, n))
    reached = apart.groupBy(F.col("term").alias("expanded")).agg(F.max("score").alias("reached"))
    of_source = rest.join(reached, "expanded", "left").groupBy("term").agg(F.coalesce(F.max("reached"), F.lit(0.0)).alias("reached"))
    # A word of several source terms serves the lowest of them; the margin covers rounding.
    least = (
        rest.join(of_source, "term")
        .groupBy(F.col("expanded").alias("term"))
        .agg((F.min("reached") * F.lit(1 - 1e-9)).alias("least"))
    )
    together = _scores(_token_join(t.join(small_side(least), "term"), n, F.col("least")).select(*PAIR_COLUMNS))
    matches = apart.unionByName(together.where(F.col("score") > 0).select("term", "food_normalized", "food_order", "score"))
    positive = materialize(best_matches(rest, matches))

    first = catalog.select(F.min(F.struct("food_order", "food_normalized")).alias("f")).scalar()
    zero = (
        rest.select("term")
        .distinct()
        .join(positive.select(F.col("item_norm").alias("term")), "term", "left_anti")
        .select(
            F.col("term").alias("item_norm"),
            F.col("term"),
            F.lit("original").alias("relation"),
            first["food_normalized"].alias("food_normalized"),
            first["food_order"].alias("food_order"),
            F.lit(0.0).alias("score"),
        )
    )
    return found.unionByName(positive).unionByName(zero.where(F.col("food_order").isNotNull()))
