"""Query expansion over a noun lexicon, as joins.

A term's senses are the noun senses having a lemma equal (case-insensitively)
to the term or to one of its base forms: the bases of an irregular form, or
else the results of the regular noun suffix rules.  Expansion adds the other
lemmas of those senses (synonyms), the lemmas of their direct is-a children
(hyponyms) and of their direct is-a parents (hypernyms); a word keeps the
strongest relation that yields it.  Each distinct term is expanded once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import DEFAULT_CONFIG, MatchConfig
from larder.session import materialize


@dataclass
class Lexicon:
    senses: DataFrame  # synset_id, lemma, pos, lemma_order
    links: DataFrame  # child_id, parent_id, link
    exceptions: DataFrame  # form, base
    cfg: MatchConfig = DEFAULT_CONFIG

    def is_a(self) -> DataFrame:
        return self.links.where(F.col("link") == F.lit("is_a")).select("child_id", "parent_id").distinct()

    def lemma_words(self) -> DataFrame:
        """Display words of every sense: lower case, '_' as a space."""
        return self.senses.select(
            "synset_id", F.translate(F.lower(F.col("lemma")), "_", " ").alias("word")
        ).distinct()


def candidate_forms(terms: DataFrame, lex: Lexicon) -> DataFrame:
    """(term, form) for the term itself and its base forms."""
    exc = lex.exceptions.select(F.col("form").alias("__f"), F.col("base").alias("__b"))
    with_exc = terms.join(exc, terms["term"] == exc["__f"], "left")
    t = F.col("term")
    rule_forms = F.array(
        *[
            F.when(t.endswith(suf), F.concat(t.substr(F.lit(1), F.length(t) - F.lit(len(suf))), F.lit(rep)))
            for suf, rep in lex.cfg.suffix_rules
        ]
    )
    rule_forms = F.filter(rule_forms, lambda x: x.isNotNull() & (x != F.lit("")))
    bases = with_exc.groupBy("term").agg(
        F.collect_set("__b").alias("__bases"), F.count("__b").alias("__n_exc")
    )
    forms = F.when(F.col("__n_exc") > 0, F.col("__bases")).otherwise(rule_forms)
    return bases.select("term", F.explode(F.array_union(F.array(t), forms)).alias("form")).distinct()


def lookup_senses(terms: DataFrame, lex: Lexicon) -> DataFrame:
    """Distinct (term, synset_id) of noun senses matching the term or a base form."""
    forms = candidate_forms(terms.select("term").distinct(), lex)
    nouns = lex.senses.where(F.col("pos") == F.lit("n")).select(
        "synset_id", F.lower(F.col("lemma")).alias("form")
    ).distinct()
    return forms.join(nouns, "form").select("term", "synset_id").distinct()


def _related(term_senses: DataFrame, lex: Lexicon, edge: str | None, words: DataFrame | None = None) -> DataFrame:
    words = lex.lemma_words() if words is None else words
    if edge is None:
        related = term_senses.select("term", F.col("synset_id").alias("rel_id"))
    else:
        links = lex.is_a()
        if edge == "children":
            rel = links.select(F.col("parent_id").alias("synset_id"), F.col("child_id").alias("rel_id"))
        else:
            rel = links.select(F.col("child_id").alias("synset_id"), F.col("parent_id").alias("rel_id"))
        related = term_senses.join(rel, "synset_id").select("term", "rel_id")
    words = words.select(F.col("synset_id").alias("rel_id"), "word")
    return (
        related.distinct()
        .join(words, "rel_id")
        .where(F.col("word") != F.col("term"))
        .select("term", "word")
        .distinct()
    )


def expand_synonyms(term_senses: DataFrame, lex: Lexicon) -> DataFrame:
    return _related(term_senses, lex, None).withColumnRenamed("word", "synonym")


def expand_hyponyms(term_senses: DataFrame, lex: Lexicon) -> DataFrame:
    return _related(term_senses, lex, "children").withColumnRenamed("word", "hyponym")


def expand_hypernyms(term_senses: DataFrame, lex: Lexicon) -> DataFrame:
    return _related(term_senses, lex, "parents").withColumnRenamed("word", "hypernym")


def relation_of(priority_col: Column, cfg: MatchConfig) -> Column:
    expr = None
    for name, prio in cfg.relation_priority:
        cond = priority_col == F.lit(prio)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def expand_terms(terms: DataFrame, lex: Lexicon, among: DataFrame | None = None) -> DataFrame:
    """(term, expanded, relation, priority): each word with its strongest relation.

    With ``among`` (one column of words) only these words are returned.  A general term has as many narrower words
    as the lexicon lists, and most of them match nothing, so callers that look for matches should name what can match.
    """
    prio = dict(lex.cfg.relation_priority)
    distinct_terms = terms.select("term").distinct()
    senses = lookup_senses(distinct_terms, lex)
    words = lex.lemma_words()
    originals = distinct_terms.select("term", F.col("term").alias("word"))
    if among is not None:
        among = among.toDF("word")
        words, originals = materialize(words.join(among, "word", "left_semi")), originals.join(among, "word", "left_semi").select("term", "word")
    tiers = [
        originals.withColumn("priority", F.lit(prio["original"])),
        _related(senses, lex, None, words).withColumn("priority", F.lit(prio["synonym"])),
        _related(senses, lex, "children", words).withColumn("priority", F.lit(prio["hyponym"])),
        _related(senses, lex, "parents", words).withColumn("priority", F.lit(prio["hypernym"])),
    ]
    allrows = tiers[0]
    for t in tiers[1:]:
        allrows = allrows.unionByName(t)
    best = allrows.groupBy("term", "word").agg(F.max("priority").alias("priority"))
    return best.select(
        "term",
        F.col("word").alias("expanded"),
        relation_of(F.col("priority"), lex.cfg).alias("relation"),
        F.col("priority").cast("int").alias("priority"),
    )


def ancestor_closure(term_senses: DataFrame, lex: Lexicon) -> DataFrame:
    """All is-a ancestors of each term's senses with the fewest steps.

    Breadth-first: each round joins the newest frontier to the parent links and
    keeps pairs not reached before.  The loop ends when a round adds nothing;
    its length is the depth of the graph, not the data size.  Each round's new
    pairs are checkpointed once.
    """
    parents = lex.is_a().withColumnRenamed("child_id", "node")
    frontier = term_senses.select("term", F.col("synset_id").alias("node"))
    rounds: list[DataFrame] = []
    while True:
        new = frontier.join(parents, "node").select("term", F.col("parent_id").alias("ancestor_id")).distinct()
        for reached in rounds:
            new = new.join(reached.select("term", "ancestor_id"), ["term", "ancestor_id"], "left_anti")
        new = materialize(new.withColumn("depth", F.lit(len(rounds) + 1)))
        rounds.append(new)
        if new.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        frontier = new.select("term", F.col("ancestor_id").alias("node"))
