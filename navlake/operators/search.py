"""Fuzzy fund-name search: from search texts to ranked fund names and fund ids.

Both sides are folded (accents, case and punctuation removed) and deduplicated
on their folded text first, so each distinct folded query meets each distinct
folded name once however many raw spellings map to them.

- :func:`top_matches` compares every candidate name with every query: exact
  top-k, with cost queries × names by definition.
- :func:`top_matches_blocked` scores only names that share so rare a trigram
  with the query that their trigram overlap can reach a floor (a prefix
  filter), which scales to many queries and names; it may miss weak matches.

Ranking: score descending, then folded name, then name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.names import TRIGRAM_WEIGHT, fold_name, name_similarity, sorted_words, trigram_overlap, trigrams
from navlake.operators.common import broadcast_if_small, spread

MATCH_COLUMNS = ("query_id", "rank", "name", "score")

#: Pairs of texts that a task compares.
PAIRS_PER_TASK = 500_000

#: Usual number of trigrams of a name, to size tasks by.
TRIGRAMS_PER_NAME = 50

#: The blocked search scores every name whose trigram overlap alone gives this score or more.
DEFAULT_FLOOR = 40.0


def folded_names(names: DataFrame) -> DataFrame:
    """``name, folded`` for distinct names."""
    return names.select("name").distinct().withColumn("folded", fold_name("name"))


def folded_queries(queries: DataFrame) -> DataFrame:
    """``query_id, q``; queries folding to an empty text are dropped."""
    return queries.select("query_id", fold_name("text").alias("q")).where(F.col("q") != "")


def _prepared(df: DataFrame, text: str, prefix: str) -> DataFrame:
    return df.select(
        text,
        sorted_words(text).alias(f"{prefix}_sorted"),
        trigrams(text).alias(f"{prefix}_tri"),
        # the same as numbers, which are faster to compare
        F.transform(trigrams(text), lambda g: F.conv(F.hex(g), 16, 10).cast("int")).alias(f"{prefix}_codes"),
    )


def _rank(scored: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """Attach raw names to (q, folded, score) rows and keep the k best per query."""
    ranked = scored.join(names, "folded")
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("folded"), F.col("name"))
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "name", "score")
    )


def top_matches(queries: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar names for every query: ``query_id, rank, name, score``.

    Every distinct folded query meets every distinct folded name. The query
    side is broadcast when its distinct count is small, and the names are dealt
    over as many tasks as the pairs need. The trigrams of all pairs are compared
    first: the best of each of ``k`` parts of the names give a score that the
    ``k`` best names reach. Edit distances, which cost far more, are then computed
    only for names whose trigrams or length let them reach it.
    """
    fq = folded_queries(queries)
    fn = folded_names(names)
    q_texts = _prepared(fq.select("q").distinct(), "q", "q")
    n_texts = _prepared(fn.select("folded").distinct(), "folded", "n")
    n_queries = q_texts.count()
    n_texts = spread(n_texts, n_queries * n_texts.count(), "folded", per_task=PAIRS_PER_TASK)

    def pairs(q_side: DataFrame) -> DataFrame:
        overlap = F.lit(TRIGRAM_WEIGHT) * trigram_overlap("q_codes", "n_codes")
        return n_texts.crossJoin(broadcast_if_small(q_side, n_queries, limit=100_000)).withColumn("overlap", overlap)

    part = F.pmod(F.xxhash64("folded"), F.lit(k))
    best_of_parts = pairs(q_texts.select("q", "q_codes")).groupBy("q").agg(
        *[F.coalesce(F.max(F.when(part == i, F.col("overlap"))), F.lit(0.0)).alias(f"_{i}") for i in range(k)])
    reached = best_of_parts.select("q", F.array_min(F.array(*[f"_{i}" for i in range(k)])).alias("reached"))
    shorter, longer = (f(F.length("q"), F.length("folded")) for f in (F.least, F.greatest))
    # a distance is at least the difference of the lengths; the margin covers rounding
    possible = F.greatest(F.col("overlap"), shorter / longer) >= F.col("reached") - 1e-9
    scored = pairs(q_texts.join(reached, "q")).where(possible).select(
        "q", "folded",
        name_similarity("q", "folded", "q_sorted", "n_sorted", "q_codes", "n_codes").alias("score"),
    )
    # keep the k best folded names per folded query before fanning out to raw names and query ids
    w = Window.partitionBy("q").orderBy(F.col("score").desc(), F.col("folded"))
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    return _rank(fq.join(best, "q"), fn, k)


def _rarest_first(texts: DataFrame, text: str, grams: str, frequency: DataFrame, floor: float) -> DataFrame:
    """``text, g, size, in_prefix``: the trigrams of each text.

    Two texts whose overlap reaches the floor share at least a ``needed`` part
    of the smaller one's trigrams. So they share one of its rarest
    ``size - needed + 1``, whatever the order of equally rare ones.
    """
    rows = texts.select(text, F.size(grams).alias("size"), F.explode(grams).alias("g")).join(frequency, "g")
    order = Window.partitionBy(text).orderBy("frequency", "g")
    needed = F.ceil(F.col("size") * F.lit(floor / 100.0 / TRIGRAM_WEIGHT) - F.lit(1e-9))
    return rows.select(text, "g", "size", (F.row_number().over(order) <= F.col("size") - needed + 1).alias("in_prefix"))


def top_matches_blocked(queries: DataFrame, names: DataFrame, k: int = 5, floor: float = DEFAULT_FLOOR) -> DataFrame:
    """Approximate top-``k``: every name whose trigram overlap reaches ``floor`` is scored, others perhaps.

    The rare trigrams of the smaller text are looked up among all trigrams of
    the larger one. Texts of under three characters have no trigrams: they meet
    every text of the other side. There are at most 36 + 36² such folded texts,
    which bounds their broadcast. Scores of returned rows are exact.
    """
    fq = folded_queries(queries)
    fn = folded_names(names)
    n_texts = _prepared(fn.select("folded").distinct(), "folded", "n")
    q_texts = _prepared(fq.select("q").distinct(), "q", "q")
    n_queries, n_names = q_texts.count(), n_texts.count()
    frequency = n_texts.select(F.explode("n_tri").alias("g")).groupBy("g").agg(F.count("*").alias("frequency"))
    q = _rarest_first(q_texts, "q", "q_tri", frequency, floor).withColumnsRenamed({"size": "q_size", "in_prefix": "q_in"})
    n = _rarest_first(n_texts, "folded", "n_tri", frequency, floor).withColumnsRenamed({"size": "n_size", "in_prefix": "n_in"})
    n_grams = TRIGRAMS_PER_NAME * max(n_queries, n_names)
    q, n = spread(q, n_grams, "g"), spread(n, n_grams, "g")
    # one join for each side's prefix: a common trigram is seldom in a prefix, so few rows meet on it
    by_query = q.where("q_in").join(n, "g").where("q_size <= n_size").select("q", "folded")
    by_name = n.where("n_in").join(q, "g").where("n_size < q_size").select("q", "folded")
    short_queries = n_texts.select("folded").join(F.broadcast(q_texts.where(F.length("q") < 3).select("q")))
    short_names = q_texts.select("q").join(F.broadcast(n_texts.where(F.length("folded") < 3).select("folded")))
    candidates = by_query.union(by_name).union(short_queries.select("q", "folded")).union(short_names)
    # tasks grow in number with the pairs, not in size
    candidates = spread(candidates, n_queries * n_names, "q", "folded", per_task=PAIRS_PER_TASK).distinct()
    scored = (
        candidates.join(broadcast_if_small(q_texts, n_queries), "q").join(broadcast_if_small(n_texts, n_names), "folded")
        .select("q", "folded",
                name_similarity("q", "folded", "q_sorted", "n_sorted", "q_codes", "n_codes").alias("score"))
    )
    w = Window.partitionBy("q").orderBy(F.col("score").desc(), F.col("folded"))
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    return _rank(fq.join(best, "q"), fn, k)


def resolve_ids(matches: DataFrame, funds: DataFrame) -> DataFrame:
    """``query_id, fund_id, name``: the rank-1 name of each query and the smallest fund id with that name."""
    ids = funds.groupBy("name").agg(F.min("fund_id").alias("fund_id"))
    return matches.where(F.col("rank") == 1).join(ids, "name").select("query_id", "fund_id", "name")
