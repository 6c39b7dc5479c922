"""Rank all documents for text queries, exactly, with an inverted index and integer term scores.

``build_index`` turns documents into shards of posting lists and writes them
once; ``search`` then ranks every document for each query. Within a shard, the
query's short lists are summed into accumulators term by term. The accumulated
documents then act as one more posting list whose largest sum is its bound.
It takes part in a document-at-a-time pass over the long lists: lists whose
bounds together can't reach the k-th best score so far no longer propose
documents and are only looked up for those that still can. Shards merge their best
documents, so the work is spread however long a list is.

Terms are runs of letters and digits (all of them outside ASCII), A-Z in lower
case. A null text or query has no terms, and a document without terms is
never found. Queries that share an id are one query. Equal documents are ranked
one by one; a document without doc_id takes part and comes last among equal
scores. Other columns are ignored. An empty table finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.components import stored
from navlake.llm.words import ALPHANUMERIC, groups, hashed

#: Bytes of text in one shard of the index.
SHARD_BYTES = 1 << 24
#: Lists are short while together they hold at most this share of a shard's documents.
SHORT_SHARE = 0.25
#: Documents that one step of the pass over a shard looks at.
STEP = 512
#: Bytes of queries that are searched for at once.
QUERY_BYTES = 1 << 24
#: Partial rankings of a query that are merged at once.
MERGED = 256

_NO_ID = np.iinfo(np.int64).max
_INDEX = "n_docs long, n_words long, ids binary, lengths binary, terms binary, ends binary, docs binary, counts binary"


def _shard(ids: np.ndarray, texts: list[bytes]) -> tuple:
    """An index row: documents with their lengths, and for each term (by hash) its documents and counts."""
    words, bounds = hashed(texts, ALPHANUMERIC)
    lengths = np.diff(bounds)
    order = np.argsort(words, kind="stable")
    terms, docs = words[order], np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[order]
    new_term = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
    first = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1])[: len(terms)])
    counts = np.diff(np.append(first, len(terms))).astype(np.int32)
    starts = np.flatnonzero(new_term[first])
    ends = np.append(starts[1:], len(first)).astype(np.int64)[: len(starts)]
    arrays = ids, lengths.astype(np.int64), terms[first][starts], ends, docs[first], counts
    return int((lengths > 0).sum()), len(words), *(a.tobytes() for a in arrays)


def build_index(documents: DataFrame) -> DataFrame:
    """Write the posting lists of documents (doc_id long, text) to the shared work folder and return them."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for start, texts in groups(batch.column(1), SHARD_BYTES):
                row = _shard(ids[start : start + len(texts)], texts)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [x.split()[0] for x in _INDEX.split(", ")])

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(built, _INDEX), "index")


class _Ranking:
    """The k best (score, id) so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]


def _rank(lists: list[tuple[np.ndarray, np.ndarray, int]], ids: np.ndarray, ranking: _Ranking) -> None:
    """Add a shard's best documents for one query; ``lists`` has each term's documents, their scores and the highest."""
    lists.sort(key=lambda x: len(x[0]))
    sizes = np.cumsum([len(x[0]) for x in lists])
    short = max(1, int(np.searchsorted(sizes, SHORT_SHARE * len(ids), side="right")))
    sums = np.zeros(len(ids), np.int64)
    for docs, scores, _ in lists[:short]:
        sums[docs] += scores
    docs = np.flatnonzero(sums)
    cursors = [(docs, sums[docs], int(sums.max())), *lists[short:]]
    cursors.sort(key=lambda x: x[2])
    reach = np.cumsum([x[2] for x in cursors])
    total = np.zeros(STEP, np.int64)
    for start in range(0, len(ids), STEP):
        own = int(np.searchsorted(reach, ranking.least))  # cursors before it can't bring a document in by themselves
        if own == len(cursors):
            return
        total[:] = 0
        for docs, scores, _ in cursors[own:]:
            a, b = np.searchsorted(docs, (start, start + STEP))
            total[docs[a:b] - start] += scores[a:b]
        open_ = np.flatnonzero(total)
        for i in range(own - 1, -1, -1):
            open_ = open_[total[open_] + reach[i] >= ranking.least]
            if not len(open_):
                break
            docs, scores, _ = cursors[i]
            at = np.searchsorted(docs, open_ + start)
            at[at == len(docs)] = 0
            total[open_] += np.where(docs[at] == open_ + start, scores[at], 0) if len(docs) else 0
        if len(open_):
            ranking.add(total[open_], ids[open_ + start])


def _found(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms a shard has, and where."""
    at = np.searchsorted(terms, wanted)
    at[at == len(terms)] = 0
    has = np.flatnonzero(terms[at] == wanted) if len(terms) else np.empty(0, np.int64)
    return has, at[has]


def _document_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the wanted terms."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, ends in zip(*(c.to_pylist() for c in batch.columns)):
                has, at = _found(np.frombuffer(terms, np.uint64), shared.value)
                total[has] += np.diff(np.frombuffer(ends, np.int64), prepend=0)[at]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    sums = index.select("terms", "ends").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(wanted), np.int64)
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def _search_block(index: DataFrame, queries: dict, k: int, n_docs: int, n_words: int) -> DataFrame:
    """Each task's k best documents for some queries (number: terms)."""
    names, kind = list(queries), "query int, doc_id long, score long"
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *queries.values()]))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * _document_counts(index, terms) + 1))).astype(np.int64)
    shared = index.sparkSession.sparkContext.broadcast((terms, weights, [np.searchsorted(terms, queries[q]) for q in names]))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, wanted = shared.value
        rankings = [_Ranking(k) for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, own, ends, docs, counts = (np.frombuffer(c[row].as_py(), t) for c, t in zip(batch.columns, (np.int64, np.int64, np.uint64, np.int64, np.int32, np.int32)))
                norm = 20 * (50 + 50 * lengths * n_docs // max(n_words, 1))
                lists = {}
                for term, at in zip(*(x.tolist() for x in _found(own, terms))):
                    part = slice(int(ends[at - 1]) if at else 0, int(ends[at]))
                    n = counts[part].astype(np.int64)
                    scores = weights[term] * (1_000_000_000 * n // (1000 * n + norm[docs[part]]))
                    lists[term] = docs[part], scores, int(scores.max())
                for ranking, query in zip(rankings, wanted):
                    if held := [lists[t] for t in query.tolist() if t in lists]:
                        _rank(held, ids, ranking)
        for q, ranking in enumerate(rankings):
            if n := len(ranking.ids):
                found = pa.array(ranking.ids, mask=ranking.ids == _NO_ID)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, q, np.int32)), found, pa.array(ranking.scores)], ["query", "doc_id", "score"])

    return index.select("ids", "lengths", "terms", "ends", "docs", "counts").mapInArrow(ranked, kind)


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return query_id, rank, doc_id and score of the k best documents for each query (query_id, text).

    Queries are read in blocks of bounded size, each of which goes over the whole index.
    """
    spark = index.sparkSession
    n_docs, n_words = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_words")).first())
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    kind, out = queries.schema["query_id"].dataType.simpleString(), None
    for block in range(blocks):
        terms: dict = {}
        for query, text in queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "text").collect():
            terms[query] = np.union1d(terms.get(query, np.empty(0, np.uint64)), hashed([(text or "").encode()], ALPHANUMERIC)[0])
        names = spark.createDataFrame(list(enumerate(terms)), f"query int, query_id {kind}")
        found = _search_block(index, terms, k, n_docs, n_words).withColumn("part", F.floor(F.spark_partition_id() / MERGED)).join(names, "query")
        out = found if out is None else out.unionByName(found)
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["query_id", "part"], ["query_id"]):
        out = out.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= k)
    return out.select("query_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for every benchmark item."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("query_id"), "text")
    return search(index, items, 50).withColumnRenamed("query_id", "item_id")
