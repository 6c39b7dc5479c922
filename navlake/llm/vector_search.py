"""Exact top-k inner-product search with MaxScore bounds.

Vectors are integer weights of terms (one term a component). Rows are packed into
shards of a thousand vectors, queries into blocks of a thousand, and a join
brings every shard to every block; neither side is ever broadcast by force or
held whole anywhere. Within a shard, each query term has a bound: the most that
it can add to any vector's score. Terms are split by these bounds. The essential
ones are scored for the whole shard; the others are probed in falling order of
their bounds, only for vectors that can still reach the query's k-th best score
so far. Each task keeps k results a query, and a last step merges the tasks'.

A vector that is null, or has null or non-finite components, takes no part. Of
vectors of different lengths, missing components count as 0. Ties go to the
smaller id. Ids must be unique. An empty table gives no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1024
BLOCK_QUERIES = 1024
#: Parts into which the shards for one block of queries are dealt.
PARTS = 16

_PACKED = "ids binary, weights binary"


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows of (id, terms, keys...) that follow each other and agree in ``part`` into binary matrices."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                terms = part.column(1)
                sizes = np.asarray(terms.value_lengths())
                matrix = np.zeros((len(sizes), int(sizes.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = terms.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"ids": [part.column(0).to_numpy().tobytes()], "weights": [matrix.tobytes()]}, pa.schema([("ids", pa.binary()), ("weights", pa.binary())]))

    return vectors.select("id", "terms").mapInArrow(packed, _PACKED)


def _matrix(ids: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(weights, np.int64).reshape(len(ids), -1)


def best_of_shard(query: np.ndarray, ids: np.ndarray, terms: np.ndarray, limits: tuple[np.ndarray, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the vectors that may score ``least`` or more; ``terms`` has a row for each term."""
    bound = np.maximum(query * limits[0], query * limits[1])
    order = np.argsort(-bound, kind="stable")
    rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])  # the most that terms from here on can add
    width = len(order)
    if least > -np.inf:  # essential: without these terms no vector reaches the least score
        width = max(1, int(np.searchsorted(-rest, -least, side="right")), len(order) // 4)
    head = order[:width]
    score, rows = query[head] @ terms[head], np.arange(len(ids))
    while width < len(order):
        alive = score + rest[width] >= least
        score, rows = score[alive], rows[alive]
        if not len(rows):
            break
        probed = order[width : width + 8]
        score = score + query[probed] @ terms[np.ix_(probed, rows)]
        width += len(probed)
    return ids[rows], score


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Return query_id, rank, vec_id and score of the k vectors with the highest inner products.

    ``vectors`` has vec_id (long) and terms (array of long); rows for which
    ``is_query`` holds are queries, matched with every row but their own.
    """
    queries = vectors.where(is_query).select(F.col("vec_id").alias("id"), "terms")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    asked = _pack(queries.repartition(blocks, "id"), BLOCK_QUERIES).toDF("query_ids", "query_weights")
    asked = asked.withColumn("part", part)
    shards = _pack(vectors.select(F.col("vec_id").alias("id"), "terms"), SHARD_ROWS)
    shards = shards.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int"))
    names = ["query_id", "vec_id", "score"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                asked_ids, asked_terms, ids, terms = (batch.column(i)[row].as_py() for i in range(4))
                asked_ids, asked_terms = _matrix(asked_ids, asked_terms)
                ids, terms = _matrix(ids, terms)
                width = min(terms.shape[1], asked_terms.shape[1])
                terms = np.ascontiguousarray(terms[:, :width].T)
                limits = terms.max(axis=1), terms.min(axis=1)
                for q, query in zip(asked_ids.tolist(), asked_terms[:, :width]):
                    known, scores = best.get(q, none)
                    found, values = best_of_shard(query, ids, terms, limits, scores[-1] if len(scores) == k else -np.inf)
                    other = found != q
                    known, scores = np.concatenate([known, found[other]]), np.concatenate([scores, values[other]])
                    keep = np.lexsort((known, -scores))[:k]
                    best[q] = known[keep], scores[keep]
        if best:
            columns = [np.repeat(list(best), [len(x[0]) for x in best.values()]), *(np.concatenate(x) for x in zip(*best.values()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    pairs = asked.join(shards, "part").select("query_ids", "query_weights", "ids", "weights")
    found = pairs.mapInArrow(searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, in fixed-point arithmetic."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select("vec_id", terms.alias("terms"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
