"""Group near-duplicate documents by MinHash.

A document is the set of its runs of ``words`` lower-cased words. Documents with
equal sets are one class, represented by its smallest doc_id. Universal hash
functions give each class 192 minima; 32 bands of six minima sort classes into
buckets, so that two sets of similarity 0.85 share no bucket in less than one
case in a million (0.8: 6 in 100,000).

Each member of a bucket is first compared with the bucket's hub, the member that
shares the most buckets with others: among edited copies of one text that is the
text nearest to all. The comparison uses the full sets. Verified links are joined
to components by alternating large-star and small-star steps.

Two members may resemble each other but not their hub. Where the members around a
hub are still in several components, those outside the largest one are compared
with all the others: they are dealt into blocks, every pair of blocks is a group of
its own, signatures tell which members may have a partner, and full sets confirm
it. So every two texts that share a bucket are compared or already joined, and only
links between components leave a task.

A null, empty or wordless text has an empty set and is linked with nothing. A
text with fewer words than a run is one run. doc_id must be unique. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.components import connected_components, stored
from navlake.llm.words import groups, hashed, mixed, shingles

BANDS = 32
ROWS = 6
#: Members in a block when signatures are compared, and shingles in one when sets are.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 18
#: Standard errors by which the similarity of two signatures may fall short of the sets'.
ERRORS = 4
#: Shingles hashed at a time, which bounds the memory of very long texts.
_CHUNK = 1 << 14

_random = np.random.default_rng(7)
_TIMES = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_FOLD = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = hashed(texts)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(shingles(hashes[a:b], words))


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    keys = (shingle_set >> np.uint64(32)).astype(np.uint32)
    parts = [(_TIMES * keys[i : i + _CHUNK] + _PLUS).min(axis=1) for i in range(0, len(keys), _CHUNK)]
    return np.minimum.reduce(parts)


def bands(signatures: np.ndarray) -> np.ndarray:
    """One key for each signature and band."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((rows * _FOLD).sum(axis=2, dtype=np.uint64) + _BAND).view(np.int64)


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (a 128-bit hash of the set), signature (a byte of each minimum) and band keys, null for empty sets."""
    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                sizes, ids, signatures = [], [], []
                for s in shingle_sets(texts, words):
                    sizes.append(len(s))
                    ids.append(np.array([s.sum(), mixed(s).sum()], np.uint64).tobytes() if len(s) else None)
                    if len(s):
                        signatures.append(minima(s))
                keys = iter(bands(np.array(signatures)) if signatures else ())
                short = iter([x.astype(np.uint8).tobytes() for x in signatures])
                columns = [sizes, ids, [next(short) if n else None for n in sizes], [next(keys) if n else None for n in sizes]]
                columns = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], ["doc_id", "n_shingles", "set_id", "signature", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and shingles of every document."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(texts, words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), sets], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(listed, "doc_id long, shingles array<long>")


def _hubs(classes: DataFrame) -> DataFrame:
    """class_id and hub (the best connected member) of the buckets that hold several classes, each pair once."""
    members = classes.select("class_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "buckets")
    reach = members.groupBy("class_id").agg(F.sum("n").alias("reach"))
    best = members.join(reach, "class_id").groupBy("bucket").agg(F.max(F.struct("reach", (-F.col("class_id")).alias("b"))).alias("best"))
    return members.join(best, "bucket").select("class_id", (-F.col("best.b")).alias("hub")).where("class_id != hub").distinct()


def _block_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Deal the members around each hub (hub, class_id, component, weight, ...) into pairs of blocks of about ``limit`` weight.

    In each pair of blocks (key), members outside the hub's largest component seek
    partners among all; hubs whose members are all joined are left out.
    """
    parts = members.groupBy("hub", "component").agg(F.sum("weight").alias("weight"))
    hubs = parts.groupBy("hub").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("total"), F.count("*").alias("n"))
    outer, inner = F.ceil((F.col("total") - F.col("main.weight")) / limit), F.ceil(F.col("total") / limit)
    hubs = hubs.where("n > 1").select("hub", F.col("main.component").alias("main"), outer.alias("outer"), inner.alias("inner"))
    dealt, place = members.join(hubs, "hub"), F.xxhash64("class_id")

    def copies(rows: DataFrame, seeks: bool, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(place, F.col(own))).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.withColumn("key", F.xxhash64("hub", "outer", "inner")).withColumn("seeks", F.lit(seeks)).drop("outer", "inner", "main", "weight")

    return copies(dealt.where("component != main"), True, "outer", "inner").unionByName(copies(dealt, False, "inner", "outer"))


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that seek, rows that are sought, and which pairs of them are in different components."""
    seeks, component = np.asarray(table["seeks"]), np.asarray(table["component"])
    a, b = np.flatnonzero(seeks), np.flatnonzero(~seeks)
    return a, b, component[a][:, None] != component[b]


def _maybe_linked(members: DataFrame, percent: int) -> DataFrame:
    """The members (hub, class_id, component) whose signature resembles that of one in another component."""
    share, n = percent / 100, BANDS * ROWS
    least = n * share - ERRORS * (n * share * (1 - share)) ** 0.5

    def resembling(table: pa.Table) -> pa.Table:
        a, b, apart = _sides(table)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, n)
        same = np.zeros(apart.shape, np.uint8)
        for x, y in zip(signatures[a].T.copy(), signatures[b].T.copy()):
            same += x[:, None] == y
        near = apart & (same >= least)
        return table.select(["hub", "class_id", "component"]).take(np.concatenate([a[near.any(axis=1)], b[near.any(axis=0)]]))

    pairs = _block_pairs(members.withColumn("weight", F.lit(1)), BLOCK_MEMBERS)
    return pairs.groupBy("key").applyInArrow(resembling, "hub long, class_id long, component long").distinct()


def shared_counts(a: list[np.ndarray], b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)
    if not len(both):
        return total.astype(np.int64)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(both, values), len(both) - 1)
        found = both[at] == values
        return owner[found], at[found]

    def marks(n: int, owner: np.ndarray, at: np.ndarray, first: int) -> np.ndarray:
        out, here = np.zeros((n, columns), np.float32), (at >= first) & (at < first + columns)
        out[owner[here], at[here] - first] = 1
        return out

    rows, others = places(a), places(b)
    for first in range(0, len(both), columns):
        total += marks(len(a), *rows, first) @ marks(len(b), *others, first).T
    return total.astype(np.int64)


def _links_between(members: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of components (u, v) with linked members around one hub."""

    def linked(table: pa.Table) -> pa.Table:
        a, b, apart = _sides(table)
        sets = [np.asarray(x.values) for x in table["shingles"]]
        size, component = np.array([len(s) for s in sets]), np.asarray(table["component"])
        shared = shared_counts([sets[i] for i in a], [sets[i] for i in b])
        x, y = np.nonzero(apart & (100 * shared >= percent * (size[a][:, None] + size[b] - shared)))
        found = np.unique(np.stack([component[a[x]], component[b[y]]]), axis=1)
        return pa.table({"u": found[0], "v": found[1]})

    wanted = members.select(F.col("class_id").alias("doc_id")).distinct()
    sets = stored(_sets(documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi"), words), "shingles")
    members = members.join(sets.withColumnRenamed("doc_id", "class_id"), "class_id").withColumn("weight", F.size("shingles"))
    return _block_pairs(members, BLOCK_SHINGLES).groupBy("key").applyInArrow(linked, "u long, v long").distinct()


def _linked(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` of their union or more."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = stored(_sets(texts, words), "shingles")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    both = both.select("a", "b", shared.alias("n"), (F.size("x") + F.size("y")).alias("total"))
    return both.where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent).select(F.col("a").alias("u"), F.col("b").alias("v"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept (it is its own)."""
    sketches = stored(_sketches(documents, words), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    hubs = stored(_hubs(classes), "hubs")
    pairs = hubs.select(F.least("class_id", "hub").alias("a"), F.greatest("class_id", "hub").alias("b")).distinct()
    links = stored(_linked(pairs, documents, words, percent), "links")
    components = connected_components(links)
    around = hubs.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    around = stored(around.join(classes.select("class_id", "signature"), "class_id"), "around-hubs")
    unsure = stored(_maybe_linked(around, percent), "unsure")
    if not unsure.isEmpty():
        more = stored(_links_between(unsure, documents, words, percent), "more-links")
        components = connected_components(links.union(more))
    groups_of = classes.select("set_id", "class_id").join(components, F.col("class_id") == F.col("node"), "left")
    groups_of = groups_of.select("set_id", F.coalesce("component", "class_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_id").join(groups_of, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word runs at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
