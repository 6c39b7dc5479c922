"""Find passages that several documents share, with sparse suffix arrays.

A passage counts from 50 words on, so every start of 50 words (a window) that
another document has too belongs to one. Sorting all windows would be dear. Only
the suffixes at minimisers are looked at first: the word positions whose next 20
words have the smallest hash among 31 neighbouring ones. Each window belongs to one
of them, and the choice depends on the window's words alone, so equal windows have
equal minimisers. Windows whose minimiser starts as one in another document does
are then compared in full, all 50 words wherever the minimiser stands in them.

Of equal windows only the first and the last document are kept, which gives every
window a partner in another document if there is one, and a passage that a third of
all documents share is never gathered in one place. From there the shared passage is
extended word by word to both sides. So every word of a repeated passage is reported,
with some document that has the passage, but not with each of them.

Documents are compared by their words, lower-cased (A-Z) and separated by white
space. Texts that are null or shorter than a passage share nothing; repetition inside
one document doesn't count. doc_id must be unique. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.components import stored
from navlake.llm.words import groups, hashed, shingles

PASSAGE_WORDS = 50
START_WORDS = 20


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the suffixes to keep, and the first and the number of the windows that belong to each.

    ``words`` has PASSAGE_WORDS hashes at least.
    """
    starts = shingles(words, START_WORDS)
    around = np.lib.stride_tricks.sliding_window_view(starts, PASSAGE_WORDS - START_WORDS + 1)
    at, first, size = np.unique(around.argmin(axis=1) + np.arange(len(around)), return_index=True, return_counts=True)
    return starts[at], first, size


def _suffixes(documents: DataFrame) -> DataFrame:
    """doc_id, start (hash of the first 20 words), and the first and the number of the windows of each kept suffix."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, texts in groups(batch.column(1)):
                hashes, first = hashed(texts)
                found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * 4]
                for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
                    if hi - lo >= PASSAGE_WORDS:
                        starts, *windows = minimisers(hashes[lo:hi])
                        found.append([np.full(len(starts), ids[start + i]), starts.view(np.int64), *windows])
                columns = [pa.array(c, pa.int64()) for c in map(np.concatenate, zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "first", "size"])

    return documents.select("doc_id", "text").mapInArrow(kept, "doc_id long, start long, first long, size long")


def _candidates(documents: DataFrame) -> DataFrame:
    """doc_id and ranges (first, size) of the windows whose minimiser starts as one in another document does."""
    suffixes = stored(_suffixes(documents), "suffixes")
    ends = suffixes.groupBy("start").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(ends.where("low < high").select("start"), "shared-starts")  # apart, so that Spark can split a common start's join
    ranges = suffixes.join(shared, "start").groupBy("doc_id").agg(F.collect_list(F.struct("first", "size")).alias("ranges"))
    return stored(ranges, "ranges")


def _words(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """doc_id, the 32-bit hashes of its words, and position and hash of each window in its ranges."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in groups(batch.column(1)):
                hashes, first = hashed(texts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                words = pa.array([short[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
                at, keys = [], []
                for own, a, b in zip(batch.column(2).slice(start, len(texts)), first[:-1], first[1:]):
                    low, size = (own.values.field(i).to_numpy() for i in range(2))
                    places = np.sort(np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum()))
                    at.append(places)
                    keys.append(shingles(hashes[a:b], PASSAGE_WORDS)[places].view(np.int64))
                lists = [pa.array(x, pa.list_(pa.int64())) for x in (at, keys)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), words, *lists], ["doc_id", "words", "at", "windows"])

    texts = documents.select("doc_id", "text").join(ranges.hint("shuffle_hash"), "doc_id")
    return texts.mapInArrow(listed, "doc_id long, words binary, at array<long>, windows array<long>")


def _seeds(words: DataFrame) -> DataFrame:
    """For each pair of documents (doc_id, other_id), the positions of equal windows."""
    windows = words.select("doc_id", F.explode(F.arrays_zip("at", "windows")).alias("w")).select("doc_id", "w.at", F.col("w.windows").alias("window"))
    place = F.struct("doc_id", "at")
    ends = windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    ends = stored(ends.where("low.doc_id != high.doc_id"), "shared-windows")
    other = F.when(F.col("low.doc_id") != F.col("doc_id"), F.col("low")).otherwise(F.col("high"))
    pairs = windows.join(ends, "window").select("doc_id", "at", other.alias("other"))
    return pairs.groupBy("doc_id", F.col("other.doc_id").alias("other_id")).agg(F.collect_list(F.struct("at", F.col("other.at").alias("there"))).alias("seeds"))


def run_starts(at: np.ndarray, there: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of equal positions in order, without those that only carry on the pair before them."""
    order = np.argsort(at, kind="stable")
    at, there = at[order], there[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(at) != 1) | (np.diff(there) != 1)
    return list(zip(at[fresh].tolist(), there[fresh].tolist()))


def agreement(x: np.ndarray, y: np.ndarray) -> int:
    """How many words from the start are equal."""
    size, done = min(len(x), len(y)), 0
    step = 64
    while done < size:
        differ = np.flatnonzero(x[done : done + step][: size - done] != y[done : done + step][: size - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def passages(x: np.ndarray, y: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges of ``x`` that occur in ``y``, extended from pairs of equal positions and merged."""
    reached: dict[int, int] = {}
    found: list[tuple[int, int]] = []
    for at, there in seeds:
        if at < reached.get(at - there, 0):
            continue
        start = at - agreement(x[:at][::-1], y[:there][::-1])
        end = at + agreement(x[at:], y[there:])
        reached[at - there] = end
        if end - start >= PASSAGE_WORDS:
            if found and start <= found[-1][1]:
                found[-1] = min(start, found[-1][0]), max(end, found[-1][1])
            else:
                found.append((start, end))
    return found


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Return doc_id, start_word, end_word (exclusive) and other_id, a document that has the passage too."""
    words = stored(_words(documents, _candidates(documents)), "words")
    seeds = stored(_seeds(words), "seeds")
    words = words.select("doc_id", "words")
    pairs = seeds.join(words.toDF("doc_id", "x"), "doc_id").join(words.toDF("other_id", "y"), "other_id")

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, seeds, x, y in zip(*(batch.column(i) for i in range(5))):
                pairs = run_starts(*(seeds.values.field(i).to_numpy() for i in range(2)))
                spans = passages(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32), pairs)
                rows += [(doc.as_py(), a, b, other.as_py()) for a, b in spans]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "end_word", "other_id"])

    found = pairs.select("doc_id", "other_id", "seeds", "x", "y")
    return found.mapInArrow(extended, "doc_id long, start_word long, end_word long, other_id long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
