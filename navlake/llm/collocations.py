"""Find collocations: phrases whose words occur together more often than apart, for each language.

Phrases are built up by the Apriori rule that no phrase is more frequent than
its parts. First, hashed tallies of all word runs, over all languages together,
mark the buckets that reach the least count; runs of a longer length are tallied
only where both their parts lie in marked buckets. Runs in marked buckets are a
safe superset of the frequent phrases, and those whose count over all languages
is too low go. The candidates are put in double-array tries of bounded size, which
are broadcast. Each task advances all text positions through a trie at the same
time, level by level, and counts the states that accept; Spark adds up the
tasks' counts by language. Scores then follow by exact integer arithmetic.

Words are lower-cased (A-Z), and no phrase runs over ``.,;:!?`` or a line end. A
null text has no words; a null language is ``und``. Repeated rows count as often as
they occur, an empty table has no collocations, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.components import stored
from navlake.llm.words import groups, hashed, shingles, spans

#: Longest phrase in words, and the least count of a phrase.
MAX_WORDS, MIN_COUNT = 3, 10
#: A phrase goes if a longer one around it has at least this percentage of its count.
CONTAINED_PERCENT = 50
#: Bits that tell hash buckets apart; the marks of all buckets take 16 MB.
BUCKET_BITS = 27
#: Phrases in one trie.
TRIE_PHRASES = 2_000_000
#: Bytes of text that a task counts at once.
TEXT_BYTES = 2 << 20

_BREAKS = np.array([chr(b) in ".,;:!?\n\x0b\x0c\r" for b in range(256)])
_LETTERS = np.array([chr(b) not in " \t.,;:!?\n\x0b\x0c\r" for b in range(256)])
#: Input splits that a task counts together, so that fewer partial counts are shuffled.
TASK_SPLITS = 4
#: Languages whose counts a task holds at once.
_HELD_LANGUAGES = 8


class _Words:
    """The words of some texts: hashes, places in the joined text, and whether the next word follows in the same piece."""

    def __init__(self, texts: list[bytes]):
        self.hashes, bounds = hashed(texts, _LETTERS)
        self.joined = b" ".join(texts).lower()
        self.starts, self.ends = spans(self.joined, _LETTERS)
        breaks = np.cumsum(_BREAKS[np.frombuffer(self.joined, np.uint8)], dtype=np.int32)  # up to each byte
        self.follows = np.zeros(len(self.hashes), bool)
        self.follows[:-1] = breaks[self.starts[1:] - 1] == breaks[self.ends[:-1] - 1]
        self.follows[bounds[1:][bounds[1:] > 0] - 1] = False

    def runs(self, k: int, marks: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of k words start whose parts lie in marked buckets, and the runs' hashes."""
        if k == 2:
            at = np.flatnonzero(self.follows)
        else:
            parts = np.zeros(len(self.hashes) + 1, bool)
            shorter, found = self.runs(k - 1, marks)
            parts[shorter[_marked(marks[k - 1], found)]] = True
            at = np.flatnonzero(parts[:-1] & parts[1:])
        return at, shingles(self.hashes, k)[at] if len(at) else np.empty(0, np.uint64)

    def phrase(self, at: int, k: int) -> str:
        return b" ".join(self.joined[self.starts[at] : self.ends[at + k - 1]].split()).decode()


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bucket = _bucket(hashes)
    return (marks[bucket >> 6] >> (bucket & 63)) & 1 == 1


def _merged(documents: DataFrame) -> DataFrame:
    """The documents in fewer partitions, for steps whose tasks each return most of the phrases."""
    tasks = documents.rdd.getNumPartitions() // TASK_SPLITS
    return documents.coalesce(max(tasks, documents.sparkSession.sparkContext.defaultParallelism))


def _frequent_buckets(documents: DataFrame, k: int, marks: dict, min_count: int) -> np.ndarray:
    """Marks (one bit each) of the buckets in which runs of k words add up to ``min_count``."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in groups(batch.column(0), TEXT_BYTES):
                bucket, n = np.unique(_bucket(_Words(texts).runs(k, shared.value)[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(n.astype(np.int32))], ["bucket", "n"])

    sums = documents.select("text").mapInArrow(tallied, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n"))
    bit = F.expr("shiftleft(1L, bucket % 64)")
    found = sums.where(F.col("n") >= min_count).groupBy(F.expr("bucket div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    shared.unpersist()
    out = np.zeros(1 << BUCKET_BITS - 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def candidate_phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Write and return id and phrase of all runs that may be frequent in some language, and of their words."""
    marks: dict[int, np.ndarray] = {}
    for k in range(2, max_words + 1):
        marks[k] = _frequent_buckets(documents, k, marks, min_count)
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in groups(batch.column(0), TEXT_BYTES):
                words = _Words(texts)
                for k in range(2, max_words + 1):
                    at, found = words.runs(k, shared.value)
                    some = _marked(shared.value[k], found)
                    _, first, n = np.unique(found[some], return_index=True, return_counts=True)
                    phrases = [words.phrase(i, k) for i in at[some][first].tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(n)], ["phrase", "n"])

    phrases = _merged(documents.select("text")).mapInArrow(listed, "phrase string, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    phrases = stored(phrases.where(F.col("n") >= min_count).select("phrase"), "phrases")
    shared.unpersist()
    words = phrases.select(F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    return stored(phrases.union(words).select(F.monotonically_increasing_id().alias("id"), "phrase"), "candidates")


class PhraseTrie:
    """A double-array trie over phrases, whose words are numbers of two or more base-256 digits.

    The child of state s for digit d is at ``base[s] + d`` if ``check`` there says s.
    """

    def __init__(self, phrases: pa.Array):
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(phrases)], phrases.cast(pa.string())), "\n")
        words, _ = hashed([joined[0].as_buffer().to_pybytes()], _LETTERS)
        bounds = np.append(0, np.cumsum(pc.count_substring(phrases, " ").to_numpy(zero_copy_only=False) + 1)).astype(np.int64)
        self.words = np.unique(words)
        self.digits = 2 if len(self.words) <= 1 << 16 else 3 if len(self.words) <= 1 << 24 else 4
        codes = np.searchsorted(self.words, words)
        lengths = np.diff(bounds)
        self.max_words = int(lengths.max(initial=0))
        self.base, self.check, self.phrase = (np.full(1 << 16, x, np.int32) for x in (0, -1, -1))
        self.check[:256] = 0  # the root is state 0, and no child lies before 256
        of, states = np.zeros(len(phrases), np.int64), np.zeros(1, np.int64)
        left = np.arange(len(phrases))
        for k in range(self.max_words):
            left = left[lengths[left] > k]
            for shift in range(8 * self.digits - 8, -1, -8):
                digit = (codes[bounds[left] + k] >> shift) & 255
                edges, child = np.unique(of[left] << 8 | digit, return_inverse=True)
                of[left] = child
                states = self._add(states[edges >> 8], edges & 255)
            done = left[lengths[left] == k + 1]
            self.phrase[states[of[done]]] = done

    def _grow(self, size: int) -> None:
        """Make room for ``size`` cells, a quarter more than before at least."""
        size = max(size, len(self.check) * 5 // 4) - len(self.check)
        self.base, self.check, self.phrase = (np.append(a, np.full(size, x, np.int32)) for a, x in ((self.base, 0), (self.check, -1), (self.phrase, -1)))

    def _add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Place the children of states (equal parents stand together) where all of a state's digits find free cells."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        size = np.diff(np.append(first, len(parents)))
        bases = np.zeros(len(first), np.int64)
        random = np.random.default_rng(len(first))
        full = np.flatnonzero(size > 64)  # they get rows of their own, whose gaps smaller states fill later
        if len(full):
            bases[full] = len(self.check) + 256 * np.arange(len(full))
            self._grow(len(self.check) + 256 * (len(full) + 1))
            self.check[np.repeat(bases[full], size[full]) + digits[_within(first[full], size[full])]] = np.repeat(parents[first[full]], size[full])
        claims = np.empty(0, np.int32)
        for least, most in ((33, 64), (17, 32), (9, 16), (5, 8), (2, 4)):
            left, failed = np.flatnonzero((size >= least) & (size <= most)), 0
            while len(left):  # few at a time, so that they seldom want the same cells
                if len(claims) < len(self.check):
                    claims = np.full(len(self.check), -1, np.int32)
                some, left = np.split(left, [1 + len(self.check) // (16 * most)])
                tried = random.integers(256, len(self.check) - 256, len(some))
                cells = np.repeat(tried, size[some]) + digits[_within(first[some], size[some])]
                owner = np.repeat(np.arange(len(some)), size[some])
                claims[cells] = owner
                good = np.ones(len(some), bool)
                good[owner[(claims[cells] != owner) | (self.check[cells] >= 0)]] = False
                bases[some[good]] = tried[good]
                self.check[cells[good[owner]]] = np.repeat(parents[first[some[good]]], size[some[good]])
                left = np.append(some[~good], left)
                failed = failed + 1 if good.mean() < 0.05 else 0
                if failed == 20:
                    self._grow(0)
                    failed = 0
        single = np.flatnonzero(size == 1)  # any free cell will do
        free = np.flatnonzero(self.check[:-256] < 0)
        free = free[free >= 512]
        if len(free) < len(single):
            end = len(self.check)
            self._grow(end + len(single) + 256)
            free = np.append(free, np.arange(end - 256, len(self.check) - 256))
        cells = free[: len(single)]
        bases[single] = cells - digits[first[single]]
        self.check[cells] = parents[first[single]]
        self.base[parents[first]] = bases
        return np.repeat(bases, size) + digits

    def accepted(self, words: _Words) -> Iterator[np.ndarray]:
        """The phrases found at all places of the words: those of one word, then those of two, and so on."""
        codes = np.searchsorted(self.words, words.hashes)
        codes[codes == len(self.words)] = 0
        codes[self.words[codes] != words.hashes] = -1
        at, states = np.arange(len(codes)), np.zeros(len(codes), np.int32)
        for k in range(self.max_words):
            if k:
                on = words.follows[at + k - 1]
                at, states = at[on], states[on]
            code = codes[at + k]
            known = code >= 0
            at, states, code = at[known], states[known], code[known]
            for shift in range(8 * self.digits - 8, -1, -8):
                child = self.base[states] + (code >> shift & 255).astype(np.int32)
                on = self.check[child] == states
                at, states, code = at[on], child[on], code[on]
            found = self.phrase[states]
            yield found[found >= 0]


def _within(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each group, one group after the other."""
    return np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())


def phrase_counts(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the candidates (id, phrase) in documents (lang, text): lang, phrase and n; a null phrase has the number of words."""
    spark, out, sent = documents.sparkSession, None, []
    tries = max(1, -(-candidates.count() // TRIE_PHRASES))
    for part in range(tries):
        held = candidates.where(F.pmod(F.xxhash64("id"), F.lit(tries)) == part).toArrow()
        shared = spark.sparkContext.broadcast((PhraseTrie(held["phrase"].combine_chunks()), held["id"].to_numpy()))
        sent.append(shared)
        counts = _merged(documents.select("lang", "text")).mapInArrow(_counting(shared, part == 0), "lang string, id long, n long")
        out = counts if out is None else out.union(counts)
    sums = out.groupBy("lang", "id").agg(F.sum("n").alias("n"))
    counts = stored(sums.join(candidates, "id", "left").select("lang", "phrase", "n"), "phrase-counts")
    for shared in sent:
        shared.unpersist()
    return counts


def _counting(shared, with_words: bool):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = shared.value
        held: dict[str, np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, n in held.items():
                some = np.flatnonzero(n)
                named = np.append(ids, -1)[some]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(named), pa.array(n[some].astype(np.int64))], ["lang", "id", "n"])
            held.clear()

        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                if lang not in held:
                    if len(held) == _HELD_LANGUAGES:
                        yield from summed()
                    held[lang] = np.zeros(len(ids) + 1, np.int32)
                for _, texts in groups(batch.filter(pc.equal(batch.column(0), lang)).column(1), TEXT_BYTES):
                    words = _Words(texts)
                    held[lang][-1] += len(words.hashes) * with_words
                    for found in trie.accepted(words):
                        n = np.bincount(found)
                        held[lang][: len(n)] += n.astype(np.int32)
        yield from summed()

    return counted


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(documents: DataFrame, top: int, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Return each language's ``top`` phrases: lang, rank, phrase, a, l, r, n and score.

    A phrase with count a is cut where its parts, with counts l and r, hold
    together least: score is a * a / (l * r) in millionths.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    candidates = candidate_phrases(documents, max_words, min_count)
    counts = phrase_counts(documents, candidates)
    totals = counts.where("phrase is null").select("lang", "n")
    counts = counts.where("phrase is not null")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where((F.size("words") > 1) & (F.col("a") >= min_count))

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = "cast({} as decimal(18, 0))".format
    score = F.expr(f"(cast({wide('a')} * {wide('a')} as decimal(31, 0)) * 1000000) div ({wide('l')} * {wide('r')})").cast("long")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    around = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"), 2000)
