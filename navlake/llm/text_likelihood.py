"""Score texts by the likelihood of all their subword segmentations.

The model takes the pieces of an existing byte-level vocabulary and scores each
by how often the training texts use it. A word's probability is the sum over
every way to cut it into pieces, found by a forward recursion in log space; a
text's is the product over its words and an end mark.

A plain word model with add-one smoothing is returned beside it. Its counts come
from all training texts. Texts are gathered in blocks that keep their distinct
words once; only those travel, to be counted and looked up, so a common word costs
a row a block however often it occurs.

Words are lower-cased (A-Z) and separated by white space. A null or empty text is
an end mark alone. Without training texts every count is 0 and pieces are equally
likely. doc_id may repeat; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.components import stored
from navlake.llm.words import groups, hashed

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Text of one block, and words whose scores a worker remembers before it starts afresh.
BLOCK_BYTES = 1 << 24
KNOWN_WORDS = 1_200_000
#: Bytes of a word after which its probabilities are rescaled.
RESCALED = 16

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class PieceModel:
    """Natural-log probabilities of pieces (byte strings, words begin with a space) and of the end mark."""

    pieces: dict[bytes, float]
    end: float

    @cached_property
    def starts(self) -> dict[bytes, float | None]:
        """Probabilities of the pieces that lower-case words can have, and None for what only begins one."""
        usable = {p: math.exp(x) for p, x in self.pieces.items() if p == p.lower() and not p[1:].count(b" ")}
        found: dict[bytes, float | None] = {p[:i]: None for p in usable for i in range(1, len(p))}
        return found | usable

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def key(self) -> str:
        return hashlib.sha256(repr((self.pieces, self.end)).encode()).hexdigest()

    def word(self, word: bytes) -> float:
        """Log probability of a word over all segmentations."""
        text, look_up = b" " + word, self.starts.get
        size, scale = len(text), 0.0
        ways = [1.0] + [0.0] * size  # probability of reaching each position, over exp(scale)
        for at in range(size):
            if at % RESCALED == RESCALED - 1:  # go on in log space before long words underflow
                reached = slice(at, at + self.longest)
                most = max(ways[reached])
                scale += math.log(most)
                ways[reached] = [x / most for x in ways[reached]]
            here = ways[at]
            for end in range(at + 1, size + 1):
                p = look_up(text[at:end], 0)
                if p:
                    ways[end] += here * p
                elif p == 0:  # no piece begins like this
                    break
        return math.log(ways[size]) + scale


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Pieces and their ids from a rank file."""
    return {base64.b64decode(piece): int(i) for piece, i in map(bytes.split, Path(path).read_bytes().splitlines())}


def fit(texts: DataFrame, vocabulary: dict[bytes, int]) -> PieceModel:
    """Score a vocabulary's pieces by their use in all texts (column text)."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pieces = tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=shared.value, special_tokens={})
        first = np.zeros(len(shared.value), bool)  # pieces that begin a word
        first[[i for piece, i in shared.value.items() if piece[:1] == b" "]] = True
        count, rows = np.zeros(len(shared.value)), 0
        for batch in batches:
            rows += batch.num_rows
            for _, some in groups(batch.column(0), BLOCK_BYTES):
                words = Counter()
                for text in some:
                    words.update(text.lower().split())
                ids = np.array(pieces.encode_ordinary((b" " + b" ".join(words)).decode() if words else ""), np.int64)
                times = np.fromiter(words.values(), np.float64, len(words))
                count += np.bincount(ids, times[np.cumsum(first[ids]) - 1], len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(count[used], rows).astype(np.int64))], ["piece", "n"])

    uses = texts.select("text").mapInArrow(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    count = {r.piece: r.n for r in uses.collect()}  # a row for each piece of the vocabulary at most
    total = math.log(sum(count.values()) + len(vocabulary) + 1)
    return PieceModel({p: math.log(count.get(i, 0) + 1) - total for p, i in vocabulary.items()}, math.log(count.get(-1, 0) + 1) - total)


class _Scorer:
    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def score(self, text: bytes) -> float:
        """Base-10 log probability of a text."""
        words = text.lower().split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self.known.update((w, self.model.word(w)) for w in set(words) if w not in self.known)
            found = map(self.known.__getitem__, words)
        return (math.fsum(found) + self.model.end) / math.log(10)


_scorers: dict[str, _Scorer] = {}

_BLOCK = "block long, doc_ids array<{}>, learn array<boolean>, sizes array<long>, scores array<double>, tokens binary, words array<long>, counts array<long>"


def _blocks(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Blocks of documents (doc_id, text, learn): their texts as positions in the block's list of distinct words."""
    shared, key = documents.sparkSession.sparkContext.broadcast(model), model.key
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = _Scorer(shared.value)
        score, block = _scorers[key].score, TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in groups(batch.column(1), BLOCK_BYTES):
                hashes, first = hashed(texts)
                words, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")  # common words get small numbers, which pack well
                rank = np.empty(len(order), np.uint32)
                rank[order] = np.arange(len(order), dtype=np.uint32)
                tokens, sizes = rank[at], np.diff(first)
                learn = batch.column(2).slice(start, len(texts))
                counts = np.bincount(tokens[np.repeat(learn.to_numpy(zero_copy_only=False), sizes)], minlength=len(words))
                planes = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4).T).tobytes()
                ids = batch.column(0).slice(start, len(texts))
                values = [block, ids.to_pylist(), learn.to_pylist(), sizes, [score(t) for t in texts], zstandard.compress(planes, 1), words[order].view(np.int64), counts]
                types = [pa.int64(), pa.list_(ids.type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                names = ["block", "doc_ids", "learn", "sizes", "scores", "tokens", "words", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)
                block += 1

    return documents.select("doc_id", "text", "learn").mapInArrow(gathered, _BLOCK.format(id_type))


def score_texts(documents: DataFrame, learn: Column, vocabulary: dict[bytes, int]) -> DataFrame:
    """Score all documents by models of those for which ``learn`` holds.

    Returns doc_id, learnt, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (the word model's) and score (the piece model's),
    both log10 probabilities. The end mark is a token.
    """
    marked = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    model = fit(marked.where("learn"), vocabulary)
    blocks = stored(_blocks(marked, model), "blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("block", "at", "w.words", "w.counts")
    counts = stored(listed.groupBy("words").agg(F.sum("counts").alias("n")).where("n > 0"), "word-counts")
    texts = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    looked_up = listed.select("block", "at", "words").join(counts, "words").select(F.col("block").alias("of_block"), "at", "n")
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scored(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
        import zstandard

        row = {c: block[c][0] for c in block.column_names}
        planes = np.frombuffer(zstandard.decompress(row["tokens"].as_py()), np.uint8).reshape(4, -1)
        tokens = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        count = np.zeros(int(tokens.max()) + 1 if len(tokens) else 0, np.int64)
        count[known["at"].to_numpy()] = known["n"].to_numpy()
        sizes = np.asarray(row["sizes"].values)
        ends = np.cumsum(sizes)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.array([values[a:b].sum() for a, b in zip(ends - sizes, ends)], values.dtype)

        per_word = np.log10((count + 1) / (total + distinct + 1))[tokens]
        end = math.log10((texts + 1) / (total + distinct + 1))
        columns = {
            "doc_id": row["doc_ids"].values,
            "learnt": row["learn"].values,
            "n_tokens": sizes + 1,
            "n_known": summed((count > 0).astype(np.int64)[tokens]) + (texts > 0),
            "train_tokens": np.full(len(sizes), total),
            "base_score": summed(per_word) + end,
            "score": row["scores"].values,
        }
        return pa.table(columns)

    payload = blocks.select("block", "doc_ids", "learn", "sizes", "scores", "tokens")
    schema = f"doc_id {id_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return payload.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(scored, schema)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; a seventh of them, by id, takes no part in training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scores = score_texts(documents, learn, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
