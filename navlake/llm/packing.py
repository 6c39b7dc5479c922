"""Pack tokenised documents into training sequences of a fixed capacity.

Documents become pieces of at most ``capacity`` token ids; only a document
longer than that is cut. Pieces are dealt at random to tasks, and each task
packs blocks of a few thousand pieces, longest first, by the sum-of-squares
rule: of the open sequences that can take a piece, it goes where the squared
counts of open sequences per remaining gap add up to the least. That keeps the
gaps varied, so later pieces find one of their own size. A sequence is opened
only when no open one can take the piece.

A null or empty text is a document of one end token. An empty table gives no
pieces. Repeated documents are packed as often as they occur. Other columns of
the documents are ignored, whatever their names.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
#: Pieces that one packing step holds; with ids they take at most 4 * CAPACITY bytes each.
BLOCK_PIECES = 8192
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 800_000
TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of texts through remembered words, for tokenizers that drop white space.

    Such a tokenizer treats the words of a text one by one, so the ids of a text
    are those of its words in turn. Ids are little-endian unsigned 32-bit bytes.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        if self._ids("a b") != self._ids("a") + self._ids(" \n b\t"):
            raise ValueError("the tokenizer keeps white space; words can't be encoded one by one")
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Encode words together where each is letters only and so ends at its one word-end token; others alone."""
        plain = []
        for word in words:
            stem = word[:-1] if word[-1:] in (b",", b".") else word
            if stem.isalpha() or stem.decode().isalpha():
                plain.append(stem)
                if stem != word:
                    continue
            else:
                self.known[word] = self._ids(word.decode())
        plain = [x for x in dict.fromkeys(plain) if x not in self.known]
        if plain:
            ids = self._ids(b" ".join(plain).decode())
            ends = (np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 1) * 4
            if len(ends) == len(plain):
                self.known.update(zip(plain, (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
            else:
                self.known.update((x, self._ids(x.decode())) for x in plain)
        for word in words:
            if word not in self.known:
                self.known[word] = self.known[word[:-1]] + self._ids(word[-1:].decode())

    def encode(self, text: bytes) -> bytes:
        out, start, step = [], 0, 1 << 20
        while start < len(text):  # very long texts go in parts that end at a space
            stop = len(text) if start + step >= len(text) else text.find(b" ", start + step)
            stop = len(text) if stop < 0 else stop
            words = text[start:stop].lower().split()
            found = list(map(self.known.get, words))
            if None in found:
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                self._learn({w for w in words if w not in self.known})
                found = map(self.known.__getitem__, words)
            out.append(b"".join(found))
            start = stop
        return b"".join(out)


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, with ``end_id`` behind them, into pieces.

    ``definition`` is the text of a tokenizer file. Returns doc_id, piece (from
    0), start (the document's ids before the piece), length and ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    key, end = hash(definition), np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(shared.value)
        encode, width = _tokenizers[key].encode, 4 * capacity

        def made(rows: list, owners: list, of: pa.Array) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            return pa.RecordBatch.from_arrays([of.take(pa.array(owners)), *columns], ["doc_id", *schema.names])

        for batch in batches:
            rows, owners, held = [], [], 0
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = encode(text.as_py() or b"") + end
                for n, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((n, at // 4, len(part) // 4, part))
                    owners.append(i)
                held += len(ids)
                if held > 1 << 24:
                    yield made(rows, owners, batch.column(0))
                    rows, owners, held = [], [], 0
            if rows:
                yield made(rows, owners, batch.column(0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sequences_of(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's sequence and offset, and the number of sequences, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, gap = int(lengths[i]), capacity
        if size < capacity:
            change = 1 - 2 * count[size:capacity]
            change[1:] += 2 * count[1 : capacity - size] + 1
            change[count[size:capacity] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] < np.iinfo(np.int64).max:
                gap = size + best
        if gap < capacity:
            count[gap] -= 1
            sequence[i] = opened[gap].pop()
        else:
            sequence[i] = made
            made += 1
        offset[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            opened[gap - size].append(int(sequence[i]))
    return sequence, offset, made


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there; needs doc_id, piece and length, keeps every column."""
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 33

        def pack(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            table = pa.Table.from_batches(held)
            sequence, offset, n = sequences_of(table["length"].to_numpy(), capacity)
            yield from table.append_column("sequence_id", pa.array(sequence + made)).append_column("offset", pa.array(offset)).to_batches()
            made += n

        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_PIECES - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == BLOCK_PIECES:
                    yield from pack(held)
                    held, rows = [], 0
        if held:
            yield from pack(held)

    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece")
    return dealt.mapInArrow(packed, schema)


def tokenizer_definition(folder: str | None = None) -> str:
    """The text of the word tokenizer's file in ``folder``, TOKENIZER_DIR unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in sequences of 2048, with a checksum of each piece's ids."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_definition())
    digest = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digest).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
