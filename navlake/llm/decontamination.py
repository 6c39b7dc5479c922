"""Find benchmark questions and answers in documents.

Benchmark items and documents are reduced to lower-case words of letters and
digits. Every run of ten item words (or the whole item, if shorter) becomes a
pattern of one Aho-Corasick automaton, which scans each document once; hits are
mapped back to words and to positions in the original text.

Benchmarks are small by nature: their patterns are sent to every executor, and
a benchmark larger than MAX_BENCHMARK_BYTES raises an error instead of being
cut. A null or wordless item matches nothing, and a null or wordless document
has no hits. Rows that share an item_id are one item; an item without an id marks
words but isn't listed. Each document row is judged by its text alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.words import ALPHANUMERIC, spans

WINDOW = 10
MAX_BENCHMARK_BYTES = 64 << 20

#: Letters and digits, lower-cased; any other ASCII byte becomes a space.
_PLAIN = bytes((b | 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits."""
    return (text or "").encode().translate(_PLAIN).split()


def windows_of(benchmark: DataFrame, window: int = WINDOW) -> dict[bytes, set[str]]:
    """The word windows of all items (item_id, text) with the ids of the items that have them."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} fit into one automaton")
    found: dict[bytes, set[str]] = {}
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").collect():
        words = plain_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(b" ".join(words[i : i + window]), set()).update([] if item is None else [item])
    return found


class _Scanner:
    def __init__(self, windows: dict[bytes, set[str]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():  # one character a byte keeps positions simple
            self.automaton.add_word(f" {window.decode('latin-1')} ", (len(window) + 2, window.count(b" ") + 1, items))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict]]:
        """Number of words and of hit words, items found, and hit passages of the text (code points, end exclusive)."""
        words = plain_words(text)
        if not words or not len(self.automaton):
            return len(words), 0, [], []
        line = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self.automaton.iter(line))
        if not matches:
            return len(words), 0, [], []
        gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        first = np.searchsorted(gaps, [last + 1 - width for last, (width, _, _) in matches])
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + [n for _, (_, n, _) in matches], -1)
        hit = np.cumsum(edges[:-1]) > 0
        borders = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
        raw = text.encode()
        starts, ends = spans(raw, ALPHANUMERIC)
        points = np.cumsum(np.append((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80, True)) - 1  # of each byte
        passages = [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in borders.reshape(-1, 2)]
        return len(words), int(hit.sum()), sorted(set().union(*(m[1][2] for m in matches))), passages


_scanners: dict[str, _Scanner] = {}
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _sent(documents: DataFrame, benchmark: DataFrame, window: int):
    """A function that gives a task its scanner; a worker builds the automaton once."""
    windows = windows_of(benchmark, window)
    key = hashlib.sha256(repr(sorted((w, sorted(i)) for w, i in windows.items())).encode()).hexdigest()
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def scanner() -> _Scanner:
        if key not in _scanners:
            _scanners.clear()
            _scanners[key] = _Scanner(shared.value)
        return _scanners[key]

    return scanner


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return doc_id, n_words, n_hit, items (ids found) and passages (start, end in the text) of every document."""
    scanner = _sent(documents, benchmark, window)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner().scan
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), _PASSAGES]
        for batch in batches:
            found = [scan(x.as_py()) for x in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_hit", "items", "passages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, items array<string>, passages array<struct<start:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(scanned, schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the documents without any benchmark window; all columns stay as they are."""
    scanner, at = _sent(documents, benchmark, window), documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner().scan
        for batch in batches:
            yield batch.filter(pa.array([not scan(x.as_py())[1] for x in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark, with a checksum of the items found."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
