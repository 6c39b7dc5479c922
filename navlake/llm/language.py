"""Tell the language of texts by compression.

Each language has a dictionary: raw text of a bounded sample of labelled
documents. A text belongs to the language whose dictionary lets zstandard
encode it in the fewest bytes. Whole texts are encoded, in frames short enough
for the dictionary to matter throughout. Texts of a few words need less than a
byte of difference, so they are encoded against many small slices of each
dictionary and the sizes added up.

A null text or one without letters is ``und`` and rejected, and so is every
text if no labelled document exists. A text that two languages encode almost
equally well keeps its best language but is rejected; ties go to the first
language by name. Repeated documents get the same answer each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The sample that dictionaries are made of: documents a language, characters of each, and bytes kept.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 160_000
FRAME_BYTES = 4000
#: Texts up to this size are encoded against slices of the dictionary.
SHORT_BYTES = 200
SLICES = 16
#: Least lead over the second language, as a share of the encoded size, below which a text is rejected.
MIN_MARGIN = 0.0005

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def letters(text: str) -> bytes:
    """Lower-cased letters of a text, with one space between their runs."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language."""

    dictionaries: dict[str, bytes]

    @property
    def key(self) -> str:
        return hashlib.sha256(repr(sorted(self.dictionaries.items())).encode()).hexdigest()


class _Encoders:
    def __init__(self, model: LanguageModel):
        import zstandard as zstd

        settings = zstd.ZstdCompressionParameters.from_level(5, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0)

        def encoder(content: bytes) -> zstd.ZstdCompressor:
            shared = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            return zstd.ZstdCompressor(dict_data=shared, compression_params=settings)

        self.languages = sorted(model.dictionaries)
        contents = [model.dictionaries[x] for x in self.languages]
        cuts = [[c[i * len(c) // SLICES : (i + 1) * len(c) // SLICES] for i in range(SLICES)] for c in contents]
        self.whole = [encoder(c).compress for c in contents]
        self.slices = [[encoder(s).compress for s in row if len(s) >= 8] for row in cuts]

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability by code length, and whether the lead is wide enough."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        body = letters(text)
        if len(body) <= SHORT_BYTES and all(self.slices):
            body = b" " + body + b" "
            sizes = [sum(len(f(body)) for f in row) / len(row) for row in self.slices]
        else:
            frames = [body[i : i + FRAME_BYTES] for i in range(0, len(body), FRAME_BYTES)]
            sizes = [sum(len(f(x)) for x in frames) for f in self.whole]
        best = min(sizes)
        score = 1 / sum(2.0 ** max(-60.0, 8 * (best - x)) for x in sizes)
        lead = min((x for i, x in enumerate(sizes) if i != sizes.index(best)), default=math.inf) - best
        return self.languages[sizes.index(best)], score, lead >= MIN_MARGIN * best


_encoders: dict[str, _Encoders] = {}


def _loaded(key: str, model: LanguageModel) -> _Encoders:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _Encoders(model)
    return _encoders[key]


def fit(labelled: DataFrame) -> LanguageModel:
    """Make dictionaries of labelled documents (doc_id, text, lang); rows without text or lang are left out.

    The sample is the documents with the smallest hashes of their ids, so it
    doesn't depend on how the table is stored.
    """
    rows = labelled.where("lang is not null and trim(text) != ''").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("lang", "doc_id", F.row_number().over(order).alias("n")).where(F.col("n") <= SAMPLE_DOCUMENTS)
    ids = [r.doc_id for r in chosen.select("doc_id").distinct().collect()]
    sample = rows.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts: dict[str, list[bytes]] = {}
    for r in sorted(sample.distinct().collect(), key=lambda r: (r.lang, str(r.doc_id), r.text)):
        texts.setdefault(r.lang, []).append(letters(r.text))
    joined = {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in texts.items()}
    return LanguageModel({lang: content for lang, content in joined.items() if len(content) >= 8})


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score (0 to 1) and rejected of every document."""
    shared, key = documents.sparkSession.sparkContext.broadcast(model), model.key

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _loaded(key, shared.value).judge
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column(1)]
            columns = [[f[0] for f in found], [f[1] for f in found], [not f[2] for f in found]]
            types = [pa.string(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["doc_id", "lang_pred", "score", "rejected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judged, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_recognised(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the documents that are rejected; all columns stay as they are."""
    shared, key, at = documents.sparkSession.sparkContext.broadcast(model), model.key, documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _loaded(key, shared.value).judge
        for batch in batches:
            yield batch.filter(pa.array([judge(x.as_py())[2] for x in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, takes no part in learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents.where(~held_out))
    return predict(documents, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "rejected")
