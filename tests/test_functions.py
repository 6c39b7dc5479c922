"""Column expressions: dates, rates, folding, similarity, labels."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from navlake.functions import (
    classify_file,
    daily_factor_from_annual,
    edit_similarity,
    exact_iso_date,
    fold_name,
    name_date,
    name_similarity,
    parse_minute_timestamp,
    rate_integer,
    series_label,
    trigrams,
)


def _python_fold(text: str) -> str:
    text = unicodedata.normalize("NFKD", text)
    text = "".join(c for c in text if ord(c) < 128).upper()
    return re.sub(r"[^A-Z0-9]+", " ", text).strip()


# made-up names and search texts, including decomposed accents and exotic characters
FOLD_SAMPLES = [
    "Ações Brasil FIC", "Ãções", "AZUL C'ORVO  brasil!!", "  ", "",
    "São Paulo — FIC", "№ 5 ™ ½", "ǅemal ﬁnance", "Ｆｕｌｌｗｉｄｔｈ", "Ελλάδα", "北京 fund 42",
    "x y\tz", "𝐀𝐁𝐂 math",
]


def test_fold_matches_unicode_normalization(spark):
    df = spark.createDataFrame([(s,) for s in FOLD_SAMPLES], "t string")
    got = {r.t: r.f for r in df.select("t", fold_name("t").alias("f")).collect()}
    for s in FOLD_SAMPLES:
        assert got[s] == _python_fold(s), s


def test_exact_iso_date_rejects_other_spellings(spark):
    rows = [("2020-01-31",), ("2019-02-29",), ("2020-02-29",), ("22/02/2016",), ("2020-1-05",),
            (" 2020-01-05",), (None,), ("2020-13-01",)]
    df = spark.createDataFrame(rows, "s string").select("s", exact_iso_date("s").alias("d"))
    got = {r.s: r.d for r in df.collect()}
    assert got["2020-01-31"] == dt.date(2020, 1, 31)
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    for bad in ("2019-02-29", "22/02/2016", "2020-1-05", " 2020-01-05", None, "2020-13-01"):
        assert got[bad] is None


def test_rate_file_parsing(spark):
    rows = [("000000440\r\n",), ("  000001413 \r\n",), ("000001188",), ("N/D\r\n",), ("",), ("\r\n",),
            ("Valores em centesimos\r\n123\r\n",), ("+15",)]
    df = spark.createDataFrame(rows, "c string").select("c", rate_integer("c").alias("v"))
    got = {r.c: r.v for r in df.collect()}
    assert got["000000440\r\n"] == 440
    assert got["  000001413 \r\n"] == 1413
    assert got["000001188"] == 1188
    assert got["+15"] == 15
    for bad in ("N/D\r\n", "", "\r\n", "Valores em centesimos\r\n123\r\n"):
        assert got[bad] is None


def test_rate_factor_matches_worked_values(spark):
    df = spark.createDataFrame([(4.40,), (4.15,)], "a double")
    got = [r.f for r in df.select(daily_factor_from_annual("a").alias("f")).collect()]
    assert got[0] == pytest.approx(1.000170886, abs=1e-9)
    assert got[1] == pytest.approx(1.000161370, abs=1e-9)


def test_name_dates_and_listing_times(spark):
    df = spark.createDataFrame([("20200131.txt", "2020-10-05 06:05"), ("2020123.txt", "2020-10-05 6:05"),
                                ("LEIAME.txt", "2020-02-30 10:00"), ("20200230.txt", "")], "n string, t string")
    got = df.select(name_date("n").alias("d"), parse_minute_timestamp("t").alias("ts")).collect()
    assert got[0].d == dt.date(2020, 1, 31)
    assert got[0].ts == dt.datetime(2020, 10, 5, 6, 5)
    assert all(r.d is None for r in got[1:])
    assert all(r.ts is None for r in got[1:])


def test_labels_and_file_kinds(spark):
    df = spark.createDataFrame([("cdi", None, "inf_diario_fi_2016.zip"),
                                ("F1", "  ALFA UM", "inf_diario_fi_201601.csv"),
                                ("F2", None, "x"), ("F3", "   ", "y")], "s string, n string, f string")
    got = df.select(series_label("s", "n").alias("l"), classify_file("f").alias("k")).collect()
    assert [r.l for r in got] == ["CDI", "ALFA", None, None]
    assert [r.k for r in got] == ["zip", "csv", "csv", "csv"]


def _python_score(q: str, n: str) -> float:
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    def e(a, b):
        longest = max(len(a), len(b))
        return 1.0 if longest == 0 else 1.0 - lev(a, b) / longest

    def tri(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    s = e(" ".join(sorted(q.split(" "))), " ".join(sorted(n.split(" "))))
    tq, tn = tri(q), tri(n)
    t = len(tq & tn) / min(len(tq), len(tn)) if tq and tn else 0.0
    return 100.0 * max(e(q, n), 0.95 * s, 0.9 * t)


def test_similarity_matches_definition(spark):
    pairs = [("AZUL CORVO BRASIL", "AZUL CORVO BRASIL FUNDO DE ACOES"), ("BRASIL CORVO", "CORVO BRASIL"),
             ("AB", "ABC"), ("XYZ", "QRS"), ("FUNDO", "FUNDO"), ("A", "B")]
    df = spark.createDataFrame(pairs, "q string, n string")
    got = [r.s for r in df.select(name_similarity("q", "n").alias("s")).collect()]
    for (q, n), s in zip(pairs, got):
        assert s == pytest.approx(_python_score(q, n), rel=1e-12)


def test_trigrams_of_short_strings_are_empty(spark):
    df = spark.createDataFrame([("AB",), ("ABC",), ("",)], "s string")
    got = [r.t for r in df.select(F.array_sort(trigrams("s")).alias("t")).collect()]
    assert got == [[], ["ABC"], []]
    assert spark.range(1).select(edit_similarity(F.lit(""), F.lit("")).alias("e")).first().e == 1.0
