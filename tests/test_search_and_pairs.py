"""Name search (exact and blocked) and the blocked all-pairs correlation."""

from __future__ import annotations

import math
import random

import pytest
from navlake.operators.search import resolve_ids, top_matches, top_matches_blocked


@pytest.fixture(scope="module")
def names(spark):
    # made-up fund names; one apostrophe, shared names, accents
    rows = [("55.555.555/0001-55", "AZUL CORVO BRASIL FUNDO DE AÇÕES"),
            ("11.111.111/0001-11", "CORVO RENDA FIXA FI"),
            ("22.222.222/0001-22", "BRASIL CAPITAL D'OURO FIA"),
            ("33.333.333/0001-33", "BRASIL CAPITAL D'OURO FIA"),
            ("44.444.444/0001-44", "SÃO PAULO AÇÕES")]
    return spark.createDataFrame(rows, "fund_id string, name string")


def test_search_ranks_partial_name_first(spark, names):
    queries = spark.createDataFrame([(1, "azul corvo brasil"), (2, "   "), (3, "sao paulo acoes"),
                                     (4, "são paulo ações"), (5, "capital d'ouro")], "query_id long, text string")
    got = top_matches(queries, names, 5).orderBy("query_id", "rank").collect()
    first = {r.query_id: r for r in got if r.rank == 1}
    assert first[1].name == "AZUL CORVO BRASIL FUNDO DE AÇÕES"
    assert 2 not in first
    assert first[3].score == pytest.approx(first[4].score) and first[3].score == pytest.approx(100.0)
    assert max(r.rank for r in got if r.query_id == 1) == 4  # four distinct names exist
    ids = {r.query_id: r.fund_id for r in resolve_ids(top_matches(queries, names, 5), names).collect()}
    assert ids[1] == "55.555.555/0001-55"
    assert ids[5] == "22.222.222/0001-22"


def test_blocked_search_agrees_with_exact(spark, data_dir):
    from navlake.plans.jobs import _store
    from navlake.sources.landed import Landed

    folder = f"{data_dir}/sf0.1"
    funds = _store(spark, folder).funds()
    queries = Landed(spark, folder).name_queries
    exact = {(r.query_id, r.rank): r for r in top_matches(queries, funds, 5).collect()}
    blocked = {(r.query_id, r.rank): r for r in top_matches_blocked(queries, funds, 5).collect()}
    exact_scores = {(r.query_id, r.name): r.score for r in exact.values()}
    for r in blocked.values():
        if (r.query_id, r.name) in exact_scores:
            assert r.score == pytest.approx(exact_scores[(r.query_id, r.name)], rel=1e-9)
    with_rows = {q for q, _ in exact}
    top_equal = sum(1 for q in with_rows if (q, 1) in blocked and
                    blocked[(q, 1)].score == pytest.approx(exact[(q, 1)].score, rel=1e-9))
    assert top_equal >= 0.95 * len(with_rows)
    strong = [(r.query_id, r.name) for r in exact.values() if r.score >= 60]
    found = {(r.query_id, r.name) for r in blocked.values()}
    assert sum(1 for k in strong if k in found) >= 0.9 * len(strong)


def _brute_pairs(series):
    out = {}
    ids = sorted(series)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = sorted(set(series[a]) & set(series[b]))
            if len(shared) < 2:
                continue
            xa = [series[a][d] for d in shared]
            xb = [series[b][d] for d in shared]
            ma, mb = sum(xa) / len(xa), sum(xb) / len(xb)
            va = sum((x - ma) ** 2 for x in xa)
            vb = sum((x - mb) ** 2 for x in xb)
            if min(xa) == max(xa) or min(xb) == max(xb):
                corr = None
            else:
                corr = sum((x - ma) * (y - mb) for x, y in zip(xa, xb)) / math.sqrt(va * vb)
            out[(a, b)] = (len(shared), corr)
    return out


def _python_fold(text: str) -> str:
    import re
    import unicodedata

    text = unicodedata.normalize("NFKD", text)
    text = "".join(c for c in text if ord(c) < 128).upper()
    return re.sub(r"[^A-Z0-9]+", " ", text).strip()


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


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_search_matches_brute_force(spark, data_dir, scale):
    from navlake.plans.jobs import _store, find_funds_job

    folder = f"{data_dir}/{scale}"
    names = sorted({r.name for r in _store(spark, folder).funds().select("name").collect()})
    queries = spark.read.parquet(f"{folder}/name_queries.parquet").collect()
    want = {}
    for qrow in queries:
        q = _python_fold(qrow.text)
        if not q:
            continue
        scored = sorted(((-_python_score(q, _python_fold(n)), _python_fold(n), n) for n in names))[:5]
        for rank, (neg, _, n) in enumerate(scored, 1):
            want[(qrow.query_id, rank)] = (n, -neg)
    got = {(r.query_id, r.rank): (r.name, r.score) for r in find_funds_job(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (name, score) in want.items():
        assert got[key][0] == name, key
        assert got[key][1] == pytest.approx(score, rel=1e-12)


def test_exact_search_deals_names_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from navlake.operators import search

    # made-up names and search texts
    names = spark.range(300).select(F.concat(F.lit("FUNDO "), F.hex(F.xxhash64("id"))).alias("name"))
    queries = spark.createDataFrame([(1, "fundo a7"), (2, "fndo b"), (3, "zz"), (4, "FUNDO")], "query_id long, text string")
    parts = []
    monkeypatch.setattr(search, "PAIRS_PER_TASK", 100)
    spread = search.spread
    monkeypatch.setattr(search, "spread", lambda *a, **k: parts.append(spread(*a, **k)) or parts[-1])
    got = {(r.query_id, r.rank): (r["name"], r.score) for r in search.top_matches(queries, names, 5).collect()}
    assert parts[0].rdd.getNumPartitions() == 12
    for query in queries.collect():
        q = _python_fold(query.text)
        want = sorted((-_python_score(q, n), n) for n in (r["name"] for r in names.collect()))[:5]
        assert [got[query.query_id, i + 1] for i in range(5)] == [(n, pytest.approx(-score)) for score, n in want]


def test_blocked_search_deals_candidates_over_tasks(spark, names, monkeypatch):
    from navlake.operators import search

    queries = spark.createDataFrame([(1, "azul corvo"), (2, "capital")], "query_id long, text string")
    sizes = []
    spread = search.spread
    monkeypatch.setattr(search, "spread", lambda df, rows, *keys, **k: sizes.append(rows) or spread(df, rows, *keys, **k))
    assert {r.query_id for r in search.top_matches_blocked(queries, names, 5).collect()} == {1, 2}
    assert sizes == [200, 200, 8]  # trigrams of both sides, then pairs
