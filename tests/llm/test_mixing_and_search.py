"""Mixing, phrase mining and ranked search on small rows made up for the tests, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from navlake.llm import collocations, ranked_search, source_mixing

ODD = [None, "", " \n\t ", "!!! ...", "word", "word", "É́ ß 漢字 \U0001f600", "long " * 30_000]


def prose(seed: int, n: int, words: int = 300) -> str:
    """Invented words with a skewed distribution, some in capitals, with punctuation between."""
    r = random.Random(seed)
    return "".join(f"{'W' if r.random() < 0.1 else 'w'}{int(r.paretovariate(0.6)) % words}{r.choice([' ', ' ', ' ', '  ', '. ', ',', chr(9)])}" for _ in range(n))


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


@pytest.fixture()
def folder(spark, scratch):
    """Write tables, each with a column whose name the operators use too, to a folder."""

    def write(**tables):
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).withColumns({"n": F.lit("x"), "rank": F.lit(1.5)}).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def documents(texts):
    """Rows with every third language missing, a source that holds half of all rows, and one without a name."""
    return [(i, t, [None, "en", "fr"][i % 3], "b" if i % 2 else [None, "a", "c", "d"][i // 2 % 4]) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"


# -- mixing ---------------------------------------------------------------------------


def test_sources_reach_their_targets_and_no_document_is_taken_too_often(spark, folder):
    rows, schema = documents(ODD + [prose(i, 10 + 37 * i % 900) for i in range(200)])
    path = folder(documents=(rows + [rows[9]] * 3, schema))
    found = source_mixing.document_shares(spark, path).collect()
    again = source_mixing.document_shares(spark, path).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    sizes = Counter()
    for _, text, _, source in rows + [rows[9]] * 3:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets, free = {}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    while free:  # share by weight; whoever is above the limit stops there
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] >= 2 * sizes[s]]
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        free = {s: w for s, w in free.items() if full and s not in full}
    source_of = {r[0]: r[3] for r in rows}
    taken = Counter()
    assert len(found) == len(rows) + 3
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.taken <= 2 * r.size and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)


def test_permutations_are_whole(spark):
    for n in (1, 2, 7, 1000):
        row = spark.range(n).select(source_mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("x"))
        assert sorted(r.x for r in row.collect()) == list(range(n))


def test_mixed_texts_hold_the_words_of_their_blocks(spark, rows):
    texts = [" ".join(f"d{d}w{i}" for i in range(40 + d)) for d in range(30)]
    table = rows(texts).withColumn("source", F.lit("only"))
    mix = source_mixing.mixed_texts(table, block_words=16, shard_blocks=8).collect()
    counts = Counter(w for r in mix for w in r.text.split())
    assert set(counts) == {w for t in texts for w in t.split()} and set(counts.values()) == {1, 2}
    assert all(len(r.text.split()) <= 16 for r in mix) and len({r["shard"] for r in mix}) > 1


# -- phrases --------------------------------------------------------------------------


def brute_collocations(rows, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in f.items():
        ranked = []
        for p, a in c.items():
            around = [x for q, x in c.items() if len(q) == 3 and x >= 10 and len(p) == 2 and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= 10 and not any(100 * x >= 50 * a for x in around):
                score, k = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            yield lang, i, p.decode(), -a, l, r, n[lang], -score


def test_collocations_equal_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 100)  # several tries
    rows, schema = documents(ODD + [prose(i, 300, 60) for i in range(60)] + ["new york city, new york city; York"] * 40)
    found = collocations.document_collocations(spark, folder(documents=(rows, schema)))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == set(brute_collocations(rows, 2000))


def test_trie_finds_exactly_its_phrases():
    r = random.Random(3)
    words = [f"x{i}" for i in range(70_000)]  # more than two digits can number
    phrases = sorted({" ".join(r.choice(words[: r.choice([5, 300, 70_000])]) for _ in range(k)) for k in (1, 2, 3) for _ in range(4_000)} | set(words))
    trie = collocations.PhraseTrie(pa.array(phrases))
    text = " ".join(r.choice(words[: r.choice([5, 300])]) for _ in range(20_000))
    found = Counter(phrases[i] for part in trie.accepted(collocations._Words([text.encode()])) for i in part.tolist())
    known, tokens = set(phrases), text.split()
    runs = (" ".join(tokens[i : i + k]) for k in (1, 2, 3) for i in range(len(tokens) - k + 1))
    assert found == Counter(p for p in runs if p in known)


# -- ranked search --------------------------------------------------------------------


def brute_ranking(texts, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))
    tf = [Counter(terms(t)) for t in texts]
    n = [sum(c.values()) for c in tf]
    docs, words = sum(x > 0 for x in n), sum(n)
    df = Counter(t for c in tf for t in c)
    for item, text in items:
        scores = []
        for d, c in enumerate(tf):
            m = 50 + 50 * n[d] * docs // words
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, d)] if score else []
        yield from ((item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1))


def test_search_equals_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 500)  # several blocks of queries
    texts = ODD + [prose(i, 5 + 31 * i % 200) for i in range(500)] + [prose(3, 98)] * 70
    items = [(i, prose(1000 + i, 12)) for i in range(30)] + [(30, None), (31, "..."), (32, "word WORD nowhere")]
    path = folder(documents=documents(texts), benchmark=(items, "item_id long, text string"))
    found = ranked_search.benchmark_neighbours(spark, path)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == set(brute_ranking(texts, items, 50))


def test_empty_tables_give_empty_results(spark, folder):
    _, schema = documents([])
    path = folder(documents=([], schema), benchmark=([(1, "word")], "item_id long, text string"))
    for query in (source_mixing.document_shares, collocations.document_collocations, ranked_search.benchmark_neighbours):
        assert query(spark, path).count() == 0
