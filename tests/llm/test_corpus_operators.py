"""Corpus operators on small rows made up for the tests, against brute force or known answers."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from navlake.llm import (
    components,
    decontamination,
    html_text,
    language,
    license_scan,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    text_likelihood,
    vector_search,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "!!! ...", "word", "word", "É́ ß 漢字 \U0001f600", "long " * 30_000]


def prose(seed: int, n: int) -> str:
    """Invented words with a skewed distribution."""
    r = random.Random(seed)
    return " ".join(f"w{int(r.paretovariate(0.6)) % 4000}" for _ in range(n))


SOUNDS = {"aa": "the ing tion ed of and", "bb": "der ung keit sch ein und", "cc": "que eau ment les des oui"}


def spoken(lang: str, seed: int, n: int) -> str:
    """Invented words from the sounds of an invented language."""
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SOUNDS[lang].split(), k=r.randint(1, 3))) for _ in range(n))


def collected(table, key="doc_id"):
    return {r[key]: r for r in table.collect()}


def test_packing_is_gapless_and_keeps_every_id(rows):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    texts = ODD + [prose(i, 20 * i) for i in range(60)] + ["It's odd: don't,stop. 12,5 <|endoftext|> a b"]
    pieces = packing.token_pieces(rows(texts), definition, capacity=256)
    placed = packing.pack_pieces(pieces, capacity=256).toPandas()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = placed[placed.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [256 * k for k in range(len(own))]
        assert (own.length[:-1] == 256).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256


def test_sum_of_squares_needs_hardly_more_than_the_least_sequences():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    _, _, made = packing.sequences_of(lengths)
    long = np.sort(lengths)[::-1]
    gaps, best_fit = np.zeros(2049, int), 0
    for size in long:  # best fit, longest first
        fitting = np.flatnonzero(gaps[size:2048])
        gap = size + fitting[0] if len(fitting) else 2048
        best_fit += gap == 2048
        gaps[gap] -= gap < 2048
        gaps[gap - size] += gap > size
    assert made <= best_fit * 1.002


def linked_groups(texts):
    """Set size, smallest reachable index and whether it is the text's own, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        k = min(3, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    component = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((component[i], component[j]))
            component = [a if c == b else c for c in component]
    return {i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component))}


def changed_copy(words, n, seed, word="x"):
    copy = list(words)
    for at in random.Random(seed).sample(range(len(words)), n):
        copy[at] = f"{word}{seed}"
    return copy


def test_near_duplicates_equal_brute_force(rows):
    base = prose(1, 300).split()
    texts = ODD + [" ".join(base), " ".join(base).upper().replace(" ", "\n")]
    texts += [" ".join(changed_copy(base, i % 12, i)) for i in range(40)]
    texts += [prose(50 + i, 100) for i in range(20)] + ["two words", "two words"]
    found = collected(near_duplicates.near_duplicates(rows(texts), words=3, percent=85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == linked_groups(texts)


@pytest.mark.parametrize("changes", [5, 6])
def test_no_link_is_lost_among_pages_of_one_template(rows, monkeypatch, changes):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 50)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    template = prose(3, 300).split()
    pages = [changed_copy(template, changes, i) for i in range(150)]
    twins = [changed_copy(page, 3, i, "y") for i, page in enumerate(pages)]
    texts = [" ".join(x) for x in pages + twins]
    found = collected(near_duplicates.near_duplicates(rows(texts), words=3, percent=85))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == linked_groups(texts)


def test_components_of_chains_stars_and_repeated_edges(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)] + [(101, 100), (100, 100)]
    table = spark.createDataFrame(chain + star, "u long, v long")
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert components.connected_components(table.limit(0)).count() == 0


def test_languages_are_told_and_doubtful_texts_rejected(spark, rows):
    labelled = [(i, spoken(lang, i, 200), lang) for i, lang in enumerate(list(SOUNDS) * 30)] + [(900, None, "aa"), (901, "x", None)]
    model = language.fit(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    held_out = [(lang, spoken(lang, 1000 + n, n)) for lang in SOUNDS for n in (4, 20, 500, 5000)]
    found = collected(language.predict(rows([t for _, t in held_out] + ODD), model))
    assert [found[i].lang_pred for i in range(len(held_out))] == [lang for lang, _ in held_out]
    assert [found[len(held_out) + i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.predict(rows(ODD), nothing).collect()} == {"und"}
    table = rows([t for _, t in held_out] + ODD[:4])
    kept = language.keep_recognised(table, model)
    assert kept.columns == table.columns and kept.count() == len(held_out)


def test_personal_data_equals_whole_text_patterns():
    def expected(text: str) -> list[tuple[str, int, int]]:
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        out += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
        for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or personal_data.passes_luhn(digits)):
                    out.append((kind, *m.span()))
        return out

    r = random.Random(3)
    for _ in range(20_000):  # made-up strings of the characters that matter
        text = "".join(r.choices("a@..+1234567890-  (b%\né", k=r.randint(0, 60)))
        assert [s for s in personal_data.find(text) if s[0] in personal_data.BASE_KINDS] == expected(text), text


def test_redaction_replaces_only_personal_data(rows):
    # names, numbers and addresses are made up for the test
    text = "IBAN: DE00 1234 5678 9012 3456 00, ask me.too@mail.example or +1 (555) 010-9999."
    table = rows([text, *ODD])
    found = collected(personal_data.redact(table))
    assert found[0].text == "IBAN: <ACCOUNT>, ask <EMAIL> or <PHONE>."
    assert [found[1 + i].text for i in range(len(ODD))] == ODD
    assert personal_data.redact(table).columns == table.columns


def test_identifiers_are_found_in_any_case():
    # all numbers are made up for the test
    numbers = {
        "Social Security Number: ": "123-45-6789",
        "Tax ID: ": "12-3456789",
        "Account Number: ": "12345678",
        "Passport No: ": "X1234567",
        "PASSPORT NO. ": "X1234567",
        "passport no": "12345678",
        "É National Id Is ": "99 88 77",
        "IBAN ": "NO00 1234 5678 901",
    }
    for cue, number in numbers.items():
        assert personal_data.redacted(f"{cue}{number}, and so on") == f"{cue}<ACCOUNT>, and so on"


def test_vector_search_equals_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = r.integers(-900, 900, (2500, 12))
    vectors[7] = vectors[9] = vectors[11]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, terms array<long>")
    found = vector_search.top_k(table, F.col("vec_id") % 100 == 0).collect()
    expected = []
    for q in range(0, 2500, 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(2500), -scores)) if i != q][:10]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert vector_search.top_k(table.where("vec_id in (0, 3)"), F.col("vec_id") % 100 == 0).count() == 1


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="menu"><a href=x>One</a></div>
<div class="cookie-notice">We use cookies, many of them.</div><div class="content"><h2>Caf&eacute; &lt;3</h2><p>First <b>para</b>graph,
 with text. 2 < 3<p>Second one; it goes on.<ul><li>item a<li>item b</ul><form><p>Name<input></form><div class="comments"><p>Nice, thanks!</p></div></div>
<aside>Related</aside><footer>&copy; me</footer><script>var a="<p>no</p>"</script></body></html><p unfinished"""


def test_main_text_leaves_out_everything_around_it(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "only text"), (5, "x", "<" * 5000)]
    found = collected(html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert found[1].text == "Café <3\nFirst paragraph, with text. 2 < 3\nSecond one; it goes on.\nitem a\nitem b"
    assert [found[i].text for i in (2, 3, 4)] == ["", "", "only text"]


def test_main_text_keeps_short_blocks_of_the_article():
    long = ["A sentence, with a comma; and more: " * 4 + f"end {i}." for i in range(5)]
    items = [f"short item {i}" for i in range(30)]
    inner = "<h2>Head</h2>" + "".join(f"<p>{p}</p>" for p in long) + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul><table><tr><td>1<td>2</table>"
    expected = "\n".join(["Head", *long, *items, "1", "2"])
    menu = "<div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div>"
    assert html_text.main_text(f"<body>{menu}<article>{inner}</article>") == expected
    assert html_text.main_text(f"<body>{menu}<div><div>{inner}</div></div>") == expected


def test_main_text_keeps_a_story_beside_an_article_element():
    story = [f"The story goes on, and on; part {i}." for i in range(20)]
    teaser = "Read this one too, it is good. " * 9
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in story)}</div><article><p>{teaser}</p></article>"
    assert html_text.main_text(page) == "\n".join([*story, teaser.strip()])


def test_word_likelihood_sums_all_segmentations():
    pieces = {bytes([i]): math.log(0.001) for i in range(256)} | {b" ": math.log(0.2), b"a": math.log(0.3), b"b": math.log(0.1), b" a": math.log(0.1), b"ab": math.log(0.2)}
    model = text_likelihood.PieceModel(pieces, 0.0)
    assert model.word(b"ab") == pytest.approx(math.log(0.2 * 0.3 * 0.1 + 0.1 * 0.1 + 0.2 * 0.2))
    assert model.word(b"z" * 5000) == pytest.approx(math.log(0.2) + 5000 * math.log(0.001))


def test_text_scores_count_all_training_words(rows):
    texts = ODD + [prose(i, 200) for i in range(30)]
    vocabulary = {bytes([i]): i for i in range(256)} | {b" w": 256, b"w1": 257}
    found = collected(text_likelihood.score_texts(rows(texts), F.col("doc_id") % 3 != 0, vocabulary))
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    training = [w for i, own in enumerate(words) if i % 3 for w in own]
    count = {w: training.count(w) for w in set(itertools.chain(*words))}
    bottom = len(training) + len(set(training)) + 1
    for i, own in enumerate(words):
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), len(training))
        assert found[i].n_known == sum(count[w] > 0 for w in own)
        assert found[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / bottom) for w in own))
        assert found[i].score < 0


def test_benchmark_hits_equal_brute_force(spark, rows):
    items = [(1, prose(1, 25)), (2, "short Item"), (2, prose(2, 10)), (3, None), (4, "..."), (None, prose(3, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ODD + [prose(9, 30) + "; " + prose(1, 25).upper().replace(" ", " -- ") + " end", "a short, item!", prose(2, 9), "x " + prose(3, 12), prose(2, 10) + " " + prose(2, 10)]
    found = collected(decontamination.benchmark_hits(rows(texts), benchmark))
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).update([str(item)] if item else [])
    for i, text in enumerate(texts):
        words, hit, names = WORD.findall((text or "").lower()), set(), set()
        for at, (window, ids) in itertools.product(range(len(words) if len(words) < 1000 else 0), windows.items()):
            if tuple(words[at : at + len(window)]) == window:
                hit |= set(range(at, at + len(window)))
                names |= ids
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hit), sorted(names)), i
        assert sum(len(WORD.findall(text[p.start : p.end])) for p in found[i].passages) == len(hit)


def test_repeated_passages_cover_shared_runs(rows):
    shared, common = prose(1, 80), prose(2, 55)
    texts = [f"{prose(10, 39)} a {shared} b {prose(11, 30)}", f"{prose(12, 70)} {shared.upper()}", prose(13, 400), prose(14, 49), prose(14, 49), *ODD]
    texts += [f"{prose(100 + i, 59)} a{i} {common} b{i} {prose(200 + i, 19)}" for i in range(30)] + [f"{prose(3, 60)} {prose(3, 60)}"]
    found = repeated_passages.repeated_passages(rows(texts)).toPandas()
    assert set(found.doc_id) == {0, 1, *range(13, 43)}
    first = found[found.doc_id == 0].iloc[0]
    assert (first.start_word, first.end_word, first.other_id) == (40, 120, 1)
    assert (found[found.doc_id > 1].end_word - found[found.doc_id > 1].start_word == 55).all()


def test_repeated_passages_are_found_around_a_common_core(rows):
    core = prose(5, 49)  # one word short of a passage, in every document
    texts = [f"{prose(300 + i, 60)} a{i} {core} b{i} {prose(400 + i, 60)}" for i in range(12)]
    for k in range(1, 11):  # two documents each share some words before the core too
        for half in (0, 1):
            texts.append(f"{prose(500 + 2 * k + half, 60)} c{k}{half} {' '.join(f's{k}x{j}' for j in range(k))} {core} d{k}{half} {prose(700 + 2 * k + half, 60)}")
    found = repeated_passages.repeated_passages(rows(texts)).toPandas()
    assert {(r.doc_id, r.start_word, r.end_word, r.other_id) for r in found.itertuples()} == {
        (12 + 2 * (k - 1) + half, 61, 61 + k + 49, 12 + 2 * (k - 1) + 1 - half) for k in range(1, 11) for half in (0, 1)
    }


def test_repeated_passages_cover_every_repeated_window(rows):
    r = random.Random(8)
    parts = [prose(800 + i, 30).split() for i in range(9)]
    texts = [" ".join(w for _ in range(8) for w in r.choice(parts)[r.randint(0, 9) :]) for _ in range(40)]
    where: dict[tuple, set] = {}
    words = [t.split() for t in texts]
    for i, own in enumerate(words):
        for at in range(len(own) - 49):
            where.setdefault(tuple(own[at : at + 50]), set()).add(i)
    expected = {(i, k) for i, own in enumerate(words) for at in range(len(own) - 49) if len(where[tuple(own[at : at + 50])]) > 1 for k in range(at, at + 50)}
    found = repeated_passages.repeated_passages(rows(texts)).collect()
    assert expected and {(f.doc_id, k) for f in found for k in range(f.start_word, f.end_word)} == expected


def test_license_labels(rows):
    texts = ["Licensed under CC BY-NC 4.0.", "GNU General Public License, version 3. All rights reserved", "cc by cc by", "The MIT License", "license to chill", *ODD]
    found = collected(license_scan.license_labels(rows(texts)))
    assert [found[i].labels for i in range(5)] == [["cc-by", "cc-by-nc-4.0"], ["gpl", "gpl-3.0", "reserved"], ["cc-by"], ["mit"], []]
    assert [(found[i].n_phrases, found[i].first_word, found[i].last_word) for i in range(4)] == [(1, 2, 2), (2, 1, 6), (2, 0, 2), (0, None, None)]
    assert [found[5 + i].n_words for i in range(len(ODD))] == [len(WORD.findall((t or "").lower())) for t in ODD]
    assert len(license_scan.rules()) > 200


def test_common_license_statements(rows):
    names = ["MIT", "MIT-0", "ISC", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "0BSD", "Unlicense", "Zlib", "WTFPL", "Apache-2.0", "MPL-2.0"]
    texts = {f"// SPDX-License-Identifier: {x}\nint x;": x.lower() for x in names}
    texts |= {"BSD 3-Clause License": "bsd-3-clause", "the BSD 2-Clause \"Simplified\" License": "bsd-2-clause", "3-clause BSD license": "bsd-3-clause"}
    found = collected(license_scan.license_labels(rows(list(texts))))
    assert [found[i].labels for i in range(len(texts))] == [[x] for x in texts.values()]


def test_near_duplicates_are_dropped_whatever_their_ids(spark):
    import corpus_pipeline

    a, b, c, d = (prose(900 + i, 80) for i in range(4))
    documents = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (3, d), (None, d)]
    table = spark.createDataFrame(documents, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (5, c), (3, d)], key=str)


def test_empty_tables_and_pipeline_stages(spark, rows, tmp_path):
    import corpus_pipeline

    empty = rows(["x"]).where("false")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.repeated_passages(empty).count() == 0
    assert license_scan.license_labels(empty).count() == 0
    assert text_likelihood.score_texts(empty, F.lit(True), {bytes([i]): i for i in range(256)}).count() == 0
    question = spoken("aa", 77, 15)
    texts = [spoken("aa", 1, 120)] * 3 + [spoken("ab"[i % 2] * 2, i, 120) for i in range(2, 9)] + [f"{spoken('aa', 50, 90)} {question}", None, "..."]
    documents = [(i, t, "aa" if i < 4 or i % 2 or i > 9 else "bb", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == {0, *range(3, 10)}
