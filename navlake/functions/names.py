"""Fund-name folding and the typo- and order-tolerant similarity score.

Folding: compatibility-decompose (NFKD), drop every non-ASCII character,
upper-case, turn every character other than ``A-Z`` and ``0-9`` into a space,
collapse runs of spaces and trim.

NFKD followed by dropping non-ASCII works character by character: the result
for a string is the concatenation of the ASCII part of each character's
decomposition (canonical reordering only moves combining marks, which are
dropped). So the fold is a per-character substitution, which Spark expresses
natively with ``translate`` plus a map lookup for the rare characters that
expand to several ASCII characters. The
substitution table is generated from :mod:`unicodedata` by that rule, not
written out by hand.

Score of a folded query ``q`` against a folded name ``n`` (0 to 100):

- ``e(a, b) = 1 - levenshtein(a, b) / max(len(a), len(b))``
- ``s = e`` of the two strings with their words sorted and re-joined by single spaces
- ``t = |shared distinct 3-character substrings| / min(count of each)``, 0 if either has none
- ``score = 100 * max(e(q, n), 0.95 * s, 0.9 * t)``
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from navlake.functions.expressions import col_

#: Weights of the word-order-free and the trigram terms of the score.
SORTED_WORDS_WEIGHT = 0.95
TRIGRAM_WEIGHT = 0.9


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(translate source, translate target, ((character, expansion), ...)).

    Characters of the Basic Multilingual Plane whose decomposition keeps one
    ASCII character go to ``translate``; the others (several ASCII characters,
    or outside that plane) to a lookup map.
    """
    single_src: list[str] = []
    single_dst: list[str] = []
    expansions: list[tuple[str, str]] = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        if decomposed == ch:
            continue
        ascii_part = "".join(c for c in decomposed if ord(c) < 128)
        if not ascii_part:
            continue
        if len(ascii_part) == 1 and cp <= 0xFFFF:
            single_src.append(ch)
            single_dst.append(ascii_part)
        else:
            expansions.append((ch, ascii_part))
    return "".join(single_src), "".join(single_dst), tuple(expansions)


def _expand(s: Column, expansions: tuple[tuple[str, str], ...]) -> Column:
    """Replace each listed character by its expansion: split into code points, look up, re-join."""
    lookup = F.create_map(*[F.lit(x) for pair in expansions for x in pair])
    chars = F.regexp_extract_all(s, F.lit("(?s)."), 0)
    return F.array_join(F.transform(chars, lambda c: F.coalesce(F.element_at(lookup, c), c)), "")


def fold_name(c: Column | str) -> Column:
    """Accent-, case- and punctuation-insensitive form of a name or a search text."""
    src, dst, expansions = _fold_tables()
    s = F.translate(col_(c), src, dst)
    if expansions:
        # few texts still hold other characters; looking for each expansion by itself would cost more than all the rest
        s = F.when(s.rlike(r"[^\x00-\x7F]"), _expand(s, expansions)).otherwise(s)
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    s = F.upper(s)
    s = F.regexp_replace(s, r"[^A-Z0-9]+", " ")
    return F.trim(s)


def sorted_words(c: Column | str) -> Column:
    """The words of a folded string in binary order, joined by single spaces."""
    return F.array_join(F.array_sort(F.split(col_(c), " ")), " ")


def trigrams(c: Column | str) -> Column:
    """Distinct 3-character substrings (spaces included); empty below 3 characters.

    One regular expression with a capturing look-ahead yields every
    overlapping substring in a single pass over the text.
    """
    return F.array_distinct(F.regexp_extract_all(col_(c), F.lit("(?s)(?=(.{3}))"), 1))


def edit_similarity(a: Column | str, b: Column | str) -> Column:
    """``1 - levenshtein / longer length``; 1 for two empty strings."""
    a, b = col_(a), col_(b)
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, F.lit(1.0)).otherwise(
        F.lit(1.0) - F.levenshtein(a, b).cast("double") / longer.cast("double"))


def trigram_overlap(tq: Column | str, tn: Column | str) -> Column:
    """Shared distinct trigrams over the smaller trigram count, 0 if either has none."""
    tq, tn = col_(tq), col_(tn)
    smaller = F.least(F.size(tq), F.size(tn))
    return F.when(smaller > 0, F.size(F.array_intersect(tq, tn)).cast("double") / smaller.cast("double")) \
        .otherwise(F.lit(0.0))


def name_similarity(q: Column | str, n: Column | str,
                    q_sorted: Column | str | None = None, n_sorted: Column | str | None = None,
                    q_trigrams: Column | str | None = None, n_trigrams: Column | str | None = None) -> Column:
    """Score from 0 to 100 of folded ``q`` against folded ``n``.

    The sorted-word forms and trigram sets may be passed in precomputed, so a
    join computes them once per distinct text instead of once per pair.
    """
    q, n = col_(q), col_(n)
    qs = col_(q_sorted) if q_sorted is not None else sorted_words(q)
    ns = col_(n_sorted) if n_sorted is not None else sorted_words(n)
    qt = col_(q_trigrams) if q_trigrams is not None else trigrams(q)
    nt = col_(n_trigrams) if n_trigrams is not None else trigrams(n)
    return F.lit(100.0) * F.greatest(
        edit_similarity(q, n),
        F.lit(SORTED_WORDS_WEIGHT) * edit_similarity(qs, ns),
        F.lit(TRIGRAM_WEIGHT) * trigram_overlap(qt, nt),
    )
