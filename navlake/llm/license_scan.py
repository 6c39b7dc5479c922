"""Recognise license statements with ordered signature rules, in DataFrame functions only.

A text is reduced to lower-case words of letters and digits, one space apart.
Documents without any keyword of a license are done after that. In the others,
each rule whose own keyword occurs is tried as a regular expression, from the
most specific to the most general. A rule that matches claims its passages: they
are taken out of the text, so that no later rule can match inside them. A full
statement thus suppresses the shorter ones that it contains.

A null or wordless text has no labels. Each row is judged by its text alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A signature: its label, a word that the text must have, a pattern over words, and how sure a match is."""

    label: str
    keyword: str
    pattern: str
    certainty: float


#: Phrases that are always reported, whatever the rules make of them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses with numbered versions: label, keyword, name in words, versions.
_VERSIONED = [
    ("agpl", "affero", "(?:gnu )?affero general public license", ("1.0", "3.0")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", ("2.1", "3.0")),
    ("lgpl", "library", "(?:gnu )?library general public license", ("2.0",)),
    ("gfdl", "documentation", "(?:gnu )?free documentation license", ("1.1", "1.2", "1.3")),
    ("gpl", "general", "(?:gnu )?general public license", ("1.0", "2.0", "3.0")),
    ("apache", "apache", "apache (?:software )?license", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla", "mozilla public license", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public license", ("1.0", "2.0")),
    ("cddl", "distribution", "common development and distribution license", ("1.0", "1.1")),
    ("eupl", "european", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("artistic", "artistic", "artistic license", ("1.0", "2.0")),
    ("bsl", "boost", "boost software license", ("1.0",)),
    ("osl", "open", "open software license", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", "academic free license", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("cpl", "common", "common public license", ("1.0",)),
    ("zpl", "zope", "zope public license", ("1.1", "2.0", "2.1")),
    ("ofl", "font", "(?:sil )?open font license", ("1.0", "1.1")),
    ("odbl", "database", "open database license", ("1.0",)),
    ("psf", "python", "python software foundation license", ("2.0",)),
    ("busl", "business", "business source license", ("1.0", "1.1")),
]

#: Licenses without versions: label, keyword, pattern, certainty.
_PLAIN = [
    ("mit", "mit", "(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit license", 1.0),
    ("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 1.0),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 1.0),
    ("zlib", "warranty", "provided as is without any express or implied warranty", 0.8),
    ("wtfpl", "want", "do what the fuck you want to public license", 1.0),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.9),
    ("mit", "mit", "mit license", 0.8),
    ("isc", "isc", "isc license", 0.8),
    ("bsd-2-clause", "bsd", "(?:(?:2 clause|simplified) bsd license|bsd 2 clause(?: simplified)?(?: license)?)", 0.9),
    ("bsd-3-clause", "bsd", "(?:(?:3 clause|new|modified|revised) bsd license|bsd 3 clause(?: new or revised)?(?: license)?)", 0.9),
    ("bsd-4-clause", "bsd", "(?:(?:4 clause|original) bsd license|bsd 4 clause(?: original or old)?(?: license)?)", 0.9),
    ("bsd", "bsd", "bsd license", 0.8),
    ("zlib", "zlib", "zlib license", 0.8),
    ("proprietary", "confidential", "proprietary and confidential", 0.7),
    ("reserved", "rights", "(?:all|some) rights reserved", 0.7),
]

#: SPDX identifiers without versions, in words, and their labels.
_IDENTIFIERS = {
    "mit": "mit",
    "mit 0": "mit-0",
    "isc": "isc",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "bsd 4 clause": "bsd-4-clause",
    "0bsd": "0bsd",
    "unlicense": "unlicense",
    "zlib": "zlib",
    "wtfpl": "wtfpl",
}

#: The elements of a Creative Commons license in short and in words.
_COMMONS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
_COMMONS_KINDS = ("by-nc-sa", "by-nc-nd", "by-sa", "by-nd", "by-nc", "by")
_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _number(version: str) -> str:
    """A version as it reads in words; a final zero may be missing."""
    major, minor = version.split(".")
    return f"v?{major}(?: 0)?(?! [0-9] )" if minor == "0" else f"v?{major} {minor}"


def rules() -> list[Rule]:
    """All signatures, the most specific first."""
    identifiers, numbered, general = [], [], []
    for label, keyword, name, versions in _VERSIONED:
        for version in versions:
            full = f"{label}-{version}"
            identifiers.append(Rule(full, "spdx", f"spdx license identifier {label} {_number(version)}(?: only| or later)?", 1.0))
            numbered.append(Rule(full, keyword, f"{name} (?:as published by the free software foundation )?(?:either )?(?:version )?{_number(version)}", 1.0))
        general.append(Rule(label, keyword, name, 0.8))
    for kind in _COMMONS_KINDS:
        short, words = kind.replace("-", " "), " ".join(_COMMONS[x] for x in kind.split("-"))
        for version in _COMMONS_VERSIONS:
            full = f"cc-{kind}-{version}"
            identifiers.append(Rule(full, "spdx", f"spdx license identifier cc {short} {_number(version)}", 1.0))
            numbered.append(Rule(full, "cc", f"cc {short} {_number(version)}", 1.0))
            numbered.append(Rule(full, "commons", f"creative commons {words} {_number(version)}", 1.0))
            numbered.append(Rule(full, "commons", f"creative commons {words} (?:international |unported |generic )?(?:public )?license (?:version )?{_number(version)}", 1.0))
        general.append(Rule(f"cc-{kind}", "commons", f"creative commons {words}", 0.9))
        general.append(Rule(f"cc-{kind}", "cc", f"cc {short}", 0.8))
    for words in sorted(_IDENTIFIERS, key=len, reverse=True):  # "mit 0" before "mit"
        identifiers.append(Rule(_IDENTIFIERS[words], "spdx", f"spdx license identifier {words}", 1.0))
    general.append(Rule("cc0", "cc0", "cc0", 0.9))
    return [*identifiers, *numbered, *(Rule(*x) for x in _PLAIN), *general]


def plain_line(text: Column) -> Column:
    """Lower-case words of letters and digits, with a space before and behind each."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _spaces(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def _claimed(line: Column) -> Column:
    """Labels of the rules that match, and the best certainty."""
    table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(f" {r.keyword} ").alias("keyword"), F.lit(f" {r.pattern}(?= )").alias("pattern"), F.lit(r.certainty).alias("certainty")) for r in rules()))
    start = F.struct(line.alias("line"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def tried(state: Column, rule: Column) -> Column:
        matched = F.struct(
            F.regexp_replace(state["line"], rule["pattern"], F.lit(" |")).alias("line"),
            F.array_append(state["labels"], rule["label"]).alias("labels"),
            F.greatest(state["score"], rule["certainty"]).alias("score"),
        )
        return F.when(F.contains(state["line"], rule["keyword"]) & F.regexp_like(state["line"], rule["pattern"]), matched).otherwise(state)

    present = F.filter(table, lambda r: F.contains(line, r["keyword"]))
    return F.aggregate(present, start, tried)


def license_labels(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_phrases, first_word, last_word, phrase_labels, labels and score of every document.

    The phrase columns count the places of PHRASES and give the smallest and
    largest word where one starts (from 0); ``labels`` also has those of the
    rules, and ``score`` is the certainty of the best match.
    """
    places = f" (?:{'|'.join(PHRASES)})(?= )"
    hinted = F.regexp_like("line", F.lit(r" (?:licen[cs]e[ds]?|rights|permission|cc|cc0|commons|domain|redistribution|proprietary|warranty|unencumbered) "))
    lines = documents.select("doc_id", plain_line(F.col("text")).alias("line"))
    lines = lines.select("doc_id", "line", F.when(F.length("line") > 2, _spaces(F.col("line")) - 1).otherwise(0).cast("long").alias("n_words"), hinted.alias("hinted"))
    found = lines.select(
        "doc_id",
        "n_words",
        F.when(F.col("hinted"), F.split("line", places)).alias("parts"),
        F.when(F.col("hinted"), F.regexp_extract_all("line", F.lit(places), 0)).alias("phrases"),
        F.when(F.col("hinted"), _claimed(F.col("line"))).alias("claimed"),
    )
    n = F.greatest(F.coalesce(F.size("phrases"), F.lit(0)), F.lit(0)).cast("long")
    last = F.col("n_words") - (_spaces(F.element_at("parts", -1)) - 1) - _spaces(F.element_at("phrases", -1))
    named = F.coalesce(F.transform("phrases", lambda p: F.element_at(F.create_map(*(F.lit(x) for k, v in PHRASES.items() for x in (f" {k}", v))), p)), F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        n.alias("n_phrases"),
        F.when(n > 0, _spaces(F.col("parts")[0]).cast("long")).alias("first_word"),
        F.when(n > 0, last.cast("long")).alias("last_word"),
        F.array_sort(F.array_distinct(named)).alias("phrase_labels"),
        F.array_sort(F.array_union(named, F.coalesce(F.col("claimed.labels"), F.array().cast("array<string>")))).alias("labels"),
        F.coalesce(F.greatest("claimed.score", F.when(n > 0, 0.5)), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = license_labels(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
