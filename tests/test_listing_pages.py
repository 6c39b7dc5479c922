"""Choice of the newest listing page, and character references in pages."""

from __future__ import annotations

import datetime as dt

from navlake.sources.listings import listing_manifest, newest_listing

# directory pages made up for the tests
ROW = "<tr><td><a>inf_cadastral_fi_{}.csv</a></td><td>{}</td></tr>"


def listings(spark, bodies):
    rows = [(i, "register", "u", dt.datetime(2020, 1, 1 + i), f"<table>{body}</table>") for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "listing_id long, source string, base_url string, fetched_at timestamp_ntz, body string")


def test_numeric_character_references_are_decoded(spark):
    times = ["2020&#45;01&#x2D;05 10&#58;30", "2020-01-05 10:30", "2020&amp;#45;01-05 10:30"]
    found = listing_manifest(listings(spark, [ROW.format("20200105", t) for t in times])).orderBy("listing_id").collect()
    stamp = dt.datetime(2020, 1, 5, 10, 30)
    assert [r.listed_at for r in found] == [stamp, stamp, None]


def test_an_empty_newest_page_is_not_replaced_by_an_older_one(spark):
    pages = listings(spark, [ROW.format("20200105", "2020-01-05 10:30"), ""])
    manifest = listing_manifest(pages)
    assert newest_listing(manifest, pages, "register").count() == 0
    assert newest_listing(manifest, pages.where("listing_id = 0"), "register").count() == 1
