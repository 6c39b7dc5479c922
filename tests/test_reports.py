"""Reports over periods on a small hand-made store, and which landed tables a job reads."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from navlake.operators.search import top_matches, top_matches_blocked
from navlake.plans import jobs, reports
from navlake.plans.api import REQUEST_SCHEMA
from navlake.plans.store import FUNDS_SCHEMA, INDEX_SCHEMA, QUOTES_SCHEMA, RATES_SCHEMA, Store

D = dt.date
DAYS = [D(2020, 1, 30), D(2020, 1, 31), D(2020, 2, 3), D(2020, 2, 4)]


@pytest.fixture()
def store(spark, scratch):
    store = Store(spark, scratch)
    quotas = {"A": [10.0, 11.0, 12.1, 12.1], "B": [10.0, None, 5.0, 10.0], "LATE": [None, None, 1.0, 2.0]}
    quotes = [(f, d, q, d.year * 100 + d.month) for f, values in quotas.items() for d, q in zip(DAYS, values)]
    store.replace_table("funds", spark.createDataFrame([(f, f, "X", None, 0.0, 0.0) for f in quotas], FUNDS_SCHEMA), FUNDS_SCHEMA)
    store.replace_months(spark.createDataFrame(quotes, QUOTES_SCHEMA))
    store.replace_table("rates", spark.createDataFrame([("cdi", d, 5.0, 1.001) for d in DAYS], RATES_SCHEMA), RATES_SCHEMA)
    store.replace_table("index_prices", spark.createDataFrame([], INDEX_SCHEMA), INDEX_SCHEMA)
    return store


def _request(spark, ids, start, end, benchmark):
    return spark.createDataFrame([(1, ids, start, end, benchmark, False, dt.datetime(2021, 1, 1))], REQUEST_SCHEMA)


def test_fund_against_another_fund_over_a_period(spark, store):
    request = _request(spark, ["A", "A", "none"], D(2020, 1, 31), D(2020, 2, 3), "B")
    rows = reports.fund_performance_window(store, request).orderBy("date").collect()
    assert [(r.fund_id, r.date) for r in rows] == [("A", DAYS[1]), ("A", DAYS[2])]
    assert [r.acc_return_pct for r in rows] == pytest.approx([10.0, 21.0])
    assert [r.bench_acc_pct for r in rows] == pytest.approx([0.0, -50.0])
    assert [r.above for r in rows] == [True, True]
    assert [r.month_pct for r in rows] == pytest.approx([10.0, 10.0])
    assert [r.ytd_pct for r in rows] == pytest.approx([21.0, 21.0])


def test_request_table_covers_the_period_only(spark, store):
    request = _request(spark, ["A", "B"], D(2020, 1, 31), None, "B")
    rows = {r.series_id: r for r in reports.request_performance_table(store, request).collect()}
    assert set(rows) == {"A", "B"}
    assert (rows["A"].m01, rows["A"].m02, rows["A"].ytd) == pytest.approx((10.0, 10.0, 21.0))
    assert rows["A"].m03 is None and rows["B"].ytd == pytest.approx(0.0, abs=1e-9)


def test_ranking_needs_a_quota_when_the_period_begins(spark, store):
    later = [(f, D(2020, 3, 4), q, 202003) for f, q in [("A", 13.0), ("B", 9.0), ("LATE", 9.0)]]
    store.replace_months(spark.createDataFrame(later, QUOTES_SCHEMA))
    # one month before 4 March begins on 5 February, two months before on 5 January
    rows = reports.class_ranking(store, (1, 2)).collect()
    assert {r.fund_id for r in rows if r.months == 1} == {"A", "B", "LATE"}
    assert [r for r in rows if r.months == 2] == []


def test_later_runs_keep_stored_rates(spark):
    day = dt.datetime(2020, 1, 2)
    listings = spark.createDataFrame([(day,), (day + dt.timedelta(1),), (day + dt.timedelta(2),)], "fetched_at timestamp_ntz")
    files = spark.createDataFrame([("20200102.txt", day, "000000440"), ("20200103.txt", day, "000000450")],
                                  "file_name string, landed_at timestamp_ntz, content string")
    names = spark.createDataFrame([("20200102.txt", day), ("20200103.txt", day + dt.timedelta(1))],
                                  "file_name string, fetched_at timestamp_ntz")
    rows = reports.rates_by_fetch(listings, files, names).collect()
    assert sorted((r.fetched_at.day, r.date.day) for r in rows) == [(2, 2), (3, 2), (3, 3), (4, 2), (4, 3)]


def test_blocked_search_scores_short_and_common_texts(spark):
    names = spark.createDataFrame([(f"{w} FUNDO",) for w in ("ALFA", "BETA", "GAMA")] + [("XP",)], "name string")
    queries = spark.createDataFrame([(1, "xp"), (2, "fundo"), (3, "beta fundo")], "query_id long, text string")
    exact = {(r.query_id, r.rank): r for r in top_matches(queries, names, 1).collect()}
    assert {(r.query_id, r.rank): r for r in top_matches_blocked(queries, names, 1).collect()} == exact


def test_jobs_load_only_what_they_read_and_see_new_files(spark, data_dir, tmp_path):
    folder = tmp_path / "landed"
    for name in ("listings", "fund_register", "rate_files", "name_queries"):  # no quote lines at all
        source = f"{data_dir}/sf0.001/{name}.parquet"
        spark.read.parquet(source).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.find_funds_job(spark, str(folder)).count() > 0
    before = jobs.refresh_rates_job(spark, str(folder)).count()
    assert before > 0
    only = spark.read.parquet(f"{data_dir}/sf0.001/rate_files.parquet").limit(0)
    only.write.mode("overwrite").parquet(f"{folder}/rate_files.parquet")
    assert jobs.refresh_rates_job(spark, str(folder)).count() == 0
