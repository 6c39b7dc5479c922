"""Worked two-fund example: returns, growth of one unit, periods, scorecard, curves, correlations.

Fund A, fund B and the reference rate on a few days around the turn of 2019
(2020-01-04 is a Saturday, off the rate's calendar). Expected values were
worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from navlake.functions.expressions import annual_pct_from_raw, daily_factor_from_annual
from navlake.plans import analytics as an
from navlake.plans.store import Store

D = dt.date
RATE_DAYS = [(D(2019, 12, 27), 440), (D(2019, 12, 30), 440), (D(2020, 1, 2), 440), (D(2020, 1, 3), 440),
             (D(2020, 1, 6), 440), (D(2020, 2, 3), 415)]
FUND_A = [(D(2019, 12, 27), 100.0), (D(2019, 12, 30), 110.0), (D(2020, 1, 2), 99.0), (D(2020, 1, 3), 99.0),
          (D(2020, 1, 6), 108.9), (D(2020, 2, 3), 119.79)]
FUND_B = [(D(2020, 1, 2), 50.0), (D(2020, 1, 3), 51.0), (D(2020, 1, 4), 56.1), (D(2020, 2, 3), 53.295)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    from navlake.session import new_work_path

    st = Store(spark, new_work_path(spark, "golden"))
    st.create_tables()
    st.replace_funds(spark.createDataFrame(
        [("A", "ALFA UM FIA", "x", "y", 0.0, 0.0), ("B", "BETA RENDA", "x", "y", 0.0, 0.0)],
        "fund_id string, name string, fund_class string, target_index string, "
        "performance_fee double, admin_fee double"))
    rows = [("A", d, q) for d, q in FUND_A] + [("B", d, q) for d, q in FUND_B]
    quotes = spark.createDataFrame(rows, "fund_id string, date date, quota double") \
        .withColumn("ym", (F.year("date") * 100 + F.month("date")).cast("int"))
    st.replace_months(quotes)
    raw = spark.createDataFrame(RATE_DAYS, "date date, raw long")
    annual = annual_pct_from_raw("raw")
    st.append_rates(raw.select(F.lit("cdi").alias("series_id"), "date", annual.alias("annual_pct"),
                               daily_factor_from_annual(annual).alias("factor")))
    st.write_index_prices(spark.createDataFrame([], "series_id string, date date, adj_close double"))
    return st


def _requests(spark, best: bool, end=None):
    return spark.createDataFrame(
        [(1, ["A", "B"], None, end, "cdi", best, dt.datetime(2021, 1, 1))],
        "request_id long, fund_ids array<string>, start_date date, end_date date, benchmark string, "
        "best_start_date boolean, requested_at timestamp_ntz")


def test_nav_includes_first_day_and_lookback(store):
    allr = {(r.series_id, r.date): r for r in an.series_returns_all(store).collect()}
    assert [round(allr[("A", d)].nav, 6) for d, _ in FUND_A] == [1, 1.1, 0.99, 0.99, 1.089, 1.1979]
    assert allr[("cdi", D(2019, 12, 27))].nav == pytest.approx(1.000171, abs=1e-6)
    assert allr[("cdi", D(2020, 2, 3))].nav == pytest.approx(1.001016, abs=1e-6)
    window = {(r.series_id, r.date): r for r in an.series_returns_window(store, D(2020, 1, 1), D(2020, 12, 31)).collect()}
    assert window[("A", D(2020, 1, 2))].nav == pytest.approx(0.9)
    assert ("A", D(2019, 12, 30)) not in window


def test_performance_table(store):
    table = {(r.series_id, r.year): r for r in an.performance_table(store).collect()}
    a19, a20 = table[("A", 2019)], table[("A", 2020)]
    assert a19.m12 == pytest.approx(10) and a19.ytd == pytest.approx(10) and a19.m01 is None
    assert a20.m01 == pytest.approx(-1) and a20.m02 == pytest.approx(10) and a20.ytd == pytest.approx(8.9)
    signs = {(r.series_id, r.year, r.period): r.sign for r in an.monthly_return_signs(store).collect()}
    assert signs[("A", 2020, "01")] == "loss" and signs[("A", 2020, "02")] == "gain"
    assert ("A", 2020, "03") not in signs


EXPECTED = {
    False: {"cdi": (0.006166, 0.0, 4.358292, 0.101623),
            "A": (128.806101, 1525.796956, 196536.314786, 19.79),
            "B": (58.246596, -1.334230, -73.356048, -3.1)},
    True: {"cdi": (0.008720, 0.0, 4.316600, 0.050323),
           "A": (159.344001, -0.384876, -57.011099, -1.0),
           "B": (58.246596, -1.669069, -92.900998, -3.1)},
}


@pytest.mark.parametrize("best", [False, True])
def test_compare_scorecard(spark, store, best):
    rows = {r.series_id: r for r in an.compare_scorecard(store, _requests(spark, best)).collect()}
    assert set(rows) == {"cdi", "A", "B"}
    assert rows["cdi"].label == "CDI" and rows["A"].label == "ALFA" and rows["B"].label == "BETA"
    for sid, (vol, sharpe, annual, total) in EXPECTED[best].items():
        r = rows[sid]
        assert r.volatility_pct == pytest.approx(vol, abs=1e-6)
        assert r.sharpe == pytest.approx(sharpe, abs=1e-6)
        assert r.annual_return_pct == pytest.approx(annual, abs=1e-6)
        assert r.total_return_pct == pytest.approx(total, abs=1e-6)


def test_curves_keep_gaps(spark, store):
    rows = an.compare_curves(store, _requests(spark, False)).where("series_id = 'B'").orderBy("date").collect()
    got = [None if r.acc_return_pct is None else round(r.acc_return_pct, 6) for r in rows]
    assert got == [None, None, 0.0, 2.0, None, -3.1]


def test_correlations(spark, store):
    plain = {(r.series_a, r.series_b): r.correlation
             for r in an.compare_correlations(store, _requests(spark, False)).collect()}
    assert plain[("cdi", "A")] == pytest.approx(-0.393748, abs=1e-6)
    assert plain[("cdi", "B")] == pytest.approx(0.962902, abs=1e-6)
    assert plain[("A", "B")] == pytest.approx(-0.678010, abs=1e-6)
    best = {(r.series_a, r.series_b): r.correlation
            for r in an.compare_correlations(store, _requests(spark, True)).collect()}
    assert best[("cdi", "A")] == pytest.approx(-0.851212, abs=1e-6)


def test_constant_rate_gives_null_sharpe_and_correlation(spark, store):
    req = _requests(spark, False, end=D(2020, 1, 6))
    card = {r.series_id: r for r in an.compare_scorecard(store, req).collect()}
    assert card["cdi"].volatility_pct == 0.0 and card["cdi"].sharpe is None
    corr = {(r.series_a, r.series_b): r.correlation for r in an.compare_correlations(store, req).collect()}
    assert corr[("cdi", "A")] is None and corr[("cdi", "B")] is None


def test_benchmark_relative_curve(store):
    rows = an.benchmark_relative_curve(store).where("fund_id = 'B'").orderBy("date").collect()
    assert [round(r.fund_acc_pct, 6) for r in rows] == [0.0, 2.0, -3.1]
    assert [round(r.bench_acc_pct, 6) for r in rows] == [0.017089, 0.03418, 0.050323]
    assert [r.above for r in rows] == [False, True, False]
