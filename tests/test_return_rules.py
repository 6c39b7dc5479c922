"""Edge cases of the return and scorecard rules on small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from navlake.operators import compare as cmp
from navlake.operators.returns import price_returns

D = dt.date


def _returns(spark, prices, start=None, end=None, lookback=0):
    df = spark.createDataFrame([("X", d, p) for d, p in prices], "series_id string, date date, price double")
    return [r for r in price_returns(df, start, end, lookback).orderBy("date").collect()]


def test_missing_price_is_carried_forward(spark):
    rows = _returns(spark, [(D(2020, 1, 1), 10.0), (D(2020, 1, 2), None), (D(2020, 1, 3), 11.0)])
    assert [r.factor for r in rows] == [1.0, 1.0, pytest.approx(1.1)]


def test_zero_and_negative_prices_break_visibly(spark):
    rows = _returns(spark, [(D(2020, 1, d), p) for d, p in [(1, 11.0), (2, 0.0), (3, 0.0), (4, 12.0), (5, -3.0)]])
    assert [r.log_return for r in rows] == [0.0, None, 0.0, None, None]
    assert [r.is_valid for r in rows] == [True, False, True, False, False]
    assert all(not math.isinf(r.nav) for r in rows)


def test_lookback_supplies_the_first_predecessor(spark):
    prices = [(D(2019, 12, 26), 100.0), (D(2020, 1, 2), 110.0)]
    fund = _returns(spark, prices, D(2020, 1, 2), None, 6)
    assert [round(r.factor, 9) for r in fund] == [1.0]
    fund = _returns(spark, prices, D(2020, 1, 1), None, 6)
    assert [round(r.factor, 9) for r in fund] == [1.1]
    index = _returns(spark, prices, D(2020, 1, 2), None, 7)
    assert [round(r.factor, 9) for r in index] == [1.1] and index[0].nav == pytest.approx(1.1)


def test_scaling_prices_changes_no_return(spark):
    prices = [(D(2020, 1, d), p) for d, p in [(1, 3.0), (2, 3.3), (6, 2.97), (7, 3.5)]]
    base = _returns(spark, prices)
    scaled = _returns(spark, [(d, p * 1000) for d, p in prices])
    assert [r.log_return for r in base] == pytest.approx([r.log_return for r in scaled])


def test_flat_series_over_many_partitions(spark):
    # 200 made-up flat series of 100 days each: volatility exactly 0, correlation undefined
    rows = [(f"S{k}", D(2020, 1, 1) + dt.timedelta(days=i), math.log(1.0001 + k * 1e-6))
            for k in range(200) for i in range(100)]
    df = spark.createDataFrame(rows, "series_id string, date date, log_return double").repartition(7)
    stats = df.groupBy("series_id").agg(F.stddev_samp("log_return").alias("sd"),
                                        F.min("log_return").alias("mn"), F.max("log_return").alias("mx"))
    assert stats.where("mn != mx").count() == 0
    pair = df.alias("a").join(df.alias("b"), "date").where("a.series_id = 'S1' and b.series_id = 'S2'") \
        .select(F.col("a.log_return").alias("x"), F.col("b.log_return").alias("y"))
    got = pair.groupBy().agg(*cmp.pearson("x", "y")).select(*cmp.pearson_result()).first()
    assert got.n_obs == 100 and got.correlation is None


def test_request_with_unknown_fund_and_labels(spark, tmp_path):
    from navlake.plans import analytics as an
    from navlake.plans.api import REQUEST_SCHEMA
    from navlake.plans.store import Store
    from navlake.session import new_work_path

    store = Store(spark, new_work_path(spark, "labels"))
    store.create_tables()
    store.replace_funds(spark.createDataFrame(
        [("A1", "ALFA UM FI", "c", "i", 0.0, 0.0), ("A2", "ALFA DOIS FI", "c", "i", 0.0, 0.0)],
        "fund_id string, name string, fund_class string, target_index string, performance_fee double, admin_fee double"))
    quotes = spark.createDataFrame([("A1", D(2020, 1, 2), 1.0), ("A1", D(2020, 1, 3), 1.01),
                                    ("A2", D(2020, 1, 2), 2.0), ("A2", D(2020, 1, 3), 2.02)],
                                   "fund_id string, date date, quota double") \
        .withColumn("ym", (F.year("date") * 100 + F.month("date")).cast("int"))
    store.replace_months(quotes)
    rates = spark.createDataFrame([("cdi", D(2020, 1, 2), 4.4, 1.0001709), ("cdi", D(2020, 1, 3), 4.4, 1.0001709)],
                                  "series_id string, date date, annual_pct double, factor double")
    store.append_rates(rates)
    request = spark.createDataFrame([(1, ["A1", "A2", "ZZ"], None, None, "cdi", False, dt.datetime(2021, 1, 1))],
                                    REQUEST_SCHEMA)
    card = {r.series_id: r for r in an.compare_scorecard(store, request).collect()}
    assert (card["A1"].label, card["A2"].label, card["ZZ"].label, card["cdi"].label) == ("ALFA", "ALFA", None, "CDI")
    zz = card["ZZ"]
    assert zz.total_return_pct == 0.0 and zz.annual_return_pct == 0.0
    assert zz.volatility_pct is None and zz.sharpe is None
    assert an.complete_dates(store, request).count() == 0
