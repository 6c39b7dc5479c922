"""Deepest falls and holding periods against brute force, on prices made up for the tests."""

from __future__ import annotations

import bisect
import calendar
import datetime as dt
import math
import random
import statistics

import pytest

from navlake.plans import outcomes
from navlake.plans.store import INDEX_SCHEMA, QUOTES_SCHEMA, RATES_SCHEMA, Store
from navlake.session import new_work_path

FIRST = dt.date(2019, 1, 1)
RATES = {FIRST + dt.timedelta(d): 1.0003 for d in range(40, 700, 2)}


def prices(seed: int) -> dict:
    r, price, out = random.Random(seed), 10.0, {}
    for d in sorted(r.sample(range(800), 300)):
        price *= r.choice([0.97, 1.0, 1.0, 1.04])
        out[FIRST + dt.timedelta(d)] = price
    return out


FUNDS = {f"F{i}": prices(i) for i in range(5)} | {"UP": {FIRST + dt.timedelta(31 * i): 1.0 + i for i in range(20)}}


@pytest.fixture(scope="module")
def store(spark):
    store = Store(spark, new_work_path(spark, "outcomes"))
    store.create_tables()
    quotes = [(f, d, p, d.year * 100 + d.month) for f, own in FUNDS.items() for d, p in own.items()]
    store.replace_months(spark.createDataFrame(quotes, QUOTES_SCHEMA))
    store.append_rates(spark.createDataFrame([("cdi", d, 1.0, f) for d, f in RATES.items()], RATES_SCHEMA))
    index = [("ibov", FIRST + dt.timedelta(i), p) for i, p in enumerate([0.0, 5.0, None, 4.0, 5.0, -1.0, 4.5, float("nan"), 4.0])]
    store.write_index_prices(spark.createDataFrame(index, INDEX_SCHEMA))
    return store


def test_deepest_falls(store):
    got = {r.series_id: tuple(r)[1:] for r in outcomes.deepest_falls(store).collect()}
    day = [FIRST + dt.timedelta(i) for i in range(9)]
    assert got.pop("ibov") == (pytest.approx(-20.0), day[1], day[3], day[4])
    assert got.pop("UP") == (0.0, None, None, None)
    for fund, found in got.items():
        own, high = sorted(FUNDS[fund].items()), 0.0
        falls = [(p / (high := max(high, p)), d, high) for d, p in own]
        ratio, trough, high = min(falls)
        peak = max(d for d, p in own if d < trough and p == high)
        recovery = min((d for d, p in own if d > trough and p >= high), default=None)
        assert found == (pytest.approx(100 * (ratio - 1)), peak, trough, recovery)


def earlier(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_rolling_returns(store):
    got = {(r.months, r.fund_id): tuple(r)[2:] for r in outcomes.rolling_returns(store, (3, 12)).collect()}
    expected = {}
    for months in (3, 12):
        for fund, own in FUNDS.items():
            dates, found = sorted(own), []
            for d in dates:
                i = bisect.bisect_right(dates, earlier(d, months)) - 1
                if i >= 0 and dates[i] >= min(RATES):
                    rate = 100 * (math.prod(f for x, f in RATES.items() if dates[i] < x <= d) - 1)
                    found.append((100 * (own[d] / own[dates[i]] - 1), rate))
            if found:
                own_pct = [f for f, _ in found]
                beat = 100 * sum(f > r + 1e-9 for f, r in found) / len(found)
                expected[months, fund] = len(found), beat, min(own_pct), statistics.median(own_pct), max(own_pct)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_holding_periods_are_dealt_by_their_number(spark, data_dir, monkeypatch):
    from navlake.plans import jobs, outcomes

    sizes, spread = [], outcomes.spread
    monkeypatch.setattr(outcomes, "spread", lambda df, rows, *keys: sizes.append(rows) or spread(df, rows, *keys))
    store = jobs.loaded_store(spark, f"{data_dir}/sf0.001", "quotes", "rates", "index_prices")[0]
    outcomes.rolling_returns(store)
    assert sizes == [6 * store.quotes().count()]
