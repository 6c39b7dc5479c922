"""Cheaper alternatives, mixes of least risk and the class report, against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from navlake.operators.mixes import least_risk_mixes, least_risk_weights


def test_tasks_hand_on_only_their_best_rows(spark, monkeypatch):
    from navlake.operators import common

    monkeypatch.setattr(common, "CUT_ROWS", 7)
    rows = [(f"K{i % 3}", float(i * 37 % 10), f"T{i * 11 % 50:02}") for i in range(50)]
    best = common.keep_best(spark.createDataFrame(rows, "key string, distance double, name string").coalesce(1), "key", ["distance", "name"], 2)
    assert sorted(map(tuple, best.collect())) == sorted(r for k in range(3) for r in sorted(r for r in rows if r[0] == f"K{k}")[:2])


@pytest.mark.parametrize("seed", range(6))
def test_no_other_mix_fluctuates_less(seed):
    random = np.random.default_rng(seed)
    returns = random.normal(0, 0.01, (60, 3)) @ random.normal(0, 1, (3, 3))
    if seed == 5:
        returns[:, 2] = returns[:, 1]
    weights = least_risk_weights(returns)
    assert weights.min() >= 0 and math.isclose(weights.sum(), 1)
    grid = [(i / 200, j / 200, 1 - (i + j) / 200) for i in range(201) for j in range(201 - i)]
    assert (returns @ weights).std(ddof=1) <= (returns @ np.array(grid).T).std(axis=0, ddof=1).min() * 1.001 + 6e-8


def test_mixes_use_only_dates_that_all_series_share(spark):
    day = [dt.date(2020, 1, d) for d in range(1, 6)]
    a, b = [0.01, -0.01, 0.02, 0.0, 0.5], [-0.01, 0.01, -0.02, 0.0, None]
    rows = [(1, s, d, x) for s, xs in (("A", a), ("B", b)) for d, x in zip(day, xs)]
    rows += [(2, "A", day[0], 0.1), (3, "A", day[0], 0.1), (3, "A", day[1], 0.2), (3, "B", day[1], None)]
    found = least_risk_mixes(spark.createDataFrame(rows, "request_id long, series_id string, date date, log_return double"))
    found = {(r.request_id, r.fund_id): r for r in found.collect()}
    assert set(found) == {(1, "A"), (1, "B"), (3, "A")}
    assert found[1, "A"].weight == pytest.approx(0.5, abs=0.01) and found[1, "A"].volatility_pct < 0.5
    assert found[3, "A"].volatility_pct == pytest.approx(100 * math.sqrt(252 / 2) * (math.exp(0.2) - math.exp(0.1)))
