"""Monthly returns kept current run by run, on prices made up for the tests and on the replayed store."""

from __future__ import annotations

import datetime as dt

import pytest

from navlake.operators import periods, returns
from navlake.plans import analytics, jobs, month_returns
from navlake.plans.store import QUOTES_SCHEMA, Store
from navlake.session import new_work_path


def applied(changes) -> dict:
    state = {}
    for r in sorted(changes.collect(), key=lambda r: r.run):
        key = r.fund_id, r.ym
        assert (key not in state) == (r.change == "added")
        if r.change != "added":
            assert state[key] == pytest.approx(r.old_pct, abs=1e-4)
        state[key] = r.new_pct
        if r.change == "removed":
            del state[key]
    return state


def computed(store) -> dict:
    months = periods.monthly_returns(analytics.fund_returns(store)).collect()
    return {(r.series_id, r.year * 100 + r.month): pytest.approx(r.return_pct, abs=1e-6) for r in months}


def test_a_restated_month_revises_the_next_priced_one_and_runs_repeat(spark):
    def quotes(*rows):
        return spark.createDataFrame([(f, dt.date(2020, m, d), q, 202000 + m) for f, m, d, q in rows], QUOTES_SCHEMA)

    store = Store(spark, new_work_path(spark, "months-test"))
    store.create_tables()
    runs = {
        "1": quotes(("A", 1, 2, 1.0), ("A", 1, 9, 2.0), ("A", 2, 3, None), ("A", 4, 1, 3.0), ("A", 5, 4, 6.0), ("B", 1, 2, 0.0), ("B", 4, 1, 5.0)),
        "2": quotes(("A", 1, 2, 1.0), ("A", 1, 9, 4.0)),
        "3": quotes(("A", 5, 4, 6.0), ("A", 5, 5, 3.0), ("C", 5, 5, 3.0)),
    }
    for run, rows in runs.items():
        store.replace_months(rows)
        months = sorted({r.ym for r in rows.select("ym").distinct().collect()})
        for _ in range(2):  # a repeated run changes nothing
            month_returns.refresh_month_returns(store, months, run)
        assert {(r.fund_id, r.ym): r.return_pct for r in month_returns.month_returns(store).collect()} == computed(store)
    written = {(r.run, r.ym) for r in month_returns._versions(store).select("run", "ym").distinct().collect()}
    assert written == {("1", 202001), ("1", 202002), ("1", 202004), ("1", 202005), ("2", 202001), ("2", 202004), ("3", 202005)}
    changes = month_returns.month_return_changes(store)
    found = {(r.run, r.fund_id, r.ym, r.change) for r in changes.where("run > '1'").collect()}
    assert found == {("2", "A", 202001, "revised"), ("2", "A", 202004, "revised"), ("2", "B", 202001, "removed"),
                     ("3", "A", 202005, "revised"), ("3", "C", 202005, "added")}
    assert applied(changes) == computed(store)


def test_a_run_works_only_on_months_from_the_first_replaced_one(spark, monkeypatch):
    store = Store(spark, new_work_path(spark, "months-test"))
    store.create_tables()
    worked_on, stage = [], store._stage

    def staged(rows, label):
        out = stage(rows, label)
        worked_on.append({r.ym for r in out.select("ym").distinct().collect()})
        return out

    monkeypatch.setattr(store, "_stage", staged)
    for run, months in (("1", [1, 2, 3]), ("2", [2]), ("3", [3])):
        rows = [("A", dt.date(2020, m, 2), float(m * int(run)), 202000 + m) for m in months]
        store.replace_months(spark.createDataFrame(rows, QUOTES_SCHEMA))
        month_returns.refresh_month_returns(store, [202000 + m for m in months], run)
        assert {(r.fund_id, r.ym): r.return_pct for r in month_returns.month_returns(store).collect()} == computed(store)
    assert worked_on == [{202001, 202002, 202003}, {202002, 202003}, {202003}]


def test_changes_lead_to_the_returns_of_the_last_run(spark, data_dir):
    changes = month_returns.monthly_return_changes(spark, f"{data_dir}/odd").collect()
    state = {}
    for r in sorted(changes, key=lambda r: r.fetched_at):
        state[r.fund_id, r.year * 100 + r.month] = r.new_pct
    quotes = jobs.quotes_from_history_job(spark, f"{data_dir}/odd")
    months = periods.monthly_returns(returns.price_returns(returns.fund_prices(quotes))).collect()
    expected = {(r.series_id, r.year * 100 + r.month): r.return_pct for r in months}
    assert {k: v for k, v in state.items() if v is not None} == {k: pytest.approx(v, abs=1e-4) for k, v in expected.items()}
