"""The change log against the replayed store, and repairs of stored months."""

from __future__ import annotations

import datetime as dt

from navlake.plans import jobs, revisions
from navlake.plans.store import QUOTES_SCHEMA, Store
from navlake.session import new_work_path


def test_changes_lead_from_an_empty_table_to_the_last_run(spark, data_dir):
    folder, state = f"{data_dir}/odd", {}
    for r in sorted(revisions.quote_changes_by_fetch(spark, folder).collect(), key=lambda r: r.fetched_at):
        key = r.fund_id, r.date
        assert (key not in state) if r.change == "added" else state[key] == r.old_quota
        if r.change == "removed":
            del state[key]
        else:
            assert r.change == "added" or r.old_quota != r.new_quota
            state[key] = r.new_quota
    assert state == {(r.fund_id, r.date): r.quota for r in jobs.quotes_from_history_job(spark, folder).collect()}


def test_repair_replaces_only_months_that_differ(spark):
    def quotes(*rows):
        return spark.createDataFrame([(f, dt.date(y, m, d), q, y * 100 + m) for f, y, m, d, q in rows], QUOTES_SCHEMA)

    store = Store(spark, new_work_path(spark, "repair-test"))
    store.create_tables()
    same = [("A", 2020, 1, 2, 1.0), ("B", 2020, 1, 2, None)]
    store.replace_months(quotes(*same, ("A", 2020, 2, 3, 1.0), ("B", 2020, 2, 3, None), ("C", 2020, 3, 3, 5.0)))
    right = quotes(*same, ("A", 2020, 2, 3, 1.0), ("B", 2020, 2, 3, 2.0), ("B", 2020, 2, 4, 2.0), ("A", 2020, 4, 1, None))
    files = {f for f in store.quotes().inputFiles() if "ym=202001" in f}
    report = revisions.repair_months(store, right)
    assert sorted(map(tuple, report.collect())) == [(202002, "B", 1, 0, 1), (202003, "C", 0, 1, 0), (202004, "A", 1, 0, 0)]
    repaired = Store(spark, store.root)
    assert sorted(map(str, repaired.quotes().collect())) == sorted(map(str, right.collect()))
    assert {f for f in repaired.quotes().inputFiles() if "ym=202001" in f} == files
    assert revisions.repair_months(repaired, right).count() == 0


def test_repaired_store_equals_the_full_load(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = revisions.repair_quotes(spark, folder).collect()
    before = {(r.fund_id, r.date): r.quota for r in jobs.quotes_from_history_job(spark, folder).collect()}
    after = {(r.fund_id, r.date): r.quota for r in jobs.refresh_quotes_full_job(spark, folder).collect()}
    assert sum(r.added for r in report) == len(after.keys() - before.keys())
    assert sum(r.removed for r in report) == len(before.keys() - after.keys())
    assert sum(r.revised for r in report) == sum(before[k] != after[k] for k in before.keys() & after.keys())


def test_more_rows_are_compared_in_more_tasks(spark):
    from navlake.plans.revisions import compared

    # made-up prices
    old, new = (spark.createDataFrame([("F", 1, x), ("F", 2, 1.0)], "fund_id string, day int, quota double") for x in (1.0, 2.0))
    found = compared(old, new, ["fund_id", "day"], rows=10_000_000)
    assert found.rdd.getNumPartitions() == 10
    assert [tuple(r) for r in found.collect()] == [("F", 1, "revised", 1.0, 2.0)]
