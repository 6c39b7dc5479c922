"""Raw file readers and the store API, on small made-up files."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from navlake.plans import api


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_api_over_the_loaded_store(spark, data_dir):
    from navlake.plans.jobs import _store

    store = _store(spark, f"{data_dir}/sf0.01")
    some = [r.fund_id for r in store.quotes().select("fund_id").distinct().orderBy("fund_id").limit(2).collect()]
    r = api.returns(store, some + ["cdi"], "2019-01-01", "2019-12-31")
    assert {x.series_id for x in r.select("series_id").distinct().collect()} == set(some) | {"cdi"}
    assert r.agg({"date": "min"}).first()[0] >= dt.date(2019, 1, 1)
    perf = api.fund_performance(store, some[:1])
    table = perf["performance_table"].collect()
    assert table and all(t.series_id == some[0] for t in table)
    out = api.compare(store, some, benchmark="ibov", best_start_date=True)
    card = {c.series_id: c for c in out["scorecard"].collect()}
    assert set(card) == set(some) | {"ibov"} and card["ibov"].sharpe in (0.0, None)
    found = api.find_funds(store, ["  "]) 
    assert found["matches"].count() == 0
