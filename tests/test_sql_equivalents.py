"""Spark jobs against equivalent SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from navlake.plans import analytics as an
from navlake.plans import ingest
from navlake.plans import jobs
from navlake.sources import listings as ls
from navlake.sources.landed import LANDED_TABLES

CASES = {
    "listing_manifest": (jobs.listing_manifest_job, ls.LISTING_MANIFEST_SQL, ("listing_id", "position")),
    "rate_listing_manifest": (jobs.rate_listing_manifest_job, ls.RATE_LISTING_MANIFEST_SQL, ("listing_id", "position")),
    "latest_register_file": (jobs.latest_register_file_job, ls.LATEST_REGISTER_FILE_SQL, ("listing_id",)),
    "refresh_register": (jobs.refresh_register_job, ingest.REFRESH_REGISTER_SQL, ("fund_id",)),
    "register_load_rejects": (jobs.register_load_rejects_job, ingest.REGISTER_LOAD_REJECTS_SQL,
                              ("file_name", "line_no")),
    "refresh_rates": (jobs.refresh_rates_job, ingest.REFRESH_RATES_SQL, ("series_id", "date")),
    "rate_file_rejects": (jobs.rate_file_rejects_job, ingest.RATE_FILE_REJECTS_SQL, ("file_name",)),
    "load_index_prices": (jobs.load_index_prices_job, ingest.LOAD_INDEX_PRICES_SQL, ("series_id", "date")),
    "refresh_quotes_full": (jobs.refresh_quotes_full_job, ingest.REFRESH_QUOTES_FULL_SQL, ("fund_id", "date")),
    "member_load_summary": (jobs.member_load_summary_job, ingest.MEMBER_LOAD_SUMMARY_SQL,
                            ("file_name", "member_name", "published_at")),
    "series_returns_all": (jobs.series_returns_all_job, an.SERIES_RETURNS_ALL_SQL, ("series_id", "date")),
    "monthly_returns": (jobs.monthly_returns_job, an.MONTHLY_RETURNS_SQL, ("series_id", "year", "month")),
    "yearly_returns": (jobs.yearly_returns_job, an.YEARLY_RETURNS_SQL, ("series_id", "year")),
    "performance_table": (jobs.performance_table_job, an.PERFORMANCE_TABLE_SQL, ("series_id", "year")),
    "fund_cumulative_return": (jobs.fund_cumulative_return_job, an.FUND_CUMULATIVE_RETURN_SQL, ("fund_id", "date")),
    "scorecard_all_funds_cdi": (jobs.scorecard_all_funds_cdi_job, an.SCORECARD_ALL_FUNDS_CDI_SQL, ("series_id",)),
    "scorecard_all_funds_ibov": (jobs.scorecard_all_funds_ibov_job, an.SCORECARD_ALL_FUNDS_IBOV_SQL, ("series_id",)),
}


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_equivalent_sql(spark, data_dir, scale, name):
    job, sql, key = CASES[name]
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for table in LANDED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want_df = con.execute(sql).df()
    got = job(spark, folder)
    cols = got.columns
    assert set(cols) == set(want_df.columns), (cols, list(want_df.columns))
    want = {}
    for rec in want_df[cols].astype(object).where(want_df[cols].notna(), None).itertuples(index=False):
        row = dict(zip(cols, rec))
        for c, v in row.items():
            if hasattr(v, "to_pydatetime"):
                row[c] = v.to_pydatetime()
            if isinstance(row[c], dt.datetime) and got.schema[c].dataType.typeName() == "date":
                row[c] = row[c].date()
        want[tuple(row[k] for k in key)] = row
    have = {tuple(r[k] for k in key): r.asDict() for r in got.collect()}
    assert len(have) == got.count(), "key is not unique in the job's output"
    assert set(have) == set(want), (sorted(set(have) ^ set(want), key=str)[:5])
    bad = [(k, c, have[k][c], want[k][c]) for k in have for c in cols if not _same(have[k][c], want[k][c])]
    assert not bad, bad[:5]
