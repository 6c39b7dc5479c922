"""The four analyses of a fund store, with the call shapes users of single-fund tools expect.

- :func:`returns`: log returns and growth of one unit of funds, the rate or the index.
- :func:`fund_performance`: cumulative curve, performance table and benchmark-relative curve.
- :func:`compare`: aligned curves, scorecard and correlations of several funds against a benchmark.
- :func:`find_funds`: fuzzy search from typed names to ranked fund names and ids.

All of them take any number of ids at once (``ids=None`` means every fund) and
return DataFrames; periods are inclusive and ``None`` leaves a side open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.operators import compare as cmp
from navlake.operators import periods
from navlake.operators import returns as rt
from navlake.operators.rates import RATE_SERIES
from navlake.operators.search import resolve_ids, top_matches
from navlake.plans import analytics as an
from navlake.plans.ingest import INDEX_SERIES
from navlake.plans.store import Store

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fund_ids", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("benchmark", T.StringType()),
    T.StructField("best_start_date", T.BooleanType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])


def _date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def returns(store: Store, ids: list[str] | None = None, start=None, end=None) -> DataFrame:
    """``series_id, date, factor, log_return, is_valid, nav`` for the given ids (funds, 'cdi', 'ibov').

    The id filter is applied to the scans, so only the requested series are read.
    """
    start, end = _date(start), _date(end)
    quotes = store.quotes_between(start, end, rt.FUND_LOOKBACK_DAYS)
    rates, index = store.rates(), store.index_prices()
    if ids is not None:
        fund_ids = [i for i in ids if i not in (RATE_SERIES, INDEX_SERIES)]
        quotes = quotes.where(F.col("fund_id").isin(fund_ids))
        rates = rates.where(F.lit(RATE_SERIES in ids))
        index = index.where(F.lit(INDEX_SERIES in ids))
    return rt.all_series_returns(quotes, rates, index, start, end)


def fund_performance(store: Store, ids: list[str] | None = None, start=None, end=None,
                     benchmark: str = RATE_SERIES) -> dict[str, DataFrame]:
    """Per fund: ``acc_returns`` (cumulative percent on its own dates), ``performance_table``
    (year by month) and ``relative`` (fund and benchmark cumulative returns on shared dates)."""
    r = returns(store, ids, start, end).where(~F.col("series_id").isin(RATE_SERIES, INDEX_SERIES))
    acc = r.select(F.col("series_id").alias("fund_id"), "date",
                   rt.cumulative_percent(("series_id",)).alias("acc_return_pct"))
    bench = returns(store, [benchmark], start, end).select("date", "log_return")
    relative = cmp.relative_curve(r.select(F.col("series_id").alias("fund_id"), "date", "log_return"), bench)
    return {"acc_returns": acc, "performance_table": periods.performance_table(r), "relative": relative}


def compare(store: Store, ids: list[str], start=None, end=None, benchmark: str = RATE_SERIES,
            best_start_date: bool = False) -> dict[str, DataFrame]:
    """``panel``, ``curves``, ``scorecard`` and ``correlations`` of ``ids`` against ``benchmark``."""
    request = store.spark.createDataFrame(
        [(1, list(ids), _date(start), _date(end), benchmark, best_start_date, dt.datetime.now())], REQUEST_SCHEMA)
    ordered = an.aligned_panel(store, request, with_order=True)
    panel = ordered.drop("series_order")
    tables = {
        "panel": panel,
        "curves": an.compare_curves(store, request, panel),
        "scorecard": an.compare_scorecard(store, request, panel),
        "correlations": an.compare_correlations(store, request, ordered),
    }
    return {name: table.drop("request_id") for name, table in tables.items()}


def find_funds(store: Store, queries: DataFrame | list[str], k: int = 5) -> dict[str, DataFrame]:
    """``matches`` (the k best names per query) and ``ids`` (the fund id of each best match).

    ``queries`` is a DataFrame of ``query_id, text`` or a list of texts.
    """
    if not isinstance(queries, DataFrame):
        queries = store.spark.createDataFrame(list(enumerate(queries, 1)), "query_id long, text string")
    funds = store.funds()
    matches = top_matches(queries, funds, k)
    return {"matches": matches, "ids": resolve_ids(matches, funds)}
