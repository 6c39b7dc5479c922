"""Analytic pipelines over the fund store.

All functions read store tables (``funds``, ``quotes``, ``rates``,
``index_prices``) and return lazy DataFrames; nothing is collected except
single counts that size a join or a block count.

Series ids: each fund's tax id, ``'cdi'`` for the reference rate and
``'ibov'`` for the stock index. Any fund id may also serve as a benchmark.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import series_label
from navlake.operators import compare as cmp
from navlake.operators import periods, returns
from navlake.operators.common import broadcast_if_small
from navlake.operators.correlation import DEFAULT_BLOCK_SIZE
from navlake.operators.correlation import all_pairs_correlation as blocked_pairs
from navlake.operators.rates import RATE_SERIES
from navlake.plans.ingest import (
    INDEX_SERIES,
    LOAD_INDEX_PRICES_SQL,
    REFRESH_QUOTES_FULL_SQL,
    REFRESH_RATES_SQL,
    REFRESH_REGISTER_SQL,
)
from navlake.plans.store import Store
from navlake.session import work_root

BENCHMARKS = (RATE_SERIES, INDEX_SERIES)


# -- returns of whole histories -------------------------------------------------

def series_returns_all(store: Store) -> DataFrame:
    """Daily factor, log return and growth of one unit of every series over its whole history."""
    return returns.all_series_returns(store.quotes(), store.rates(), store.index_prices())


def series_returns_window(store: Store, start, end) -> DataFrame:
    """As :func:`series_returns_all` between ``start`` and ``end``, with the lookback before ``start``."""
    quotes = store.quotes_between(start, end, returns.FUND_LOOKBACK_DAYS)
    return returns.all_series_returns(quotes, store.rates(), store.index_prices(), start, end)


def fund_returns(store: Store, start=None, end=None) -> DataFrame:
    """Returns of the fund series only (the rate and index branches are not computed)."""
    lookback = returns.FUND_LOOKBACK_DAYS
    return returns.price_returns(returns.fund_prices(store.quotes_between(start, end, lookback)), start, end, lookback)


def benchmark_returns(store: Store, benchmark: str, start=None, end=None) -> DataFrame:
    """Returns of one benchmark between ``start`` and ``end``: the rate, the index or a fund."""
    if benchmark == RATE_SERIES:
        return returns.factor_returns(returns.rate_factors(store.rates()), start, end)
    if benchmark == INDEX_SERIES:
        prices = returns.index_prices_as_series(store.index_prices())
        return returns.price_returns(prices, start, end, returns.INDEX_LOOKBACK_DAYS)
    lookback = returns.FUND_LOOKBACK_DAYS
    quotes = store.quotes_between(start, end, lookback).where(F.col("fund_id") == benchmark)
    return returns.price_returns(returns.fund_prices(quotes), start, end, lookback)


def monthly_returns(store: Store) -> DataFrame:
    return periods.monthly_returns(series_returns_all(store))


def yearly_returns(store: Store) -> DataFrame:
    return periods.yearly_returns(series_returns_all(store))


def performance_table(store: Store) -> DataFrame:
    return periods.performance_table(series_returns_all(store))


def monthly_return_signs(store: Store) -> DataFrame:
    return periods.return_signs(performance_table(store))


def fund_cumulative_return(store: Store) -> DataFrame:
    """``fund_id, date, acc_return_pct`` on each fund's own dates since its first quote."""
    r = fund_returns(store)
    return r.select(F.col("series_id").alias("fund_id"), "date",
                    returns.cumulative_percent(("series_id",)).alias("acc_return_pct"))


# -- one fund against one benchmark ---------------------------------------------------

def _calendar(bench: DataFrame) -> DataFrame:
    """Dates of a benchmark series. One row per date, so its size is bounded by the
    calendar (about 250 rows a year), not by the data; it is broadcast."""
    return F.broadcast(bench.select("date"))


def benchmark_relative_curve(store: Store, benchmark: str = RATE_SERIES) -> DataFrame:
    """Per fund, cumulative returns of fund and benchmark over their shared dates, and ``above``."""
    funds = fund_returns(store).select(F.col("series_id").alias("fund_id"), "date", "log_return")
    return cmp.relative_curve(funds, benchmark_returns(store, benchmark))


# -- every fund against a benchmark -------------------------------------------------

def _labels(store: Store) -> DataFrame:
    return store.funds().groupBy("fund_id").agg(F.min("name").alias("_name"))


def _scorecard(series: DataFrame, rows: DataFrame, keys: tuple[str, ...], labels: DataFrame,
               bench_annual: float | None = None) -> DataFrame:
    """Scorecard of ``series`` (keys, series_id, is_benchmark, _n_dates) over non-null ``rows``."""
    r = F.col("log_return")
    agg = rows.groupBy(*keys, "series_id").agg(
        F.stddev_samp(r).alias("_sd"), F.count(r).alias("_k"),
        F.min(r).alias("_min"), F.max(r).alias("_max"), F.sum(r).alias("_s"),
    )
    joined = series.join(agg, [*keys, "series_id"], "left")
    sd = F.when(F.col("_k") >= 2, F.when(F.col("_min") == F.col("_max"), F.lit(0.0)).otherwise(F.col("_sd")))
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    n = F.col("_n_dates")
    annual = F.when(n > 0, F.expm1(F.lit(252.0) * s / n) * F.lit(100.0))
    stats = joined.select(
        *keys, "series_id", "is_benchmark",
        (F.lit(100.0 * 252 ** 0.5) * sd).alias("volatility_pct"),
        annual.alias("annual_return_pct"),
        (F.expm1(s) * F.lit(100.0)).alias("total_return_pct"),
    )
    stats = cmp.with_sharpe(stats, keys, bench_annual)
    labelled = stats.join(labels, stats.series_id == labels.fund_id, "left")
    return labelled.select(
        *keys, "series_id", "is_benchmark",
        series_label(F.col("series_id"), F.col("_name"), BENCHMARKS).alias("label"),
        "volatility_pct", "sharpe", "annual_return_pct", "total_return_pct",
    )


def _fund_panel_rows(store: Store, bench: DataFrame, start=None, end=None) -> DataFrame:
    """Non-null fund returns on the benchmark's calendar dates."""
    funds = fund_returns(store, start, end).where(F.col("log_return").isNotNull())
    return funds.join(_calendar(bench), "date", "left_semi").select("series_id", "date", "log_return")


def scorecard_all_funds(store: Store, benchmark: str = RATE_SERIES, start=None, end=None) -> DataFrame:
    """Scorecard of every stored fund and the benchmark over the benchmark's calendar between ``start`` and ``end``."""
    bench = benchmark_returns(store, benchmark, start, end)
    # one small job over the benchmark series: its number of dates and its annualized return
    totals = bench.agg(F.count(F.lit(1)).alias("n"), F.sum("log_return").alias("s")).first()
    n_dates = totals["n"]
    bench_annual = math.expm1(252.0 * (totals["s"] or 0.0) / n_dates) * 100.0 if n_dates else None
    fund_ids = store.quotes().select(F.col("fund_id").alias("series_id")).distinct() \
        .where(F.col("series_id") != benchmark)
    series = fund_ids.select("series_id", F.lit(False).alias("is_benchmark")).unionByName(
        store.spark.createDataFrame([(benchmark, True)], "series_id string, is_benchmark boolean"))
    series = series.withColumn("_n_dates", F.lit(n_dates).cast("long"))
    rows = _fund_panel_rows(store, bench, start, end).where(F.col("series_id") != benchmark).unionByName(
        bench.where(F.col("log_return").isNotNull()).select("series_id", "date", "log_return"))
    return _scorecard(series, rows, (), _labels(store), bench_annual)


def fund_benchmark_correlation(store: Store, benchmark: str = RATE_SERIES) -> DataFrame:
    """Per fund: dates shared with the benchmark (both non-null) and the correlation over them."""
    bench = benchmark_returns(store, benchmark)
    b = bench.where(F.col("log_return").isNotNull()).select("date", F.col("log_return").alias("_b"))
    rows = _fund_panel_rows(store, bench).join(F.broadcast(b), "date")
    stats = rows.groupBy("series_id").agg(*cmp.pearson("log_return", "_b")) \
        .select("series_id", *cmp.pearson_result())
    fund_ids = store.quotes().select(F.col("fund_id").alias("series_id")).distinct()
    return (
        fund_ids.join(stats, "series_id", "left")
        .select(F.col("series_id").alias("fund_id"),
                F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "correlation")
    )


def all_pairs_correlation(store: Store, benchmark: str = RATE_SERIES,
                          block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every pair of stored funds with two or more shared dates on the benchmark's calendar."""
    bench = benchmark_returns(store, benchmark)
    values = _fund_panel_rows(store, bench).select("series_id", "date", F.col("log_return").alias("value"))
    n_series = store.quotes().select("fund_id").distinct().count()
    pairs = blocked_pairs(values, n_series, block_size)
    return pairs.select(F.col("series_a").alias("fund_a"), F.col("series_b").alias("fund_b"),
                        "n_obs", "correlation")


# -- comparison requests -------------------------------------------------------------

def request_series(requests: DataFrame) -> DataFrame:
    """``request_id, series_id, is_benchmark, series_order``: the benchmark first, then funds by first appearance.

    An id equal to the benchmark appears once, as the benchmark; repeated ids once.
    """
    funds = requests.select("request_id", F.posexplode("fund_ids").alias("_pos", "series_id")) \
        .where(F.col("series_id").isNotNull())
    bench = requests.select("request_id", F.lit(-1).alias("_pos"), F.col("benchmark").alias("series_id"))
    both = funds.unionByName(bench).groupBy("request_id", "series_id").agg(F.min("_pos").alias("_first"))
    w = Window.partitionBy("request_id").orderBy("_first")
    return both.select("request_id", "series_id", (F.col("_first") == -1).alias("is_benchmark"),
                       F.row_number().over(w).cast("int").alias("series_order"))


def _all_series_rows(store: Store, start=None, end=None) -> DataFrame:
    """Every series in one shape: ``series_id, date, price, given_factor, lookback``.

    ``start`` and ``end`` bound the quote months read (the union of all periods asked for).
    """
    funds = store.quotes_between(start, end, returns.FUND_LOOKBACK_DAYS).select(F.col("fund_id").alias("series_id"), "date", F.col("quota").alias("price"),
                                  F.lit(None).cast("double").alias("given_factor"),
                                  F.lit(returns.FUND_LOOKBACK_DAYS).alias("lookback"))
    index = store.index_prices().select("series_id", "date", F.col("adj_close").alias("price"),
                                        F.lit(None).cast("double").alias("given_factor"),
                                        F.lit(returns.INDEX_LOOKBACK_DAYS).alias("lookback"))
    rate = store.rates().select("series_id", "date", F.lit(None).cast("double").alias("price"),
                                F.col("factor").alias("given_factor"),
                                F.lit(returns.RATE_LOOKBACK_DAYS).alias("lookback"))
    return funds.unionByName(index).unionByName(rate)


def request_returns(store: Store, requests: DataFrame) -> DataFrame:
    """Per request and series: returns and growth of one unit on the series' own dates in the period.

    Open bounds read as 1990-01-01 and 2100-01-01. Prices are read from the
    start minus the series' lookback (6 days for funds, 7 for the index, none
    for the rate), factors use only the rows read, and rows before the start
    are dropped before the growth of one unit accumulates.
    """
    series = request_series(requests)
    periods_ = requests.select(
        "request_id",
        F.coalesce("start_date", F.lit(returns.OPEN_START)).alias("_start"),
        F.coalesce("end_date", F.lit(returns.OPEN_END)).alias("_end"),
    )
    wanted = series.join(periods_, "request_id").select("request_id", "series_id", "_start", "_end")
    # one small job over the requests: their number of series and the overall period
    span = wanted.agg(F.count(F.lit(1)).alias("n"), F.min("_start").alias("lo"), F.max("_end").alias("hi")).first()
    wanted = broadcast_if_small(wanted, span["n"])
    rows = _all_series_rows(store, span["lo"], span["hi"])
    joined = rows.join(wanted, "series_id").where(
        (F.col("date") >= F.date_sub(F.col("_start"), F.col("lookback"))) & (F.col("date") <= F.col("_end")))
    keys = ("request_id", "series_id")
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("price", ignorenulls=True).over(earlier)
    factor = F.when(F.col("given_factor").isNotNull(), F.col("given_factor")).otherwise(
        returns.price_factor(F.col("price"), previous))
    with_factor = joined.withColumn("factor", factor).where(F.col("date") >= F.col("_start"))
    out = returns.with_log_returns_and_nav(with_factor, keys)
    return out.select("request_id", "series_id", "date", "factor", "log_return", "is_valid", "nav")


def _panel_parts(store: Store, requests: DataFrame):
    """``series``, the aligned panel (``best_start_date`` applied) and the complete dates.

    The per-request returns and the aligned panel feed several outputs, so each
    is computed once and checkpointed to the session's checkpoint folder.
    """
    work_root(store.spark)
    series = request_series(requests)
    rr = request_returns(store, requests).checkpoint()
    bench = series.where(F.col("is_benchmark")).select("request_id", F.col("series_id").alias("_b"))
    calendar = rr.join(bench, (rr.request_id == bench.request_id) & (rr.series_id == bench._b), "left_semi") \
        .select("request_id", "date")
    grid = series.join(calendar, "request_id")
    panel = grid.join(rr.select("request_id", "series_id", "date", "log_return"),
                      ["request_id", "series_id", "date"], "left")
    n_series = series.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_series"))
    complete = cmp.complete_dates(panel, ("request_id",), n_series)
    flags = requests.select("request_id", "best_start_date")
    aligned = (
        panel.join(complete.withColumn("_complete", F.lit(True)), ["request_id", "date"], "left")
        .join(flags, "request_id")
        .where(~F.col("best_start_date") | F.col("_complete").isNotNull())
        .select("request_id", "series_id", "is_benchmark", "series_order", "date", "log_return")
        .checkpoint()
    )
    return series, aligned, complete


def complete_dates(store: Store, requests: DataFrame) -> DataFrame:
    """Per request, the benchmark dates on which every compared series has a return."""
    _, _, complete = _panel_parts(store, requests)
    return complete


def aligned_panel(store: Store, requests: DataFrame, with_order: bool = False) -> DataFrame:
    """Benchmark and requested funds on the benchmark's dates, gaps left NULL.

    With ``best_start_date`` only the dates on which every series has a return are kept.
    """
    _, panel, _ = _panel_parts(store, requests)
    cols = ["request_id", "series_id", "is_benchmark", "date", "log_return"]
    if with_order:
        cols.insert(3, "series_order")
    return panel.select(*cols)


def compare_scorecard(store: Store, requests: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per request and series: volatility, Sharpe, annualized and total return, and a label.

    ``panel`` is the requests' aligned panel, if the caller has it already.
    """
    panel = aligned_panel(store, requests) if panel is None else panel
    n_dates = panel.where(F.col("is_benchmark")).groupBy("request_id").agg(F.count(F.lit(1)).alias("_n_dates"))
    series = request_series(requests).select("request_id", "series_id", "is_benchmark") \
        .join(n_dates, "request_id", "left") \
        .withColumn("_n_dates", F.coalesce("_n_dates", F.lit(0)).cast("long"))
    rows = panel.where(F.col("log_return").isNotNull())
    return _scorecard(series, rows, ("request_id",), _labels(store))


def compare_curves(store: Store, requests: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per request, series and panel date: cumulative percent return, NULL on a gap."""
    return cmp.curves(aligned_panel(store, requests) if panel is None else panel, ("request_id",))


def compare_correlations(store: Store, requests: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per request, each pair of compared series once (benchmark first, then funds in request order).

    A given ``panel`` must have the order of the series.
    """
    panel = aligned_panel(store, requests, with_order=True) if panel is None else panel
    panel = panel.where(F.col("log_return").isNotNull())
    a = panel.select("request_id", "date", F.col("series_id").alias("series_a"),
                     F.col("series_order").alias("_oa"), F.col("log_return").alias("_ra"))
    b = panel.select("request_id", "date", F.col("series_id").alias("series_b"),
                     F.col("series_order").alias("_ob"), F.col("log_return").alias("_rb"))
    pairs_rows = a.join(b, ["request_id", "date"]).where(F.col("_oa") < F.col("_ob"))
    stats = pairs_rows.groupBy("request_id", "series_a", "series_b").agg(*cmp.pearson("_ra", "_rb")) \
        .select("request_id", "series_a", "series_b", *cmp.pearson_result())
    series = request_series(requests)
    sa = series.select("request_id", F.col("series_id").alias("series_a"), F.col("series_order").alias("_oa"))
    sb = series.select("request_id", F.col("series_id").alias("series_b"), F.col("series_order").alias("_ob"))
    all_pairs = sa.join(sb, "request_id").where(F.col("_oa") < F.col("_ob")).drop("_oa", "_ob")
    return (
        all_pairs.join(stats, ["request_id", "series_a", "series_b"], "left")
        .select("request_id", "series_a", "series_b",
                F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "correlation")
    )


# -- equivalent DuckDB SQL (over views named after the landed tables), used by the tests --

#: Equivalent DuckDB SQL of :func:`series_returns_all`.
SERIES_RETURNS_ALL_SQL = f"""
WITH quotes AS ({REFRESH_QUOTES_FULL_SQL}),
rates AS ({REFRESH_RATES_SQL}),
idx AS ({LOAD_INDEX_PRICES_SQL}),
prices AS (SELECT fund_id AS series_id, date, quota AS price FROM quotes
           UNION ALL SELECT series_id, date, adj_close FROM idx),
prev AS (SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p0 FROM prices),
f AS (SELECT series_id, date,
             CASE WHEN price IS NULL OR p0 IS NULL THEN 1.0
                  WHEN p0 = 0 AND price = 0 THEN 1.0
                  WHEN p0 = 0 THEN NULL
                  WHEN price / p0 <= 0 THEN NULL
                  ELSE price / p0 END AS factor FROM prev
      UNION ALL SELECT series_id, date, factor FROM rates),
r AS (SELECT *, CASE WHEN factor > 0 THEN ln(factor) END AS log_return FROM f)
SELECT series_id, date, factor, log_return, log_return IS NOT NULL AS is_valid,
       exp(coalesce(sum(log_return) OVER (PARTITION BY series_id ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) AS nav
FROM r
"""

#: Equivalent DuckDB SQL of :func:`monthly_returns`.
MONTHLY_RETURNS_SQL = f"""
SELECT series_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       100 * (exp(coalesce(sum(log_return), 0)) - 1) AS return_pct, count(log_return) AS n_obs
FROM ({SERIES_RETURNS_ALL_SQL}) GROUP BY ALL
"""

#: Equivalent DuckDB SQL of :func:`yearly_returns`.
YEARLY_RETURNS_SQL = f"""
SELECT series_id, CAST(year(date) AS INTEGER) AS year, 100 * (exp(coalesce(sum(log_return), 0)) - 1) AS return_pct
FROM ({SERIES_RETURNS_ALL_SQL}) GROUP BY ALL
"""


def _scorecard_all_funds_sql(benchmark: str) -> str:
    return f"""
WITH r AS ({SERIES_RETURNS_ALL_SQL}),
funds AS ({REFRESH_REGISTER_SQL}),
cal AS (SELECT date FROM r WHERE series_id = '{benchmark}'),
n AS (SELECT count(*) AS n FROM cal),
series AS (SELECT DISTINCT series_id, false AS is_benchmark FROM r WHERE series_id NOT IN ('cdi', 'ibov')
           UNION ALL SELECT '{benchmark}', true),
rows_ AS (SELECT series_id, log_return FROM r WHERE date IN (SELECT date FROM cal) AND log_return IS NOT NULL
          AND (series_id NOT IN ('cdi', 'ibov') OR series_id = '{benchmark}')),
agg AS (SELECT series_id, stddev_samp(log_return) AS sd, count(*) AS k, min(log_return) AS mn,
               max(log_return) AS mx, sum(log_return) AS s FROM rows_ GROUP BY series_id),
st AS (SELECT s.series_id, s.is_benchmark,
              100 * sqrt(252) * CASE WHEN a.k >= 2 THEN CASE WHEN a.mn = a.mx THEN 0 ELSE a.sd END END AS volatility_pct,
              CASE WHEN n.n > 0 THEN 100 * (exp(252 * coalesce(a.s, 0) / n.n) - 1) END AS annual_return_pct,
              100 * (exp(coalesce(a.s, 0)) - 1) AS total_return_pct
       FROM series s LEFT JOIN agg a USING (series_id) CROSS JOIN n)
SELECT st.series_id, st.is_benchmark,
       CASE WHEN st.series_id IN ('cdi', 'ibov') THEN upper(st.series_id)
            ELSE nullif(regexp_extract(f.name, '^\\s*(\\S+)', 1), '') END AS label,
       st.volatility_pct,
       CASE WHEN st.volatility_pct IS NOT NULL AND st.volatility_pct <> 0
            THEN (st.annual_return_pct - (SELECT annual_return_pct FROM st WHERE is_benchmark)) / st.volatility_pct
       END AS sharpe,
       st.annual_return_pct, st.total_return_pct
FROM st LEFT JOIN funds f ON f.fund_id = st.series_id
"""


#: Equivalent DuckDB SQL of :func:`scorecard_all_funds` against the reference rate.
SCORECARD_ALL_FUNDS_CDI_SQL = _scorecard_all_funds_sql("cdi")
#: Equivalent DuckDB SQL of :func:`scorecard_all_funds` against the stock index.
SCORECARD_ALL_FUNDS_IBOV_SQL = _scorecard_all_funds_sql("ibov")

#: Equivalent DuckDB SQL of :func:`performance_table` (the twelve month columns follow one rule).
PERFORMANCE_TABLE_SQL = (
    "SELECT series_id, CAST(year(date) AS INTEGER) AS year, "
    + ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE month(date) = {m}) > 0 THEN "
        f"100 * (exp(coalesce(sum(log_return) FILTER (WHERE month(date) = {m}), 0)) - 1) END AS m{m:02d}"
        for m in range(1, 13))
    + f", 100 * (exp(coalesce(sum(log_return), 0)) - 1) AS ytd FROM ({SERIES_RETURNS_ALL_SQL}) GROUP BY ALL"
)

#: Equivalent DuckDB SQL of :func:`fund_cumulative_return`.
FUND_CUMULATIVE_RETURN_SQL = f"""
SELECT series_id AS fund_id, date,
       CASE WHEN log_return IS NOT NULL THEN
            100 * (exp(coalesce(sum(log_return) OVER (PARTITION BY series_id ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) - 1) END AS acc_return_pct
FROM ({SERIES_RETURNS_ALL_SQL}) WHERE series_id NOT IN ('cdi', 'ibov')
"""
