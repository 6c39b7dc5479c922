"""Benchmark comparison: aligned panels, scorecards, cumulative curves and correlations.

A *panel* is long: ``group keys, series_id, is_benchmark, date, log_return``
where the dates are the benchmark's calendar and ``log_return`` is NULL on a
date the series has no return. Fund returns are computed on the fund's own
dates first and only then aligned, so a return on a date off the benchmark's
calendar is dropped, never merged into the next day.

Statistics per series over the panel (``N`` = number of panel dates, gaps included):

- ``volatility_pct = 100 * sqrt(252) * sample stddev`` of the non-null returns,
  exactly 0 when they are all equal, NULL under two;
- ``total_return_pct = 100 * (exp(S) - 1)`` with ``S`` the sum of non-null returns (0 if none);
- ``annual_return_pct = 100 * (exp(252 * S / N) - 1)``, NULL when ``N = 0``;
- ``sharpe = (annual_return_pct - benchmark's) / volatility_pct``, NULL when
  the volatility is 0 or NULL.

Correlations are Pearson over the dates both series have a return, NULL under
two such dates or when either series is constant over them. Built-in
``corr`` divides by zero on a constant series, so the correlation is put
together from ``covar_samp`` and ``var_samp`` with an exact constant test
(``min = max``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SCORE_COLUMNS = ("volatility_pct", "sharpe", "annual_return_pct", "total_return_pct")


def _clamp_unit(c: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))


def pearson(a: str, b: str) -> list[Column]:
    """Aggregates giving ``n_obs`` and ``correlation`` of two columns over rows where both are set."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a))
    y = F.when(both, F.col(b))
    return [
        F.count(x).alias("_n"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.min(x).alias("_minx"), F.max(x).alias("_maxx"),
        F.min(y).alias("_miny"), F.max(y).alias("_maxy"),
    ]


def pearson_result() -> list[Column]:
    """``n_obs, correlation`` from the aggregates of :func:`pearson`."""
    constant = (F.col("_minx") == F.col("_maxx")) | (F.col("_miny") == F.col("_maxy"))
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    value = F.when((F.col("_n") >= 2) & ~constant, _clamp_unit(corr))
    return [F.col("_n").cast("long").alias("n_obs"), value.cast("double").alias("correlation")]


def with_sharpe(stats: DataFrame, keys: tuple[str, ...], bench_annual: float | None = None) -> DataFrame:
    """Add ``sharpe``: annualized return minus the benchmark's, over the series' own volatility.

    With grouping ``keys`` the benchmark row of each group is joined on the
    keys; for a single group pass the benchmark's annualized return as
    ``bench_annual`` (a number computed beforehand).
    """
    vol = F.col("volatility_pct")
    if keys:
        bench = stats.where(F.col("is_benchmark")).select(*keys, F.col("annual_return_pct").alias("_bench"))
        stats = stats.join(bench, list(keys), "left")
        bench_col = F.col("_bench")
    else:
        bench_col = F.lit(bench_annual).cast("double")
    sharpe = F.when(vol.isNotNull() & (vol != 0), F.try_divide(F.col("annual_return_pct") - bench_col, vol))
    out = stats.withColumn("sharpe", sharpe)
    return out.drop("_bench") if keys else out


def curves(panel: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys, series_id, date, acc_return_pct`` on the panel's dates; NULL on a gap, resuming after."""
    w = Window.partitionBy(*keys, "series_id").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = F.expm1(F.coalesce(F.sum("log_return").over(w), F.lit(0.0))) * F.lit(100.0)
    return panel.select(*keys, "series_id", "date",
                        F.when(F.col("log_return").isNotNull(), acc).alias("acc_return_pct"))


def complete_dates(panel: DataFrame, keys: tuple[str, ...], n_series: DataFrame) -> DataFrame:
    """Panel dates on which every series of the group has a return.

    ``n_series`` holds ``keys, n_series``: the number of series the group compares.
    """
    per_date = panel.groupBy(*keys, "date").agg(F.count("log_return").alias("_k"))
    return (
        per_date.join(n_series, list(keys))
        .where(F.col("_k") == F.col("n_series"))
        .select(*keys, "date")
    )


def relative_curve(fund_returns: DataFrame, bench_returns: DataFrame) -> DataFrame:
    """Per fund, cumulative returns of fund and benchmark over the dates both have a return.

    ``fund_returns`` has ``fund_id, date, log_return``; ``bench_returns`` has
    ``date, log_return`` with one row per date (a calendar-sized table, broadcast).
    Returns ``fund_id, date, fund_acc_pct, bench_acc_pct, above`` where
    ``above`` is strict: equal is not above.
    """
    funds = fund_returns.where(F.col("log_return").isNotNull()) \
        .select("fund_id", "date", F.col("log_return").alias("_rf"))
    bench = bench_returns.where(F.col("log_return").isNotNull()).select("date", F.col("log_return").alias("_rb"))
    pairs = funds.join(F.broadcast(bench), "date")
    w = Window.partitionBy("fund_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        pairs.select("fund_id", "date",
                     (F.expm1(F.sum("_rf").over(w)) * F.lit(100.0)).alias("fund_acc_pct"),
                     (F.expm1(F.sum("_rb").over(w)) * F.lit(100.0)).alias("bench_acc_pct"))
        .withColumn("above", F.col("fund_acc_pct") > F.col("bench_acc_pct"))
    )
