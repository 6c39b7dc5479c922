"""Reports over periods: requested funds one by one, a ranking within fund classes, and the rates by run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import annual_pct_from_raw, daily_factor_from_annual, log_to_percent
from navlake.operators import periods
from navlake.operators.rates import RATE_SERIES, distinct_files, parse_rate_files
from navlake.operators.returns import cumulative_percent
from navlake.plans import analytics as an
from navlake.plans.store import Store

#: Months that the class ranking looks back.
RANKING_MONTHS = (12, 24, 36)


def request_performance_table(store: Store, requests: DataFrame) -> DataFrame:
    """Year-by-month performance table of each request's series over the request's period."""
    return periods.performance_table(an.request_returns(store, requests), ("request_id", "series_id"))


def fund_performance_window(store: Store, requests: DataFrame) -> DataFrame:
    """Each requested fund over its request's period: its own curve, its months and years, and
    its curve beside the benchmark's over the dates on which both have a return."""
    fund = ("request_id", "fund_id")
    returns = an.request_returns(store, requests).select("request_id", "series_id", "date", "log_return")
    asked = requests.select("request_id", F.explode(F.array_distinct("fund_ids")).alias("series_id"))
    bench = requests.select("request_id", F.col("benchmark").alias("series_id"))
    bench = returns.join(bench, ["request_id", "series_id"]).select("request_id", "date", F.col("log_return").alias("_bench"))
    rows = returns.join(asked, ["request_id", "series_id"]).withColumnRenamed("series_id", "fund_id") \
        .join(bench, ["request_id", "date"], "left")
    both = F.col("log_return").isNotNull() & F.col("_bench").isNotNull()
    rows = rows.withColumns({"_shared": F.when(both, F.col("log_return")), "_shared_bench": F.when(both, F.col("_bench"))})

    def compounded(*span: Column) -> Column:
        return log_to_percent(F.coalesce(F.sum("log_return").over(Window.partitionBy(*fund, *span)), F.lit(0.0)))

    return rows.select(
        *fund, "date",
        cumulative_percent(fund).alias("acc_return_pct"),
        cumulative_percent(fund, "_shared").alias("fund_acc_pct"),
        cumulative_percent(fund, "_shared_bench").alias("bench_acc_pct"),
        compounded(F.year("date"), F.month("date")).alias("month_pct"),
        compounded(F.year("date")).alias("ytd_pct"),
    ).select(*fund, "date", "acc_return_pct", "fund_acc_pct", "bench_acc_pct",
             (F.col("fund_acc_pct") > F.col("bench_acc_pct")).alias("above"), "month_pct", "ytd_pct")


def _ranked(store: Store, months: int, start, end) -> DataFrame:
    """Scorecard and class rank of the funds that had a quota when the period began."""
    began = store.quotes_between(end=start).where(F.col("quota").isNotNull()).select("fund_id").distinct()
    classes = store.funds().select("fund_id", "fund_class")
    cards = an.scorecard_all_funds(store, RATE_SERIES, start, end).where(~F.col("is_benchmark")) \
        .withColumnRenamed("series_id", "fund_id").join(began, "fund_id").join(classes, "fund_id", "left")
    best_first = Window.partitionBy("fund_class").orderBy(F.desc_nulls_last("sharpe"), "fund_id")
    rank = F.when(F.col("sharpe").isNotNull(), F.row_number().over(best_first))
    return cards.select(F.lit(months).alias("months"), "fund_id", "fund_class", "volatility_pct", "sharpe",
                        "annual_return_pct", "total_return_pct", rank.alias("class_rank"))


def class_ranking(store: Store, months: tuple[int, ...] = RANKING_MONTHS) -> DataFrame:
    """Funds ranked within their class by Sharpe ratio over the last months before the latest quote."""
    last = F.max("date")
    days = store.quotes().agg(last, *[F.date_add(F.add_months(last, -m), 1) for m in months]).first()
    return reduce(DataFrame.unionByName, [_ranked(store, m, start, days[0]) for m, start in zip(months, days[1:])])


def rates_by_fetch(listings: DataFrame, rate_files: DataFrame, new_names: DataFrame) -> DataFrame:
    """The rates table after each run; ``new_names`` has the file names that each fetch lists first.

    A date keeps the rate of the first fetch that gives one, and of the smallest name in it.
    """
    parsed = parse_rate_files(distinct_files(rate_files)).where(F.col("problem").isNull())
    first = parsed.join(new_names, "file_name").groupBy("date").agg(F.min(F.struct("fetched_at", "file_name", "raw")).alias("_f"))
    annual = annual_pct_from_raw(F.col("_f.raw"))
    rates = first.select(F.col("_f.fetched_at").alias("_since"), F.lit(RATE_SERIES).alias("series_id"), "date",
                         annual.alias("annual_pct"), daily_factor_from_annual(annual).alias("factor"))
    fetches = listings.select("fetched_at").distinct()
    return fetches.join(rates, F.col("fetched_at") >= F.col("_since")).drop("_since")
