"""What holders lived through: the deepest fall of each series, and returns of holding periods from any starting day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.operators.common import spread
from navlake.plans import analytics as an
from navlake.plans import jobs
from navlake.plans.store import Store

#: Months that a fund is held.
HOLDING_MONTHS = (12, 24, 36)
#: Percentage points by which a fund must exceed the reference rate to beat it.
LEAST_LEAD = 1e-9


def deepest_falls(store: Store) -> DataFrame:
    """The deepest fall of every fund and of the stock index from an earlier high.

    Returns ``series_id, fall_pct, peak_date, trough_date, recovery_date``. Prices that
    are missing, 0 or negative are passed over. A series that never falls has 0 and no dates.
    """
    funds = store.quotes().select(F.col("fund_id").alias("series_id"), "date", F.col("quota").alias("price"))
    index = store.index_prices().select("series_id", "date", F.col("adj_close").alias("price"))
    prices = funds.unionByName(index).where("price > 0 and not isnan(price)")
    upto = Window.partitionBy("series_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    highs = prices.withColumn("high", F.max("price").over(upto))
    peak = F.last(F.when(F.col("price") == F.col("high"), F.col("date")), ignorenulls=True).over(upto)
    worst = highs.withColumn("peak", peak).groupBy("series_id").agg(
        F.min(F.struct((F.col("price") / F.col("high")).alias("ratio"), "date", "high", "peak")).alias("w"))
    worst = worst.select("series_id", "w.ratio", F.col("w.date").alias("trough"), "w.high", "w.peak")
    later = prices.join(worst.select("series_id", "trough", "high"), "series_id").where("date > trough and price >= high")
    recovered = later.groupBy("series_id").agg(F.min("date").alias("recovered"))
    fell = F.col("ratio") < 1
    return worst.join(recovered, "series_id", "left").select(
        "series_id", F.when(fell, 100 * (F.col("ratio") - 1)).otherwise(0.0).alias("fall_pct"),
        F.when(fell, F.col("peak")).alias("peak_date"), F.when(fell, F.col("trough")).alias("trough_date"),
        F.when(fell, F.col("recovered")).alias("recovery_date"))


def rolling_returns(store: Store, months: tuple[int, ...] = HOLDING_MONTHS) -> DataFrame:
    """How often holding a fund for some months beat the reference rate, whatever the day it ended.

    Returns ``months, fund_id, windows, beat_pct, worst_pct, median_pct, best_pct``. A
    window starts on the fund's latest date on or before its end less the months; one
    that starts before the first rate doesn't count.
    """
    series = an.series_returns_all(store)
    funds = series.where(~F.col("series_id").isin(*an.BENCHMARKS)).select(F.col("series_id").alias("fund_id"), "date", "nav")

    # the rate's summed log return on every day of the calendar, so that any date finds its own
    rates = series.where(F.col("series_id") == an.RATE_SERIES).select("date", "log_return")
    days = series.agg(F.min(F.when(F.col("series_id") == an.RATE_SERIES, F.col("date"))).alias("first"), F.max("date").alias("last"))
    calendar = days.where("first is not null").select(F.explode(F.expr("sequence(first, last)")).alias("date"))
    summed = F.sum(F.coalesce("log_return", F.lit(0.0))).over(Window.orderBy("date"))
    grown = F.broadcast(calendar.join(rates, "date", "left").select("date", summed.alias("rate")))

    # every quote becomes an end and a start for each of the months
    funds = spread(funds, 2 * len(months) * store.quotes().count(), "fund_id")
    points = funds.withColumn("months", F.explode(F.array(*map(F.lit, months)))).withColumn("is_end", F.explode(F.array(F.lit(0), F.lit(1))))
    points = points.withColumn("at", F.expr("if(is_end = 1, add_months(date, -months), date)"))
    so_far = Window.partitionBy("fund_id", "months").orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(F.col("is_end") == 0, F.struct("date", "nav")), ignorenulls=True).over(so_far)
    windows = points.withColumn("start", start).where("is_end = 1 and start is not null")
    windows = windows.join(grown.withColumnRenamed("rate", "rate_end"), "date").join(
        grown.select(F.col("date").alias("start_date"), F.col("rate").alias("rate_start")), F.col("start.date") == F.col("start_date"))
    windows = windows.select(
        "months", "fund_id", (100 * (F.col("nav") / F.col("start.nav") - 1)).alias("fund_pct"),
        (100 * (F.exp(F.col("rate_end") - F.col("rate_start")) - 1)).alias("rate_pct"))
    return windows.groupBy("months", "fund_id").agg(
        F.count(F.lit(1)).alias("windows"),
        (100 * F.avg((F.col("fund_pct") > F.col("rate_pct") + LEAST_LEAD).cast("double"))).alias("beat_pct"),
        F.min("fund_pct").alias("worst_pct"), F.median("fund_pct").alias("median_pct"), F.max("fund_pct").alias("best_pct"))


def deepest_falls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deepest fall of every fund and of the stock index, with its dates."""
    return deepest_falls(jobs.loaded_store(spark, folder, "quotes", "index_prices")[0])


def rolling_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of holding each fund for one, two and three years, against the reference rate."""
    return rolling_returns(jobs.loaded_store(spark, folder, "quotes", "rates", "index_prices")[0])
