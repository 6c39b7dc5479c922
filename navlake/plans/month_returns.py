"""Monthly fund returns kept up to date from run to run.

A scheduled run replaces whole months of quotes. The table of monthly returns holds,
for each fund and month, the return and what it is made of: the first and last
price and the growth between them. A run reads only the quotes of the months that
it replaced. Later months follow from the stored rows, since a month's first return
rests on the latest earlier price, however long ago that was; earlier months can't change.

Each run writes the months that it changed to a folder of its own, and a month's
rows are those of the last run that wrote it. A repeated run reads only earlier
runs and replaces its own folder, so a run can stop anywhere. The log of changes
compares each version of a month with the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import log_to_percent
from navlake.operators.returns import price_factor, with_price_factors
from navlake.plans import ingest, jobs
from navlake.plans.revisions import compared
from navlake.plans.store import MEMBERS_SCHEMA, Store

TABLE = "month_returns"
SCHEMA = "fund_id string, growth double, first_price double, last_price double, return_pct double, run string, ym int"
#: Percentage points by which a return must move to count as revised.
LEAST_MOVE = 1e-6


def _log(factor):
    return F.ln(F.when(factor > 0, factor))


def month_growth(quotes: DataFrame) -> DataFrame:
    """First and last price of every fund and month, and the summed log returns between them (growth)."""
    rows = with_price_factors(quotes.select("fund_id", "ym", "date", F.col("quota").alias("price")), ("fund_id", "ym"))
    priced = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    return rows.groupBy("fund_id", "ym").agg(
        F.coalesce(F.sum(_log(F.col("factor"))), F.lit(0.0)).alias("growth"),
        F.min(priced)["price"].alias("first_price"), F.max(priced)["price"].alias("last_price"))


def with_returns(months: DataFrame) -> DataFrame:
    """Add ``return_pct`` to all months of the funds."""
    earlier = Window.partitionBy("fund_id").orderBy("ym").rowsBetween(Window.unboundedPreceding, -1)
    first = price_factor(F.col("first_price"), F.last("last_price", ignorenulls=True).over(earlier))
    return months.withColumn("return_pct", log_to_percent(F.col("growth") + F.coalesce(_log(first), F.lit(0.0))))


def _versions(store: Store) -> DataFrame:
    """All versions of all months; the table is created if it doesn't exist."""
    store.spark.createDataFrame([], SCHEMA).write.mode("ignore").partitionBy("run", "ym").parquet(store.path(TABLE))
    return store.spark.read.schema(SCHEMA).parquet(store.path(TABLE))


def month_returns(store: Store, before: str | None = None) -> DataFrame:
    """The stored monthly returns, as they were before a run if one is named."""
    rows = _versions(store)
    if before is not None:
        rows = rows.where(F.col("run") < before)
    return rows.join(rows.groupBy("ym").agg(F.max("run").alias("run")), ["run", "ym"])


def refresh_month_returns(store: Store, months: list[int], run: str) -> None:
    """Bring the monthly returns in line with the quotes after ``run`` has replaced ``months``.

    Runs are ordered by name.
    """
    if not months:
        return
    stored = month_returns(store, before=run).drop("run").withColumnRenamed("return_pct", "old_pct")
    earlier = F.col("ym") < min(months)
    # of the months before the first replaced one, only each fund's latest price matters
    before = stored.where(earlier & F.col("last_price").isNotNull()).groupBy("fund_id").agg(F.max_by("last_price", "ym").alias("last_price"))
    before = before.select("fund_id", F.lit(0.0).alias("growth"), F.lit(None).cast("double").alias("first_price"), "last_price",
                           F.lit(None).cast("double").alias("old_pct"), F.lit(0).alias("ym"))
    fresh = month_growth(store.quotes().where(F.col("ym").isin(months))).withColumn("old_pct", F.lit(None).cast("double"))
    replaced = F.col("ym").isin(months)
    months_on = with_returns(before.unionByName(stored.where(~earlier & ~replaced)).unionByName(fresh)).where("ym > 0")
    rows = store._stage(months_on, "month-returns")
    moved = rows.where(~replaced & (F.abs(F.col("return_pct") - F.col("old_pct")) > LEAST_MOVE)).select("ym").distinct()
    touched = [*months, *(r["ym"] for r in moved.collect())]
    rows.where(F.col("ym").isin(touched)).select("fund_id", "growth", "first_price", "last_price", "return_pct", "ym") \
        .repartition("ym").write.mode("overwrite").partitionBy("ym").parquet(store.path(f"{TABLE}/run={run}"))


def month_return_changes(store: Store) -> DataFrame:
    """Every monthly return that a run added, revised or removed: ``run, fund_id, ym, change, old_pct, new_pct``."""
    rows = _versions(store).select("run", "ym", "fund_id", F.col("return_pct").alias("quota"))
    versions = rows.select("run", "ym").distinct().withColumn("next", F.lead("run").over(Window.partitionBy("ym").orderBy("run")))
    old = rows.join(versions.where("next is not null"), ["run", "ym"]).withColumn("run", F.col("next"))
    changes = compared(old, rows, ["run", "fund_id", "ym"]).withColumnsRenamed({"old_quota": "old_pct", "new_quota": "new_pct"})
    return changes.where((F.col("change") != "revised") | (F.abs(F.col("new_pct") - F.col("old_pct")) > LEAST_MOVE))


def replaced_months(store: Store, run: str) -> list[int]:
    """Months whose quotes a run replaced, from its report of loaded members."""
    folder = store.path("quote_members")
    store.spark.createDataFrame([], MEMBERS_SCHEMA).write.mode("ignore").parquet(f"{folder}/none")
    reports = store.spark.read.schema(MEMBERS_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
    own = reports.where(F.col("winner") & F.col("_metadata.file_path").contains(f"/fetch-{run}/"))
    return [r["ym"] for r in own.select("ym").distinct().collect()]


def refresh_after_run(store: Store, fetched_at: dt.datetime) -> None:
    """Bring the monthly returns up to date after the scheduled run of a fetch."""
    run = ingest.run_name(fetched_at)
    refresh_month_returns(store, replaced_months(store, run), run)


def monthly_return_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Run every saved fetch, keep the monthly returns current after each, and return the log of their changes."""
    changes = month_return_changes(jobs.replay_fetches(spark, folder, rates=False, after_run=refresh_after_run))
    return changes.select(
        F.expr("to_timestamp_ntz(run, \"yyyyMMdd'T'HHmmss\")").alias("fetched_at"), "fund_id",
        F.floor(F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).alias("month"), "change", "old_pct", "new_pct")
