"""What changes in the stored quotes from run to run, and repairs of what scheduled runs left behind.

The publisher often restates past months. Each run replaces whole months, so a
month's history is a sequence of versions; only versions that follow each other are
compared, and a month that no run reloads isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.operators import quote_load as ql
from navlake.operators.common import spread
from navlake.plans import jobs
from navlake.plans.store import Store
from navlake.session import new_work_path
from navlake.sources.landed import Landed


def compared(old: DataFrame, new: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Rows whose quota differs between two tables: the keys, change, old_quota and new_quota.

    Two missing prices are equal, a missing one and a number are not. ``rows``, the
    number of both tables' rows, lets the tasks grow in number instead of in size.
    """
    both = old.select(*keys, "quota", F.lit(False).alias("new")).unionByName(new.select(*keys, "quota", F.lit(True).alias("new")))
    if rows is not None:
        both = spread(both, rows, *keys)
    sides = both.groupBy(*keys).agg(
        F.bool_or(~F.col("new")).alias("before"), F.bool_or("new").alias("after"),
        F.max(F.when(~F.col("new"), F.col("quota"))).alias("old_quota"), F.max(F.when(F.col("new"), F.col("quota"))).alias("new_quota"))
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").when(
        ~F.col("old_quota").eqNullSafe(F.col("new_quota")), "revised")
    return sides.select(*keys, change.alias("change"), "old_quota", "new_quota").where("change is not null")


def quote_changes(listings: DataFrame, fund_register: DataFrame, quote_rows: DataFrame, store: Store) -> DataFrame:
    """Every stored quote that a fetch's run adds, revises or removes.

    Returns ``fetched_at, fund_id, date, change, old_quota, new_quota``. Applied in
    the order of the fetches, the changes lead from an empty table to the one
    that the last run leaves. ``store`` receives the small table of loaded members.
    """
    marked, members = jobs.history_lines(listings, fund_register, quote_rows, store)
    last = F.max("load_order").over(Window.partitionBy("run_order", "ym"))
    members = members.withColumn("winner", F.col("ym").isNotNull() & (F.col("load_order") == last))
    versions = members.where("winner").withColumn("next", F.lead("run_order").over(Window.partitionBy("ym").orderBy("run_order")))
    lines = ql.winning_lines(members)
    rows = ql.stored_rows(marked, members.drop("run_order", "file_order"), by=("run_order",), rows=lines)
    rows = rows.join(versions.select("run_order", "ym", "next"), ["run_order", "ym"])
    keys = ["fetched_at", "fund_id", "date"]
    new = rows.withColumn("fetched_at", F.col("run_order"))
    old = rows.where("next is not null").withColumn("fetched_at", F.col("next"))
    return compared(old, new, keys, 2 * lines)


def quote_changes_by_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Log of every stored quote that each scheduled run adds, revises or removes."""
    landed = Landed(spark, folder)
    return quote_changes(landed.listings, landed.fund_register, landed.quote_rows, Store(spark, new_work_path(spark, "changes")))


def repair_months(store: Store, right: DataFrame) -> DataFrame:
    """Replace the stored months that differ from ``right`` and return the differences.

    ``right`` has the columns of the quotes table. Returns ``ym, fund_id`` and the
    number of dates ``added``, ``removed`` and ``revised``; other months aren't
    written, and a second run finds nothing.
    """
    changes = compared(store.quotes(), right, ["ym", "fund_id", "date"])
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "revised")]
    report = store._stage(changes.groupBy("ym", "fund_id").agg(*counts), "repairs")
    months = sorted(r["ym"] for r in report.select("ym").distinct().collect())
    if months:
        rows = store._stage(right.where(F.col("ym").isin(months)), "repaired-months")
        filled = {r["ym"] for r in rows.select("ym").distinct().collect()}
        store.replace_months(rows)
        for month in months:
            if month not in filled:
                store.clear_month(month)
    return report


def repair_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the quotes that scheduled runs left in line with the newest listings; returns what differed."""
    landed = Landed(spark, folder)
    store = Store(spark, new_work_path(spark, "repair"))
    store.create_tables()
    store.replace_months(jobs.rebuild_quotes_from_history(landed.listings, landed.fund_register, landed.quote_rows, store))
    return repair_months(store, jobs.refresh_quotes_full_job(spark, folder))
