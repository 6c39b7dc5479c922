"""Jobs over a folder of landed tables: each takes ``(spark, folder)`` and returns a DataFrame.

Analytic jobs read a store loaded from the landed tables. The store is built
once per Spark application and folder (a full refresh from the newest
listings, written under the session's work folder) and then shared, which is
how the store is used in production: one refresh, many analyses. Each job loads
only the store tables that it reads.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import classify_file
from navlake.operators import quote_load as ql
from navlake.operators.register import funds_from_lines
from navlake.operators.search import resolve_ids, top_matches, top_matches_blocked
from navlake.plans import analytics as an
from navlake.plans import ingest, reports
from navlake.plans.store import MEMBERS_SCHEMA, QUOTE_REJECTS_SCHEMA, Store
from navlake.session import new_work_path
from navlake.sources.landed import Landed
from navlake.sources.listings import latest_listed_file, listing_manifest, rate_listing_manifest

#: Period of the fixed-window returns job.
WINDOW_START = dt.date(2019, 1, 1)
WINDOW_END = dt.date(2020, 6, 30)

#: Landed tables that a store is loaded from.
STORE_INPUTS = ("listings", "fund_register", "quote_rows", "rate_files", "index_history")

#: Store tables in load order, with the step that loads each; quotes are filtered by the funds.
_LOADS = {
    "funds": ingest.refresh_register,
    "quotes": ingest.refresh_quotes_full,
    "rates": ingest.refresh_rates,
    "index_prices": lambda store, landed, manifests: ingest.load_index_prices(store, landed),
}

_lock = threading.Lock()
_stores: dict[tuple, tuple[Store, dict]] = {}


def loaded_store(spark: SparkSession, folder: str, *tables: str) -> tuple[Store, dict]:
    """The store with ``tables`` (all, if none is named) loaded from ``folder``, and what each load returned.

    A table is loaded when a job of this application first asks for it. When
    files have landed since, a new store is started.
    """
    wanted = set(tables or _LOADS) | ({"funds"} if "quotes" in tables else set())
    landed = Landed(spark, folder)
    with _lock:
        key = (spark.sparkContext.applicationId, folder, landed.version(*STORE_INPUTS))
        if key not in _stores:
            store = Store(spark, new_work_path(spark, "store"))
            store.create_tables()
            _stores[key] = store, {}
        store, done = _stores[key]
        for table, load in _LOADS.items():
            if table in wanted and table not in done:
                if "manifests" not in done:
                    done["manifests"] = ingest.Manifests.materialized(store, landed.listings)
                done[table] = load(store, landed, manifests=done["manifests"])
        return store, done


def _store(spark: SparkSession, folder: str, *tables: str) -> Store:
    return loaded_store(spark, folder, *tables)[0]


# -- listings ---------------------------------------------------------------------

def listing_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed register and quote files of every saved HTML page, with modification times."""
    return listing_manifest(Landed(spark, folder).listings)


def rate_listing_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rate file names of every saved plain-text listing."""
    return rate_listing_manifest(Landed(spark, folder).listings)


def latest_register_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved register page, the register file modified last."""
    manifest = listing_manifest(Landed(spark, folder).listings.where(F.col("source") == "register"))
    return latest_listed_file(manifest)


def changed_quote_files(listings: DataFrame) -> DataFrame:
    """Per fetch, the quote files that a ledger replay loads, in load order.

    A file's ledger day before a fetch is the largest listed day of its earlier
    fetches: a fetch loads a file only when its listed day is later, and then
    the ledger takes that day, so in both cases the ledger keeps the maximum.
    """
    pages = listings.where(F.col("source").isin(*ingest.QUOTE_SOURCES))
    manifest = listing_manifest(pages).join(pages.select("listing_id", "base_url"), "listing_id")
    per_fetch = manifest.groupBy("fetched_at", "file_name").agg(
        F.min(F.struct(F.when(F.col("source") == "daily_hist", 0).otherwise(1).alias("rank"),
                       "position", "listed_at", "base_url")).alias("_f"))
    rows = per_fetch.select("fetched_at", "file_name", F.col("_f.rank").alias("_rank"),
                            F.col("_f.position").alias("_pos"), F.col("_f.listed_at").alias("listed_at"),
                            F.col("_f.base_url").alias("base_url"))
    earlier = Window.partitionBy("file_name").orderBy("fetched_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ledger_day = F.coalesce(F.max(F.to_date("listed_at")).over(earlier), F.lit(dt.date(1900, 1, 1)))
    changed = rows.withColumn("_ledger", ledger_day).where(F.to_date("listed_at") > F.col("_ledger"))
    order = Window.partitionBy("fetched_at").orderBy("_rank", "_pos", "file_name")
    return changed.select(
        "fetched_at", "file_name", "listed_at",
        classify_file("file_name").alias("kind"),
        F.concat("base_url", "file_name").alias("url"),
        F.row_number().over(order).cast("int").alias("load_order"),
    )


def changed_quote_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch, the new or restated quote files to load, with kind, location and order."""
    return changed_quote_files(Landed(spark, folder).listings)


def unseen_rate_files(listings: DataFrame) -> DataFrame:
    """Per fetch, the rate names listed on its rates page and on no earlier one."""
    names = rate_listing_manifest(listings).select("fetched_at", "file_name").distinct()
    first = names.groupBy("file_name").agg(F.min("fetched_at").alias("fetched_at"))
    return first.select("fetched_at", "file_name")


def unseen_rate_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return unseen_rate_files(Landed(spark, folder).listings)


# -- register -------------------------------------------------------------------------

def refresh_register_job(spark: SparkSession, folder: str) -> DataFrame:
    """The funds table rebuilt from the newest register file."""
    return _store(spark, folder, "funds").funds()


def register_load_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the newest register file that do not become funds, with the reason."""
    return _store(spark, folder, "funds").read("register_rejects")


def register_by_fetch(listings: DataFrame, fund_register: DataFrame) -> DataFrame:
    """The funds table each fetch's register page gives, with ``fetched_at``.

    Each distinct register file is cleaned once and joined to the fetches that pick it.
    """
    manifest = listing_manifest(listings.where(F.col("source") == "register"))
    picks = latest_listed_file(manifest)
    newest_page = picks.groupBy("fetched_at").agg(F.max("listing_id").alias("listing_id"))
    picks = picks.join(newest_page, ["fetched_at", "listing_id"], "left_semi").select("fetched_at", "file_name")
    files = picks.select("file_name").distinct()
    lines = fund_register.join(files, "file_name", "left_semi")
    funds = funds_from_lines(lines, ("file_name",))
    return picks.join(funds, "file_name").drop("file_name")


def register_by_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    landed = Landed(spark, folder)
    return register_by_fetch(landed.listings, landed.fund_register)


# -- quotes -----------------------------------------------------------------------------

def refresh_quotes_full_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes after loading every listed quote file version in one run."""
    return _store(spark, folder, "quotes").quotes()


def quote_load_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed quote lines of loaded members that the full load does not store, with the reason."""
    info = loaded_store(spark, folder, "quotes")[1]
    path = info["quotes"].get("rejects")
    if path is None:
        return spark.createDataFrame([], QUOTE_REJECTS_SCHEMA)
    return spark.read.schema(QUOTE_REJECTS_SCHEMA).parquet(path)


def member_load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per member of the full load: order, month, counts and whether it supplies its month."""
    info = loaded_store(spark, folder, "quotes")[1]
    path = info["quotes"].get("members")
    if path is None:
        return spark.createDataFrame([], MEMBERS_SCHEMA)
    return spark.read.schema(MEMBERS_SCHEMA).parquet(path)


def replay_fetches(spark: SparkSession, folder: str, rates: bool,
                   after_run: Callable[[Store, dt.datetime], None] | None = None) -> Store:
    """Run every saved fetch in order as a scheduled run against a new store.

    ``after_run``, if given, is called with the store and the fetch time after each run.
    """
    landed = Landed(spark, folder)
    store = Store(spark, new_work_path(spark, "replay"))
    store.create_tables()
    manifests = ingest.Manifests.materialized(store, landed.listings)
    fetches = ingest.fetch_times(landed.listings)
    registers = ingest.register_files_by_fetch(manifests, fetches)
    register = lines = None
    for fetched_at in fetches:
        out = ingest.refresh_fetch(store, landed, fetched_at, quotes=True, rates=rates, manifests=manifests,
                                   loaded_register=register, register_name=registers[fetched_at], quote_rows=lines)
        register = out["register"]
        if lines is None and fetched_at != fetches[-1]:
            # the first run loads most files; each later one reads only its own among the rest
            lines = ingest.lines_by_file(store, ingest.unloaded_lines(store, landed.quote_rows, manifests, fetched_at))
        if after_run:
            after_run(store, fetched_at)
    return store


def refresh_quotes_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes after replaying every fetch with a file ledger."""
    return replay_fetches(spark, folder, rates=False).quotes()


def refresh_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file ledger after replaying every fetch: register, quotes, then unseen rate files."""
    return replay_fetches(spark, folder, rates=True).ledger()


# -- rates and index ----------------------------------------------------------------

def refresh_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rates table loaded from the newest rates listing."""
    return _store(spark, folder, "rates").rates()


def rate_file_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed rate files that give no rate, with the reason."""
    return _store(spark, folder, "rates").read("rate_rejects")


def load_index_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The index price table used as the ``ibov`` series."""
    return _store(spark, folder, "index_prices").index_prices()


# -- returns and periods -------------------------------------------------------------

def series_returns_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.series_returns_all(_store(spark, folder))


def series_returns_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.series_returns_window(_store(spark, folder), WINDOW_START, WINDOW_END)


def monthly_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_returns(_store(spark, folder))


def yearly_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.yearly_returns(_store(spark, folder))


def performance_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.performance_table(_store(spark, folder))


def monthly_return_signs_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.monthly_return_signs(_store(spark, folder))


def fund_cumulative_return_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.fund_cumulative_return(_store(spark, folder, "quotes"))


def benchmark_relative_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.benchmark_relative_curve(_store(spark, folder, "quotes", "rates"), "cdi")


# -- all funds against a benchmark -------------------------------------------------

def scorecard_all_funds_cdi_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.scorecard_all_funds(_store(spark, folder, "quotes", "rates"), "cdi")


def scorecard_all_funds_ibov_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.scorecard_all_funds(_store(spark, folder, "quotes", "index_prices"), "ibov")


def fund_benchmark_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.fund_benchmark_correlation(_store(spark, folder, "quotes", "rates"), "cdi")


def all_pairs_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.all_pairs_correlation(_store(spark, folder, "quotes", "rates"), "cdi")


# -- comparison requests -----------------------------------------------------------

def _requests(spark, folder) -> DataFrame:
    return Landed(spark, folder).compare_requests


def request_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.request_returns(_store(spark, folder), _requests(spark, folder))


def aligned_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.aligned_panel(_store(spark, folder), _requests(spark, folder))


def complete_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.complete_dates(_store(spark, folder), _requests(spark, folder))


def compare_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.compare_scorecard(_store(spark, folder), _requests(spark, folder))


def compare_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.compare_curves(_store(spark, folder), _requests(spark, folder))


def compare_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.compare_correlations(_store(spark, folder), _requests(spark, folder))


def fund_performance_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curve, performance table and benchmark-relative curve of each requested fund over its request's period."""
    return reports.fund_performance_window(_store(spark, folder), _requests(spark, folder))


def request_performance_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-month performance table of each request's series over the request's period."""
    return reports.request_performance_table(_store(spark, folder), _requests(spark, folder))


def class_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Funds ranked within their class by Sharpe ratio over the last one, two and three years."""
    return reports.class_ranking(_store(spark, folder, "quotes", "rates"))


def rate_refresh_by_fetch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rates table after each scheduled run, to check that no later run changes a stored date."""
    landed = Landed(spark, folder)
    return reports.rates_by_fetch(landed.listings, landed.rate_files, unseen_rate_files(landed.listings))


# -- name search -------------------------------------------------------------------

def find_funds_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every search text, the five most similar registered fund names."""
    return top_matches(Landed(spark, folder).name_queries, _store(spark, folder, "funds").funds(), 5)


def find_funds_blocked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top-five search that only scores names sharing a rare trigram with the query."""
    return top_matches_blocked(Landed(spark, folder).name_queries, _store(spark, folder, "funds").funds(), 5)


def resolve_fund_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each search text's best match turned into a fund id."""
    funds = _store(spark, folder, "funds").funds()
    return resolve_ids(top_matches(Landed(spark, folder).name_queries, funds, 5), funds)


def history_lines(listings: DataFrame, fund_register: DataFrame, quote_rows: DataFrame,
                  store: Store) -> tuple[DataFrame, DataFrame]:
    """The lines that all saved fetches load, marked as loads do, and one row per loaded member.

    Every fetch's changed files (:func:`changed_quote_files`) load against
    that fetch's register (:func:`register_by_fetch`); members are ordered by
    fetch, then file order, then member name. ``run_order`` is the fetch time.
    ``store`` receives the small member table.
    """
    loads = store._stage(changed_quote_files(listings).select(
        "file_name", "listed_at", F.col("fetched_at").alias("run_order"), F.col("load_order").alias("file_order")), "history-loads")
    names = sorted({r["file_name"] for r in loads.select("file_name").distinct().collect()})
    registers = register_by_fetch(listings, fund_register).select(F.col("fetched_at").alias("run_order"), "fund_id")
    marked = ql.mark_survivors(ql.landed_lines(quote_rows, loads, names), registers, ("run_order",))
    return marked, store._stage(ql.member_months(marked), "history-members")


def rebuild_quotes_from_history(listings: DataFrame, fund_register: DataFrame, quote_rows: DataFrame,
                                store: Store) -> DataFrame:
    """The quotes table a replay of every saved fetch leaves, computed in one pass.

    Each month keeps the rows of the last member loaded for it. Used for
    backfills and to check the run-by-run replay.
    """
    marked, members = history_lines(listings, fund_register, quote_rows, store)
    members = ql.with_winners(members)
    return ql.stored_rows(marked, members.drop("run_order", "file_order"), rows=ql.winning_lines(members))


def quotes_from_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quotes table a replay of every saved fetch leaves, rebuilt in one pass (for backfills)."""
    landed = Landed(spark, folder)
    return rebuild_quotes_from_history(landed.listings, landed.fund_register, landed.quote_rows,
                                       Store(spark, new_work_path(spark, "history")))
