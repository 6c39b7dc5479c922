"""Ingest runs: register, quote files, reference rates and index prices into the store.

Each run starts from files that have already landed (the ``Landed`` tables)
and from saved directory listings. Only file lists and a handful of
per-member counts reach the driver; every row of data is read, filtered and
written by distributed jobs.

Runs:

- :func:`refresh_register`: rebuild the funds table from the newest register file.
- :func:`load_quote_versions`: load a list of quote file versions (the full
  load and each incremental run use it).
- :func:`refresh_quotes_full`: load every file of the newest quote listings.
- :func:`refresh_quotes_incremental_run`: load the files that are new or
  restated against the ledger.
- :func:`refresh_rates`: load listed rate files.
- :func:`load_index_prices`: store the stock-index prices.
- :func:`refresh_fetch`: one scheduled run (register, then quotes, then rates).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.functions.expressions import nan_to_null
from navlake.operators import quote_load as ql
from navlake.operators.common import broadcast_if_small, small_table
from navlake.operators.rates import distinct_files, parse_rate_files, rate_rejects, rates_from_parsed
from navlake.operators.register import funds_from_lines, register_rejects
from navlake.plans.store import LEDGER_SCHEMA, MEMBERS_SCHEMA, NO_DATE, QUOTE_REJECTS_SCHEMA, RATE_REJECTS_SCHEMA, Store
from navlake.sources.files import read_archives, read_delimited
from navlake.sources.landed import Landed
from navlake.sources.listings import (
    LISTING_MANIFEST_SQL,
    RATE_LISTING_MANIFEST_SQL,
    latest_listed_file,
    listing_manifest,
    newest_listing,
    rate_listing_manifest,
)

#: Ticker of the stock index in the landed price history, and its series id.
INDEX_TICKER = "ibov"
INDEX_SERIES = "ibov"

QUOTE_SOURCES = ("daily_hist", "daily")

#: Landed lines for which a quote load writes one file.
ROWS_PER_FILE = 250_000

LOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("run_order", T.IntegerType()),
    T.StructField("file_order", T.IntegerType()),
])


def _pages_until(pages: DataFrame, fetched_at=None) -> DataFrame:
    if fetched_at is None:
        return pages
    return pages.where(F.col("fetched_at") <= F.lit(fetched_at).cast("timestamp_ntz"))


class Manifests:
    """Parsed listings: ``html`` (register and quote pages) and ``rates`` (rate folder pages).

    Parsing is lazy by default; :meth:`materialized` writes both manifests to
    the store's staging folder once, for jobs that consult them many times.
    """

    def __init__(self, listings: DataFrame, html: DataFrame | None = None, rates: DataFrame | None = None):
        self.listings = listings
        self.html = html if html is not None else listing_manifest(listings)
        self.rates = rates if rates is not None else \
            rate_listing_manifest(listings).withColumn("source", F.lit("rates"))

    @classmethod
    def materialized(cls, store: Store, listings: DataFrame) -> "Manifests":
        lazy = cls(listings)
        return cls(listings, store._stage(lazy.html, "manifest-html"), store._stage(lazy.rates, "manifest-rates"))


def _manifests(landed: Landed, manifests: Manifests | None) -> Manifests:
    return manifests if manifests is not None else Manifests(landed.listings)


# -- register ------------------------------------------------------------------

def register_file(manifests: Manifests, fetched_at=None) -> str | None:
    """Name of the register file to load: the newest register page's file modified last."""
    page = newest_listing(manifests.html, _pages_until(manifests.listings, fetched_at), "register")
    chosen = latest_listed_file(page).select("file_name").collect()
    return chosen[0]["file_name"] if chosen else None


def register_files_by_fetch(manifests: Manifests, fetch_list: list) -> dict:
    """For each fetch, the register file its run loads: that fetch's newest register page's
    latest file, or the previous fetch's choice when the fetch has no register page.
    One job for all fetches; the result is one name per fetch."""
    picks = latest_listed_file(manifests.html.where(F.col("source") == "register"))
    newest = {}
    for r in picks.orderBy("fetched_at", "listing_id").collect():
        newest[r["fetched_at"]] = r["file_name"]
    out, current = {}, None
    for fetched_at in fetch_list:
        current = newest.get(fetched_at, current)
        out[fetched_at] = current
    return out


def refresh_register(store: Store, landed: Landed, fetched_at=None, manifests: Manifests | None = None,
                     loaded_file: str | None = None, file_name: str | None = None) -> str | None:
    """Replace the funds table from the newest register file (as of ``fetched_at``).

    Also replaces the register quarantine with the file's lines that do not
    become funds. Returns the chosen file name, or None when no page lists one
    (the funds table is then left as it is). When the chosen file is
    ``loaded_file`` (the one the funds table already comes from) nothing is
    rewritten, since the same file gives the same funds. ``file_name`` skips
    the lookup when the caller already knows which file to load.
    """
    name = file_name if file_name is not None else register_file(_manifests(landed, manifests), fetched_at)
    if name is None or name == loaded_file:
        return name
    lines = landed.fund_register.where(F.col("file_name") == name)
    store.replace_funds(funds_from_lines(lines))
    store.replace_register_rejects(register_rejects(lines))
    return name


# -- quotes ----------------------------------------------------------------------

def quote_listing_files(manifests: Manifests, fetched_at=None) -> DataFrame:
    """Manifest rows of the newest archive page and the newest monthly page."""
    pages = _pages_until(manifests.listings, fetched_at)
    archives, months = (newest_listing(manifests.html, pages, source) for source in QUOTE_SOURCES)
    return archives.unionByName(months)


def ordered_loads(files: DataFrame) -> list[dict]:
    """The small list of file versions to load, in load order (one per file name)."""
    first = files.groupBy("file_name").agg(
        F.min(F.struct("source_rank", "position", "listed_at", "source")).alias("_f"))
    rows = first.select(
        "file_name", F.col("_f.listed_at").alias("listed_at"),
        F.col("_f.source").alias("source"), F.col("_f.position").alias("position"),
    )
    rows = ql.file_load_order(rows)
    return [r.asDict() for r in rows.orderBy("file_order").collect()]


def _with_source_rank(files: DataFrame) -> DataFrame:
    rank = F.when(F.col("source") == "daily_hist", F.lit(0)).otherwise(F.lit(1))
    return files.withColumn("source_rank", rank)


def load_quote_versions(store: Store, quote_rows: DataFrame, loads: list[dict],
                        run_label: str = "run") -> dict:
    """Load quote file versions into the store, in the order given.

    Writes, in this order: the replaced months of ``quotes``, the rejected
    lines to ``quote_rejects``, the member report to ``quote_members/<run>``,
    and finally the ledger. ``run_label`` names the run's folders, so a run that is
    repeated after a stop replaces what it had written. ``quote_rows`` are read
    several times, so they should be stored lines. Returns ``{"members": path, "files": n}``.
    """
    spark = store.spark
    members_path = store.path(f"quote_members/{run_label}")
    if not loads:
        return {"members": None, "files": 0}
    load_rows = [(d["file_name"], d["listed_at"], 1, int(d["file_order"])) for d in loads]
    loads_df = broadcast_if_small(small_table(spark, load_rows, LOAD_SCHEMA), len(load_rows))
    names = sorted({d["file_name"] for d in loads})

    lines = ql.landed_lines(quote_rows, loads_df, names)
    # reading the stored lines again for each pass takes less time and memory than keeping the marked ones
    funds = store.funds().coalesce(1)
    fund_rows = funds.count()
    days = None
    try:
        # pass 1: one row per member version (a table the size of the file list),
        # fixed before any row is written
        member_table = ql.with_winners(ql.member_months(ql.mark_survivors(lines, funds, fund_rows=fund_rows)))
        member_rows = member_table.collect()
        members = small_table(spark, member_rows, member_table.schema)
        members_b = broadcast_if_small(members, len(member_rows))

        # the members name the loaded versions, so the next passes need no other choice of lines
        marked = ql.mark_survivors(ql.file_lines(quote_rows, names), funds, fund_rows=fund_rows)

        # pass 2: every member's fund-days; the winners' replace their months
        tasks = max(1, math.ceil(sum(r["rows_in"] for r in member_rows) / ROWS_PER_FILE))
        days = ql.fund_days(marked, members_b, tasks).persist(StorageLevel.MEMORY_AND_DISK)
        store.replace_months(days.where("winner"), partitioned=True)

        # pass 3: quarantine, then the member report from the quarantine counts
        repeated = days.where("first_line < last_line")
        rejects_path = store.path(f"quote_rejects/run={run_label}")
        ql.rejected_lines(marked, members_b, broadcast_if_small(repeated, repeated.count())) \
            .select(*QUOTE_REJECTS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(rejects_path)
        rejected = {tuple(r[c] for c in ql.MEMBER_KEY): r["count"] for r in
                    spark.read.schema(QUOTE_REJECTS_SCHEMA).parquet(rejects_path).groupBy(*ql.MEMBER_KEY).count().collect()}
        report = []
        for r in member_rows:
            key = tuple(r[c] for c in ql.MEMBER_KEY)
            out = rejected.get(key, 0)
            report.append((*key, r["load_order"], r["ym"], r["rows_in"], r["rows_in"] - out, out, r["winner"]))
        small_table(spark, report, MEMBERS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(members_path)

        # the ledger goes last: a run that stops before it is repeated in full
        ledger_rows = small_table(
            spark, [(d["file_name"], d["listed_at"].date()) for d in loads if d["listed_at"] is not None], LEDGER_SCHEMA)
        store.record_files(ledger_rows)
    finally:
        if days is not None:
            days.unpersist()
    return {"members": members_path, "files": len(loads), "rejects": rejects_path}


def refresh_quotes_full(store: Store, landed: Landed, fetched_at=None, manifests: Manifests | None = None) -> dict:
    """Load every file version of the newest archive and monthly listings."""
    files = _with_source_rank(quote_listing_files(_manifests(landed, manifests), fetched_at))
    return load_quote_versions(store, landed.quote_rows, ordered_loads(files), "full")


def raw_quote_lines(spark: SparkSession, folder: str, loads: list[dict]) -> DataFrame:
    """Lines of the listed quote files as the publisher serves them, from ``folder``.

    Monthly files are CSV, yearly ones ZIP archives of such CSV members. The columns
    are those of the landed ``quote_rows`` that a load reads; a file's version is
    its listed time. Listed files that aren't in the folder give no lines.
    """
    there = {r["name"]: r["path"] for r in spark.read.format("binaryFile").load(folder)
             .select("path", F.col("_metadata.file_name").alias("name")).collect()}
    found = [d for d in loads if d["file_name"] in there]
    columns = ["cnpj_fundo", "dt_comptc", "vl_quota"]

    def paths(archives: bool) -> list[str]:
        return [there[d["file_name"]] for d in found if d["file_name"].lower().endswith(".zip") == archives]

    months = read_delimited(spark, paths(False), columns).withColumn("member_name", F.col("file_name"))
    lines = months.unionByName(read_archives(spark, paths(True), columns)) if paths(True) else months
    listed = spark.createDataFrame([(d["file_name"], d["listed_at"]) for d in found],
                                   "file_name string, published_at timestamp_ntz")
    return lines.join(listed, "file_name").select(
        *ql.LINE_KEY, "cnpj_fundo", "dt_comptc", F.col("vl_quota").try_cast("double").alias("vl_quota"))


def load_raw_quote_files(store: Store, landed: Landed, folder: str, manifests: Manifests | None = None) -> dict:
    """Load the quote files of the newest listings from ``folder``, by the rules of :func:`refresh_quotes_full`."""
    loads = ordered_loads(_with_source_rank(quote_listing_files(_manifests(landed, manifests))))
    lines = store._stage(raw_quote_lines(store.spark, folder, loads), "raw-lines")
    return load_quote_versions(store, lines, loads, "raw")


def changed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files that are new or restated against the ledger.

    A file is changed when its listed day is later than its ledger day (a
    missing entry reads as 1900-01-01). Detection is by day, so a second
    version published on the day already loaded is not reloaded.
    """
    joined = files.join(ledger, "file_name", "left")
    listed_day = F.to_date("listed_at")
    return joined.where(listed_day > F.coalesce(F.col("last_modified"), F.lit(NO_DATE))).drop("last_modified")


def unloaded_lines(store: Store, quote_rows: DataFrame, manifests: Manifests, fetched_at) -> DataFrame:
    """Landed quote lines that runs after the fetch at ``fetched_at`` can still load.

    Ledger days only grow, so a version that the ledger covers now is never loaded later.
    """
    later = manifests.html.where((F.col("fetched_at") > F.lit(fetched_at).cast("timestamp_ntz")) & F.col("source").isin(*QUOTE_SOURCES))
    versions = changed_files(later, store.ledger()).select("file_name", F.col("listed_at").alias("published_at")).distinct()
    return quote_rows.join(broadcast_if_small(versions, versions.count()), ["file_name", "published_at"], "left_semi")


def lines_by_file(store: Store, quote_rows: DataFrame) -> DataFrame:
    """Landed quote lines kept in one folder per file, so that each of many runs reads only the files it loads."""
    lines = quote_rows.select(*ql.LINE_KEY, "cnpj_fundo", "dt_comptc", "vl_quota")
    path = store.path("_staging/lines-by-file")
    lines.write.mode("overwrite").partitionBy("file_name").parquet(path)
    return store.spark.read.schema(lines.schema).parquet(path)


def run_name(fetched_at) -> str:
    """Name of the scheduled run of a fetch; names sort like the times."""
    return f"{fetched_at:%Y%m%dT%H%M%S}"


def refresh_quotes_incremental_run(store: Store, landed: Landed, fetched_at, manifests: Manifests | None = None,
                                   quote_rows: DataFrame | None = None) -> dict:
    """Load the quote files of the fetch at ``fetched_at`` that changed since the ledger.

    ``quote_rows`` are the landed lines, if the caller keeps them by file (:func:`lines_by_file`).
    """
    html = _manifests(landed, manifests).html
    files = html.where((F.col("fetched_at") == F.lit(fetched_at).cast("timestamp_ntz"))
                       & F.col("source").isin(*QUOTE_SOURCES)).coalesce(1)  # a few pages: one task orders their files
    changed = changed_files(_with_source_rank(files), store.ledger())
    lines = landed.quote_rows if quote_rows is None else quote_rows
    return load_quote_versions(store, lines, ordered_loads(changed), f"fetch-{run_name(fetched_at)}")


# -- rates -----------------------------------------------------------------------

def listed_rate_names(manifests: Manifests, fetched_at=None, exact: bool = False) -> DataFrame:
    """Distinct file names of the newest rates page (or of the page fetched at ``fetched_at``)."""
    if exact:
        page = manifests.rates.where(F.col("fetched_at") == F.lit(fetched_at).cast("timestamp_ntz")).coalesce(1)
    else:
        page = newest_listing(manifests.rates, _pages_until(manifests.listings, fetched_at), "rates")
    return page.select("file_name").distinct()


def refresh_rates(store: Store, landed: Landed, fetched_at=None, only_unseen: bool = False,
                  exact_fetch: bool = False, manifests: Manifests | None = None) -> int:
    """Load the listed rate files; returns the number of dates appended.

    With ``only_unseen`` only names not yet in the ledger are handled, as a
    scheduled run does. Every handled name is recorded in the ledger with day
    1900-01-01 after the rates are appended; names that give no rate go to the
    ``rate_rejects`` quarantine.
    """
    names = listed_rate_names(_manifests(landed, manifests), fetched_at, exact_fetch)
    if only_unseen:
        names = names.join(store.ledger().select("file_name"), "file_name", "left_anti")
    # the names of one listing page: a short list, fixed before any table is written
    listed = sorted(r["file_name"] for r in names.collect())
    if not listed:
        return 0
    names = broadcast_if_small(
        small_table(store.spark, [(n,) for n in listed], T.StructType([T.StructField("file_name", T.StringType())])), len(listed))
    files = distinct_files(landed.rate_files.join(names, "file_name", "left_semi"))
    # one row per listed name, used by every step below
    parsed = parse_rate_files(files).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = store.append_rates(rates_from_parsed(parsed))
        rejects = rate_rejects(names.coalesce(1), parsed)
        if only_unseen:  # a repeated run adds no name twice
            store.append_table("rate_rejects", rejects.join(store.read("rate_rejects"), "file_name", "left_anti"), RATE_REJECTS_SCHEMA)
        else:
            store.replace_table("rate_rejects", rejects, RATE_REJECTS_SCHEMA)
    finally:
        parsed.unpersist()
    store.record_files(names.select("file_name", F.lit(NO_DATE).alias("last_modified")))
    return added


# -- index -----------------------------------------------------------------------

def index_prices_from_history(index_history: DataFrame, ticker: str = INDEX_TICKER,
                              series_id: str = INDEX_SERIES) -> DataFrame:
    """``series_id, date, adj_close`` per trade date; a day without figures keeps a NULL price."""
    return (
        index_history.where(F.col("ticker") == ticker)
        .select(F.lit(series_id).alias("series_id"), F.col("trade_date").alias("date"),
                nan_to_null("adj_close").alias("adj_close"))
        .groupBy("series_id", "date").agg(F.max("adj_close").alias("adj_close"))
    )


def load_index_prices(store: Store, landed: Landed) -> None:
    store.write_index_prices(index_prices_from_history(landed.index_history))


# -- whole runs ------------------------------------------------------------------

def build_full_store(spark: SparkSession, landed: Landed, root: str) -> Store:
    """A store loaded from the newest listings in one run: funds, quotes, rates, index."""
    store = Store(spark, root)
    store.create_tables()
    refresh_register(store, landed)
    refresh_quotes_full(store, landed)
    refresh_rates(store, landed)
    load_index_prices(store, landed)
    return store


def fetch_times(listings: DataFrame) -> list:
    """Distinct fetch times of the saved listings, oldest first (a short list)."""
    return [r["fetched_at"] for r in listings.select("fetched_at").distinct().orderBy("fetched_at").collect()]


def refresh_fetch(store: Store, landed: Landed, fetched_at, quotes: bool = True, rates: bool = True,
                  manifests: Manifests | None = None, loaded_register: str | None = None,
                  register_name: str | None = None, quote_rows: DataFrame | None = None) -> dict:
    """One scheduled run: the register first (quotes are filtered by it), then quotes, then rates.

    ``loaded_register`` names the register file the funds table already holds,
    so an unchanged register is not rewritten. ``quote_rows`` are the landed
    lines, if the caller keeps them by file.
    """
    store.create_tables()
    manifests = _manifests(landed, manifests)
    # the newest register page up to this fetch: this fetch's page, or the one
    # already loaded when the fetch has none (then nothing is rewritten)
    out = {"register": refresh_register(store, landed, fetched_at, manifests, loaded_register, register_name)}
    if quotes:
        out["quotes"] = refresh_quotes_incremental_run(store, landed, fetched_at, manifests, quote_rows)
    if rates:
        out["rates"] = refresh_rates(store, landed, fetched_at, only_unseen=True, exact_fetch=True,
                                     manifests=manifests)
    return out


# -- equivalent DuckDB SQL (over views named after the landed tables), used by the tests --

_NEWEST_REGISTER_LINES_SQL = f"""
WITH m AS ({LISTING_MANIFEST_SQL}),
newest AS (SELECT listing_id FROM m WHERE source = 'register' ORDER BY fetched_at DESC, listing_id DESC LIMIT 1),
pick AS (SELECT file_name FROM m WHERE listing_id IN (SELECT listing_id FROM newest) AND listed_at IS NOT NULL
         ORDER BY listed_at DESC, position LIMIT 1)
SELECT *,
  CASE WHEN sit IS DISTINCT FROM 'EM FUNCIONAMENTO NORMAL' THEN 'not_normal'
       WHEN condom IS DISTINCT FROM 'Aberto' THEN 'not_open'
       WHEN vl_patrim_liq = 0 THEN 'no_equity' END AS filter_reason
FROM fund_register WHERE file_name IN (SELECT file_name FROM pick)
"""

#: Equivalent DuckDB SQL of :func:`refresh_register`.
REFRESH_REGISTER_SQL = f"""
SELECT cnpj_fundo AS fund_id, denom_social AS name, classe AS fund_class, rentab_fundo AS target_index,
       CASE WHEN taxa_perfm IS NULL OR isnan(taxa_perfm) THEN 0.0 ELSE taxa_perfm END AS performance_fee,
       CASE WHEN taxa_adm IS NULL OR isnan(taxa_adm) THEN 0.0 ELSE taxa_adm END AS admin_fee
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_fundo ORDER BY line_no DESC) AS rk
      FROM ({_NEWEST_REGISTER_LINES_SQL}) WHERE filter_reason IS NULL)
WHERE rk = 1
"""

#: Equivalent DuckDB SQL of the register quarantine written by :func:`refresh_register`.
REGISTER_LOAD_REJECTS_SQL = f"""
SELECT file_name, line_no, cnpj_fundo,
       coalesce(filter_reason, CASE WHEN line_no < max(CASE WHEN filter_reason IS NULL THEN line_no END)
                                    OVER (PARTITION BY cnpj_fundo) THEN 'superseded' END) AS reason
FROM ({_NEWEST_REGISTER_LINES_SQL})
QUALIFY reason IS NOT NULL
"""

_NEWEST_RATE_FILES_SQL = f"""
WITH rm AS ({RATE_LISTING_MANIFEST_SQL}),
newest AS (SELECT listing_id FROM rm ORDER BY fetched_at DESC, listing_id DESC LIMIT 1),
names AS (SELECT DISTINCT file_name FROM rm WHERE listing_id IN (SELECT listing_id FROM newest)),
files AS (SELECT file_name, arg_min(content, landed_at) AS content FROM rate_files
          WHERE file_name IN (SELECT file_name FROM names) GROUP BY file_name),
parsed AS (
  SELECT n.file_name, f.content IS NOT NULL AS landed,
         CASE WHEN regexp_full_match(substr(n.file_name, 1, 8), '[0-9]{{8}}')
              THEN CAST(try_strptime(substr(n.file_name, 1, 8), '%Y%m%d') AS DATE) END AS d,
         regexp_replace(regexp_extract(f.content, '^([^\\r\\n]*)', 1), '^\\s+|\\s+$', '', 'g') AS line
  FROM names n LEFT JOIN files f USING (file_name)),
valid AS (SELECT file_name, d, CAST(regexp_replace(line, '^[+]', '') AS BIGINT) AS raw FROM parsed
          WHERE landed AND d IS NOT NULL AND regexp_full_match(line, '[+-]?[0-9]+'))
"""

#: Equivalent DuckDB SQL of :func:`refresh_rates`.
REFRESH_RATES_SQL = f"""
{_NEWEST_RATE_FILES_SQL}
SELECT 'cdi' AS series_id, d AS date, CAST(raw AS DOUBLE) / 100.0 AS annual_pct,
       pow(1.0 + CAST(raw AS DOUBLE) / 100.0 / 100.0, 1.0 / 252) AS factor
FROM (SELECT d, arg_min(raw, file_name) AS raw FROM valid GROUP BY d)
"""

#: Equivalent DuckDB SQL of the rate quarantine written by :func:`refresh_rates`.
RATE_FILE_REJECTS_SQL = f"""
{_NEWEST_RATE_FILES_SQL},
wins AS (SELECT d, min(file_name) AS win FROM valid GROUP BY d)
SELECT p.file_name,
       CASE WHEN NOT p.landed THEN 'missing'
            WHEN p.d IS NULL THEN 'bad_name'
            WHEN NOT coalesce(regexp_full_match(p.line, '[+-]?[0-9]+'), false) THEN 'bad_content'
            WHEN p.file_name <> w.win THEN 'superseded' END AS reason
FROM parsed p LEFT JOIN wins w ON p.d = w.d
WHERE reason IS NOT NULL
"""

#: Equivalent DuckDB SQL of :func:`index_prices_from_history`.
LOAD_INDEX_PRICES_SQL = """
SELECT 'ibov' AS series_id, trade_date AS date,
       max(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END) AS adj_close
FROM index_history WHERE ticker = 'ibov' GROUP BY trade_date
"""

_QUOTE_LINES_SQL = f"""
WITH m AS ({LISTING_MANIFEST_SQL}),
newest AS (SELECT source, arg_max(listing_id, fetched_at) AS listing_id FROM m
           WHERE source IN ('daily_hist', 'daily') GROUP BY source),
files AS (SELECT file_name, arg_min(listed_at, (CASE WHEN source = 'daily_hist' THEN 0 ELSE 1 END) * 1000000 + position) AS listed_at,
                 min((CASE WHEN source = 'daily_hist' THEN 0 ELSE 1 END) * 1000000 + position) AS ord
          FROM m WHERE listing_id IN (SELECT listing_id FROM newest) GROUP BY file_name),
funds AS ({REFRESH_REGISTER_SQL}),
lines AS (SELECT DISTINCT q.file_name, q.member_name, q.published_at, q.line_no, q.cnpj_fundo, q.dt_comptc,
                 q.vl_quota, f.ord
          FROM quote_rows q JOIN files f ON q.file_name = f.file_name AND q.published_at = f.listed_at),
marked AS (SELECT *, cnpj_fundo IN (SELECT fund_id FROM funds) AS reg,
                  CASE WHEN regexp_full_match(dt_comptc, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(dt_comptc, '%Y-%m-%d') AS DATE) END AS d
           FROM lines),
surv AS (SELECT *, CAST(year(d) * 100 + month(d) AS INTEGER) AS ym FROM marked WHERE reg AND d IS NOT NULL),
members AS (SELECT file_name, member_name, published_at, min(ord) AS ord, count(*) AS rows_in FROM marked
            GROUP BY ALL),
months AS (SELECT file_name, member_name, published_at, arg_min(ym, line_no) AS ym FROM surv GROUP BY ALL),
ordered AS (SELECT mb.*, mo.ym, CAST(row_number() OVER (ORDER BY mb.ord, mb.member_name) AS INTEGER) AS load_order
            FROM members mb LEFT JOIN months mo USING (file_name, member_name, published_at)),
winners AS (SELECT ym, max(load_order) AS last FROM ordered WHERE ym IS NOT NULL GROUP BY ym)
"""

#: Equivalent DuckDB SQL of :func:`refresh_quotes_full`.
REFRESH_QUOTES_FULL_SQL = f"""
{_QUOTE_LINES_SQL},
kept AS (SELECT s.* FROM surv s JOIN ordered o USING (file_name, member_name, published_at)
         JOIN winners w ON w.ym = o.ym AND w.last = o.load_order WHERE s.ym = o.ym)
SELECT cnpj_fundo AS fund_id, d AS date,
       arg_max_null(CASE WHEN isnan(vl_quota) THEN NULL ELSE vl_quota END, line_no) AS quota, ym
FROM kept GROUP BY cnpj_fundo, d, ym
"""

#: Equivalent DuckDB SQL of the member report of :func:`refresh_quotes_full`.
MEMBER_LOAD_SUMMARY_SQL = f"""
{_QUOTE_LINES_SQL},
kept AS (SELECT s.file_name, s.member_name, s.published_at, count(DISTINCT (s.cnpj_fundo, s.d)) AS rows_kept
         FROM surv s JOIN ordered o USING (file_name, member_name, published_at) WHERE s.ym = o.ym GROUP BY ALL)
SELECT o.file_name, o.member_name, o.published_at, o.load_order, o.ym, o.rows_in,
       coalesce(k.rows_kept, 0) AS rows_kept, o.rows_in - coalesce(k.rows_kept, 0) AS rows_rejected,
       coalesce(o.load_order = w.last, false) AS winner
FROM ordered o LEFT JOIN kept k USING (file_name, member_name, published_at) LEFT JOIN winners w ON w.ym = o.ym
"""
