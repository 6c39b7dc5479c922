"""Ingest rules on small made-up landed tables: register, quote months, ledger runs, rates."""

from __future__ import annotations

import datetime as dt

import pytest

from navlake.plans import ingest
from navlake.plans.store import Store
from navlake.session import new_work_path
from navlake.sources.landed import Landed

T = dt.datetime
REG = "https://example.test/register/"
DAILY = "https://example.test/daily/"
HIST = "https://example.test/daily/HIST/"


def page(title: str, files: list[tuple[str, str]]) -> str:
    """A directory index page like the publisher's (made up for the tests)."""
    rows = "".join(
        f'<tr><td valign="top"><img src="/i.gif" alt="[   ]"></td><td><a href="{n}">{n}</a></td>'
        f'<td align="right">{t}  </td><td align="right"> 1M</td><td>&nbsp;</td></tr>\n'
        for n, t in files)
    return (f"<html><body><h1>Index of {title}</h1><table>"
            f'<tr><th>Name</th><th>Last modified</th></tr>\n'
            f'<tr><td valign="top"><img src="/b.gif" alt="[PARENTDIR]"></td><td><a href="/">Parent Directory</a></td>'
            f"<td>&nbsp;</td><td>-</td><td>&nbsp;</td></tr>\n{rows}</table></body></html>")


def quote_line(file_name, member, published, line_no, fund, date, quota):
    return (file_name, member, published, line_no, "FI", fund, date, 1.0, quota, 10.0, 0.0, 0.0, 1)


QUOTE_SCHEMA = ("file_name string, member_name string, published_at timestamp_ntz, line_no long, tp_fundo string, "
                "cnpj_fundo string, dt_comptc string, vl_total double, vl_quota double, vl_patrim_liq double, "
                "captc_dia double, resg_dia double, nr_cotst long")

REGISTER_SCHEMA = ("file_name string, line_no long, cnpj_fundo string, denom_social string, sit string, "
                   "condom string, classe string, rentab_fundo string, taxa_perfm double, taxa_adm double, "
                   "vl_patrim_liq double")

ACTIVE = "EM FUNCIONAMENTO NORMAL"


@pytest.fixture(scope="module")
def landed(spark):
    folder = new_work_path(spark, "landed")
    p1, p2 = T(2020, 2, 1, 6, 0), T(2020, 2, 5, 7, 0)
    hist = T(2020, 1, 20, 9, 0)
    listings = [
        (1, "register", REG, T(2020, 2, 2, 8), page("/register/", [("inf_cadastral_fi_20200201.csv", "2020-02-01 06:05")])),
        (2, "daily_hist", HIST, T(2020, 2, 2, 8), page("/daily/HIST/", [("inf_diario_fi_2019.zip", "2020-01-20 09:00")])),
        (3, "daily", DAILY, T(2020, 2, 2, 8), page("/daily/", [("inf_diario_fi_201912.csv", "2020-01-10 10:00"),
                                                              ("inf_diario_fi_202001.csv", "2020-02-01 06:00")])),
        (4, "rates", "ftp://example.test/rates/", T(2020, 2, 2, 8), "20200102.txt 20200103.txt\r\nLEIAME.txt x.pdf"),
        # a second fetch: January restated on a later day, plus a second version on that same day
        (5, "register", REG, T(2020, 2, 6, 8), page("/register/", [("inf_cadastral_fi_20200201.csv", "2020-02-01 06:05")])),
        (6, "daily_hist", HIST, T(2020, 2, 6, 8), page("/daily/HIST/", [("inf_diario_fi_2019.zip", "2020-01-20 09:00")])),
        (7, "daily", DAILY, T(2020, 2, 6, 8), page("/daily/", [("inf_diario_fi_201912.csv", "2020-01-10 10:00"),
                                                              ("inf_diario_fi_202001.csv", "2020-02-05 07:00")])),
        (8, "rates", "ftp://example.test/rates/", T(2020, 2, 6, 8), "20200102.txt 20200103.txt 20200106.txt"),
    ]
    spark.createDataFrame(listings, "listing_id long, source string, base_url string, fetched_at timestamp_ntz, body string") \
        .write.parquet(f"{folder}/listings.parquet")
    reg = [
        ("inf_cadastral_fi_20200201.csv", 1, "F1", "ALFA UM FI", ACTIVE, "Aberto", "c", "i", None, 1.5, 0.0),
        ("inf_cadastral_fi_20200201.csv", 2, "F1", "ALFA UM FI", ACTIVE, "Aberto", "c", "i", None, 1.5, None),
        ("inf_cadastral_fi_20200201.csv", 3, "F2", "BETA FI", ACTIVE, "Aberto", "c", "i", 20.0, None, -5.0),
        ("inf_cadastral_fi_20200201.csv", 4, "F3", "GAMA X", ACTIVE, "Aberto", "c", "i", 0.0, 0.0, 10.0),
        ("inf_cadastral_fi_20200201.csv", 5, "F3", "GAMA Y", ACTIVE, "Aberto", "c", "i", 0.0, 0.0, 10.0),
        ("inf_cadastral_fi_20200201.csv", 6, "F3", "GAMA Z", "CANCELADA", "Aberto", "c", "i", 0.0, 0.0, 10.0),
        ("inf_cadastral_fi_20200201.csv", 7, "F4", "DELTA", ACTIVE, "Fechado", "c", "i", 0.0, 0.0, 10.0),
        ("inf_cadastral_fi_20200201.csv", 8, "F5", "EPSILON", ACTIVE, "Aberto", "c", "i", 0.0, 0.0, 0.0),
    ]
    spark.createDataFrame(reg, REGISTER_SCHEMA).write.parquet(f"{folder}/fund_register.parquet")
    q = []
    # archive: December 2019 member (later replaced by the monthly file) and November 2019
    q += [quote_line("inf_diario_fi_2019.zip", "inf_diario_fi_201912.csv", hist, 1, "F1", "2019-12-02", 1.0),
          quote_line("inf_diario_fi_2019.zip", "inf_diario_fi_201912.csv", hist, 2, "F1", "2019-12-03", 1.1),
          quote_line("inf_diario_fi_2019.zip", "inf_diario_fi_201911.csv", hist, 1, "F1", "2019-11-29", 0.9)]
    # monthly December: wins December; fund and date repeated, the later line kept; an exact copy
    dec = T(2020, 1, 10, 10, 0)
    q += [quote_line("inf_diario_fi_201912.csv", "inf_diario_fi_201912.csv", dec, 1, "F1", "2019-12-02", 2.0),
          quote_line("inf_diario_fi_201912.csv", "inf_diario_fi_201912.csv", dec, 2, "F1", "2019-12-02", 2.5),
          quote_line("inf_diario_fi_201912.csv", "inf_diario_fi_201912.csv", dec, 2, "F1", "2019-12-02", 2.5),
          quote_line("inf_diario_fi_201912.csv", "inf_diario_fi_201912.csv", dec, 3, "F9", "2019-12-03", 5.0)]
    # January, first version: an unregistered line first, a stray February line, a bad date, NaN quota
    q += [quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p1, 1, "F9", "2020-01-02", 1.0),
          quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p1, 2, "F2", "2020-01-02", 10.0),
          quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p1, 3, "F2", "2020-02-03", 11.0),
          quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p1, 4, "F2", "03/01/2020", 11.0),
          quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p1, 5, "F1", "2020-01-03", float("nan"))]
    # January restated: one more day
    q += [quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p2, 1, "F2", "2020-01-02", 10.0),
          quote_line("inf_diario_fi_202001.csv", "inf_diario_fi_202001.csv", p2, 2, "F2", "2020-01-03", 10.5)]
    spark.createDataFrame(q, QUOTE_SCHEMA).write.parquet(f"{folder}/quote_rows.parquet")
    rates = [("20200102.txt", "000000440\r\n", T(2020, 1, 3, 8)), ("20200102.txt", "000000440\r\n", T(2020, 1, 3, 8)),
             ("20200103.txt", " 000000415 ", T(2020, 1, 4, 8)), ("LEIAME.txt", "readme", T(2019, 1, 1, 8)),
             ("20200106.txt", "N/D", T(2020, 1, 7, 8))]
    spark.createDataFrame(rates, "file_name string, content string, landed_at timestamp_ntz") \
        .write.parquet(f"{folder}/rate_files.parquet")
    return Landed(spark, folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_register_filters_then_keeps_last_line(spark, landed):
    store = Store(spark, new_work_path(spark, "reg"))
    store.create_tables()
    assert ingest.refresh_register(store, landed) == "inf_cadastral_fi_20200201.csv"
    funds = {r.fund_id: r for r in store.funds().collect()}
    assert set(funds) == {"F1", "F2", "F3"}
    assert funds["F3"].name == "GAMA Y"
    assert funds["F1"].performance_fee == 0.0 and funds["F2"].admin_fee == 0.0
    rejects = _rows(store.read("register_rejects"), "line_no", "reason")
    assert rejects == [(1, "no_equity"), (4, "superseded"), (6, "not_normal"), (7, "not_open"), (8, "no_equity")]


def test_full_load_months_rejects_and_report(spark, landed):
    store = Store(spark, new_work_path(spark, "full"))
    store.create_tables()
    ingest.refresh_register(store, landed)
    info = ingest.refresh_quotes_full(store, landed)
    quotes = _rows(store.quotes(), "fund_id", "date", "quota", "ym")
    assert quotes == [
        ("F1", dt.date(2019, 11, 29), 0.9, 201911),
        ("F1", dt.date(2019, 12, 2), 2.5, 201912),
        ("F2", dt.date(2020, 1, 2), 10.0, 202001),
        ("F2", dt.date(2020, 1, 3), 10.5, 202001),
    ]
    report = {r.member_name + "@" + r.file_name: r for r in spark.read.parquet(info["members"]).collect()}
    zip_dec = report["inf_diario_fi_201912.csv@inf_diario_fi_2019.zip"]
    csv_dec = report["inf_diario_fi_201912.csv@inf_diario_fi_201912.csv"]
    assert (zip_dec.ym, zip_dec.winner) == (201912, False)
    assert (csv_dec.ym, csv_dec.winner, csv_dec.rows_in, csv_dec.rows_kept) == (201912, True, 3, 1)
    assert [r.load_order for r in sorted(report.values(), key=lambda r: r.load_order)] == [1, 2, 3, 4]
    rejects = _rows(spark.read.parquet(info["rejects"]), "file_name", "line_no", "reason")
    assert ("inf_diario_fi_201912.csv", 1, "duplicate") in rejects
    assert ("inf_diario_fi_201912.csv", 3, "unregistered") in rejects


def test_incremental_runs_reload_restated_month_and_repeat_cleanly(spark, landed):
    store = Store(spark, new_work_path(spark, "incr"))
    manifests = ingest.Manifests.materialized(Store(spark, new_work_path(spark, "m")), landed.listings)
    first, second = ingest.fetch_times(landed.listings)
    out = ingest.refresh_fetch(store, landed, first, manifests=manifests)
    jan = _rows(store.quotes().where("ym = 202001"), "fund_id", "date", "quota")
    assert jan == [("F1", dt.date(2020, 1, 3), None), ("F2", dt.date(2020, 1, 2), 10.0)]
    assert out["quotes"]["files"] == 3
    out = ingest.refresh_fetch(store, landed, second, manifests=manifests, loaded_register=out["register"])
    assert out["quotes"]["files"] == 1
    jan = _rows(store.quotes().where("ym = 202001"), "fund_id", "date", "quota")
    assert jan == [("F2", dt.date(2020, 1, 2), 10.0), ("F2", dt.date(2020, 1, 3), 10.5)]
    before = _rows(store.quotes(), "fund_id", "date", "quota", "ym")
    ledger_before = _rows(store.ledger(), "file_name", "last_modified")
    # a rerun of the same fetch finds nothing new and writes nothing
    out = ingest.refresh_fetch(store, landed, second, manifests=manifests, loaded_register=out["register"])
    assert out["quotes"]["files"] == 0 and out["rates"] == 0
    assert _rows(store.quotes(), "fund_id", "date", "quota", "ym") == before
    assert _rows(store.ledger(), "file_name", "last_modified") == ledger_before
    assert ("inf_diario_fi_202001.csv", dt.date(2020, 2, 5)) in ledger_before
    assert ("LEIAME.txt", dt.date(1900, 1, 1)) in ledger_before


def test_a_small_load_writes_one_file_a_month(spark, landed):
    store = Store(spark, new_work_path(spark, "files"))
    store.create_tables()
    first = ingest.fetch_times(landed.listings)[0]
    ingest.refresh_register(store, landed, first)
    ingest.refresh_quotes_full(store, landed, first)
    january = store.quotes().where("ym = 202001").select("fund_id", "_metadata.file_path").collect()
    assert {r.fund_id for r in january} == {"F1", "F2"} and len({r.file_path for r in january}) == 1


def test_lines_kept_by_file_are_all_there_and_apart(spark, landed):
    lines = ingest.lines_by_file(Store(spark, new_work_path(spark, "by-file")), landed.quote_rows)
    assert sorted(map(str, lines.select(landed.quote_rows.columns[:4]).collect())) == \
        sorted(map(str, landed.quote_rows.select(landed.quote_rows.columns[:4]).collect()))
    folders = {(r.file_name, r.file_path.split("/")[-2]) for r in lines.select("file_name", "_metadata.file_path").collect()}
    assert len(folders) == 3 and all(folder == f"file_name={name}" for name, folder in folders)


def test_only_lines_that_later_runs_can_load_are_kept_for_them(spark, landed):
    store = Store(spark, new_work_path(spark, "later"))
    manifests = ingest.Manifests.materialized(store, landed.listings)
    first = ingest.fetch_times(landed.listings)[0]
    ingest.refresh_fetch(store, landed, first, manifests=manifests)
    left = ingest.unloaded_lines(store, landed.quote_rows, manifests, first)
    assert _rows(left, "file_name", "published_at", "line_no") == [
        ("inf_diario_fi_202001.csv", T(2020, 2, 5, 7), line) for line in (1, 2)]


def test_a_pass_over_the_lines_reads_each_date_once(spark, landed, capsys):
    from navlake.operators import quote_load as ql
    from navlake.operators.common import small_table
    from navlake.plans.store import MEMBERS_SCHEMA

    name = "inf_diario_fi_202001.csv"
    members = small_table(spark, [(name, name, T(2020, 2, 5, 7), 1, 202001, 2, 2, 0, True)], MEMBERS_SCHEMA)
    funds = spark.createDataFrame([("F2",)], "fund_id string")
    days = ql.fund_days(ql.mark_survivors(landed.quote_rows, funds), members, 1)
    days.explain()
    assert capsys.readouterr().out.count(" as date)") == 1
    assert _rows(days, "fund_id", "date", "quota") == [("F2", dt.date(2020, 1, 2), 10.0), ("F2", dt.date(2020, 1, 3), 10.5)]


def test_copies_of_a_line_count_once_in_any_block(spark):
    from navlake.operators.quote_load import member_months

    numbers = [0, 1, 1, 63, 64, 64, 127, 5_000_000_000]
    lines = [("f", "m", T(2020, 1, 1), 1, 1, n, 202000 + n % 7, n > 1) for n in numbers]
    marked = spark.createDataFrame(lines, "file_name string, member_name string, published_at timestamp_ntz, run_order int, "
                                          "file_order int, line_no long, row_ym int, survives boolean").repartition(3)
    assert [(r.ym, r.rows_in) for r in member_months(marked).collect()] == [(202000, 6)]


def test_rates_and_rejects(spark, landed):
    store = Store(spark, new_work_path(spark, "rates"))
    store.create_tables()
    added = ingest.refresh_rates(store, landed)
    rates = _rows(store.rates(), "date", "annual_pct")
    assert added == 2 and rates == [(dt.date(2020, 1, 2), 4.4), (dt.date(2020, 1, 3), 4.15)]
    assert _rows(store.read("rate_rejects"), "file_name", "reason") == [("20200106.txt", "bad_content")]
    # loading again appends nothing
    assert ingest.refresh_rates(store, landed) == 0
    assert store.rates().count() == 2


def test_run_by_run_replay_equals_one_pass_rebuild(spark, data_dir):
    from navlake.plans.jobs import rebuild_quotes_from_history, refresh_quotes_incremental_job

    folder = f"{data_dir}/sf0.01"
    landed = Landed(spark, folder)
    replayed = _rows(refresh_quotes_incremental_job(spark, folder), "fund_id", "date", "quota", "ym")
    rebuilt = rebuild_quotes_from_history(landed.listings, landed.fund_register, landed.quote_rows,
                                          Store(spark, new_work_path(spark, "history")))
    assert _rows(rebuilt, "fund_id", "date", "quota", "ym") == replayed


def test_store_replay_ledger(spark, landed):
    from navlake.plans.jobs import refresh_store_job

    ledger = _rows(refresh_store_job(spark, landed.folder), "file_name", "last_modified")
    none = dt.date(1900, 1, 1)
    assert ledger == sorted([
        ("20200102.txt", none), ("20200103.txt", none), ("20200106.txt", none), ("LEIAME.txt", none),
        ("inf_diario_fi_2019.zip", dt.date(2020, 1, 20)),
        ("inf_diario_fi_201912.csv", dt.date(2020, 1, 10)),
        ("inf_diario_fi_202001.csv", dt.date(2020, 2, 5)),
    ])


def test_per_fetch_plans(spark, landed):
    from navlake.plans.jobs import changed_quote_files, register_by_fetch, unseen_rate_files

    first, second = T(2020, 2, 2, 8), T(2020, 2, 6, 8)
    changed = _rows(changed_quote_files(landed.listings), "fetched_at", "load_order", "file_name", "kind", "url")
    assert changed == [
        (first, 1, "inf_diario_fi_2019.zip", "zip", HIST + "inf_diario_fi_2019.zip"),
        (first, 2, "inf_diario_fi_201912.csv", "csv", DAILY + "inf_diario_fi_201912.csv"),
        (first, 3, "inf_diario_fi_202001.csv", "csv", DAILY + "inf_diario_fi_202001.csv"),
        (second, 1, "inf_diario_fi_202001.csv", "csv", DAILY + "inf_diario_fi_202001.csv"),
    ]
    unseen = _rows(unseen_rate_files(landed.listings), "fetched_at", "file_name")
    assert unseen == [(first, "20200102.txt"), (first, "20200103.txt"), (first, "LEIAME.txt"),
                      (second, "20200106.txt")]
    by_fetch = _rows(register_by_fetch(landed.listings, landed.fund_register), "fetched_at", "fund_id", "name")
    assert by_fetch == [(f, fid, name) for f in (first, second)
                        for fid, name in (("F1", "ALFA UM FI"), ("F2", "BETA FI"), ("F3", "GAMA Y"))]


WHOLE_TABLES = ("funds", "quotes", "rates", "ledger", "register_rejects", "rate_rejects")


def _tables(spark, store):
    """Every table of a store, the quarantine and member reports of all runs included."""
    out = {name: sorted(map(str, (store.ledger() if name == "ledger" else store.read(name)).collect())) for name in WHOLE_TABLES}
    for name in ("quote_rejects", "quote_members"):
        out[name] = sorted(map(str, spark.read.option("recursiveFileLookup", "true").parquet(store.path(name)).collect()))
    return out


def test_a_run_that_stops_and_is_repeated_leaves_the_same_tables(spark, landed):
    manifests = ingest.Manifests.materialized(Store(spark, new_work_path(spark, "m")), landed.listings)
    first = ingest.fetch_times(landed.listings)[0]
    whole = Store(spark, new_work_path(spark, "whole"))
    ingest.refresh_fetch(whole, landed, first, manifests=manifests)
    expected = _tables(spark, whole)
    assert expected["quote_rejects"] and expected["quote_members"]
    for write in ("replace_months", "record_files", "append_rates", "append_table"):
        store = Store(spark, new_work_path(spark, f"stopped-{write}"))
        done = getattr(store, write)

        def stopping(*args, **kwargs):
            done(*args, **kwargs)
            raise InterruptedError(write)

        setattr(store, write, stopping)
        with pytest.raises(InterruptedError):
            ingest.refresh_fetch(store, landed, first, manifests=manifests)
        again = Store(spark, store.root)
        ingest.refresh_fetch(again, landed, first, manifests=manifests)
        assert _tables(spark, again) == expected, write
    ingest.refresh_rates(whole, landed)
    ingest.refresh_rates(whole, landed)
    assert whole.read("rate_rejects").count() == 1


def test_change_log_names_added_revised_and_removed_quotes(spark, landed):
    from navlake.plans.revisions import quote_changes_by_fetch

    first, second = T(2020, 2, 2, 8), T(2020, 2, 6, 8)
    log = [tuple(r) for r in quote_changes_by_fetch(spark, landed.folder).orderBy("fetched_at", "date", "fund_id").collect()]
    assert log == [
        (first, "F1", dt.date(2019, 11, 29), "added", None, 0.9),
        (first, "F1", dt.date(2019, 12, 2), "added", None, 2.5),
        (first, "F2", dt.date(2020, 1, 2), "added", None, 10.0),
        (first, "F1", dt.date(2020, 1, 3), "added", None, None),
        (second, "F1", dt.date(2020, 1, 3), "removed", None, None),
        (second, "F2", dt.date(2020, 1, 3), "added", None, 10.5),
    ]
