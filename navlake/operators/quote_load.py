"""Loading rules for daily quote files.

A quote file version (a monthly CSV or a yearly ZIP of monthly members) is
loaded member by member: archives first, then monthly files, each in listing
position, and the members of an archive by name. Within a member:

- a line *survives* when its fund is in the register and its quote date is a
  real date written exactly ``yyyy-MM-dd``;
- the member's month is the month of its surviving line with the lowest line
  number; surviving lines of other months are rejected (a stray line must not
  erase another month), and a member without surviving lines changes nothing;
- a fund and date repeated within the member keeps the highest line number;
- lines landed twice (same file, member, version and line number) count once:
  the month rules are insensitive to exact copies, the member's line count
  counts distinct line numbers and the quarantine drops repeated lines, so
  the landed lines are never de-duplicated as a whole.

Each month's stored rows come only from the last member loaded for it.

The jobs below express this over *all* loaded members at once: one pass
computes each member's month (a grouped aggregate), a small table of members
is materialized, and a second pass keeps the winners' rows. Columns used by
every function:

- member key: ``file_name, member_name, published_at``
- ``run_order`` (which scheduled run loads it) and ``file_order`` (position of
  the file in that run's load order)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.expressions import exact_iso_date, nan_to_null, year_month
from navlake.operators.common import broadcast_if_small, spread

MEMBER_KEY = ("file_name", "member_name", "published_at")
LINE_KEY = MEMBER_KEY + ("line_no",)

#: Archive (yearly ZIP) pages load before monthly pages.
KIND_ORDER = {"daily_hist": 0, "daily": 1}


def file_load_order(files: DataFrame, run_cols: tuple[str, ...] = ()) -> DataFrame:
    """Number the files of each run in load order: archives, then monthly files, by position.

    ``files`` holds manifest rows (``source, position, file_name, listed_at``).
    Adds ``file_order`` from 1.
    """
    kind = F.lit(None).cast("int")
    for source, rank in KIND_ORDER.items():
        kind = F.when(F.col("source") == source, F.lit(rank)).otherwise(kind)
    w = Window.partitionBy(*run_cols).orderBy(kind, F.col("position"), F.col("file_name"))
    return files.withColumn("file_order", F.row_number().over(w).cast("int"))


def file_lines(quote_rows: DataFrame, file_names: list[str] | None = None) -> DataFrame:
    """The columns that loads use, of the named files or all; the names are pushed to the Parquet scan."""
    rows = quote_rows if file_names is None else quote_rows.where(F.col("file_name").isin(file_names))
    return rows.select(*LINE_KEY, "cnpj_fundo", "dt_comptc", "vl_quota")


def landed_lines(quote_rows: DataFrame, loads: DataFrame, file_names: list[str] | None = None) -> DataFrame:
    """Landed lines of the file versions to load (exact copies included).

    ``loads`` has ``file_name, listed_at, run_order, file_order`` (and any run
    columns); a version is the set of rows whose ``published_at`` equals the
    listed time. ``file_names``, when given, limits the files read.
    ``loads`` is one row per listed file; callers hint it for broadcast once
    its size is known.
    """
    rows = file_lines(quote_rows, file_names)
    load_cols = [c for c in loads.columns if c not in ("file_name", "listed_at")]
    picked = loads.select(F.col("file_name").alias("_f"), F.col("listed_at").alias("_t"), *load_cols)
    return rows.join(
        picked,
        (rows.file_name == picked._f) & (rows.published_at == picked._t),
        "inner",
    ).drop("_f", "_t")


def mark_survivors(lines: DataFrame, funds: DataFrame, run_cols: tuple[str, ...] = (), fund_rows: int | None = None) -> DataFrame:
    """Add ``registered``, ``date``, ``row_ym``, ``survives`` and ``quota`` to landed lines.

    ``funds`` has ``fund_id`` (plus the run columns when each run has its own register).
    ``fund_rows``, its number of rows, lets a register of usual size reach the lines without shuffling them.
    """
    reg = funds.select(*run_cols, F.col("fund_id").alias("_fid")).distinct()
    if fund_rows is not None:
        reg = broadcast_if_small(reg, fund_rows)
    cond = [lines[c] == reg[c] for c in run_cols] + [lines.cnpj_fundo == reg._fid]
    joined = lines.join(reg, cond, "left")
    for c in run_cols:
        joined = joined.drop(reg[c])
    date = exact_iso_date("dt_comptc")
    return (
        joined.withColumn("registered", F.col("_fid").isNotNull()).drop("_fid")
        .withColumn("date", date)
        .withColumn("row_ym", year_month("date"))
        .withColumn("survives", F.col("registered") & F.col("date").isNotNull())
        .withColumn("quota", nan_to_null("vl_quota"))
    )


def member_months(marked: DataFrame, order_cols: tuple[str, ...] = ("run_order", "file_order")) -> DataFrame:
    """One row per loaded member: its month, landed line count and global load order.

    Returns member key, ``load_order`` (1, 2, ... over all members), ``ym``
    (month of the surviving line with the lowest line number, NULL if none
    survives) and ``rows_in``. Both are grouped aggregates, so partial
    aggregation runs before the shuffle.
    """
    bit = F.expr("shiftleft(1L, cast(line_no & 63 as int))")
    # the place in its block of 64 lines and the month in one number, so that the smallest is the first line's
    place = F.expr("shiftleft(line_no & 63, 32) + row_ym")
    # 64 neighbouring lines become one row before anything is shuffled: a bit for each line, so copies count once
    blocks = marked.groupBy(*MEMBER_KEY, *order_cols, F.shiftright("line_no", 6).alias("_block")).agg(
        F.bit_or(bit).alias("_bits"), F.min(F.when(F.col("survives"), place)).alias("_place"))
    first = F.when(F.col("_place").isNotNull(), F.struct("_block", "_place"))
    members = blocks.groupBy(*MEMBER_KEY, *order_cols).agg(
        F.min(first).alias("_first"), F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias("rows_in"))
    order = Window.orderBy(*order_cols, "member_name", "file_name", "published_at")
    return members.select(
        *MEMBER_KEY, *order_cols,
        F.row_number().over(order).cast("int").alias("load_order"),
        (F.col("_first._place") % 2**32).cast("int").alias("ym"),
        "rows_in",
    )


def with_winners(members: DataFrame) -> DataFrame:
    """Add ``winner``: the member is the last one loaded for its month.

    A window over the small member table (one row per member version), so the
    member aggregate is computed once.
    """
    last = F.max("load_order").over(Window.partitionBy("ym"))
    return members.withColumn("winner", F.col("ym").isNotNull() & (F.col("load_order") == last))


def winning_lines(members: DataFrame) -> int:
    """Number of landed lines of the members that supply a month."""
    return members.where("winner").agg(F.sum("rows_in")).first()[0] or 0


def _attach_members(marked: DataFrame, members: DataFrame) -> DataFrame:
    m = members.select(*[F.col(c).alias("_m_" + c) for c in MEMBER_KEY],
                       F.col("ym").alias("member_ym"), "winner", "load_order")
    cond = [marked[c] == m["_m_" + c] for c in MEMBER_KEY]
    return marked.join(m, cond, "inner").drop(*["_m_" + c for c in MEMBER_KEY])


def _in_month():
    """Whether a line survives and lies in its member's month; a line without a date has no month.

    Written as an equality of months, Spark would repeat the reading of the date in
    filters below the joins, which takes longer than all the rest.
    """
    return F.col("registered") & (F.coalesce(F.col("row_ym") - F.col("member_ym"), F.lit(1)) == 0)


def fund_days(marked: DataFrame, members: DataFrame, partitions: int) -> DataFrame:
    """What each member says of each fund and day in its month.

    Returns ``load_order, winner, ym, fund_id, date``, the ``quota`` of the last
    line, and ``first_line`` and ``last_line``, which differ if the member repeats
    the day. Rows are range-partitioned on month and fund, so the month write
    needs no further shuffle. ``members`` has one row per member version; callers
    hint it for broadcast once its size is known.
    """
    lines = _attach_members(marked, members).where(_in_month())
    lines = lines.select("load_order", "winner", F.col("row_ym").cast("int").alias("ym"), F.col("cnpj_fundo").alias("fund_id"),
                         "date", "quota", "line_no").repartitionByRange(partitions, "ym", "fund_id")
    return lines.groupBy("load_order", "winner", "ym", "fund_id", "date").agg(
        F.max_by("quota", "line_no").alias("quota"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))


def rejected_lines(marked: DataFrame, members: DataFrame, repeated: DataFrame) -> DataFrame:
    """Distinct lines that the member's own rule does not store, with the ``reason``.

    Reasons, first that applies: ``unregistered``, ``bad_date``,
    ``other_month``, ``duplicate`` (a later surviving line of the member's
    month has the same fund and date). ``repeated`` holds the rows of
    :func:`fund_days` with more than one line. A line landed twice is reported once.
    """
    days = repeated.select(F.col("load_order").alias("_member"), F.col("fund_id").alias("_fund"), F.col("date").alias("_date"), "last_line")
    lines = _attach_members(marked, members)
    same_day = (lines.load_order == days._member) & (lines.cnpj_fundo == days._fund) & (lines.date == days._date)
    reason = (
        F.when(~F.col("registered"), F.lit("unregistered"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~F.col("row_ym").eqNullSafe(F.col("member_ym")), F.lit("other_month"))
        .when(F.col("line_no") < F.col("last_line"), F.lit("duplicate"))
    )
    return lines.join(days, same_day, "left").withColumn("reason", reason) \
        .where(F.col("reason").isNotNull()).dropDuplicates(list(LINE_KEY))


def stored_rows(marked: DataFrame, members: DataFrame, by: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """Rows each month keeps: the winning member's surviving lines of its month.

    A fund and date repeated within the member keeps the line with the highest
    line number. Returns ``fund_id, date, quota, ym``. ``by`` names columns of ``marked`` that keep versions of a month apart.
    ``rows``, the number of lines, lets the tasks grow in number instead of in size.
    """
    lines = _attach_members(marked, members)
    kept = lines.where(F.col("winner") & _in_month())
    if rows is not None:
        kept = spread(kept, rows, "cnpj_fundo", "date")
    return (
        kept.groupBy(*by, "row_ym", "cnpj_fundo", "date")
        .agg(F.max_by("quota", "line_no").alias("quota"))
        .select(*by, F.col("cnpj_fundo").alias("fund_id"), "date", "quota", F.col("row_ym").cast("int").alias("ym"))
    )
