"""Column expressions shared by the jobs.

Every function takes and returns :class:`pyspark.sql.Column` so it runs inside
whole-stage code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Trading days per year used to turn annual rates into daily factors and to
#: annualize returns and volatility.
TRADING_DAYS = 252

#: A decimal integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_iso_date(c: Column | str) -> Column:
    """The date written exactly as ``yyyy-MM-dd`` and real, else NULL.

    The cast also reads shorter parts and a time or blanks behind the date; ten
    characters with the dashes in place and a digit at the end leave it no such
    choice, and are checked faster than a pattern.
    """
    c = col_(c)
    dashes = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when((F.length(c) == 10) & dashes & F.substring(c, 10, 1).between("0", "9"), c.try_cast("date"))


def name_date(c: Column | str) -> Column:
    """The date in the first eight characters ``yyyyMMdd`` of a file name, else NULL."""
    head = F.substring(col_(c), 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def year_month(date: Column | str) -> Column:
    """``yyyyMM`` as an integer, the partition key of the quotes table."""
    d = col_(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def parse_minute_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` as a zone-less timestamp, NULL when it is not one."""
    c = col_(c)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.lit(0).cast("decimal(16,6)"),
        ),
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN read as NULL, so aggregates skip it instead of being poisoned by it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def first_line_trimmed(c: Column | str) -> Column:
    """The text up to the first line break, without surrounding white space."""
    first = F.regexp_extract(col_(c), r"^([^\r\n]*)", 1)
    return F.regexp_replace(first, r"^\s+|\s+$", "")


def rate_integer(c: Column | str) -> Column:
    """The first line of a rate file as an integer, NULL when it is not a decimal integer."""
    line = first_line_trimmed(c)
    return F.when(line.rlike(INTEGER_PATTERN), F.regexp_replace(line, r"^\+", "").try_cast("bigint"))


def annual_pct_from_raw(raw: Column | str) -> Column:
    """Annual rate in percent from the integer in hundredths of a percent."""
    return col_(raw).cast("double") / F.lit(100.0)


def daily_factor_from_annual(annual_pct: Column | str, periods: int = TRADING_DAYS) -> Column:
    """Daily growth factor ``(1 + annual_pct / 100) ^ (1 / periods)``."""
    return F.pow(F.lit(1.0) + col_(annual_pct) / F.lit(100.0), F.lit(1.0 / periods))


def log_to_percent(c: Column | str) -> Column:
    """``100 * (exp(x) - 1)``: a sum of log returns as a percent return."""
    return F.expm1(col_(c)) * F.lit(100.0)


def short_name(name: Column | str) -> Column:
    """A fund's label: the first white-space-separated word of its name, NULL if none."""
    word = F.regexp_extract(col_(name), r"(?U)^\s*(\S+)", 1)
    return F.when(word != "", word)


def series_label(series_id: Column | str, name: Column | str,
                 benchmarks: tuple[str, ...] = ("cdi", "ibov")) -> Column:
    """Display label: upper-cased id for the rate and the index, else the fund's short name."""
    sid = col_(series_id)
    return F.when(sid.isin(*benchmarks), F.upper(sid)).otherwise(short_name(name))


def classify_file(file_name: Column | str, archive_name_length: int = 22) -> Column:
    """``zip`` for a yearly archive name (22 characters), else ``csv``."""
    return F.when(F.length(col_(file_name)) == archive_name_length, F.lit("zip")).otherwise(F.lit("csv"))
