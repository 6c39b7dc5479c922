"""Daily reference rate: from landed rate files to the rates table.

A rate file is named ``yyyyMMdd.txt`` after the rate's date; its first line is
the annual rate in hundredths of a percent (``000000440`` is 4.40% a year).
The stored row carries the annual percent and the daily factor
``(1 + annual_pct / 100) ^ (1 / 252)``. When several files give one date the
smallest file name wins, so a stray copy never changes a stored rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.expressions import (
    annual_pct_from_raw,
    daily_factor_from_annual,
    name_date,
    rate_integer,
)

#: Series id of the reference rate.
RATE_SERIES = "cdi"

RATES_COLUMNS = ("series_id", "date", "annual_pct", "factor")


def distinct_files(rate_files: DataFrame) -> DataFrame:
    """One row per file name: a file landed more than once counts once (its first landing)."""
    return rate_files.groupBy("file_name").agg(
        F.min(F.struct("landed_at", "content")).alias("_f")
    ).select("file_name", F.col("_f.landed_at").alias("landed_at"), F.col("_f.content").alias("content"))


def parse_rate_files(files: DataFrame) -> DataFrame:
    """Add ``date``, ``raw`` and ``problem`` (``bad_name``, ``bad_content`` or NULL) to rate files."""
    date = name_date("file_name")
    raw = rate_integer("content")
    problem = (
        F.when(date.isNull(), F.lit("bad_name"))
        .when(raw.isNull(), F.lit("bad_content"))
    )
    return files.select("file_name", date.alias("date"), raw.alias("raw"), problem.alias("problem"))


def rates_from_parsed(parsed: DataFrame, series_id: str = RATE_SERIES) -> DataFrame:
    """One rate per date from parsed files; the smallest file name wins a shared date."""
    best = (
        parsed.where(F.col("problem").isNull())
        .groupBy("date").agg(F.min_by("raw", "file_name").alias("raw"))
    )
    annual = annual_pct_from_raw("raw")
    return best.select(
        F.lit(series_id).alias("series_id"), "date",
        annual.alias("annual_pct"), daily_factor_from_annual(annual).alias("factor"),
    )


def winning_files(parsed: DataFrame) -> DataFrame:
    """``file_name, date``: the file each stored date comes from."""
    return (
        parsed.where(F.col("problem").isNull())
        .groupBy("date").agg(F.min("file_name").alias("file_name"))
    )


def rate_rejects(listed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Listed names that give no rate, with the first reason that applies.

    ``listed`` has ``file_name``. Reasons: ``missing`` (not landed),
    ``bad_name``, ``bad_content``, ``superseded`` (a smaller name gives the same date).
    """
    names = listed.select("file_name").distinct()
    tagged = names.join(parsed, "file_name", "left")
    wins = winning_files(parsed).select(F.col("file_name").alias("_win"), F.col("date").alias("_d"))
    tagged = tagged.join(wins, tagged.date == wins._d, "left")
    reason = (
        F.when(F.col("problem").isNull() & F.col("raw").isNull() & F.col("date").isNull(), F.lit("missing"))
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("file_name") != F.col("_win"), F.lit("superseded"))
    )
    return tagged.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull())
