"""Monthly and yearly compounded returns and the year-by-month performance table.

Compounding is done on log returns: a period's percent return is
``100 * (exp(sum of its non-null log returns) - 1)``. Sums combine partially
before the shuffle, and months compound exactly to their year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.functions.expressions import log_to_percent

MONTH_COLUMNS = tuple(f"m{m:02d}" for m in range(1, 13))


def monthly_returns(returns: DataFrame) -> DataFrame:
    """``series_id, year, month, return_pct, n_obs`` for every month a series has rows in."""
    return (
        returns.groupBy("series_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("log_return").alias("_s"), F.count("log_return").alias("n_obs"))
        .select("series_id", F.col("year").cast("int"), F.col("month").cast("int"),
                log_to_percent(F.coalesce("_s", F.lit(0.0))).alias("return_pct"),
                F.col("n_obs").cast("long"))
    )


def yearly_returns(returns: DataFrame) -> DataFrame:
    """``series_id, year, return_pct`` for every calendar year a series has rows in."""
    return (
        returns.groupBy("series_id", F.year("date").alias("year"))
        .agg(F.sum("log_return").alias("_s"))
        .select("series_id", F.col("year").cast("int"),
                log_to_percent(F.coalesce("_s", F.lit(0.0))).alias("return_pct"))
    )


def performance_table(returns: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """``keys, year, m01 … m12, ytd`` in one grouped aggregate.

    A month column is NULL when the series has no row in that month; all
    twelve columns are always present. The month sums and the year sum come
    from the same pass over the returns, with no pivot discovery job.
    """
    month = F.month("date")
    aggs = []
    for m in range(1, 13):
        aggs.append(F.sum(F.when(month == m, F.col("log_return"))).alias(f"_s{m}"))
        aggs.append(F.count(F.when(month == m, F.lit(1))).alias(f"_n{m}"))
    aggs.append(F.sum("log_return").alias("_sy"))
    grouped = returns.groupBy(*keys, F.year("date").alias("year")).agg(*aggs)
    months = [
        F.when(F.col(f"_n{m}") > 0, log_to_percent(F.coalesce(F.col(f"_s{m}"), F.lit(0.0)))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return grouped.select(*keys, F.col("year").cast("int"), *months,
                          log_to_percent(F.coalesce("_sy", F.lit(0.0))).alias("ytd"))


def return_signs(table: DataFrame) -> DataFrame:
    """``series_id, year, period, sign``: each non-null cell of the performance table as gain or loss.

    ``period`` is ``01`` to ``12`` or ``ytd``; zero counts as a gain.
    """
    cells = F.array(
        *[F.struct(F.lit(f"{m:02d}").alias("period"), F.col(f"m{m:02d}").alias("pct")) for m in range(1, 13)],
        F.struct(F.lit("ytd").alias("period"), F.col("ytd").alias("pct")),
    )
    exploded = table.select("series_id", "year", F.explode(cells).alias("_c"))
    return (
        exploded.where(F.col("_c.pct").isNotNull())
        .select("series_id", "year", F.col("_c.period").alias("period"),
                F.when(F.col("_c.pct") < 0, F.lit("loss")).otherwise(F.lit("gain")).alias("sign"))
    )
