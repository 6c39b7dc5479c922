"""Daily factors, log returns and growth of one unit for many series at once.

Series come in one long shape, ``series_id, date`` plus either a ``price``
(funds and the stock index) or a given daily ``factor`` (the reference rate).
All computations are windows partitioned by series and ordered by date; a
series has at most one row per day, so no partition grows with the number of
series.

Price series rules, by date:

- ``factor = price / latest earlier non-null price`` (a missing price is carried forward);
- ``factor = 1`` on the first row, when the price is missing, or when both prices are 0;
- ``factor`` is NULL when the earlier price is 0 and the price is not, or when the
  ratio is 0 or negative, so a broken series stays visible instead of
  producing infinities;
- ``log_return = ln(factor)``, ``is_valid = log_return IS NOT NULL``;
- ``nav = exp(running sum of non-null log_return)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETURN_COLUMNS = ("series_id", "date", "factor", "log_return", "is_valid", "nav")

#: Calendar days read before ``start`` so the first day has a predecessor:
#: funds read 6 days back, the stock index 7, the reference rate none.
FUND_LOOKBACK_DAYS = 6
INDEX_LOOKBACK_DAYS = 7
RATE_LOOKBACK_DAYS = 0

#: Bounds used when a period end is open.
OPEN_START = dt.date(1990, 1, 1)
OPEN_END = dt.date(2100, 1, 1)


def _by_series(keys: tuple[str, ...]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def price_factor(price: Column, previous: Column) -> Column:
    """Daily factor of a price against the latest earlier non-null price."""
    ratio = price / previous
    return (
        F.when(price.isNull() | previous.isNull(), F.lit(1.0))
        .when((previous == 0) & (price == 0), F.lit(1.0))
        .when(previous == 0, F.lit(None).cast("double"))
        .when(ratio <= 0, F.lit(None).cast("double"))
        .otherwise(ratio)
    )


def with_price_factors(prices: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Add ``factor`` to ``keys, date, price`` rows."""
    earlier = _by_series(keys).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("price", ignorenulls=True).over(earlier)
    return prices.withColumn("factor", price_factor(F.col("price"), previous))


def with_log_returns_and_nav(factors: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Add ``log_return``, ``is_valid`` and ``nav`` to rows that carry ``factor``."""
    running = _by_series(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_return = F.ln(F.when(F.col("factor") > 0, F.col("factor")))
    return (
        factors.withColumn("log_return", log_return)
        .withColumn("is_valid", F.col("log_return").isNotNull())
        .withColumn("nav", F.exp(F.coalesce(F.sum("log_return").over(running), F.lit(0.0))))
    )


def price_returns(prices: DataFrame, start=None, end=None, lookback_days: int = 0,
                  keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Returns of price series between ``start`` and ``end`` (inclusive, NULL = open).

    Prices are read from ``start - lookback_days`` so the first day in range
    has a predecessor; factors use only the rows read, and ``nav`` accumulates
    from ``start``.
    """
    rows = prices
    if start is not None:
        rows = rows.where(F.col("date") >= F.date_sub(F.lit(start).cast("date"), lookback_days))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    factors = with_price_factors(rows, keys)
    if start is not None:
        factors = factors.where(F.col("date") >= F.lit(start).cast("date"))
    return with_log_returns_and_nav(factors, keys)


def factor_returns(factors: DataFrame, start=None, end=None,
                   keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Returns of series whose daily factor is given (the reference rate)."""
    rows = factors
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return with_log_returns_and_nav(rows, keys)


def fund_prices(quotes: DataFrame) -> DataFrame:
    """``series_id, date, price`` of stored fund quotes."""
    return quotes.select(F.col("fund_id").alias("series_id"), "date", F.col("quota").alias("price"))


def index_prices_as_series(index_prices: DataFrame) -> DataFrame:
    """``series_id, date, price`` of the stored index prices."""
    return index_prices.select("series_id", "date", F.col("adj_close").alias("price"))


def rate_factors(rates: DataFrame) -> DataFrame:
    """``series_id, date, factor`` of the stored reference rate."""
    return rates.select("series_id", "date", "factor")


def all_series_returns(quotes: DataFrame, rates: DataFrame, index_prices: DataFrame,
                       start=None, end=None,
                       fund_lookback: int = FUND_LOOKBACK_DAYS,
                       index_lookback: int = INDEX_LOOKBACK_DAYS) -> DataFrame:
    """Returns of every fund, the reference rate and the stock index in one long table.

    Each branch runs its own window before the union, so the union adds no
    shuffle. Returns ``series_id, date, factor, log_return, is_valid, nav``.
    """
    funds = price_returns(fund_prices(quotes), start, end, fund_lookback)
    index = price_returns(index_prices_as_series(index_prices), start, end, index_lookback)
    rate = factor_returns(rate_factors(rates), start, end)
    cols = list(RETURN_COLUMNS)
    return funds.select(*cols).unionByName(rate.select(*cols)).unionByName(index.select(*cols))


def cumulative_percent(keys: tuple[str, ...], value: str = "log_return") -> Column:
    """``100 * (exp(running sum of non-null value) - 1)``, NULL where the value is NULL."""
    running = _by_series(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = F.expm1(F.coalesce(F.sum(value).over(running), F.lit(0.0))) * F.lit(100.0)
    return F.when(F.col(value).isNotNull(), acc)
