"""The mix of a few series that fluctuates least."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trading days that make a year's volatility of a day's.
YEAR_DAYS = 252
#: The variance may exceed the least possible by this share of it, or by this amount.
SHARE, AMOUNT = 1e-4, 1e-16

MIXES = pa.schema([("request_id", pa.int64()), ("fund_id", pa.string()), ("weight", pa.float64()), ("volatility_pct", pa.float64())])

# The per-request function runs in Python workers; ship this module's code with
# the task so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def least_risk_weights(returns: np.ndarray, steps: int = 1_000_000) -> np.ndarray:
    """Weights of the columns, none negative and together 1, whose weighted sum varies least over the rows.

    Weight moves from the series that adds most to the variance to the one that
    adds least, as far as that helps, until no mix can be better by more than the
    allowed error.
    """
    centred = returns - returns.mean(axis=0)
    cov = centred.T @ centred / (len(returns) - 1)
    weights = np.zeros(len(cov))
    best = int(np.argmin(np.diag(cov)))
    weights[best], slope = 1.0, cov[best].copy()
    for _ in range(steps):
        variance, to = weights @ slope, int(np.argmin(slope))
        if 2 * (variance - slope[to]) <= max(SHARE * variance, AMOUNT):
            break
        source = int(np.argmax(np.where(weights > 0, slope, -np.inf)))
        bend = cov[to, to] + cov[source, source] - 2 * cov[to, source]
        gain = slope[source] - slope[to]
        move = weights[source] if gain >= bend * weights[source] else gain / bend
        weights[to] += move
        weights[source] = 0.0 if move == weights[source] else weights[source] - move
        slope += move * (cov[to] - cov[source])
    return weights / weights.sum()


def least_risk_mixes(returns: DataFrame) -> DataFrame:
    """Weight of every series in its request's mix of least risk, and the mix's yearly volatility.

    ``returns`` has ``request_id, series_id, date, log_return``, one row a request,
    series and date. Only dates on which all series of the request have a return
    count; a request with fewer than two such dates has no rows. Returns
    ``request_id, fund_id, weight, volatility_pct``.
    """
    known = returns.where("log_return is not null")
    sizes = known.groupBy("request_id").agg(F.count_distinct("series_id").alias("size"))
    whole = known.groupBy("request_id", "date").agg(F.count("*").alias("size")).join(sizes, ["request_id", "size"])
    shared = known.join(whole.select("request_id", "date"), ["request_id", "date"])

    def mixed(rows: pa.Table) -> pa.Table:
        table = rows.to_pandas().pivot(index="date", columns="series_id", values="log_return")
        if len(table) < 2:
            return MIXES.empty_table()
        values = np.expm1(table.to_numpy())
        weights = least_risk_weights(values)
        volatility = 100 * YEAR_DAYS**0.5 * (values @ weights).std(ddof=1)
        n = len(weights)
        return pa.table([[rows["request_id"][0].as_py()] * n, list(table.columns), weights, [volatility] * n], schema=MIXES)

    return shared.select("request_id", "series_id", "date", "log_return").groupBy("request_id").applyInArrow(
        mixed, "request_id long, fund_id string, weight double, volatility_pct double")
