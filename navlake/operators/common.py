"""Helpers shared by the operators: small tables, size-checked broadcast hints, tasks of bounded size and a first cut to the best rows."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# the first cut runs in Python workers; ship this module's code with the task
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest row count of a table that is hinted for broadcast. Above it the
#: join is left to the planner (sort-merge, or a broadcast AQE picks at run time).
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its known row count is within the limit, else ``df``."""
    return F.broadcast(df) if rows <= limit else df


def small_table(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A table of a few rows known to the caller. They go along with the query, so no Python task makes them."""
    columns = {name: [r[i] for r in rows] for i, name in enumerate(schema.fieldNames())}
    return spark.createDataFrame(pa.table(columns), schema)


#: Rows that a task sorts or groups at once.
ROWS_PER_TASK = 1_000_000

#: Rows that :func:`keep_best` gathers before it cuts them.
CUT_ROWS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each holds about ``per_task`` of its ``rows``.

    Spark joins small shuffled partitions by their compressed size, which says little
    about rows that are multiplied or compared afterwards; a fixed number is kept.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / per_task)), *keys)


def keep_best(rows: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    """Rows that can be among the first ``k`` of their ``key`` in ascending ``order`` (no nulls).

    Every task cuts the rows as they pass and holds only the best so far, so
    they are neither sorted on disk nor shuffled.
    """
    def numbers(column: pa.ChunkedArray) -> np.ndarray:
        if not pa.types.is_string(column.type):
            return column.to_numpy()
        texts = column.combine_chunks().dictionary_encode()
        return np.argsort(np.argsort(texts.dictionary.to_numpy(zero_copy_only=False)))[texts.indices.to_numpy()]

    def cut(table: pa.Table) -> pa.Table:
        keys, *others = (numbers(table[c]) for c in (key, *order))
        at = np.lexsort([*reversed(others), keys])
        keys = keys[at]
        return table.take(pa.array(at[np.arange(len(at)) - np.searchsorted(keys, keys) < k]))

    def task(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CUT_ROWS:
                best = cut(pa.Table.from_batches(held)).combine_chunks()
                held, size = best.to_batches(), 0
        if held:
            yield from cut(pa.Table.from_batches(held)).to_batches()

    return rows.mapInArrow(task, rows.schema)
