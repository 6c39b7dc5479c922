"""The fund store: Parquet tables under one root folder.

Tables:

- ``funds``: the active open-ended funds of the newest register (replaced whole).
- ``quotes``: ``fund_id, date, quota``, partitioned by ``ym`` (``yyyyMM``);
  a load replaces only the months it supplies (dynamic partition overwrite).
- ``rates``: ``series_id, date, annual_pct, factor``; append only, a date is
  never stored twice.
- ``index_prices``: ``series_id, date, adj_close`` of the stock index.
- ``ledger``: an append-only log of ``file_name, last_modified``; a file's
  ledger day is its largest logged day. The log is written after the data, so
  a run that stops half way reloads the same files next time, and every data
  write is repeatable.
- quarantine tables: ``register_rejects``, ``quote_rejects``, ``rate_rejects``
  and the per-run ``quote_members`` report.

Plain Parquet has no transactions, so the store assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.operators.common import small_table

FUNDS_SCHEMA = T.StructType([
    T.StructField("fund_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fund_class", T.StringType()),
    T.StructField("target_index", T.StringType()),
    T.StructField("performance_fee", T.DoubleType()),
    T.StructField("admin_fee", T.DoubleType()),
])

QUOTES_SCHEMA = T.StructType([
    T.StructField("fund_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("quota", T.DoubleType()),
    T.StructField("ym", T.IntegerType()),
])

RATES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("annual_pct", T.DoubleType()),
    T.StructField("factor", T.DoubleType()),
])

INDEX_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("adj_close", T.DoubleType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("last_modified", T.DateType()),
])

REGISTER_REJECTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("cnpj_fundo", T.StringType()),
    T.StructField("reason", T.StringType()),
])

QUOTE_REJECTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("cnpj_fundo", T.StringType()),
    T.StructField("dt_comptc", T.StringType()),
    T.StructField("reason", T.StringType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("load_order", T.IntegerType()),
    T.StructField("ym", T.IntegerType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_kept", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("winner", T.BooleanType()),
])

RATE_REJECTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])

#: Ledger day of files whose modification time plays no part (rate files).
NO_DATE = dt.date(1900, 1, 1)

TABLE_SCHEMAS = {
    "funds": FUNDS_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "rates": RATES_SCHEMA,
    "index_prices": INDEX_SCHEMA,
    "ledger": LEDGER_SCHEMA,
    "register_rejects": REGISTER_REJECTS_SCHEMA,
    "quote_rejects": QUOTE_REJECTS_SCHEMA,
    "rate_rejects": RATE_REJECTS_SCHEMA,
}


class Store:
    """Handle on the store tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- creation -----------------------------------------------------------

    def create_tables(self) -> None:
        """Create every table empty when it does not exist yet (``mode('ignore')``).

        A handle remembers that it created the tables, so repeated runs through
        one handle skip the check.
        """
        if self._created:
            return
        for name, schema in TABLE_SCHEMAS.items():
            if name == "quote_rejects":
                continue  # one folder per run, created by the run
            empty = small_table(self.spark, [], schema)
            writer = empty.write.mode("ignore")
            if name == "quotes":
                writer = writer.partitionBy("ym")
            writer.parquet(self.path(name))
        self._created = True

    # -- readers --------------------------------------------------------------

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def funds(self) -> DataFrame:
        return self.read("funds")

    def quotes(self) -> DataFrame:
        return self.read("quotes")

    def quotes_between(self, start=None, end=None, lookback_days: int = 0) -> DataFrame:
        """Quotes dated from ``start - lookback_days`` to ``end``, pruned to those months' partitions.

        A date filter alone does not prune the ``ym`` partitions, so the month
        bounds are added explicitly.
        """
        rows = self.quotes()
        if start is not None:
            first = start - dt.timedelta(days=lookback_days)
            rows = rows.where((F.col("ym") >= first.year * 100 + first.month)
                              & (F.col("date") >= F.lit(first)))
        if end is not None:
            rows = rows.where((F.col("ym") <= end.year * 100 + end.month) & (F.col("date") <= F.lit(end)))
        return rows

    def rates(self) -> DataFrame:
        return self.read("rates")

    def index_prices(self) -> DataFrame:
        return self.read("index_prices")

    def ledger_log(self) -> DataFrame:
        return self.read("ledger")

    def ledger(self) -> DataFrame:
        """``file_name, last_modified``: each file's largest logged day. The log is short: one task groups it."""
        return self.ledger_log().coalesce(1).groupBy("file_name").agg(F.max("last_modified").alias("last_modified"))

    # -- sinks ---------------------------------------------------------------

    def replace_funds(self, funds: DataFrame) -> None:
        """Replace the whole funds table."""
        funds.select(*FUNDS_SCHEMA.fieldNames()).repartition(1) \
            .write.mode("overwrite").parquet(self.path("funds"))

    def replace_register_rejects(self, rejects: DataFrame) -> None:
        rejects.select(*REGISTER_REJECTS_SCHEMA.fieldNames()).repartition(1) \
            .write.mode("overwrite").parquet(self.path("register_rejects"))

    def replace_months(self, rows: DataFrame, partitioned: bool = False) -> None:
        """Replace the months present in ``rows`` and leave every other month alone.

        Rows are range-partitioned on month and fund, so a large month is
        written by several tasks and each file is sorted by fund and date,
        which lets Parquet statistics skip files on a fund filter. Pass
        ``partitioned=True`` when ``rows`` already come range-partitioned that way.
        """
        rows = rows.select(*QUOTES_SCHEMA.fieldNames())
        if not partitioned:
            rows = rows.repartitionByRange(self.shuffle_partitions(), "ym", "fund_id")
        (
            rows.sortWithinPartitions("ym", "fund_id", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ym")
            .parquet(self.path("quotes"))
        )

    def clear_month(self, ym: int) -> None:
        """Leave a stored month without rows."""
        fields = [f for f in QUOTES_SCHEMA.fields if f.name != "ym"]
        self.spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(self.path(f"quotes/ym={ym}"))

    def shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def append_rates(self, rates: DataFrame) -> int:
        """Append the rates whose date is not stored yet; a retry appends nothing.

        The stored dates are listed when the job is planned, so the new files
        written by the same job are not read back by it.
        """
        stored = self.rates().select("date")
        new = rates.select(*RATES_SCHEMA.fieldNames()).join(stored, "date", "left_anti") \
            .select(*RATES_SCHEMA.fieldNames())
        n = new.count()
        if n:
            new.coalesce(1).write.mode("append").parquet(self.path("rates"))
        return n

    def write_index_prices(self, prices: DataFrame) -> None:
        prices.select(*INDEX_SCHEMA.fieldNames()).repartition(1) \
            .write.mode("overwrite").parquet(self.path("index_prices"))

    def record_files(self, files: DataFrame) -> None:
        """Append ``file_name, last_modified`` rows to the ledger log."""
        files.select(*LEDGER_SCHEMA.fieldNames()).coalesce(1) \
            .write.mode("append").parquet(self.path("ledger"))

    def append_table(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        rows.select(*schema.fieldNames()).write.mode("append").parquet(self.path(name))

    def replace_table(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        rows.select(*schema.fieldNames()).write.mode("overwrite").parquet(self.path(name))

    def _stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Write rows to a staging folder of this store and read them back.

        Used where a result must be fixed before the table it was computed
        from is written (appending to a table read in the same plan).
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
