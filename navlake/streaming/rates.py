"""Reference-rate files as a Structured Streaming file source.

Rate files never change once published, so they suit a file stream: each new
file in the landing folder is read once, and the stream's checkpoint takes the
place of the file ledger. Each micro-batch is parsed on the executors and
appended to a load log under ``batch=<id>``; a replayed batch (after a crash
between the write and the checkpoint commit) overwrites its own folder, so a
restart never stores a row twice.

The rates table is the log read with the batch rule: one row per date, the
smallest file name winning a shared date and a file landed twice counting
once, which equals the batch load of the same files whatever the batches were.

Spark's file source skips files older than ``maxFileAge`` relative to the
newest file it has seen; backfilled files carry old modification times, so the
age limit is raised far beyond any backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.operators.rates import RATE_SERIES, parse_rate_files, rates_from_parsed

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("raw", T.LongType()),
    T.StructField("problem", T.StringType()),
    T.StructField("batch", T.LongType()),
])

#: Age limit for files in the landing folder; far longer than any backlog.
MAX_FILE_AGE = "36500d"


def rate_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file_name, content`` of the text files under ``landing`` (oldest first)."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _writer(log_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rate_files(batch.select("file_name", "content"))
        (
            parsed.withColumn("batch", F.lit(batch_id).cast("long"))
            .select(*LOG_SCHEMA.fieldNames())
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{log_path}/batch={batch_id}")
        )
    return write_batch


def stream_rates(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Load every rate file not yet seen under ``landing``, then stop (``availableNow``)."""
    query = (
        rate_file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(_writer(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def rates_from_log(spark: SparkSession, log_path: str, series_id: str = RATE_SERIES) -> DataFrame:
    """The rates table of the load log: ``series_id, date, annual_pct, factor``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    distinct = log.select("file_name", "date", "raw", "problem").distinct()
    return rates_from_parsed(distinct, series_id)
