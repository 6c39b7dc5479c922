"""Landed quote file versions applied to the store as a stream.

Landed quote lines arrive as Parquet files in a landing folder, each file
holding whole file versions (all lines of one ``file_name`` and
``published_at``). Every micro-batch is loaded with the quote loading rules:
its versions in publication order (an archive's members by name), each
winning member replacing its month in the quotes table, the ledger written
last. The checkpoint makes every landing file count once, and a replayed
batch rewrites the same months with the same rows.

Months are decided by arrival: the version published last supplies the month,
so a restated month replaces the earlier publication whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.plans.ingest import load_quote_versions
from navlake.plans.store import Store

QUOTE_ROW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("tp_fundo", T.StringType()),
    T.StructField("cnpj_fundo", T.StringType()),
    T.StructField("dt_comptc", T.StringType()),
    T.StructField("vl_total", T.DoubleType()),
    T.StructField("vl_quota", T.DoubleType()),
    T.StructField("vl_patrim_liq", T.DoubleType()),
    T.StructField("captc_dia", T.DoubleType()),
    T.StructField("resg_dia", T.DoubleType()),
    T.StructField("nr_cotst", T.LongType()),
])


def quote_version_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming landed quote lines, oldest landing file first."""
    return (
        spark.readStream.schema(QUOTE_ROW_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def _apply(store: Store):
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        versions = (
            batch.groupBy("file_name", "published_at").agg(F.lit(1).alias("_one"))
            .orderBy("published_at", "file_name").collect()
        )
        loads = [
            {"file_name": v["file_name"], "listed_at": v["published_at"], "file_order": i + 1}
            for i, v in enumerate(versions)
        ]
        load_quote_versions(store, batch, loads, f"stream-{batch_id}")
    return apply_batch


def stream_quote_versions(store: Store, landing: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Apply every landed version not yet seen, then stop (``availableNow``)."""
    store.create_tables()
    query = (
        quote_version_stream(store.spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(_apply(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

