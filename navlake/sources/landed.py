"""Readers for the landed input tables.

The landed inputs are Parquet tables in one folder, one table per name:

- ``quote_rows``: every line of every landed daily quote file version.
- ``fund_register``: every line of the landed register snapshots.
- ``listings``: saved directory listings, one row per page per fetch.
- ``rate_files``: landed daily reference-rate files, one row per landed file.
- ``index_history``: daily prices of the stock index.
- ``name_queries``: fund-name search texts.
- ``compare_requests``: fund comparisons users asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "quote_rows", "fund_register", "listings", "rate_files",
    "index_history", "name_queries", "compare_requests",
)


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; Parquet keeps filters and projections pushed down."""
    return spark.read.parquet(landed_path(folder, name))


class Landed:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    def version(self, *names: str) -> tuple:
        """A fingerprint of the files that hold the tables: it changes when files land. Their content isn't read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
            .load(landed_path(self.folder, "{" + ",".join(names) + "}")).select("path", "length", "modificationTime")
        return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64(*files.columns))).first())

    @property
    def quote_rows(self) -> DataFrame:
        return self.table("quote_rows")

    @property
    def fund_register(self) -> DataFrame:
        return self.table("fund_register")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def rate_files(self) -> DataFrame:
        return self.table("rate_files")

    @property
    def index_history(self) -> DataFrame:
        return self.table("index_history")

    @property
    def name_queries(self) -> DataFrame:
        return self.table("name_queries")

    @property
    def compare_requests(self) -> DataFrame:
        return self.table("compare_requests")
