"""Input tables of the warehouse, stored one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("app_log", "db_changes", "catalog_changes", "config_changes")
SNAPSHOTS = ("province_snapshot", "source_snapshot")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, name))


def allow_repeated_names(spark: SparkSession) -> None:
    """Let this session read JSON objects that give a name twice, which are valid JSON; the last value stands."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


class Tables:
    """Lazy access to the input tables of one folder; ``until`` leaves out feed records that arrived then or later."""

    def __init__(self, spark: SparkSession, folder: str, until: Column | None = None):
        self.spark = spark
        self.folder = folder
        allow_repeated_names(spark)
        self.until = until

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        rows = load(self.spark, self.folder, name)
        return rows if self.until is None or name not in FEEDS else rows.where(F.col("kafka_time") < self.until)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """A lookup table read over JDBC (for example the source or province table of the business database).

    With ``partition_column`` the read is split into ``partitions`` range queries.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
