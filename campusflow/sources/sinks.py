"""Writers for facts, summaries, dimensions and keyed export records.

Summaries are partitioned by the UTC date of ``stt`` and written with dynamic
partition overwrite, so rewriting a day replaces exactly that day.  Fact
tables are replaced whole.  Dimension tables are materialised one folder per
sink table with text columns, keyed by the rule's key column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date

#: Topics that a task writes without sorting its records first; each takes the buffer of one compressed file.
OPEN_TOPICS = 16


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a window summary partitioned by dt = UTC date of stt, replacing only the dates present.

    Rows are brought together by date before they are written, which spares a file per task and date; Spark splits
    a date with many rows among several tasks.
    """
    (
        summary.withColumn("dt", utc_date(F.col("stt"))).hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def write_summary_jdbc(summary: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       batch_rows: int = 1024) -> None:
    """Append a summary to a JDBC table (for a serving database), inserting ``batch_rows`` rows per batch.

    Each executor writes its partitions directly; in a stream, call this from
    ``foreachBatch`` on the batch's closed windows.
    """
    props = {"batchsize": str(batch_rows), **(properties or {})}
    summary.withColumn("dt", utc_date(F.col("stt"))).write.mode("append").jdbc(url, table, properties=props)


def read_summary(spark, path: str) -> DataFrame:
    """A summary written by ``write_summary``; filters on ``dt`` prune partitions."""
    return spark.read.parquet(path)


def checkpoint_dir(spark) -> str:
    """The session's shared checkpoint directory (``spark.checkpoint.dir``), registered with the context.

    A session that names none gets a folder below its warehouse, which executors share too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") \
        or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark) -> str:
    """A fresh folder under the session's checkpoint directory."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/campusflow-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint directory and continue from there.

    Cuts the lineage of an intermediate that several branches of a job read:
    each branch reads only the columns it needs, and a lost executor does not
    send the job back to the raw feed.
    """
    path = scratch_folder(df.sparkSession)
    write_facts(df, path)
    return read_written(df, path)


def write_facts(facts: DataFrame, path: str, *partition_by: str) -> None:
    """Replace a fact table whole, in one folder per value of the ``partition_by`` columns."""
    facts.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_written(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, to which ``rows`` were written, with their columns; it may be empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_keyed(records: DataFrame, path: str | None = None, kafka: Mapping[str, str] | None = None) -> None:
    """Write key/value records to a folder (JSON lines) or, given Kafka options, to a topic."""
    if kafka:
        records.select("key", "value").write.format("kafka").options(**kafka).save()
    else:
        records.select("key", "value").write.mode("overwrite").json(path)


@contextmanager
def _open_files(spark, most: int) -> Iterator[None]:
    """Let tasks write up to ``most`` partitions side by side; if they meet more, they sort the rest by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_topics(records: DataFrame, path: str | None = None, kafka: Mapping[str, str] | None = None) -> None:
    """Write records to the topic that each names, one folder of gzipped JSON lines a topic or, given Kafka options, there.

    A repeated run replaces the folders. Kafka can't replace records: it gets each record's position as its key, by
    which a compacted topic keeps one copy. Each task keeps a file open per topic, so that it need not sort its records.
    """
    if kafka:
        key = F.concat_ws("-", "kafka_partition", "kafka_offset", "item_pos")
        records.select("topic", key.alias("key"), "value").write.format("kafka").options(**kafka).save()
    else:
        with _open_files(records.sparkSession, OPEN_TOPICS):
            records.write.mode("overwrite").partitionBy("topic").json(path, compression="gzip")


def read_topics(spark, path: str, schema) -> DataFrame:
    """The records that ``write_topics`` wrote to folders, in their own column order."""
    return spark.read.schema(schema).json(path).select(*schema.names)


def write_dimensions(dims: DataFrame, rules: DataFrame, folder: str) -> list[str]:
    """Materialise each sink table named by the rules as text columns under ``folder/<sink_table>``.

    The rule table is configuration (one row per source table), so collecting
    the sink tables and their columns to the driver is bounded.  A sink table
    with no rows yet is still created, empty, with its columns.
    """
    latest = {}
    for r in rules.select("sink_table", "columns", "sink_pk", "valid_from_ms").collect():
        if r["sink_table"] not in latest or r["valid_from_ms"] > latest[r["sink_table"]]["valid_from_ms"]:
            latest[r["sink_table"]] = r
    written = []
    for sink_table, rule in sorted(latest.items()):
        cols = [c for c in rule["columns"] if c != rule["sink_pk"]]
        table = dims.filter(F.col("sink_table") == sink_table).select(
            F.col("pk").alias(rule["sink_pk"]), *[F.col("row")[c].alias(c) for c in cols]
        )
        table.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{sink_table}")
        written.append(sink_table)
    return written
