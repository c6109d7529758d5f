"""Health of raw topic feeds: gaps, unreadable records, repeats and delay."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import json as J
from campusflow.sources.topics import read_from_offsets, text_key

#: Field of the event time and its units in a second. Feeds not named here have ``ts`` in seconds.
TIME_FIELDS = {"app_log": ("ts", 1000), "config_changes": ("ts_ms", 1000)}


def _checked(name: str, records: DataFrame) -> DataFrame:
    """Each record's reason to reject it, or its text's digest and its delay in seconds."""
    field, units = TIME_FIELDS.get(name, ("ts", 1))
    parsed = records.withColumn("_v", J.parse_whole(F.col("value")))
    reason = J.reject_reason(F.col("value"), F.col("_v"))
    time = F.try_variant_get("_v", f"$.{field}", "variant")
    whole = F.when(F.schema_of_variant(time) == "BIGINT", F.try_variant_get("_v", f"$.{field}", "bigint"))
    micros = F.unix_micros("kafka_time").cast("decimal(20,0)") - whole.cast("decimal(20,0)") * F.lit(1_000_000 // units)
    return parsed.select(
        F.lit(name).alias("topic"), "kafka_partition", "kafka_offset", reason.alias("reason"),
        F.when(reason.isNull(), text_key(F.col("value"))).alias("text"),
        F.when(reason.isNull(), micros.cast("double") / 1e6).alias("delay"),
    )


def feed_health(feeds: Mapping[str, DataFrame], offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
    """One row per topic and partition with a record at or after its start in ``offsets``.

    A record repeats if it is a JSON object whose exact text was read at a smaller (partition, offset) of its topic.
    Records are first counted per text and partition, so the window over a text holds one row per partition.
    """
    offsets = offsets or {}
    rows = reduce(DataFrame.unionByName, [
        _checked(name, read_from_offsets(feed, offsets.get(name))) for name, feed in feeds.items()])
    rejects = {"null_ct": "null", "not_object_ct": "not_object", "not_json_ct": "not_json"}
    texts = rows.groupBy("topic", "kafka_partition", "text").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("record_ct"), F.max("delay").alias("max_delay_sec"),
        *[F.count_if(F.col("reason") == reason).alias(name) for name, reason in rejects.items()])
    first_partition = F.min("kafka_partition").over(Window.partitionBy("topic", "text"))
    firsts = F.when(F.col("kafka_partition") == first_partition, 1).otherwise(0)
    repeats = F.when(F.col("text").isNull(), 0).otherwise(F.col("record_ct") - firsts)
    totals = texts.withColumn("repeat_ct", repeats).groupBy("topic", "kafka_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        *[F.sum(c).alias(c) for c in ("record_ct", *rejects, "repeat_ct")], F.max("max_delay_sec").alias("max_delay_sec"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("record_ct")
    return totals.select("topic", "kafka_partition", "first_offset", "last_offset", "record_ct",
                         missing.alias("missing_ct"), *rejects, "repeat_ct", "max_delay_sec")
