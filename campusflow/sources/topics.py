"""Raw topic records: (kafka_partition, kafka_offset, kafka_time, value).

Delivery is at least once, so the same text can arrive again at a later
offset.  ``first_copies`` keeps one row per distinct text, at the smallest
(kafka_partition, kafka_offset), which later jobs use as the replay-stable
sequence number ``seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_time", "value"]
TOPIC_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string"

# A position is one decimal, partition * 2^63 + offset, which has room for every partition and offset.
_OFFSETS = 1 << 63


def text_key(value: Column) -> Column:
    """A 32-byte digest of the record text that stands for the text in shuffles."""
    return F.unhex(F.sha2(value, 256))


def _packed_position() -> Column:
    return F.expr(f"CAST(CAST(kafka_partition AS DECIMAL(10, 0)) * {_OFFSETS} + kafka_offset AS DECIMAL(38, 0))")


def stop_pushdown(df: DataFrame) -> DataFrame:
    """Keep later filters above this point.

    Filters on the parsed fields of a record would otherwise be pushed below
    the deduplication and the parse, down to the scan, so that every record
    is parsed twice (once to filter, once to project).  The fields are
    re-emitted by a generator, which filters on its output cannot pass.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def first_copies(records: DataFrame, fields: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """One row per distinct record text, at its first (kafka_partition, kafka_offset).

    ``records`` must hold ``_text_key`` (see ``text_key``), the three position
    columns and ``fields``.  Every field is a function of the text, so grouping
    by the digest and the fields is grouping by the text; only fixed-width
    aggregation buffers are used, so Spark runs a hash aggregate with a
    map-side combine and a text repeated many times never lands whole in one task.
    Map and array-of-map fields must be carried as JSON text.  ``flags`` are
    boolean columns carried as aggregates rather than keys, so that a filter on
    them stays after the aggregate instead of being pushed below it.
    """
    pos = _packed_position()
    grouped = records.groupBy("_text_key", *fields).agg(
        F.min(pos).alias("_pos"),
        F.min_by("kafka_time", pos).alias("kafka_time"),
        *[F.max(c).alias(c) for c in flags],
    )
    out = grouped.select(
        F.expr(f"CAST(_pos div {_OFFSETS} AS INT)").alias("kafka_partition"),
        F.expr(f"CAST(_pos % {_OFFSETS} AS BIGINT)").alias("kafka_offset"),
        "kafka_time",
        *fields,
        *flags,
    )
    return stop_pushdown(out)


# Every row of a topic table read from its earliest offsets, as SQL over a table ``app_log``.
APP_LOG_FROM_START_SQL = """
SELECT 'app_log' AS topic, kafka_partition, kafka_offset, kafka_time, value FROM app_log
"""


def read_from_offsets(topic: DataFrame, offsets: Mapping[int, int] | None = None) -> DataFrame:
    """Rows at or after a start offset per partition; partitions not named start at the earliest.

    Nothing is deduplicated; tombstones (null values) and invalid text are kept.
    """
    offsets = dict(offsets or {})
    if not offsets:
        return topic.select(*TOPIC_COLUMNS)
    pairs = [F.lit(x) for p, o in sorted(offsets.items()) for x in (int(p), int(o))]
    start = F.coalesce(F.create_map(*pairs)[F.col("kafka_partition")].cast("long"), F.lit(0).cast("long"))
    return topic.select(*TOPIC_COLUMNS).filter(F.col("kafka_offset") >= start)
