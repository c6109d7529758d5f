"""Row-change feeds of the business database.

A change record is a JSON object ``{database, table, type, ts, data, old}``
with ``ts`` in epoch seconds and ``data``/``old`` mapping column names to
values.  Values are kept as text; later jobs read typed fields with the safe
casts of ``campusflow.functions.casts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions import json as J
from campusflow.functions.time import from_seconds
from campusflow.sources.topics import first_copies, stop_pushdown, text_key

DATABASE = "campus"
CHANGE_TYPES = ("insert", "update", "bootstrap-insert")
SEQ_ORDER = ["event_time", "kafka_partition", "kafka_offset"]


def changelog_rows(feed: DataFrame, database: str = DATABASE, types: Sequence[str] = CHANGE_TYPES) -> DataFrame:
    """Typed change rows of one database, each distinct record text once.

    Valid rows are JSON objects of ``database`` whose type is one of ``types``
    and whose ``data`` is a JSON object (``{}`` passes).  A repeated text keeps
    its first (kafka_partition, kafka_offset).

    Columns: kafka_partition, kafka_offset, table_name, change_type,
    event_time, data map<string,string>, old map<string,string>.
    """
    # Other databases' rows and other types go before the shuffle: both depend on the text alone.
    rows = parse_changes(feed, database, types, with_text_key=True)
    # A map can't be a grouping key, its entries can.
    flat = rows.withColumns({c: F.map_entries(c) for c in ("data", "old")})
    deduped = first_copies(flat, ["table_name", "change_type", "event_time", "data", "old"])
    return deduped.withColumns({c: F.map_from_entries(c) for c in ("data", "old")}).drop("kafka_time")


def parse_changes(
    feed: DataFrame, database: str = DATABASE, types: Sequence[str] = CHANGE_TYPES, with_text_key: bool = False
) -> DataFrame:
    """Parse change records (no deduplication); with ``with_text_key`` keep the text digest and the arrival time."""
    keep = ["kafka_time", text_key(F.col("value")).alias("_text_key")] if with_text_key else []
    parsed = feed.select("kafka_partition", "kafka_offset", *keep, J.parse_object(F.col("value")).alias("_v"))
    v = F.col("_v")
    rows = parsed.select(
        "kafka_partition",
        "kafka_offset",
        *(["kafka_time", "_text_key"] if with_text_key else []),
        J.get(v, "$.database").alias("_database"),
        J.get(v, "$.table").alias("table_name"),
        J.get(v, "$.type").alias("change_type"),
        from_seconds(J.get(v, "$.ts", "bigint")).alias("event_time"),
        J.get(v, "$.data", "map<string,string>").alias("data"),
        J.get(v, "$.old", "map<string,string>").alias("old"),
    )
    valid = (F.col("_database") == database) & F.col("change_type").isin(*types) & F.col("data").isNotNull()
    return stop_pushdown(rows).filter(valid).drop("_database")


def changelog_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows whose value is not a JSON object, with the reason."""
    reason = J.reject_reason(F.col("value"))
    return feed.select("kafka_partition", "kafka_offset", "value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def table_changes(changes: DataFrame, table: str, types: Sequence[str] | None = None) -> DataFrame:
    """Changes of one source table, optionally of some change types only."""
    out = changes.filter(F.col("table_name") == table)
    if types:
        out = out.filter(F.col("change_type").isin(*types))
    return out


def field(name: str) -> Column:
    """A field of the row image, as text."""
    return F.col("data")[name]
