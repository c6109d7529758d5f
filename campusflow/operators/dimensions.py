"""Dimension tables kept current from the catalog change feed.

Routing rules come from the configuration feed (change-data-capture records
in before/after form of the ``table_process`` table).  A rule maps a source
table to a sink table, the columns to keep and the key column.  Each catalog
change governed by a rule in force at its event time becomes a row of its
sink table; per key the latest change wins (type-1 upsert), deletes are
ignored, and a column absent from the change becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import json as J
from campusflow.functions.casts import canonical_key, to_bigint, to_money
from campusflow.operators.changelog import changelog_rows
from campusflow.operators.ordered import order_struct
from campusflow.sources.topics import first_copies, text_key

RULE_TABLE = "table_process"
SET_OPS = ("r", "c", "u")


def config_records(config_feed: DataFrame) -> DataFrame:
    """Valid configuration change records, each distinct text once.

    Columns: kafka_partition, kafka_offset, op, ts_ms, source_table (the
    configured table of the record: ``source.table``), before, after
    (map<string,string>).
    """
    projected = config_feed.select(
        "kafka_partition", "kafka_offset", "kafka_time", text_key(F.col("value")).alias("_text_key"), "value"
    )
    deduped = first_copies(projected, ["value"])
    parsed = deduped.select("kafka_partition", "kafka_offset", J.parse_object(F.col("value")).alias("_v"))
    v = F.col("_v")
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        J.get(v, "$.op").alias("op"),
        J.get(v, "$.ts_ms", "bigint").alias("ts_ms"),
        J.get(v, "$.source.table").alias("config_table"),
        J.get(v, "$.before", "map<string,string>").alias("before"),
        J.get(v, "$.after", "map<string,string>").alias("after"),
    ).filter(F.col("op").isNotNull())


def routing_rules(config_feed: DataFrame) -> DataFrame:
    """Rule history as validity intervals [valid_from_ms, valid_to_ms) per source table.

    Records are taken in ts_ms order: op r, c or u sets the rule of
    after.source_table; op d removes the rule of before.source_table.  The rule
    table is configuration, so its size is bounded by the number of tables.
    """
    recs = config_records(config_feed).filter(F.col("config_table") == RULE_TABLE)
    is_set = F.col("op").isin(*SET_OPS)
    image = F.when(is_set, F.col("after")).otherwise(F.col("before"))
    events = recs.filter(is_set | (F.col("op") == "d")).select(
        "kafka_partition",
        "kafka_offset",
        "ts_ms",
        is_set.alias("is_set"),
        image["source_table"].alias("source_table"),
        image["sink_table"].alias("sink_table"),
        image["sink_columns"].alias("sink_columns"),
        F.coalesce(image["sink_pk"], F.lit("id")).alias("sink_pk"),
    ).filter(F.col("source_table").isNotNull() & F.col("ts_ms").isNotNull())
    w = Window.partitionBy("source_table").orderBy("ts_ms", "kafka_partition", "kafka_offset")
    intervals = events.withColumn("valid_to_ms", F.lead("ts_ms").over(w)).withColumnRenamed("ts_ms", "valid_from_ms")
    columns = F.array_distinct(
        F.filter(F.transform(F.split(F.col("sink_columns"), ","), lambda c: F.trim(c)), lambda c: c != "")
    )
    return intervals.filter("is_set").select(
        "source_table", "sink_table", columns.alias("columns"), "sink_pk", "valid_from_ms", "valid_to_ms"
    )


def routed_changes(catalog_feed: DataFrame, config_feed: DataFrame) -> DataFrame:
    """Catalog changes paired with the rule in force at their event time, as sink rows."""
    return route(changelog_rows(catalog_feed), routing_rules(config_feed))


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Sink rows of the changes governed by a rule in force at their event time.

    Columns: sink_table, pk, row (map<string,string>), event_time,
    kafka_partition, kafka_offset.  ``row`` holds exactly the rule's columns;
    a column absent from the change is null.
    """
    t = F.unix_millis(F.col("event_time"))
    in_force = (F.col("valid_from_ms") <= t) & (F.col("valid_to_ms").isNull() | (t < F.col("valid_to_ms")))
    joined = changes.join(rules, (changes.table_name == rules.source_table) & in_force, "inner")
    row = F.map_from_arrays(F.col("columns"), F.transform(F.col("columns"), lambda c: F.col("data")[c]))
    pk = canonical_key(F.col("data")[F.col("sink_pk")])
    return joined.select(
        "sink_table", pk.alias("pk"), row.alias("row"), "event_time", "kafka_partition", "kafka_offset"
    ).filter(F.col("pk").isNotNull())


def latest_rows(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Per key, the ``value`` of the row latest by ``order``."""
    latest = F.max_by(F.col(value), order_struct(order)).alias(value)
    return rows.groupBy(*keys).agg(latest)


def dimension_sync(catalog_feed: DataFrame, config_feed: DataFrame) -> DataFrame:
    """Current contents of every configured dimension: one row per (sink_table, pk).

    Columns: sink_table, pk, row (column name to text).
    """
    routed = routed_changes(catalog_feed, config_feed)
    return latest_rows(routed, ["sink_table", "pk"], ["event_time", "kafka_partition", "kafka_offset"], "row")


def _by_value(text: Column) -> Column:
    """Plain numbers in one spelling, so that 605 and 605.0 are equal; other text as it is."""
    number = text.rlike(r"^[+-]?\d{1,28}(\.\d{1,10})?([eE]\+?\d{1,2})?$")
    return F.coalesce(F.when(number, text.try_cast("decimal(38,10)").cast("string")), text)


def dimension_history(catalog_feed: DataFrame, config_feed: DataFrame) -> DataFrame:
    """Every version of each dimension row, valid from ``valid_from`` until before ``valid_to`` (null: still valid).

    Of several changes of a key at one time the last stands, and one that leaves the row as it was starts no
    version. Deletes and changed rules neither end nor start one. A window holds the changes of one key of a
    catalog table.
    """
    keys = ["sink_table", "pk"]
    routed = routed_changes(catalog_feed, config_feed)
    changes = latest_rows(routed, [*keys, "event_time"], ["kafka_partition", "kafka_offset"], "row")
    entries = F.array_sort(F.map_entries(F.transform_values("row", lambda _, text: _by_value(text))))
    in_time = Window.partitionBy(*keys).orderBy("event_time")
    versions = changes.withColumn("_entries", entries).withColumn("_before", F.lag("_entries").over(in_time))
    return versions.filter(~F.col("_entries").eqNullSafe(F.col("_before"))).select(
        *keys, F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_time).alias("valid_to"), "row")


def dimension(dims: DataFrame, sink_table: str, columns: dict[str, str]) -> DataFrame:
    """One dimension as typed columns: ``columns`` maps output name to 'bigint', 'money' or 'string'.

    The key is the ``pk`` column, as bigint.
    """
    casts = {"bigint": to_bigint, "money": to_money, "string": lambda c: c}
    rows = dims.filter(F.col("sink_table") == sink_table)
    return rows.select(
        to_bigint(F.col("pk")).alias("pk"),
        *[casts[kind](F.col("row")[name]).alias(name) for name, kind in columns.items()],
    )


def course_hierarchy(dims: DataFrame) -> DataFrame:
    """Each current course with its subject and category, ids and names."""
    course = dimension(dims, "dim_course_info", {"course_name": "string", "subject_id": "bigint"})
    subject = dimension(dims, "dim_base_subject_info", {"subject_name": "string", "category_id": "bigint"})
    category = dimension(dims, "dim_base_category_info", {"category_name": "string"})
    c = course.withColumnRenamed("pk", "course_id")
    s = subject.withColumnRenamed("pk", "subject_id")
    k = category.withColumnRenamed("pk", "category_id")
    out = c.join(s, "subject_id", "left").join(k, "category_id", "left")
    return out.select("course_id", "course_name", "subject_id", "subject_name", "category_id", "category_name")


def upsert(current: DataFrame, changes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Apply changes to a snapshot: per key the latest change replaces the whole row.

    ``current`` and ``changes`` share their columns; ``order`` ranks changes.
    Keys without changes keep their current row.  Applying the same changes
    again gives the same result.
    """
    value_cols = [c for c in current.columns if c not in keys and c not in order]
    cur = current.select(*keys, F.lit(0).alias("_rank"), *order, *value_cols)
    chg = changes.select(*keys, F.lit(1).alias("_rank"), *order, *value_cols)
    both = cur.unionByName(chg)
    last = F.max_by(F.struct(*value_cols), order_struct(["_rank", *order])).alias("_last")
    return both.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[c].alias(c) for c in value_cols])


def course_rows(rows: DataFrame) -> DataFrame:
    d = F.col("data")
    return rows.select(
        to_bigint(d["id"]).alias("id"),
        d["course_name"].alias("course_name"),
        to_bigint(d["subject_id"]).alias("subject_id"),
        to_money(d["origin_price"]).alias("origin_price"),
        d["deleted"].alias("deleted"),
        "event_time",
        "kafka_partition",
        "kafka_offset",
    )


def dimension_upsert(catalog_feed: DataFrame) -> DataFrame:
    """course_info: the bootstrap snapshot with the later inserts and updates applied."""
    order = ["event_time", "kafka_partition", "kafka_offset"]
    changes = changelog_rows(catalog_feed).filter(F.col("table_name") == "course_info")
    boot = course_rows(changes.filter(F.col("change_type") == "bootstrap-insert")).filter(F.col("id").isNotNull())
    current = latest_snapshot(boot, ["id"], order)
    updates = course_rows(changes.filter(F.col("change_type").isin("insert", "update"))).filter(F.col("id").isNotNull())
    out = upsert(current, updates, ["id"], order)
    return out.select("id", "course_name", "subject_id", "origin_price", "deleted")


def latest_snapshot(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the whole row latest by ``order``."""
    value_cols = [c for c in rows.columns if c not in keys and c not in order]
    last = F.max_by(F.struct(*order, *value_cols), order_struct(order)).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[c].alias(c) for c in [*order, *value_cols]])


def source_names(config_feed: DataFrame) -> DataFrame:
    """Latest name of each traffic source from the configuration feed: id bigint, source_site, source_url.

    A source whose latest name is null is left out, like one that the feed never names.
    """
    recs = config_records(config_feed).filter((F.col("config_table") == "base_source") & F.col("op").isin(*SET_OPS))
    rows = recs.select(
        to_bigint(F.col("after")["id"]).alias("id"),
        F.col("after")["source_site"].alias("source_site"),
        F.col("after")["source_url"].alias("source_url"),
        "ts_ms",
        "kafka_partition",
        "kafka_offset",
    ).filter(F.col("id").isNotNull())
    latest = F.max_by(F.struct("source_site", "source_url"), order_struct(["ts_ms", "kafka_partition", "kafka_offset"]))
    return rows.groupBy("id").agg(latest.alias("_l")).select("id", "_l.source_site", "_l.source_url").where("source_site IS NOT NULL")


def lookup(facts: DataFrame, dim: DataFrame, key: str, dim_key: str, columns: list[str],
           on_missing: str = "drop") -> DataFrame:
    """Attach ``columns`` of the dimension row whose ``dim_key`` equals the fact's ``key``.

    ``on_missing`` decides what a fact without a dimension row becomes:
    'drop' removes it, 'null' keeps it with null columns, 'error' fails the
    job.  The dimension must have one row per key (``dimension`` gives that).
    Spark broadcasts the dimension when its measured size is small and
    shuffles both sides otherwise.
    """
    if on_missing not in ("drop", "null", "error"):
        raise ValueError(f"on_missing must be drop, null or error, not {on_missing!r}")
    d = dim.select(F.col(dim_key).alias("_lookup_key"), *columns, F.lit(True).alias("_found"))
    how = "inner" if on_missing == "drop" else "left"
    out = facts.join(d, facts[key] == d["_lookup_key"], how)
    if on_missing == "error":
        # A filter is always evaluated, unlike a column that is dropped afterwards.
        missing = F.raise_error(F.concat(F.lit("no dimension row for key "), F.col(key).cast("string")))
        out = out.filter(F.when(F.col("_found").isNull(), missing.cast("boolean")).otherwise(F.lit(True)))
    return out.drop("_lookup_key", "_found")
