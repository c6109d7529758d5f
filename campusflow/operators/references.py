"""Facts that name a course, traffic source or province which no dimension knew when they happened.

A lookup drops such facts or leaves their names empty, so they are looked for among the facts as they arrived. A
dimension row has a version at every time from its first one on, so that only the first version's time matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.casts import to_bigint
from campusflow.functions.time import utc_date

#: Dimension tables with a history, by what facts refer to.
HISTORIES = {"course": "dim_course_info", "source": "dim_base_source"}
COURSE_TABLES = ("cart_info", "order_detail", "comment_info", "review_info")
SESSION_TABLES = ("cart_info", "order_info")
#: Rows of these tables count unless they arrive deleted.
SOFT_DELETED = ("comment_info", "review_info")
_FACT = ["feed", "kafka_partition", "kafka_offset", "table_name", "event_time"]


def _by_dimension(rows: DataFrame, ids: dict[str, Column]) -> DataFrame:
    """One row per fact and id that it names."""
    named = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("id")) for name, value in ids.items()])
    return rows.select(*_FACT, F.inline(named)).where("id IS NOT NULL AND event_time IS NOT NULL")


def change_references(changes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ids in inserted rows (``changelog_rows`` with a ``feed`` column), and their sessions' sources."""
    table, data = F.col("table_name"), F.col("data")
    new = changes.where((F.col("change_type") == "insert") & table.isin(*COURSE_TABLES, *SESSION_TABLES))
    new = new.where(~table.isin(*SOFT_DELETED) | (to_bigint(data["deleted"]) == 0))
    own = _by_dimension(new, {"course": F.when(table.isin(*COURSE_TABLES), data["course_id"]),
                              "province": F.when(table == "order_info", data["province_id"])})
    visits = new.where(table.isin(*SESSION_TABLES)).select(*_FACT, data["session_id"].alias("sid"))
    return own.unionByName(_by_dimension(visits.join(sessions, "sid"), {"source": F.col("sc")}))


def page_references(pages: DataFrame) -> DataFrame:
    """Sources and provinces of page records."""
    rows = pages.withColumns({"feed": F.lit("app_log"), "table_name": F.lit("log_page")})
    return _by_dimension(rows, {"source": F.col("sc"), "province": F.col("ar")})


def stale_references(references: DataFrame, history: DataFrame, provinces: DataFrame) -> DataFrame:
    """The references without a dimension row at their time, and ``known_from``, when their id gets its first version.

    Ids that are not whole numbers are never known. Provinces have no history: those in the snapshot always were known.
    """
    named = F.create_map(*[F.lit(x) for name, table in HISTORIES.items() for x in (table, name)])
    first = history.select(named[F.col("sink_table")].alias("dimension"), to_bigint(F.col("pk")).alias("_id"), "valid_from")
    first = first.where("dimension IS NOT NULL").groupBy("dimension", "_id").agg(F.min("valid_from").alias("known_from"))
    always = F.lit("0001-01-02").cast("timestamp")
    known = first.unionByName(provinces.select(F.lit("province").alias("dimension"), F.col("id").alias("_id"), always.alias("known_from")))
    # Most facts name few ids; Spark can only split a hot one if the other side comes straight from a shuffle.
    out = references.withColumn("_id", to_bigint(F.col("id"))).join(known.hint("rebalance"), ["dimension", "_id"], "left")
    return out.where("known_from IS NULL OR known_from > event_time").select(*_FACT, "dimension", "id", "known_from")


def stale_counts(stale: DataFrame) -> DataFrame:
    """Stale references per table, dimension and UTC day, and how many of their ids become known later."""
    return stale.groupBy("table_name", "dimension", utc_date(F.col("event_time")).alias("dt")).agg(
        F.count("*").alias("stale_ct"), F.count("known_from").alias("later_ct"))
