"""Per-key history flags: first of the day, first ever, first correct, returning after a gap.

Each is an aggregate per key (combined map-side, so a hot key never sits whole
in one task) joined back to the rows, or a window over a table that has at
most one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date
from campusflow.operators.ordered import first_per_key, order_struct


def returning_user_visits(visits: DataFrame, gap_days: int = 3) -> DataFrame:
    """Daily first visits that come more than ``gap_days`` days after the user's previous visit.

    ``visits`` has one row per (uid, dt), so the window per uid holds at most one
    row per calendar day.
    """
    w = Window.partitionBy("uid").orderBy("dt")
    prev = visits.select("uid", "dt", "event_time", F.lag("dt").over(w).alias("prev_dt"))
    returns = prev.filter(F.col("prev_dt").isNotNull() & (F.datediff("dt", "prev_dt") > gap_days))
    return returns.select("uid", "dt", "prev_dt", "event_time")


def first_payments(payments: DataFrame) -> DataFrame:
    """Each user's first paid line per UTC day, flagged when it is the user's first ever."""
    rows = payments.filter(F.col("user_id").isNotNull()).withColumn("dt", utc_date(F.col("event_time")))
    order = ["event_time", "order_detail_id"]
    daily = first_per_key(rows, ["user_id", "dt"], order, ["event_time", "order_detail_id"])
    ever = rows.groupBy("user_id").agg(F.min(order_struct(order)).alias("_first"))
    joined = daily.join(ever, "user_id", "inner")
    is_first = order_struct([F.col("event_time"), F.col("order_detail_id")]) == F.col("_first")
    return joined.select("user_id", "dt", "event_time", "order_detail_id", is_first.alias("is_first_ever"))


def with_answer_flags(answers: DataFrame) -> DataFrame:
    """Answers with ``is_first_attempt`` and ``is_first_correct`` per (user_id, question_id),
    ordered by (event_time, kafka_partition, kafka_offset) over all history."""
    keys = ["user_id", "question_id"]
    order = ["event_time", "kafka_partition", "kafka_offset"]
    firsts = answers.groupBy(*keys).agg(
        F.min(order_struct(order)).alias("_first"),
        F.min(F.when(F.col("is_correct") == "1", order_struct(order))).alias("_first_ok"),
    )
    firsts = firsts.select(*[F.col(k).alias(f"_{k}") for k in keys], "_first", "_first_ok")
    me = order_struct(order)
    cond = [answers[k].eqNullSafe(firsts[f"_{k}"]) for k in keys]
    joined = answers.join(firsts, cond, "inner")
    return joined.select(
        *answers.columns,
        (me == F.col("_first")).alias("is_first_attempt"),
        F.coalesce(me == F.col("_first_ok"), F.lit(False)).alias("is_first_correct"),
    )


def first_answer_flags(answers: DataFrame) -> DataFrame:
    """Per (user_id, question_id): flag the first attempt and the first correct attempt."""
    return with_answer_flags(answers).select(
        "kafka_partition", "kafka_offset", "user_id", "question_id", "is_first_attempt", "is_first_correct"
    )


def first_per_day(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The earliest row per key and UTC day of event_time."""
    with_day = rows.withColumn("_day", utc_date(F.col("event_time")))
    return first_per_key(with_day, [*keys, "_day"], order, columns).drop("_day")
