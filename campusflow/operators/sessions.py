"""What click sessions lead to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.casts import MONEY_SUM, to_bigint
from campusflow.functions.time import from_millis
from campusflow.operators.ordered import order_struct


def session_outcomes(sessions: DataFrame, pages: DataFrame, carts: DataFrame, orders: DataFrame, payments: DataFrame,
                     sources: DataFrame) -> DataFrame:
    """Each session's source, landing page, time on pages, and the carts, orders and payments it led to.

    The inputs differ in grain: a session has many pages, an order many lines. They are stacked and summed per session
    in one aggregation instead of being joined, so none of them can multiply another. Facts of a session without any
    log record are left out.
    """
    by_time = order_struct(["ts", "kafka_partition", "kafka_offset"])
    parts = [
        sessions.select("sid", "sc", F.lit(True).alias("known")),
        pages.select("sid", F.lit(1).alias("page_ct"), F.coalesce("during_time", F.lit(0)).alias("dur"), "ts",
                     F.struct(by_time.alias("at"), F.col("page_id")).alias("landing")),
        carts.select(F.col("session_id").alias("sid"), F.lit(1).alias("cart_ct")),
        orders.groupBy(F.col("session_id").alias("sid"), "order_id").agg(F.sum("split_final_amount").alias("ordered"))
        .withColumn("order_ct", F.when(F.col("order_id").isNotNull(), 1)).drop("order_id"),
        payments.select(F.col("session_id").alias("sid"), F.col("split_final_amount").alias("paid")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("sid IS NOT NULL")

    def total(name: str, kind: str = "bigint"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind)

    summed = stacked.groupBy("sid").agg(
        F.max("known").alias("known"), F.max("sc").alias("sc"),
        F.min_by(F.col("landing.page_id"), F.col("landing.at")).alias("landing_page"),
        from_millis(F.min("ts")).alias("start_time"), from_millis(F.max("ts")).alias("end_time"),
        total("page_ct").alias("page_ct"), total("dur").alias("dur_sum"), total("cart_ct").alias("cart_ct"),
        total("order_ct").alias("order_ct"), total("ordered", MONEY_SUM).alias("order_amount"),
        total("paid", MONEY_SUM).alias("paid_amount"),
    ).where("known")
    named = sources.select(F.col("id").alias("_source"), "source_site")
    return summed.join(named, to_bigint(F.col("sc")) == F.col("_source"), "left").select(
        "sid", "sc", "source_site", "landing_page", "start_time", "end_time", "page_ct", "dur_sum", "cart_ct",
        "order_ct", "order_amount", "paid_amount")
