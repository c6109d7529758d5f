"""Cutting lineage and connected components, both through storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's checkpoint folder.

    Where ``spark.checkpoint.dir`` is unset, the folder is one below the warehouse, which executors share too.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(shared)
    return df.checkpoint()


def evened(df: DataFrame) -> DataFrame:
    """``df``, one row for each key of a join, dealt out evenly before that join deals it by key.

    Spark splits the rows of a hot key among tasks only if both sides of the join come straight from a shuffle,
    which the result of an aggregation by the same key does not.
    """
    return df.hint("rebalance")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that occurs in ``links`` (a long, b long): rows (id, component).

    Every round links each id's larger neighbours to its smallest one, then each id to the smallest of its
    smaller ones, until only stars around the smallest ids are left; rounds grow with the logarithm of a
    component's width. Every step is an aggregation or a join on ids, so a component of any size is spread
    over all tasks. Without links, the result is empty.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        # each id's smallest neighbour, itself included, takes over all its larger neighbours
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(evened(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # then each id keeps its smallest smaller neighbour and hands the others to it
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(evened(least), "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
