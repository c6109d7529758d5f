"""Window summaries as streams: each window is emitted once, after the watermark passes its end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import keyword_array
from campusflow.functions.time import tumbling, utc_date
from campusflow.operators.logs import record_kind
from campusflow.streaming.logs import distinct_log_stream


def keyword_window_stream(raw: DataFrame, size="5 seconds", delay="3 days", dictionary=None) -> DataFrame:
    """Searches per keyword in tumbling windows, from the raw click log stream.

    Searches are page records (not start or video) of page course_list with
    a keyword item; a record counts once per distinct keyword.
    """
    recs = distinct_log_stream(raw, delay).withColumn("kind", record_kind())
    search = recs.filter(
        (F.col("kind") == "page") & (F.col("page_id") == "course_list") & (F.col("item_type") == "keyword")
        & F.col("item").isNotNull()
    )
    tokens = search.select("event_time", F.explode(keyword_array(F.col("item"), dictionary)).alias("keyword"))
    counted = tokens.groupBy(tumbling(F.col("event_time"), size).alias("_w"), "keyword").agg(
        F.count(F.lit(1)).alias("keyword_count")
    )
    return counted.select(
        F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"), "keyword", "keyword_count",
        utc_date(F.col("_w.start")).alias("dt"),
    )
