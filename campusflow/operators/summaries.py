"""Tumbling event-time window summaries.

Windows are epoch-aligned and half-open, [stt, edt); only non-empty windows
appear.  Every summary is one ``groupBy(window, keys)`` aggregate, which Spark
computes partially on the map side, so hot keys and global (keyless)
summaries never concentrate raw rows in one task.  Labels (names of sources,
courses, chapters) are attached after aggregating, to the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.casts import MONEY_SUM, to_bigint
from campusflow.functions.time import tumbling, utc_date
from campusflow.operators.ordered import first_per_key


def _windowed(df: DataFrame, size, keys: list[str], aggs: list[Column], ts: str = "event_time") -> DataFrame:
    """Aggregate per (window, keys); rows without a time have no window and are left out."""
    grouped = df.filter(F.col(ts).isNotNull()).groupBy(tumbling(F.col(ts), size).alias("_w"), *keys).agg(*aggs)
    return grouped.select(F.col("_w.start").alias("stt"), F.col("_w.end").alias("edt"), *keys,
                          *[c for c in grouped.columns if c not in ("_w", *keys)])


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def keyword_window(tokens: DataFrame, size="5 seconds") -> DataFrame:
    """Searches per keyword; ``tokens`` holds one row per (search record, distinct keyword)."""
    return _windowed(tokens, size, ["keyword"], [F.count(F.lit(1)).alias("keyword_count")])


def traffic_measures(pages: DataFrame, visits: DataFrame, bounces: DataFrame) -> DataFrame:
    """The three traffic inputs on one schema, other measures zero, duplicates kept."""
    keys = ["sc", "vc", "ch", "ar", "is_new"]
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    pv = pages.select(
        "event_time", *keys,
        zero.alias("uv_ct"),
        F.when(F.col("last_page_id").isNull(), one).otherwise(zero).alias("sv_ct"),
        one.alias("pv_ct"),
        F.coalesce(F.col("during_time"), zero).alias("dur_sum"),
        zero.alias("uj_ct"),
    )
    uv = visits.select("event_time", *keys, one.alias("uv_ct"), zero.alias("sv_ct"), zero.alias("pv_ct"),
                       zero.alias("dur_sum"), zero.alias("uj_ct"))
    uj = bounces.select("event_time", *keys, zero.alias("uv_ct"), zero.alias("sv_ct"), zero.alias("pv_ct"),
                        zero.alias("dur_sum"), one.alias("uj_ct"))
    return pv.unionByName(uv).unionByName(uj)


def traffic_window(measures: DataFrame, sources: DataFrame, size="5 seconds") -> DataFrame:
    """Page views, sessions, duration, daily visitors and bounces per source, version,
    channel, area and new-visitor flag; source names attached after aggregating."""
    keys = ["sc", "vc", "ch", "ar", "is_new"]
    sums = [F.sum(c).alias(c) for c in ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"]]
    agg = _windowed(measures, size, keys, sums)
    named = sources.select(F.col("id").alias("_sid"), "source_site", "source_url")
    out = agg.join(named, to_bigint(agg["sc"]) == named["_sid"], "left")
    return out.select("stt", "edt", "sc", "source_site", "source_url", "vc", "ch", "ar", "is_new",
                      "uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct")


def page_visitor_window(pages: DataFrame, size="5 seconds") -> DataFrame:
    """Devices on their first home and first course-detail view of the UTC day."""
    rows = pages.filter(F.col("page_id").isin("home", "course_detail") & F.col("mid").isNotNull() & (F.col("mid") != ""))
    rows = rows.withColumn("_day", utc_date(F.col("event_time")))
    firsts = first_per_key(rows, ["mid", "page_id", "_day"], ["ts", "kafka_partition", "kafka_offset"], ["event_time"])
    return _windowed(firsts, size, [], [
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "course_detail").alias("course_detail_uv_ct"),
    ])


def source_visitor_window(visits: DataFrame, names: DataFrame, size="10 seconds") -> DataFrame:
    """Distinct daily visitors per named traffic source; sources without a name are dropped."""
    named = names.select(F.col("id").alias("_sid"), F.col("source_site").alias("source"))
    rows = visits.join(named, to_bigint(visits["sc"]) == named["_sid"], "inner")
    return _windowed(rows, size, ["sc", "source"], [F.count_distinct("uid").alias("count")])


def register_window(registers: DataFrame, size="5 seconds") -> DataFrame:
    return _windowed(registers, size, [], [F.count(F.lit(1)).alias("register_ct")])


def active_user_window(visits: DataFrame, returns: DataFrame, size="10 seconds") -> DataFrame:
    """Daily first visits and, of them, returns after a gap."""
    back = returns.select("uid", "dt", F.lit(True).alias("_back"))
    rows = visits.join(back, ["uid", "dt"], "left")
    return _windowed(rows, size, [], [
        F.count(F.lit(1)).alias("active_ct"),
        F.count_if(F.coalesce(F.col("_back"), F.lit(False))).alias("back_ct"),
    ]).select("stt", "edt", "active_ct", "back_ct")


def cart_user_window(carts: DataFrame, size="5 seconds") -> DataFrame:
    """Users on their first cart addition of the UTC day."""
    rows = carts.filter(F.col("user_id").isNotNull()).withColumn("_day", utc_date(F.col("event_time")))
    firsts = first_per_key(rows, ["user_id", "_day"], ["event_time", "kafka_partition", "kafka_offset"], ["event_time"])
    return _windowed(firsts, size, [], [F.count(F.lit(1)).alias("cart_add_uu_ct")])


def payment_user_window(first_pays: DataFrame, size="5 seconds") -> DataFrame:
    return _windowed(first_pays, size, [], [
        F.count(F.lit(1)).alias("payment_suc_unique_user_count"),
        F.count_if(F.col("is_first_ever")).alias("payment_suc_new_user_count"),
    ])


def course_order_window(order_facts: DataFrame, hierarchy: DataFrame, size="5 seconds") -> DataFrame:
    """Orders, buyers and amount per course; subject and category attached after aggregating."""
    agg = _windowed(order_facts, size, ["course_id"], [
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("split_final_amount").cast(MONEY_SUM).alias("order_amount"),
    ])
    out = agg.join(hierarchy, "course_id", "left")
    return out.select("stt", "edt", "course_id", "course_name", "subject_id", "subject_name", "category_id",
                      "category_name", "order_count", "user_count", "order_amount")


def source_province_order_window(order_facts: DataFrame, size="10 seconds") -> DataFrame:
    """Ordering users, orders and amount per source name and province name."""
    rows = order_facts.select("event_time", F.col("source_name").alias("source"),
                              F.col("province_name").alias("province"), "user_id", "order_id", "split_final_amount")
    return _windowed(rows, size, ["source", "province"], [
        F.count_distinct("user_id").alias("count"),
        F.count_distinct("order_id").alias("times"),
        F.sum("split_final_amount").cast(MONEY_SUM).alias("amount"),
    ])


def video_play_window(videos: DataFrame, video_chapters: DataFrame, chapter_names: DataFrame,
                      size="5 seconds") -> DataFrame:
    """Plays, seconds played and viewers per chapter.

    The chapter is the video's (it is the grouping key, so it is attached
    first); its name is attached after aggregating.
    """
    vc = video_chapters.select(F.col("pk").alias("_vid"), "chapter_id")
    rows = videos.join(vc, to_bigint(videos["video_id"]) == vc["_vid"], "left")
    uid = F.when(F.col("uid") != "", F.col("uid"))
    agg = _windowed(rows.withColumn("_uid", uid), size, ["chapter_id"], [
        F.count(F.lit(1)).alias("play_count"),
        F.sum(F.coalesce(F.col("play_sec"), F.lit(0.0))).alias("play_sec_sum"),
        F.count_distinct("_uid").alias("viewer_count"),
    ])
    names = chapter_names.select(F.col("pk").alias("chapter_id"), "chapter_name")
    out = agg.join(names, "chapter_id", "left")
    return out.select("stt", "edt", "chapter_id", "chapter_name", "play_count", "play_sec_sum", "viewer_count",
                      _ratio(F.col("play_sec_sum"), F.col("viewer_count")).alias("avg_sec_per_viewer"))


def review_window(reviews: DataFrame, hierarchy: DataFrame, size="5 seconds") -> DataFrame:
    agg = _windowed(reviews, size, ["course_id"], [
        F.count(F.lit(1)).alias("review_ct"),
        F.coalesce(F.sum("review_stars"), F.lit(0)).cast("long").alias("star_sum"),
        F.count_if(F.col("review_stars") == 5).alias("five_star_ct"),
    ])
    names = hierarchy.select("course_id", "course_name")
    out = agg.join(names, "course_id", "left")
    return out.select("stt", "edt", "course_id", "course_name", "review_ct", "star_sum", "five_star_ct")


def comment_window(comments: DataFrame, hierarchy: DataFrame, size="5 seconds") -> DataFrame:
    """Comments per course; comments without a course form their own group."""
    agg = _windowed(comments, size, ["course_id"], [F.count(F.lit(1)).alias("comment_ct")])
    out = agg.join(hierarchy.select("course_id", "course_name"), "course_id", "left")
    return out.select("stt", "edt", "course_id", "course_name", "comment_ct")


def exam_rows(score_facts: DataFrame) -> DataFrame:
    """Exam score facts reduced to one row per exam (its totals repeat on every answer)."""
    return score_facts.groupBy("exam_id").agg(
        F.first("paper_id", ignorenulls=True).alias("paper_id"),
        F.first("course_id", ignorenulls=True).alias("course_id"),
        F.first("user_id", ignorenulls=True).alias("user_id"),
        F.first("duration_sec", ignorenulls=True).alias("duration_sec"),
        F.first("total_score", ignorenulls=True).alias("total_score"),
        F.first("event_time", ignorenulls=True).alias("event_time"),
    )


def exam_window(exams: DataFrame, key: str, size="2 hours") -> DataFrame:
    """Exam time, score and examinees per course or paper; averages are per distinct user."""
    agg = _windowed(exams, size, [key], [
        F.sum("duration_sec").cast("long").alias("duration_sec"),
        F.sum("total_score").cast(MONEY_SUM).alias("score"),
        F.count_distinct("user_id").alias("exam_num"),
    ])
    return agg.select("stt", "edt", key, "duration_sec", "score", "exam_num",
                      _ratio(F.col("score"), F.col("exam_num")).alias("avg_score"),
                      _ratio(F.col("duration_sec"), F.col("exam_num")).alias("avg_during_sec"))


def grade_band(score: Column) -> Column:
    """great >= 80, good [70, 80), mid [60, 70), poor < 60; null scores have no band."""
    return (F.when(score >= 80, "great").when(score >= 70, "good").when(score >= 60, "mid")
            .when(score.isNotNull(), "poor"))


def paper_grade_window(exams: DataFrame, size="2 hours") -> DataFrame:
    band = grade_band(F.col("total_score"))
    return _windowed(exams.withColumn("_band", band), size, ["paper_id"], [
        *[F.count_if(F.col("_band") == b).alias(f"{b}_group") for b in ["great", "good", "mid", "poor"]],
        F.count(F.lit(1)).alias("ct"),
    ])


def question_answer_window(flagged: DataFrame, size="2 hours") -> DataFrame:
    """Answers, correct answers, and newly answering or newly correct users per question.

    ``flagged`` is answer facts with their first-attempt flags (``with_answer_flags``).
    """
    rows = flagged
    agg = _windowed(rows, size, ["question_id"], [
        F.count_if(F.col("is_correct") == "1").alias("correct_ct"),
        F.count(F.lit(1)).alias("answer_ct"),
        F.count_if(F.coalesce(F.col("is_first_correct"), F.lit(False))).alias("correct_uv_ct"),
        F.count_if(F.coalesce(F.col("is_first_attempt"), F.lit(False))).alias("answer_uv_ct"),
    ])
    return agg.select(
        "stt", "edt", "question_id", "correct_ct", "answer_ct",
        _ratio(F.col("correct_ct"), F.col("answer_ct")).alias("correct_percent"),
        "correct_uv_ct", "answer_uv_ct",
        F.coalesce(_ratio(F.col("correct_uv_ct"), F.col("answer_uv_ct")), F.lit(0.0)).alias("correct_uv_percent"),
    )
