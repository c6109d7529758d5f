"""Per-day reports over the window summaries.

Each report keeps the summary rows whose ``stt`` falls on the requested UTC
date (a ``yyyymmdd`` value) and aggregates them.  Summaries written by
``campusflow.sources.sinks.write_summary`` are partitioned by that date, and
``campusflow.plans.jobs.report_from_tables`` reads only the day's partition.  Reports that promise a
fixed set of rows (one total, 24 hours, named metrics) fill missing values
with 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.casts import MONEY_SUM
from campusflow.functions.time import utc_date, utc_hour, yyyymmdd_to_date

SOURCE_KEYS = ["sc", "source_site", "source_url"]


def on_day(summary: DataFrame, day) -> DataFrame:
    return summary.filter(utc_date(F.col("stt")) == yyyymmdd_to_date(day))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _total(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """A one-row aggregate whose empty sums are 0."""
    out = df.agg(*aggs)
    return out.select(*[F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)).alias(c) for c in out.columns])


def _by_source(traffic: DataFrame, day, measure: str, value: Column) -> DataFrame:
    rows = on_day(traffic, day)
    out = rows.groupBy(*SOURCE_KEYS).agg(*[F.sum(c).alias(c) for c in ["uv_ct", "sv_ct", "pv_ct", "dur_sum", "uj_ct"]])
    return out.select(*SOURCE_KEYS, value.alias(measure)).orderBy(F.desc_nulls_last(measure), "sc")


def report_source_visitors(traffic: DataFrame, day) -> DataFrame:
    return _by_source(traffic, day, "uv_ct", F.col("uv_ct"))


def report_source_sessions(traffic: DataFrame, day) -> DataFrame:
    return _by_source(traffic, day, "sv_ct", F.col("sv_ct"))


def report_pages_per_session(traffic: DataFrame, day) -> DataFrame:
    return _by_source(traffic, day, "pv_per_session", _ratio(F.col("pv_ct"), F.col("sv_ct")))


def report_duration_per_session(traffic: DataFrame, day) -> DataFrame:
    return _by_source(traffic, day, "dur_per_session", _ratio(F.col("dur_sum"), F.col("sv_ct")))


def report_bounce_rate(traffic: DataFrame, day) -> DataFrame:
    return _by_source(traffic, day, "bounce_rate", _ratio(F.col("uj_ct"), F.col("sv_ct")))


def report_hourly_traffic(traffic: DataFrame, day) -> DataFrame:
    rows = on_day(traffic, day).withColumn("hr", utc_hour(F.col("stt")))
    out = rows.groupBy("hr").agg(F.sum("uv_ct").alias("uv_ct"), F.sum("pv_ct").alias("pv_ct"),
                                 F.sum("sv_ct").alias("_sv"))
    return out.select("hr", "uv_ct", "pv_ct", _ratio(F.col("pv_ct"), F.col("_sv")).alias("pv_per_session"))


def report_visitor_type(traffic: DataFrame, day) -> DataFrame:
    rows = on_day(traffic, day)
    out = rows.groupBy("is_new").agg(*[F.sum(c).alias(c) for c in ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]])

    def zero_ratio(num: Column, den: Column) -> Column:
        return F.coalesce(_ratio(num, den), F.lit(0.0))

    return out.select(
        "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum",
        zero_ratio(F.col("uj_ct"), F.col("sv_ct")).alias("uj_rate"),
        zero_ratio(F.col("dur_sum"), F.col("sv_ct") * 1000).alias("avg_dur_sec"),
        zero_ratio(F.col("pv_ct"), F.col("sv_ct")).alias("avg_pv_ct"),
    )


VISITOR_METRICS = ["uv_ct", "pv_ct", "uj_rate", "avg_dur_sec", "avg_pv_ct"]


def report_visitor_comparison(visitor_type: DataFrame) -> DataFrame:
    """Five metrics as rows, with new (is_new '1') and old (is_new '0') side by side."""
    spark = visitor_type.sparkSession
    metrics = spark.createDataFrame([(m, i) for i, m in enumerate(VISITOR_METRICS)], "type string, _pos int")
    long = visitor_type.select(
        "is_new",
        F.explode(F.array(*[F.struct(F.lit(m).alias("type"), F.col(m).cast("double").alias("v"))
                            for m in VISITOR_METRICS])).alias("m"),
    ).select("is_new", "m.type", "m.v")
    wide = long.groupBy("type").agg(
        F.max(F.when(F.col("is_new") == "1", F.col("v"))).alias("new"),
        F.max(F.when(F.col("is_new") == "0", F.col("v"))).alias("old"),
    )
    return metrics.join(wide, "type", "left").orderBy("_pos").select("type", "new", "old")


def report_keywords(keywords: DataFrame, day) -> DataFrame:
    return on_day(keywords, day).groupBy("keyword").agg(F.sum("keyword_count").alias("keyword_count"))


def report_page_visitors(page_visitors: DataFrame, day) -> DataFrame:
    tot = _total(on_day(page_visitors, day), [F.sum("home_uv_ct").alias("home"),
                                             F.sum("course_detail_uv_ct").alias("course_detail")])
    return tot.select(F.explode(F.array(
        F.struct(F.lit("home").alias("page_id"), F.col("home").cast("long").alias("uv_ct")),
        F.struct(F.lit("course_detail").alias("page_id"), F.col("course_detail").cast("long").alias("uv_ct")),
    )).alias("r")).select("r.*")


def _orders_by(orders: DataFrame, day, key: str) -> DataFrame:
    return on_day(orders, day).groupBy(key).agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.sum("count").alias("user_count"),
        F.sum("times").alias("order_count"),
    )


def report_source_conversion(orders: DataFrame, visitors: DataFrame, day) -> DataFrame:
    """Amount, buyers, orders and buyers per hundred visitors, per source present in both."""
    o = _orders_by(orders, day, "source")
    v = on_day(visitors, day).groupBy("source").agg(F.sum("count").alias("_uv"))
    out = o.join(v, "source", "inner")
    return out.select("source", "amount", "user_count", "order_count",
                      (_ratio(F.col("user_count"), F.col("_uv")) * 100).alias("convert_rate"))


def report_province_orders(orders: DataFrame, day) -> DataFrame:
    return _orders_by(orders, day, "province")


def report_total_amount(orders: DataFrame, day) -> DataFrame:
    return _total(on_day(orders, day), [F.sum("amount").cast(MONEY_SUM).alias("amount")])


def report_order_users(orders: DataFrame, day) -> DataFrame:
    return _total(on_day(orders, day), [F.sum("count").cast("long").alias("user_count")])


def report_order_count(orders: DataFrame, day) -> DataFrame:
    return _total(on_day(orders, day), [F.sum("times").cast("long").alias("order_count")])


def _course_orders(course_orders: DataFrame, day, keys: list[str]) -> DataFrame:
    return on_day(course_orders, day).groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("user_count").alias("user_count"),
        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount"),
    )


def report_course_orders(course_orders: DataFrame, day) -> DataFrame:
    return _course_orders(course_orders, day, ["course_id", "course_name"])


def report_subject_orders(course_orders: DataFrame, day) -> DataFrame:
    return _course_orders(course_orders, day, ["subject_id", "subject_name"])


def report_category_orders(course_orders: DataFrame, day) -> DataFrame:
    return _course_orders(course_orders, day, ["category_id", "category_name"])


def _round_half_up(x: Column) -> Column:
    return F.round(x.cast("decimal(38,10)"), 2).cast("double")


def report_course_reviews(reviews: DataFrame, day) -> DataFrame:
    """Average stars, review count and five-star percentage per course name, 2 decimals, half up."""
    out = on_day(reviews, day).groupBy("course_name").agg(
        F.sum("review_ct").alias("uu_count"), F.sum("star_sum").alias("_stars"), F.sum("five_star_ct").alias("_five")
    )
    return out.select(
        "course_name",
        _round_half_up(F.col("_stars").cast("decimal(38,10)") / F.col("uu_count")).alias("avg_score"),
        "uu_count",
        F.coalesce(_round_half_up(F.col("_five").cast("decimal(38,10)") * 100 / F.col("uu_count")),
                   F.lit(0.0)).alias("favor_rate"),
    )


def report_user_changes(active: DataFrame, registers: DataFrame, day) -> DataFrame:
    """Three rows: the day's returning (backCt), active (activeCt) and new (newCt) users."""
    zero = F.lit(0).cast("long")
    a = on_day(active, day).select(F.col("back_ct").alias("back"), F.col("active_ct").alias("active"),
                                   zero.alias("new"))
    r = on_day(registers, day).select(zero.alias("back"), zero.alias("active"), F.col("register_ct").alias("new"))
    tot = _total(a.unionByName(r), [F.sum(c).cast("long").alias(c) for c in ["back", "active", "new"]])
    return tot.select(F.explode(F.array(
        F.struct(F.lit("backCt").alias("type"), F.col("back").alias("value")),
        F.struct(F.lit("activeCt").alias("type"), F.col("active").alias("value")),
        F.struct(F.lit("newCt").alias("type"), F.col("new").alias("value")),
    )).alias("r")).select("r.*")


def report_hourly_play(plays: DataFrame, day) -> DataFrame:
    """All 24 hours of the day: seconds played and seconds per viewer, 0 when empty."""
    spark: SparkSession = plays.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    rows = on_day(plays, day).withColumn("hr", utc_hour(F.col("stt")))
    agg = rows.groupBy("hr").agg(F.sum("play_sec_sum").alias("_sec"), F.sum("viewer_count").alias("_viewers"))
    out = hours.join(agg, "hr", "left")
    return out.select(
        "hr",
        F.coalesce(F.col("_sec"), F.lit(0.0)).cast("double").alias("play_sec_sum"),
        F.coalesce(_ratio(F.col("_sec"), F.col("_viewers")), F.lit(0.0)).alias("sec_per_viewer"),
    )


def report_play_totals(plays: DataFrame, day) -> DataFrame:
    return _total(on_day(plays, day), [F.sum("play_count").cast("long").alias("play_count"),
                                       F.sum("viewer_count").cast("long").alias("viewer_count")])


def _exam_report(exams: DataFrame, day, key: str) -> DataFrame:
    out = on_day(exams, day).groupBy(key).agg(
        F.sum("duration_sec").alias("_dur"), F.sum("score").alias("_score"), F.sum("exam_num").alias("_n")
    )
    return out.select(key, _ratio(F.col("_dur"), F.col("_n")).alias("avg_during_sec"),
                      _ratio(F.col("_score"), F.col("_n")).alias("avg_score"))


def report_course_exams(course_exams: DataFrame, day) -> DataFrame:
    return _exam_report(course_exams, day, "course_id")


def report_paper_exams(paper_exams: DataFrame, day) -> DataFrame:
    return _exam_report(paper_exams, day, "paper_id")


def report_paper_grades(grades: DataFrame, day) -> DataFrame:
    cols = ["great_group", "good_group", "mid_group", "poor_group", "ct"]
    return on_day(grades, day).groupBy("paper_id").agg(*[F.sum(c).alias(c) for c in cols])


def report_question_answers(answers: DataFrame, day) -> DataFrame:
    cols = ["correct_ct", "answer_ct", "correct_uv_ct", "answer_uv_ct"]
    out = on_day(answers, day).groupBy("question_id").agg(*[F.sum(c).alias(c) for c in cols])
    return out.select("question_id", *cols,
                      _ratio(F.col("correct_ct"), F.col("answer_ct")).alias("correct_percent"),
                      _ratio(F.col("correct_uv_ct"), F.col("answer_uv_ct")).alias("correct_uv_percent"))


def bounce_rate_by_source(traffic: DataFrame) -> DataFrame:
    """Bounce rate per UTC day and traffic source over the whole summary."""
    rows = traffic.withColumn("dt", utc_date(F.col("stt")))
    out = rows.groupBy("dt", *SOURCE_KEYS).agg(F.sum("uj_ct").alias("uj_ct"), F.sum("sv_ct").alias("sv_ct"))
    return out.select("dt", *SOURCE_KEYS, "uj_ct", "sv_ct", _ratio(F.col("uj_ct"), F.col("sv_ct")).alias("bounce_rate"))


def purchase_funnel(page_visitors: DataFrame, cart_users: DataFrame, payers: DataFrame) -> DataFrame:
    """Visitors per UTC day and stage, and their share of the stage before: home, course page, cart, payment.

    A day has all four stages once any summary has a row on it. The rate is null for the first stage and after a
    stage without visitors; it may exceed 1, as pages count devices while carts and payments count users.
    """
    stages = {"home": "home_uv_ct", "course_detail": "course_detail_uv_ct", "cart": "cart_add_uu_ct",
              "payment": "payment_suc_unique_user_count"}
    rows = page_visitors.unionByName(cart_users, True).unionByName(payers, True)
    daily = rows.groupBy(utc_date(F.col("stt")).alias("dt")).agg(
        *[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(stage) for stage, column in stages.items()])
    before = [F.lit(None).cast("long"), *[F.col(stage) for stage in stages]]
    steps = [F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("visitors"),
                      _ratio(F.col(stage), previous).alias("rate"))
             for stage, previous in zip(stages, before, strict=False)]
    return daily.select("dt", F.inline(F.array(*steps)))


def registration_retention(registers: DataFrame, visits: DataFrame) -> DataFrame:
    """Active users per registration day and day since; ``visits`` holds one row per user and active day."""
    users = (registers.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.min("date_id").alias("reg_dt"))
             .filter("reg_dt IS NOT NULL"))
    cohorts = users.groupBy("reg_dt").agg(F.count(F.lit(1)).alias("cohort_users"))
    days = visits.select(F.col("uid").alias("_uid"), "dt")
    active = users.join(days, (users["user_id"].cast("string") == F.col("_uid")) & (F.col("dt") >= F.col("reg_dt")))
    counts = active.groupBy("reg_dt", F.date_diff("dt", "reg_dt").alias("days_after")).agg(
        F.count(F.lit(1)).alias("active_users"))
    return counts.join(cohorts, "reg_dt").select(
        "reg_dt", "days_after", "cohort_users", "active_users",
        _ratio(F.col("active_users"), F.col("cohort_users")).alias("retention"))


def revenue_reconciliation(order_facts: DataFrame, course_orders: DataFrame, source_orders: DataFrame) -> DataFrame:
    """Per UTC day with order lines: line revenue against the two order summaries."""
    lines = order_facts.groupBy(utc_date(F.col("event_time")).alias("dt")).agg(
        F.sum("split_final_amount").cast(MONEY_SUM).alias("line_amount"))
    course = course_orders.groupBy(utc_date(F.col("stt")).alias("dt")).agg(
        F.sum("order_amount").cast(MONEY_SUM).alias("course_amount"))
    source = source_orders.groupBy(utc_date(F.col("stt")).alias("dt")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("source_amount"))
    out = lines.join(course, "dt", "left").join(source, "dt", "left")
    zero = F.lit(0).cast(MONEY_SUM)
    la, ca, sa = (F.coalesce(F.col(c), zero) for c in ["line_amount", "course_amount", "source_amount"])
    return out.select("dt", la.alias("line_amount"), ca.alias("course_amount"), sa.alias("source_amount"),
                      ((la == ca) & (ca == sa)).alias("matches"))


def _measures(rows: DataFrame, report: str, keys: Iterable[Column], measures: dict[str, Column]) -> DataFrame:
    """One row per row and measure: dt, report, keys as text, measure and value."""
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                       for name, value in measures.items()])
    texts = F.array(*[key.cast("string") for key in keys]).cast("array<string>")
    return rows.select("dt", F.lit(report).alias("report"), texts.alias("keys"), F.inline(values))


def daily_reports(summary: Callable[[str], DataFrame], days: DataFrame) -> DataFrame:
    """Every per-day report for all ``days`` (dt, unique), in one shape: dt, report, keys, measure and value.

    ``summary`` opens a window summary by name, with the UTC date of its windows in ``dt``. Each summary is added up
    once per set of keys, for all reports that share them; ratios are those of a day's sums.
    """
    c = F.col

    def sums(name: str, *keys: str) -> DataFrame:
        rows = summary(name).withColumn("hr", utc_hour(c("stt")))
        numbers = [n for n, t in rows.drop("dt", "hr", *keys).dtypes if t in ("bigint", "double") or t.startswith("decimal")]
        return rows.groupBy("dt", *keys).agg(*[F.sum(n).alias(n) for n in numbers])

    def or_zero(value: Column) -> Column:
        return F.coalesce(value, F.lit(0))

    def on_all_days(rows: DataFrame) -> DataFrame:
        return days.join(rows, "dt", "left")

    out = []

    def add(report: str, rows: DataFrame, keys: Iterable[str | Column], **measures: Column) -> None:
        out.append(_measures(rows, f"report_{report}", [c(k) if isinstance(k, str) else k for k in keys], measures))

    by_source = sums("traffic_window", *SOURCE_KEYS)
    add("source_visitors", by_source, SOURCE_KEYS, uv_ct=c("uv_ct"))
    add("source_sessions", by_source, SOURCE_KEYS, sv_ct=c("sv_ct"))
    add("pages_per_session", by_source, SOURCE_KEYS, pv_per_session=_ratio(c("pv_ct"), c("sv_ct")))
    add("duration_per_session", by_source, SOURCE_KEYS, dur_per_session=_ratio(c("dur_sum"), c("sv_ct")))
    add("bounce_rate", by_source, SOURCE_KEYS, bounce_rate=_ratio(c("uj_ct"), c("sv_ct")))
    add("hourly_traffic", sums("traffic_window", "hr"), ["hr"], uv_ct=c("uv_ct"), pv_ct=c("pv_ct"),
        pv_per_session=_ratio(c("pv_ct"), c("sv_ct")))

    visitors = {"uv_ct": c("uv_ct"), "pv_ct": c("pv_ct"), "uj_rate": or_zero(_ratio(c("uj_ct"), c("sv_ct"))),
                "avg_dur_sec": or_zero(_ratio(c("dur_sum"), c("sv_ct") * 1000)),
                "avg_pv_ct": or_zero(_ratio(c("pv_ct"), c("sv_ct")))}
    by_type = sums("traffic_window", "is_new")
    add("visitor_type", by_type, ["is_new"], **visitors, **{n: c(n) for n in ("sv_ct", "uj_ct", "dur_sum")})
    sides = on_all_days(by_type.groupBy("dt").agg(*[
        F.max(F.when(c("is_new") == flag, value)).alias(f"{metric}_{side}")
        for metric, value in visitors.items() for flag, side in (("1", "new"), ("0", "old"))]))
    for metric in VISITOR_METRICS:
        add("visitor_comparison", sides, [F.lit(metric)], new=c(f"{metric}_new"), old=c(f"{metric}_old"))

    add("keywords", sums("keyword_window", "keyword"), ["keyword"], keyword_count=c("keyword_count"))
    pages = on_all_days(sums("page_visitor_window"))
    for page in ("home", "course_detail"):
        add("page_visitors", pages, [F.lit(page)], uv_ct=or_zero(c(f"{page}_uv_ct")))

    orders = {"amount": c("amount"), "user_count": c("count"), "order_count": c("times")}
    buyers = sums("source_province_order_window", "source")
    seen = sums("source_visitor_window", "source").select("dt", "source", c("count").alias("_uv"))
    add("source_conversion", buyers.join(seen, ["dt", "source"]), ["source"], **orders,
        convert_rate=_ratio(c("count"), c("_uv")) * 100)
    add("province_orders", sums("source_province_order_window", "province"), ["province"], **orders)
    total = on_all_days(sums("source_province_order_window"))
    for report, measure in (("total_amount", "amount"), ("order_users", "user_count"), ("order_count", "order_count")):
        add(report, total, [], **{measure: or_zero(orders[measure])})
    for level in ("course", "subject", "category"):
        keys = [f"{level}_id", f"{level}_name"]
        add(f"{level}_orders", sums("course_order_window", *keys), keys,
            **{n: c(n) for n in ("order_count", "user_count", "order_amount")})

    stars, five = c("star_sum").cast("decimal(38,10)"), c("five_star_ct").cast("decimal(38,10)")
    add("course_reviews", sums("review_window", "course_name"), ["course_name"], uu_count=c("review_ct"),
        avg_score=_round_half_up(stars / c("review_ct")), favor_rate=or_zero(_round_half_up(five * 100 / c("review_ct"))))
    users = on_all_days(sums("active_user_window")).join(sums("register_window"), "dt", "left")
    for kind, column in (("backCt", "back_ct"), ("activeCt", "active_ct"), ("newCt", "register_ct")):
        add("user_changes", users, [F.lit(kind)], value=or_zero(c(column)))

    hours = days.select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hr"))
    add("hourly_play", hours.join(sums("video_play_window", "hr"), ["dt", "hr"], "left"), ["hr"],
        play_sec_sum=or_zero(c("play_sec_sum")), sec_per_viewer=or_zero(_ratio(c("play_sec_sum"), c("viewer_count"))))
    add("play_totals", on_all_days(sums("video_play_window")), [],
        **{n: or_zero(c(n)) for n in ("play_count", "viewer_count")})
    for kind in ("course", "paper"):
        add(f"{kind}_exams", sums(f"{kind}_exam_window", f"{kind}_id"), [f"{kind}_id"],
            avg_during_sec=_ratio(c("duration_sec"), c("exam_num")), avg_score=_ratio(c("score"), c("exam_num")))
    add("paper_grades", sums("paper_grade_window", "paper_id"), ["paper_id"],
        **{n: c(n) for n in ("great_group", "good_group", "mid_group", "poor_group", "ct")})
    add("question_answers", sums("question_answer_window", "question_id"), ["question_id"],
        **{n: c(n) for n in ("correct_ct", "answer_ct", "correct_uv_ct", "answer_uv_ct")},
        correct_percent=_ratio(c("correct_ct"), c("answer_ct")),
        correct_uv_percent=_ratio(c("correct_uv_ct"), c("answer_uv_ct")))
    return reduce(DataFrame.unionAll, out)
