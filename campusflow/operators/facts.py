"""Business facts built from the change feed, joined to sessions and dimensions.

Inputs are ``changelog_rows`` of the business database.  Orders and carts
carry the session id of a click-log session, whose traffic source comes from
``session_sources``.  Joins between change streams are bounded in event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.casts import to_bigint, to_int, to_money
from campusflow.functions.time import parse_utc_datetime, seconds_of, utc_date
from campusflow.operators.changelog import table_changes
from campusflow.operators.dimensions import dimension
from campusflow.operators.ordered import first_per_key

POS = ["kafka_partition", "kafka_offset"]
BY_EVENT = ["event_time", "kafka_partition", "kafka_offset"]


def user_register_facts(changes: DataFrame) -> DataFrame:
    """User registrations: inserts of user_info, with the registration day."""
    rows = table_changes(changes, "user_info", ["insert"])
    created = parse_utc_datetime(F.col("data")["create_time"])
    return rows.select(
        *POS,
        to_bigint(F.col("data")["id"]).alias("user_id"),
        utc_date(created).alias("date_id"),
        created.alias("create_time"),
        "event_time",
    )


def comment_facts(changes: DataFrame) -> DataFrame:
    """New chapter comments that are not deleted."""
    rows = table_changes(changes, "comment_info", ["insert"]).filter(F.col("data")["deleted"] == "0")
    created = parse_utc_datetime(F.col("data")["create_time"])
    return rows.select(
        *POS,
        to_bigint(F.col("data")["id"]).alias("id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        to_bigint(F.col("data")["chapter_id"]).alias("chapter_id"),
        to_bigint(F.col("data")["course_id"]).alias("course_id"),
        F.col("data")["comment_txt"].alias("comment_txt"),
        utc_date(created).alias("date_id"),
        created.alias("create_time"),
        "event_time",
    )


def review_facts(changes: DataFrame) -> DataFrame:
    """New course reviews that are not deleted."""
    rows = table_changes(changes, "review_info", ["insert"]).filter(F.col("data")["deleted"] == "0")
    created = parse_utc_datetime(F.col("data")["create_time"])
    return rows.select(
        *POS,
        to_bigint(F.col("data")["id"]).alias("id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        to_bigint(F.col("data")["course_id"]).alias("course_id"),
        F.col("data")["review_txt"].alias("review_txt"),
        to_int(F.col("data")["review_stars"]).alias("review_stars"),
        utc_date(created).alias("date_id"),
        created.alias("create_time"),
        "event_time",
    )


def _with_source(rows: DataFrame, session_col: str, sessions: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach the session's source code and the source's name; a miss drops the row."""
    s = sessions.select(F.col("sid").alias(session_col), F.col("sc").alias("source_code"))
    named = sources.select(F.col("id").alias("_source_id"), F.col("source_site").alias("source_name"))
    out = rows.join(s, session_col, "inner")
    return out.join(named, to_bigint(out["source_code"]) == named["_source_id"], "inner").drop("_source_id")


def cart_additions(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inserts of cart_info, typed; ``keep`` names extra columns to pass through."""
    return table_changes(changes, "cart_info", ["insert"]).select(
        *POS,
        *keep,
        to_bigint(F.col("data")["id"]).alias("id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        to_bigint(F.col("data")["course_id"]).alias("course_id"),
        F.col("data")["course_name"].alias("course_name"),
        to_money(F.col("data")["cart_price"]).alias("cart_price"),
        F.col("data")["session_id"].alias("session_id"),
        "event_time",
    )


def cart_add_facts(changes: DataFrame, sessions: DataFrame, sources: DataFrame) -> DataFrame:
    """Cart additions with the traffic source of their session."""
    return carts_with_source(cart_additions(changes), sessions, sources)


def carts_with_source(rows: DataFrame, sessions: DataFrame, sources: DataFrame) -> DataFrame:
    out = _with_source(rows, "session_id", sessions, sources)
    return out.select(
        *POS, "id", "user_id", "course_id", "course_name", "cart_price", "session_id", "source_code",
        "source_name", "event_time",
    )


def order_lines_columns() -> list:
    """Typed columns of an order_detail row image."""
    return [
        to_bigint(F.col("data")["id"]).alias("order_detail_id"),
        to_bigint(F.col("data")["order_id"]).alias("order_id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        to_bigint(F.col("data")["course_id"]).alias("course_id"),
        F.col("data")["course_name"].alias("course_name"),
        to_money(F.col("data")["origin_amount"]).alias("split_origin_amount"),
        to_money(F.col("data")["coupon_reduce"]).alias("split_coupon_reduce"),
        to_money(F.col("data")["final_amount"]).alias("split_final_amount"),
        F.col("data")["order_status"].alias("order_status"),
    ]


def order_columns() -> list:
    """Typed columns of an order_info row image."""
    return [
        to_bigint(F.col("data")["id"]).alias("_order_id"),
        to_bigint(F.col("data")["province_id"]).alias("province_id"),
        F.col("data")["session_id"].alias("session_id"),
    ]


def order_lines(changes: DataFrame) -> DataFrame:
    """order_detail inserts, the earliest per line id."""
    lines = table_changes(changes, "order_detail", ["insert"]).select(
        *POS, *order_lines_columns(), "event_time"
    ).filter(F.col("order_detail_id").isNotNull())
    cols = [c for c in lines.columns if c != "order_detail_id"]
    return first_per_key(lines, ["order_detail_id"], BY_EVENT, cols)


def order_detail_facts(
    changes: DataFrame, sessions: DataFrame, sources: DataFrame, provinces: DataFrame, within="10 seconds"
) -> DataFrame:
    """One fact per order line with its order's session source and province.

    A line joins the order_info insert of its order whose event time is within
    ``within`` of the line's (either side, inclusive); the earliest such order
    wins.  Any miss drops the line.
    """
    lines = order_lines(changes)
    orders = table_changes(changes, "order_info", ["insert"]).select(
        *order_columns(),
        F.col("event_time").alias("_order_time"),
        F.col("kafka_partition").alias("_op"),
        F.col("kafka_offset").alias("_oo"),
    )
    bound = F.expr(f"INTERVAL {seconds_of(within)} SECONDS")
    cond = (
        (lines.order_id == orders._order_id)
        & (orders._order_time >= lines.event_time - bound)
        & (orders._order_time <= lines.event_time + bound)
    )
    matched = lines.join(orders, cond, "inner")
    pick = Window.partitionBy("order_detail_id").orderBy("_order_time", "_op", "_oo")
    first = matched.withColumn("_rn", F.row_number().over(pick)).filter("_rn = 1")
    with_source = _with_source(first, "session_id", sessions, sources)
    prov = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    out = with_source.join(prov, "province_id", "inner")
    return out.select(
        "order_detail_id", "order_id", "user_id", "course_id", "course_name", "province_id", "province_name",
        "session_id", "source_code", "source_name", "split_origin_amount", "split_coupon_reduce",
        "split_final_amount", "order_status", "event_time",
    )


def payments(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Successful payments (status 1602) of orders, any change type; ``keep`` names extra columns to pass through."""
    return table_changes(changes, "payment_info").filter(to_bigint(F.col("data")["payment_status"]) == 1602).select(
        *POS,
        *keep,
        to_bigint(F.col("data")["order_id"]).alias("order_id"),
        F.col("data")["payment_type"].alias("payment_type"),
        parse_utc_datetime(F.col("data")["callback_time"]).alias("callback_time"),
        "event_time",
    ).filter(F.col("order_id").isNotNull())


def successful_payments(changes: DataFrame) -> DataFrame:
    """The first successful payment of each order."""
    return first_per_key(payments(changes), ["order_id"], BY_EVENT, ["payment_type", "callback_time", "event_time"])


def payment_facts(changes: DataFrame, order_facts: DataFrame, within="1800 seconds") -> DataFrame:
    """One fact per paid order line, at payment time.

    Each order's first successful payment joins the order's line facts whose
    event time is at or before the payment's and at most ``within`` before it.
    """
    pays = successful_payments(changes).withColumnRenamed("event_time", "_pay_time")
    return paid_lines(pays, order_facts.withColumnRenamed("event_time", "_line_time"), within)


def paid_lines(pays: DataFrame, lines: DataFrame, within="1800 seconds") -> DataFrame:
    """Line facts joined to their order's first payment, ``_line_time`` at most ``within`` before ``_pay_time``."""
    bound = F.expr(f"INTERVAL {seconds_of(within)} SECONDS")
    lines = lines.select(
        "order_detail_id", "order_id", "user_id", "course_id", "course_name", "split_origin_amount",
        "split_coupon_reduce", "split_final_amount", "session_id", "source_code", "source_name", "_line_time",
    )
    cond = (
        (lines.order_id == pays.order_id)
        & (lines._line_time <= pays._pay_time)
        & (lines._line_time >= pays._pay_time - bound)
    )
    joined = lines.join(pays, cond, "inner").drop(pays.order_id)
    return joined.select(
        "order_detail_id", "order_id", "user_id", "course_id", "course_name", "split_origin_amount",
        "split_coupon_reduce", "split_final_amount", "session_id", "source_code", "source_name",
        "payment_type", "callback_time", F.col("_pay_time").alias("event_time"),
    )


def keyed_export(facts: DataFrame, key: str) -> DataFrame:
    """Key and value JSON records for an upsert topic; timestamps as ISO-8601 UTC text, nulls as JSON nulls."""
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return facts.select(
        F.to_json(F.struct(F.col(key))).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in facts.columns]), opts).alias("value"),
    )


def exams(changes: DataFrame, papers: DataFrame) -> DataFrame:
    """One row per exam: its latest totals, the event time of its first insert, the paper's course."""
    rows = table_changes(changes, "test_exam", ["insert", "update"]).select(
        *POS,
        to_bigint(F.col("data")["id"]).alias("exam_id"),
        to_bigint(F.col("data")["paper_id"]).alias("paper_id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        to_money(F.col("data")["score"]).alias("total_score"),
        to_bigint(F.col("data")["duration_sec"]).alias("duration_sec"),
        "change_type",
        "event_time",
    ).filter(F.col("exam_id").isNotNull())
    latest = F.max(
        F.struct(
            F.col("event_time").isNotNull().alias("_k0"), "event_time", *POS,
            "paper_id", "user_id", "total_score", "duration_sec",
        )
    )
    first_insert = F.min(F.when(F.col("change_type") == "insert", F.col("event_time")))
    has_insert = F.max(F.col("change_type") == "insert")
    per_exam = rows.groupBy("exam_id").agg(
        latest.alias("_l"), first_insert.alias("event_time"), has_insert.alias("_has_insert")
    ).filter("_has_insert")
    per_exam = per_exam.select(
        "exam_id", "_l.paper_id", "_l.user_id", "_l.total_score", "_l.duration_sec", "event_time"
    )
    course = papers.select(F.col("pk").alias("paper_id"), "course_id")
    return per_exam.join(course, "paper_id", "inner")


def paper_courses(dims: DataFrame) -> DataFrame:
    return dimension(dims, "dim_test_paper", {"course_id": "bigint"})


def answers(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exam answers: inserts of test_exam_question, typed; ``keep`` names extra columns to pass through."""
    return table_changes(changes, "test_exam_question", ["insert"]).select(
        *POS,
        *keep,
        to_bigint(F.col("data")["exam_id"]).alias("exam_id"),
        to_bigint(F.col("data")["paper_id"]).alias("paper_id"),
        to_bigint(F.col("data")["question_id"]).alias("question_id"),
        to_bigint(F.col("data")["user_id"]).alias("user_id"),
        F.col("data")["answer"].alias("answer"),
        F.col("data")["is_correct"].alias("is_correct"),
        to_money(F.col("data")["score"]).alias("score"),
        "event_time",
    )


def exam_score_facts(changes: DataFrame, dims: DataFrame) -> DataFrame:
    """One fact per answered exam question, with the exam's latest totals and the paper's course."""
    ex = exams(changes, paper_courses(dims))
    ans = answers(changes).select(*POS, "exam_id", "question_id", "answer", "is_correct", "score")
    out = ans.join(ex, "exam_id", "inner")
    return out.select(
        *POS, "exam_id", "paper_id", "user_id", "course_id", "duration_sec", "total_score", "question_id",
        "answer", "is_correct", "score", "event_time",
    )


def exam_answer_facts(changes: DataFrame, dims: DataFrame) -> DataFrame:
    """One fact per exam answer with the points earned and the points the paper allows."""
    course = paper_courses(dims).select(F.col("pk").alias("paper_id"), "course_id")
    pq = dimension(dims, "dim_test_paper_question", {"paper_id": "bigint", "question_id": "bigint", "score": "money"})
    # One allowance per (paper, question), so a question shared by papers never multiplies rows.
    allowance = pq.groupBy("paper_id", "question_id").agg(
        F.max_by("score", "pk").alias("score_value")
    )
    ans = answers(changes).join(course, "paper_id", "inner")
    out = ans.join(allowance, ["paper_id", "question_id"], "left")
    return out.select(
        *POS, "exam_id", "paper_id", "course_id", "question_id", "user_id", "answer", "is_correct", "score",
        "score_value", "event_time",
    )
