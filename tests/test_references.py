"""Facts that refer to unknown or not yet known dimension rows, on small made-up inputs."""

import datetime as dt

from conftest import change, log, ms, topic
from pyspark.sql import functions as F

from campusflow.operators import changelog as C
from campusflow.operators import logs as L
from campusflow.operators import references as E

DAY = dt.date(2025, 6, 10)
T0 = ms(2025, 6, 10) // 1000


def test_ids_are_stale_before_their_first_version_and_where_they_never_get_one(spark):
    at = dt.datetime(2025, 6, 10, 0, 0, 10, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(seconds=30)
    history = spark.createDataFrame(
        [("dim_course_info", "1", at), ("dim_course_info", "1", later), ("dim_base_source", "4.0", at), ("dim_other", "9", at)],
        "sink_table string, pk string, valid_from timestamp")
    rows = [
        ("cart_info", {"course_id": 1, "session_id": "s1"}, 9),  # course and source come a second later
        ("cart_info", {"course_id": "1.0", "session_id": "s1"}, 10),  # known from that very second on
        ("order_detail", {"course_id": 9}, 50),
        ("order_info", {"province_id": 77, "session_id": "s2", "course_id": 9}, 50),
        ("order_info", {"province_id": 3, "session_id": "none"}, 50),
        ("comment_info", {"course_id": "x", "deleted": "0"}, 50),
        ("comment_info", {"course_id": "x", "deleted": "1"}, 50),
        ("review_info", {"course_id": None, "deleted": "0"}, 50),
    ]
    feed = topic(spark, [*(change(t, d, T0 + s) for t, d, s in rows), change("cart_info", {"course_id": 9}, T0, "update"),
                         change("cart_info", {"course_id": 9}, None)])
    sessions = spark.createDataFrame([("s1", "4"), ("s2", "zz"), ("s3", None)], "sid string, sc string")
    provinces = spark.createDataFrame([(3,)], "id bigint")
    page = {"page_id": "home"}
    pages = L.page_records(topic(spark, [log(ts=(T0 + 5) * 1000, sc="4", page=page), log(ts=(T0 + 50) * 1000, sc="4", page=page)]))
    changes = C.changelog_rows(feed).withColumn("feed", F.lit("db_changes"))
    found = E.change_references(changes, sessions).unionByName(E.page_references(pages))
    stale = E.stale_references(found, history, provinces)
    assert {tuple(r) for r in E.stale_counts(stale).collect()} == {
        ("cart_info", "course", DAY, 1, 1), ("cart_info", "source", DAY, 1, 1), ("order_detail", "course", DAY, 1, 0),
        ("order_info", "province", DAY, 1, 0), ("order_info", "source", DAY, 1, 0), ("comment_info", "course", DAY, 1, 0),
        ("log_page", "source", DAY, 1, 1)}
