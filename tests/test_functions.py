import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from campusflow.functions import casts, json as J, time as T
from campusflow.functions.text import tokenize
from campusflow.operators.summaries import grade_band


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_safe_casts_read_numbers_by_value(spark):
    assert one(spark, casts.to_bigint, "605") == 605
    assert one(spark, casts.to_bigint, "605.0") == 605
    assert one(spark, casts.to_bigint, "6.05E2") == 605
    assert one(spark, casts.to_bigint, "605.5") is None
    assert one(spark, casts.to_bigint, "abc") is None
    assert one(spark, casts.to_money, "1299.5") == Decimal("1299.50")
    assert one(spark, casts.to_money, "1.23456789E7") == Decimal("12345678.90")
    assert one(spark, casts.to_money, "x") is None
    assert one(spark, casts.canonical_key, "12.0") == "12"
    assert one(spark, casts.canonical_key, "k-1") == "k-1"


def test_utc_days_and_hours_ignore_session_time_zone(spark):
    # The test session runs in America/Los_Angeles on purpose.
    ts = dt.datetime(2025, 6, 10, 2, 30, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        T.utc_date(F.col("t")).alias("d"), T.utc_hour(F.col("t")).alias("h")).first()
    assert row["d"] == dt.date(2025, 6, 10)
    assert row["h"] == 2
    parsed = one(spark, T.parse_utc_datetime, "2025-06-08 18:42:20")
    assert parsed.astimezone(dt.timezone.utc) == dt.datetime(2025, 6, 8, 18, 42, 20, tzinfo=dt.timezone.utc)
    assert one(spark, T.parse_utc_datetime, "08/06/2025") is None


def test_tumbling_windows_are_half_open(spark):
    rows = [(dt.datetime.fromtimestamp(s, dt.timezone.utc),) for s in (4.999, 5.0)]
    out = spark.createDataFrame(rows, "t timestamp").select(T.tumbling(F.col("t"), "5 seconds").alias("w"))
    starts = sorted(r["w"]["start"].astimezone(dt.timezone.utc).timestamp() for r in out.collect())
    assert starts == [0.0, 5.0]


def test_reject_reasons(spark):
    values = ['{"a": 1}', "null", "[1, 2]", "", "   ", "{bad", None, "12", '  {"ts": 1}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r["r"] for r in df.select(J.reject_reason(F.col("value")).alias("r")).collect()]
    assert got == [None, "not_object", "not_object", "not_json", "not_json", "not_json", "null", "not_object", None]


def test_tokenize_normalises_and_dedupes():
    assert sorted(tokenize("Spark,spark SQL")) == ["spark", "sql"]
    assert tokenize("Ｓｐａｒｋ") == ["spark"]
    assert tokenize("") == [] and tokenize(" ,;! ") == []
    assert tokenize("C++ 入门😀") == ["c", "入门"]


def test_tokenize_with_dictionary_takes_longest_words():
    words = frozenset({"机器", "机器学习", "入门"})
    assert tokenize("机器学习入门", words) == ["机器学习", "入门"]
    assert tokenize("机器x学习", words) == ["机器", "x", "学", "习"]


def test_grade_bands(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("59.9", "60", "70", "80")], "s decimal(16,2)")
    assert [r["b"] for r in df.select(grade_band(F.col("s")).alias("b")).collect()] == ["poor", "mid", "good", "great"]


def test_keyword_udf_with_dictionary(spark):
    from campusflow.functions.text import keyword_array

    df = spark.createDataFrame([("机器学习入门",), ("Spark,spark SQL",), (None,)], "item string")
    got = [sorted(r["k"]) for r in df.select(keyword_array(F.col("item"), ["机器", "机器学习", "入门"]).alias("k")).collect()]
    assert got == [["入门", "机器学习"], ["spark", "sql"], []]
