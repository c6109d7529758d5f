import datetime as dt
import json
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="campusflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("campusflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def ms(*args):
    """Epoch milliseconds of a UTC datetime."""
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


def topic(spark, values, start=None, step_ms=1000):
    """A raw topic table from record values (dicts become JSON text), in arrival order on partition 0."""
    start = start or dt.datetime(2025, 6, 2, tzinfo=UTC)
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, (dict, list)) else v
        rows.append((0, i, start + dt.timedelta(milliseconds=i * step_ms), text))
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_time timestamp, value string")


def log(mid="m1", ts=0, uid="7", sid="s1", sc="1", is_new="0", **parts):
    """A made-up click-log record."""
    rec = {"common": {"mid": mid, "uid": uid, "sid": sid, "sc": sc, "vc": "v1", "ch": "web", "ar": "3",
                      "is_new": is_new}, "ts": ts}
    rec.update(parts)
    return rec


def change(table, data, ts, type_="insert", database="campus", old=None):
    """A made-up row-change record."""
    rec = {"database": database, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        rec["old"] = old
    return rec
