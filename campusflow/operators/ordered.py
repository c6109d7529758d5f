"""Per-key ordered logic that stays balanced when one key holds a large share of rows.

A window partitioned by a key alone sends all of that key's rows to one task.
The kiosk device of a learning site can produce a third of a click log, so the
helpers here never do that:

* "first row per key" is an aggregate (``min`` over an ordered struct), which
  Spark combines map-side before the shuffle;
* "next row per key" runs the window per (key, time bucket) and then links
  buckets through a small per-(key, bucket) table, whose size per key is
  bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_struct(order: Sequence[str | Column], payload: Sequence[str | Column] = ()) -> Column:
    """A struct ordered by ``order`` (nulls last) that carries ``payload`` along."""
    fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_o{i}"))
    for c in payload:
        fields.append(F.col(c) if isinstance(c, str) else c)
    return F.struct(*fields)


def evened(per_key: DataFrame) -> DataFrame:
    """``per_key``, one row for each key of a join, dealt out evenly before that join deals it by key.

    Spark splits the rows of a hot key among tasks only if both sides of the join come straight from a shuffle,
    which an aggregate by the same key does not.
    """
    return per_key.hint("rebalance")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The earliest row per key by ``order`` (nulls last), as ``keys`` + ``columns``.

    ``columns`` may include order columns.  Implemented as one aggregate, so a
    hot key is reduced map-side before it is shuffled.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    first = F.min_by(payload, order_struct(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def next_in_key(
    df: DataFrame,
    key: str,
    ts_col: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket_ms: int,
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the values of the key's next row by ``order``.

    ``ts_col`` is an epoch-millisecond column used to cut each key's rows into
    buckets of ``bucket_ms``; the window runs per (key, bucket) and the last row
    of a bucket takes the first row of the key's next non-empty bucket.  Rows
    with a null ``ts_col`` share one bucket that sorts last, which matches
    ``order`` when the timestamp leads it.
    """
    big = F.lit(9223372036854775807).cast("long")
    bucket = F.coalesce(F.floor(F.col(ts_col) / F.lit(bucket_ms)).cast("long"), big)
    rows = df.withColumn("_bucket", bucket)
    ordering = [F.col(c).asc_nulls_last() for c in order]
    inner = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    for c in carry:
        rows = rows.withColumn(f"next_{c}", F.lead(c).over(inner))
    rows = rows.withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull())

    firsts = first_per_key(rows, [key, "_bucket"], list(order), list(carry))
    link = Window.partitionBy(key).orderBy("_bucket")
    linked = firsts.select(
        key,
        "_bucket",
        *[F.lead(c).over(link).alias(f"_after_{c}") for c in carry],
        F.lead("_bucket").over(link).isNotNull().alias("_has_after"),
    )
    joined = rows.join(evened(linked), [key, "_bucket"], "left")
    out = joined
    for c in carry:
        out = out.withColumn(
            f"next_{c}",
            F.when(F.col("_is_last"), F.col(f"_after_{c}")).otherwise(F.col(f"next_{c}")),
        )
    out = out.withColumn("has_next", ~F.col("_is_last") | F.coalesce(F.col("_has_after"), F.lit(False)))
    return out.drop("_bucket", "_is_last", "_has_after", *[f"_after_{c}" for c in carry])
