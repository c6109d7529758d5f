"""Sharding by proportional stratified interleaving, as DataFrame operations alone.

Rows are shuffled within each source by a seeded hash and ranked there. A row's rank as a fraction of its source's
size is its place in the common order, which therefore mixes the sources everywhere as the whole table does.
Cutting that order into equal parts gives shards that match the mixture.

Ranks over a whole source, or over all rows, would bring them into one task. Instead rows fall into cells of
bounded size in the order's own sequence; only the cells' sizes are summed up, and rows are ranked in their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.graph import evened, saved

#: Rows that a cell holds on average.
CELL_ROWS = 2_000


def ranked(rows: DataFrame, group: list[str], cell: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with their number from 0 within ``group`` in ``name``; ``cell`` must follow the order."""
    rows = saved(rows.withColumn("_cell", cell))
    sizes = rows.groupBy(*group, "_cell").agg(F.count("*").alias("_n"))
    # one row per cell: the running sum goes over a few rows for each group
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy(*group).orderBy("_cell")) - F.col("_n"))
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*group, "_cell").orderBy(*order)))
    return numbered.join(before.drop("_n"), [*group, "_cell"]).withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_cell", "_before", "_row")


def sharded(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by one at most.

    ``docs`` has doc_id and source; other columns stay, but for a shard and a slot of its own. Rows without a source are a source of their own. Adds
    shard (from 0) and slot, the row's place within its shard (from 0, without gaps).
    """
    total = docs.count()
    cells = -(-total // CELL_ROWS) or 1
    given = docs.select(F.struct("*").alias("given"), "doc_id")  # apart from the columns made here
    rows = given.withColumn("_stratum", F.xxhash64("given.source")).withColumn("_key", F.xxhash64("doc_id", F.lit(seed)))
    by_hash = F.floor((F.col("_key") / F.lit(2.0**64) + 0.5) * cells)
    rows = ranked(rows, ["_stratum"], by_hash, ["_key", "doc_id"], "_rank")
    strata = docs.groupBy(F.xxhash64("source").alias("_stratum")).agg(F.count("*").alias("_size"))
    rows = rows.join(F.broadcast(strata) if strata.count() <= 10_000 else evened(strata), "_stratum")
    rows = rows.withColumn("_part", (2 * F.col("_rank") + 1) / (2.0 * F.col("_size"))).withColumn("_all", F.lit(0))
    rows = ranked(rows, ["_all"], F.floor(F.col("_part") * cells), ["_part", "_key", "doc_id"], "_at")
    shard = F.floor(F.col("_at") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(max(total, 1)) / shards)
    return rows.withColumn("shard", shard).withColumn("slot", (F.col("_at") - first).cast("long")).select(*[F.col("given")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
