"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (signs, then a Hadamard transform, three times) turns each vector; the axis that
it then lies closest to, with its sign, is its bucket. Each vector also enters the buckets of its next-closest
axes. Vectors that share a bucket are compared by their cosine, in tiles of bounded size, and a pair that
shares several buckets counts in the first of them alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.graph import components, evened, saved
from campusflow.llm.hashing import mix, seeds

#: Independent rotations for each axis in a bucket's name, and buckets that a vector enters under each.
TABLES, PROBES = 8, 3
#: Vectors that a bucket is meant to hold, and rows that a task compares with as many others at a time.
BUCKET_ROWS = 2_000
TILE_ROWS = 1_024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; rows have a power of two entries."""
    n, width = x.shape
    step = 1
    while step < width:
        pair = x.reshape(n, -1, 2, step)
        x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), 2).reshape(n, width)
        step *= 2
    return x / math.sqrt(width)


def unit(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Positions and unit vectors of the rows that have a direction; all rows have one length."""
    x = np.array(rows, np.float64).reshape(len(rows), -1)
    good = np.flatnonzero(np.isfinite(x).all(1) & (x != 0).any(1))
    x = x[good]
    x = x / np.abs(x).max(1, keepdims=True, initial=0)
    return good, x / np.sqrt((x * x).sum(1, keepdims=True))


def bucket_names(x: np.ndarray, axes: int, tables: int, probes: int = PROBES) -> np.ndarray:
    """Sorted hashed names of the buckets of each unit vector: ``probes`` for each table."""
    n, width = x.shape
    padded = np.zeros((n, 1 << max(1, (width - 1).bit_length())))
    padded[:, :width] = x
    names = np.zeros((n, tables * probes), np.uint64)
    for table in range(tables):
        name = np.full((n, probes), width * 1_000 + table, np.uint64)
        loss = np.full((n, probes), np.inf)
        loss[:, 0] = 0
        for axis in range(axes):
            y = padded
            for turn in range(3):
                flips = seeds(padded.shape[1], 1 + padded.shape[1] * (3 * (table * 64 + axis) + turn))
                y = hadamard(y * np.where(flips >> np.uint64(63), 1.0, -1.0))
            best = np.argsort(-np.abs(y), 1)[:, :probes]
            heights = np.take_along_axis(y, best, 1)
            best = (2 * best + (heights > 0)).astype(np.uint64)
            fall = (np.abs(heights[:, :1]) - np.abs(heights)) ** 2
            # the most likely combinations of this axis with those before
            total = (loss[:, :, None] + fall[:, None, : best.shape[1]]).reshape(n, -1)
            both = mix(name[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + best[:, None, :] + np.uint64(1)).reshape(n, -1)
            take = np.argsort(total, 1, kind="stable")[:, :probes]
            name, loss = np.take_along_axis(both, take, 1), np.take_along_axis(total, take, 1)
        names[:, table * probes : (table + 1) * probes] = name
    return np.sort(names.view(np.int64), 1)


def _named(axes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector").to_pylist()
            widths = np.array([len(v) if v and None not in v else 0 for v in vectors])
            for width in np.unique(widths[widths > 0]):
                rows = np.flatnonzero(widths == width)
                good, x = unit([vectors[r] for r in rows])
                if len(good):
                    names = bucket_names(x, axes, tables)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[rows[good]]), pa.array(list(x)), pa.array(list(names))], ["vec_id", "vector", "names"])

    return run


def tile_links(ids: np.ndarray, x: np.ndarray, names: np.ndarray, part: np.ndarray, bucket: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links in one tile: how many each vector has that count here, and the smallest id that it reaches.

    ``part`` is 0 for all rows of a tile on the diagonal; else only rows of different parts are compared.
    """
    counts, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    ids, x, names, part = ids[order], x[order], names[order], part[order]
    apart = part.any() and not part.all()
    left: list[np.ndarray] = []
    for at in range(0, len(ids), 256):
        close = x[at : at + 256] @ x.T >= similarity
        i, j = np.nonzero(close)
        i += at
        keep = (i < j) & ((part[i] != part[j]) | (not apart))
        left.append(np.stack((i[keep], j[keep])))
    i, j = np.concatenate(left, 1) if left else (roots, roots)
    for at in range(0, len(i), 50_000):
        a, b = i[at : at + 50_000], j[at : at + 50_000]
        first = np.full(len(a), np.iinfo(np.int64).max)
        for k in range(names.shape[1]):
            own = names[a, k]
            np.minimum(first, np.where((names[b] == own[:, None]).any(1), own, first), out=first)
        here = first == bucket
        counts += np.bincount(a[here], minlength=len(ids)) + np.bincount(b[here], minlength=len(ids))
    while len(i):
        before = roots.copy()
        np.minimum.at(roots, j, roots[i])
        np.minimum.at(roots, i, roots[j])
        roots = roots[roots]
        if (roots == before).all():
            break
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return counts[back], ids[roots][back]


def near_vectors(vectors: DataFrame, similarity: float = 0.95, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Link vectors whose cosine is ``similarity`` or more.

    ``vectors`` has vec_id (unique, not null) and embedding (array of numbers); other columns are ignored.
    Vectors of different lengths are never linked, nor are vectors that are null, empty or zero or hold a null
    or a non-finite number. Returns one row per vector: vec_id, n_links (other vectors linked with it),
    component_id (smallest vec_id reachable, itself included) and kept (vec_id is that one).
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    total, width = given.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    # as many axes as keep the mean bucket at its meant size
    axes = max(1, math.ceil(math.log(max(1.0, PROBES * total / bucket_rows)) / math.log(2 * max(width, 2))))
    named = saved(given.mapInArrow(_named(axes, TABLES * axes), "vec_id long, vector array<double>, names array<long>"))

    # a bucket of more rows than a tile is cut into parts, and each pair of parts is a tile
    entries = named.select("vec_id", F.explode(F.array_distinct("names")).alias("bucket"))
    parts = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / TILE_ROWS).alias("parts"))
    placed = entries.join(evened(parts), "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id", "bucket"), F.col("parts")))
    tiles = placed.select("vec_id", "bucket", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    tiles = tiles.select("vec_id", "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), (F.col("part") > F.col("other")).cast("int").alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        ids, part = table["vec_id"].to_numpy(), table["part"].to_numpy()
        x, names = (np.stack(table[c].to_numpy()) for c in ("vector", "names"))
        counts, roots = tile_links(ids, x, names, part, table["bucket"][0].as_py(), similarity)
        linked = np.flatnonzero((counts > 0) | (roots != ids))
        return pa.table([ids[linked], counts[linked], roots[linked]], schema=schema)

    schema = pa.schema([("vec_id", pa.int64()), ("n", pa.int64()), ("root", pa.int64())])
    found = saved(tiles.join(named, "vec_id").groupBy("bucket", "i", "j").applyInArrow(compare, "vec_id long, n long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    out = given.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
