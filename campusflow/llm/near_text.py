"""Near-duplicate documents by b-bit MinHash.

Each text becomes its set of word shingles, and each distinct set a row of minima under many hash functions.
Groups of consecutive minima (bands) bring candidates together, the lowest bits of all minima, packed into a
few longs, estimate a candidate's similarity by counting bits, and what passes is confirmed on the full sets.

A bucket of candidates may hold a third of all documents, so its pairs are never listed. First each member is
compared with the hub of its bucket, the most central member, which joins nearly all copies of a text. Buckets of one
hub then form a cluster, and only the members outside a cluster's largest component are compared with the others, in
tiles of bounded size that return one link for each component found. No link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.graph import components, evened, saved
from campusflow.llm.hashing import TEXT_BYTES, mix, row_blocks, seeds, shingles, word_hashes

#: 32 bands of 5 minima: two texts of similarity 0.8 share none with a probability of 3 in a million.
BANDS, ROWS = 32, 5
BITS = 2
#: Shingles that a task compares with as many others at a time; a text counts for a thousand more than it has.
TILE_SHINGLES = 2_000_000
_TILE = "hub long, i long, j long, asks boolean, node long, node_in long, outside boolean, n long, bits array<long>"
_SIGNATURE = "n_shingles long, high long, low long, bands array<long>, bits array<long>"


def _longs(values: np.ndarray, per_row: int) -> pa.Array:
    offsets = np.arange(0, values.size + 1, per_row, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1).view(np.int64)))


def minima(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of a set's hashes under each hash function."""
    out = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        part = hashes[at : at + 1024]
        np.minimum(out, ((part * factors[:, None]) ^ (part >> np.uint64(32))).min(1), out=out)
    return out


def pack(minima_: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The lowest bits of each row's minima, packed into 64-bit words."""
    per = 64 // bits
    low = mix(minima_) & np.uint64((1 << bits) - 1)
    low = np.pad(low, ((0, 0), (0, -low.shape[1] % per))).reshape(len(low), -1, per)
    return (low << (np.arange(per, dtype=np.uint64) * np.uint64(bits))).sum(2, dtype=np.uint64)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, places = seeds(BANDS * ROWS), seeds(2, 900)
        for batch in row_blocks(batches, "text", TEXT_BYTES):
            words, at = word_hashes(batch.column("text"))
            least = np.zeros((batch.num_rows, BANDS * ROWS), np.uint64)
            sizes = np.zeros(batch.num_rows, np.int64)
            prints = np.zeros((batch.num_rows, 2), np.uint64)
            for i in range(batch.num_rows):
                own = shingles(words[at[i] : at[i + 1]], shingle_words)
                least[i], sizes[i] = minima(own, factors), len(own)
                prints[i] = mix(own ^ places[0]).sum(dtype=np.uint64), mix(own * places[1]).sum(dtype=np.uint64)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], batch.num_rows, 0)
            for r in range(ROWS):
                keys = mix(keys * places[0] + least[:, r::ROWS])
            bits = pack(least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)), _longs(keys, BANDS), _longs(np.ascontiguousarray(bits), bits.shape[1])],
                ["doc_id", "n_shingles", "high", "low", "bands", "bits"],
            )

    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text", TEXT_BYTES):
            words, at = word_hashes(batch.column("text"))
            sets = [shingles(words[at[i] : at[i + 1]], shingle_words).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _lists(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).view(kind).reshape(len(column), -1)


def resembling(tile: pa.Table, percent: int, fair: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a tile that ask, and rows of other components that each may be linked with by size and signature."""
    asks, node, group, outside, n = (tile[c].to_numpy() for c in ("asks", "node", "node_in", "outside", "n"))
    bits = _lists(tile["bits"], np.uint64)
    ask, answer = np.flatnonzero(asks), np.flatnonzero(~asks)
    fields = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(ask), 256):
        rows = ask[at : at + 256, None]
        unequal = np.zeros((len(rows), len(answer)), np.int64)
        for word in bits.T:
            other = word[rows] ^ word[answer]
            for i in range(1, BITS):
                other |= (word[rows] ^ word[answer]) >> np.uint64(i)
            unequal += np.bitwise_count(other & fields)
        close = (1 - unequal / (BANDS * ROWS) - 1 / (1 << BITS)) / (1 - 1 / (1 << BITS)) >= fair
        close &= 100 * np.minimum(n[rows], n[answer]) >= percent * np.maximum(n[rows], n[answer])
        # two rows that both ask meet twice: once is enough
        close &= (group[rows] != group[answer]) & (~outside[answer] | (node[rows] < node[answer]))
        i, j = np.nonzero(close)
        found.append(np.stack((ask[at + i], answer[j])))
    a, b = np.concatenate(found, 1)
    return a, b


def tile_links(tile: pa.Table, percent: int, fair: float) -> pa.Table:
    """Confirmed links of a tile: for each row that asks, one with each other component that it is linked with."""
    a, b = resembling(tile, percent, fair)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]]
    node, group = tile["node"].to_numpy(), tile["node_in"].to_numpy()
    ends = np.cumsum([0, *map(len, sets)])
    values, codes = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    own = np.zeros(len(values), bool)
    links = []
    for row, first, last in zip(*(x.tolist() for x in _spans(a)), strict=True):
        others = b[first:last]
        mine = codes[ends[row] : ends[row + 1]]
        own[mine] = True
        sizes = ends[others + 1] - ends[others]
        hits = own[np.concatenate([codes[ends[o] : ends[o + 1]] for o in others])]
        both = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        own[mine] = False
        linked = others[100 * both >= percent * (len(mine) + sizes - both)]
        links += [(node[row], node[linked[i]]) for i in np.unique(group[linked], return_index=True)[1]]
    x, y = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": x, "b": y})


def _spans(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of an ordered array, with the first place of each and the place after its last."""
    values, first = np.unique(ordered, return_index=True)
    return values, first, np.append(first[1:], len(ordered))[: len(first)]


def estimated_similarity(x: Column, y: Column, bits: int = BITS, total: int = BANDS * ROWS) -> Column:
    """Similarity of two packed signatures: the share of equal fields, less what chance makes equal."""
    fields = sum(1 << i for i in range(0, 64, bits))
    fields -= (fields >> 63) << 64

    def differing(a: Column, b: Column) -> Column:
        other = a.bitwiseXOR(b)
        any_bit = other
        for i in range(1, bits):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(other, i))
        return F.bit_count(any_bit.bitwiseAND(F.lit(fields)))

    words = -(-total * bits // 64)
    unequal = sum((differing(x[i], y[i]) for i in range(1, words)), differing(x[0], y[0]))
    chance = 1 / (1 << bits)
    return (1 - unequal / F.lit(float(total)) - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``docs`` has doc_id (unique, not null) and text; other columns are ignored. Words are what stands between
    ASCII white space, with A-Z in lower case. A text with fewer words than a shingle is one shingle; a null
    text or one without words has none and joins no group. Returns one row per document: doc_id, n_shingles,
    component_id (smallest doc_id reachable through links, itself included) and kept (doc_id is that one).
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = texts.mapInArrow(_signatures(shingle_words), "doc_id long, " + _SIGNATURE)
    signed = saved(signed)
    # equal sets are one node, so thousands of copies cost no comparison
    first = signed.groupBy("high", "low").agg(F.min("doc_id").alias("node"))
    members = saved(signed.select("doc_id", "n_shingles", "high", "low").join(evened(first), ["high", "low"]).select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("node")).alias("node")))
    nodes = signed.where("n_shingles > 0").join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    keyed = nodes.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(keyed.join(evened(sizes), "key"))
    # the text that others were copied from has the commonest minima: it lies in the largest buckets
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    buckets = saved(shared.join(evened(hubs.select("key", F.col("hub.node").alias("hub"))), "key").select("key", "node", "hub"))
    signs = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bits")
    signs = saved(signs.join(buckets.select("node").distinct(), "node", "left_semi"))
    sets = saved(texts.join(signs.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles binary"))

    # five standard errors below the threshold
    fair = similarity - 5 * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5 / (1 - 1 / (1 << BITS)) ** 0.5
    a, b = (signs.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    comparable = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    stars = buckets.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    similar = comparable & (estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= fair)
    stars = stars.join(a, "a").join(b, "b").where(similar).select("a", "b")

    def confirm(pairs: DataFrame) -> DataFrame:
        left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        return left.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(_confirmed(percent), "a long, b long")

    def grouped(frame: DataFrame, found: DataFrame, column: str) -> DataFrame:
        named = found.select(F.col("id").alias(column), F.col("component").alias(f"{column}_in"))
        return frame.join(named, column, "left").withColumn(f"{column}_in", F.coalesce(f"{column}_in", column))

    links = saved(confirm(stars))
    found = components(links)

    # members outside their cluster's largest component, against all of the cluster
    placed = saved(grouped(buckets.select("hub", "node").distinct(), found, "node").join(signs, "node").withColumn("weight", F.col("n") + 1_000))
    parts = placed.groupBy("hub", "node_in").agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    main = parts.groupBy("hub").agg(F.max_by(F.struct("node_in", "weight"), F.struct("rows", "node_in")).alias("main"), F.count("*").alias("parts"), F.sum("weight").alias("weight")).where("parts > 1")
    main = main.select("hub", F.col("main.node_in").alias("main"), F.ceil((F.col("weight") - F.col("main.weight")) / TILE_SHINGLES).alias("asking"), F.ceil(F.col("weight") / TILE_SHINGLES).alias("answering"))
    mixed = placed.join(evened(main), "hub").withColumn("outside", F.col("node_in") != F.col("main"))

    def tiled(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asking", "answering") if asks else ("answering", "asking")
        dealt = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col(own))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        i, j = ("own", "other") if asks else ("other", "own")
        return dealt.select("hub", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(asks).alias("asks"), "node", "node_in", "outside", "n", "bits")

    def candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(np.concatenate(resembling(tile, percent, fair))))

    def confirmed(tile: pa.Table) -> pa.Table:
        return tile_links(tile, percent, fair)

    # dealt by tile: left alone, Spark would keep all tiles of a cluster where the join by hub has put them
    near = tiled(mixed.where("outside"), True).union(tiled(mixed, False)).repartition("hub", "i", "j").groupBy("hub", "i", "j").applyInArrow(candidates, _TILE)
    near = near.join(sets.withColumnRenamed("doc_id", "node"), "node")
    more = near.groupBy("hub", "i", "j").applyInArrow(confirmed, "a long, b long")
    found = components(links.union(more))

    return grouped(members, found, "node").select("doc_id", "n_shingles", F.col("node_in").alias("component_id"), (F.col("doc_id") == F.col("node_in")).alias("kept"))
