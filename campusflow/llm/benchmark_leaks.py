"""Benchmark decontamination: short test items found inside documents of any length.

Containment, not similarity, is what counts: an item of twenty shingles may sit in a text of twenty thousand.
Items are partitioned by size, and each partition keeps the smallest shingle hashes of its items (their
bottom-k MinHash), one more than an item of that size may lack. A document that holds enough of an item must
then hold one of its minima, so the search misses nothing; each find is confirmed on all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.columns import unused
from campusflow.llm.hashing import TEXT_BYTES, row_blocks, runs, shingles, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Characters of test items that one pass over the documents looks for; more items take more passes.
BLOCK_CHARS = 32_000_000


class ItemIndex:
    """Test items by the minima of their shingle hashes. Items with fewer words than a shingle are left out."""

    def __init__(self, ids: list[int], texts: list[str], containment: float = CONTAINMENT):
        words, at = word_hashes(pa.array(texts, pa.string()), plain=True)
        sets = [shingles(words[at[i] : at[i + 1]], SHINGLE_WORDS) if at[i + 1] - at[i] >= SHINGLE_WORDS else words[:0] for i in range(len(ids))]
        sizes = np.array([len(s) for s in sets], np.int64)
        self.ids, self.sets = ids, sets
        self.needed = np.ceil(containment * sizes - 1e-9).astype(np.int64)
        largest = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)  # of the item's partition
        kept = np.floor((1 - containment) * largest + 1e-9).astype(np.int64) + 1
        hashes = np.concatenate([s[:k] for s, k in zip(sets, kept, strict=True)] or [words[:0]])
        items = np.repeat(np.arange(len(ids)), np.minimum(kept, sizes))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]

    def found(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, number of the item's shingles in the row's text) of each item that a text holds."""
        words, at = word_hashes(texts, plain=True)
        every = runs(words, SHINGLE_WORDS)
        if not len(every) or not len(self.hashes):
            return
        near = np.minimum(np.searchsorted(self.hashes, every), len(self.hashes) - 1)
        hits = np.flatnonzero(self.hashes[near] == every)
        rows = np.searchsorted(at, hits, "right") - 1
        inside = hits + SHINGLE_WORDS <= at[rows + 1]
        for row in np.unique(rows[inside]):
            own = shingles(words[at[row] : at[row + 1]], SHINGLE_WORDS)
            first, last = (np.searchsorted(self.hashes, own, side) for side in ("left", "right"))
            for item in {int(self.items[j]) for a, b in zip(first, last, strict=True) if a < b for j in range(a, b)}:
                shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                if shared >= self.needed[item]:
                    yield int(row), item, shared


def item_blocks(items: DataFrame, containment: float = CONTAINMENT) -> Iterator:
    """Broadcast indexes that hold all of ``items`` (item_id, text) together, each of a bounded size."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], containment))


def leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Each test item that a document holds: doc_id, item_id, n_shared, n_shingles and containment.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. Words are compared
    in lower case and without punctuation. Null texts, and items with fewer than five words, match nothing.
    """

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in row_blocks(batches, "text", TEXT_BYTES):
                hits = list(own.found(batch.column("text")))
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": ids[r].as_py(), "item_id": own.ids[i], "n_shared": n, "n_shingles": len(own.sets[i]), "containment": n / len(own.sets[i])} for r, i, n in hits],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64()), ("containment", pa.float64())]),
                )

        return run

    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text")).alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for n, index in enumerate(item_blocks(items.withColumn("text", F.lower("text")), containment)):
        part = texts.mapInArrow(search(index), schema)
        out = part if n == 0 else out.union(part)
    return out


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns; nothing is shuffled."""

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_blocks(batches, words, TEXT_BYTES):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in index.value.found(batch.column(words))]] = False
                yield batch.select(columns).filter(pa.array(keep))

        return run

    words, columns, kept = unused(docs, "_words"), docs.columns, docs
    for index in item_blocks(items.withColumn("text", F.lower("text")), containment):
        kept = kept.withColumn(words, F.lower(F.col("text").cast("string"))).mapInArrow(clean(index), docs.schema)
    return kept
