"""Scores by cross-entropy difference: how much better a model of target text predicts a document than a model of
all text does.

Both are bigram models over all words, smoothed alike with their unigrams. Their counts come from every document,
and every word and pair keeps its own. The difference of the two losses is a sum over a text's words and pairs.

Frequent words and pairs are few, whatever the size of the corpus: workers hold their losses. All others travel once,
packed, to the bucket of their word or pair. There they are counted and get their losses, which go back summed by
document. A block of documents and a bucket share one row, so that a pair takes some 9 bytes on its way and 5 back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.graph import saved
from campusflow.llm.hashing import mix, row_blocks, word_hashes

#: A word or pair is frequent if it makes up this share of all words: 500,000 words and as many pairs at most.
FREQUENT = 2e-6
#: Weight of the unigrams in a pair's probability, in words.
SMOOTHING = 50.0
#: Different words that a task counts before it hands the counts on.
HELD = 1 << 21
#: A pair with no more than this many occurrences in a block of documents needn't be counted ahead.
SELDOM = 8
#: Words of the corpus for each bucket; a task holds one bucket at a time.
BUCKET_WORDS = 1 << 21
#: Stands for the word before a text's first one.
START = np.uint64(0x5EED)

_PAIR_BITS = np.uint64(40)
_PARTS = "bucket int, block long, kind int, first_target int, keys binary, contexts binary, rows binary, ids binary"


class Counter:
    """Counts of 64-bit keys of one task, in target and other texts, handed on in parts of bounded size."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, target: np.ndarray) -> None:
        self.parts.append(counts_of(keys, target))
        self.size += len(self.parts[-1][0])
        if self.size > HELD:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.add.reduceat(counts, first, 0) if len(keys) else counts

    def take(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        if self.size > least:
            keys, counts = self.total()
            self.parts, self.size = [], 0
            yield counted_rows(keys, None, counts)


def counts_of(keys: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and for each its count in other and in target texts."""
    found, back = np.unique(keys, return_inverse=True)
    return found, np.bincount(back * 2 + target, minlength=len(found) * 2).reshape(-1, 2)


def counted_rows(keys: np.ndarray, second: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    second = pa.nulls(len(keys), pa.int64()) if second is None else pa.array(second.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), second, pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["key", "second", "other", "target"])


@dataclass
class Frequent:
    """Both models' sizes, the counts of frequent words, and the losses of frequent pairs; keys are sorted."""

    scale: float  # both models match in size: the background's counts are scaled to the target's
    size: float
    words: np.ndarray
    counts: np.ndarray  # in all texts and in the target
    start: np.ndarray
    pairs: np.ndarray
    losses: np.ndarray

    def ratio(self, counts: np.ndarray, more: float) -> np.ndarray:
        return np.log((counts[..., 0] * self.scale + more) / (counts[..., 1] + more))

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Target less background loss of a word by its unigrams."""
        return self.ratio(counts, 1.0)

    def followed(self, counts: np.ndarray) -> np.ndarray:
        """What a word adds as the context of the next one."""
        return -self.ratio(counts, SMOOTHING)

    def together(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What a pair adds to the loss of its second word."""
        scales = np.array([self.scale, 1.0])
        above = np.log1p(pair * scales * self.size / ((word * scales + 1) * SMOOTHING))
        return above[..., 0] - above[..., 1]


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each word, and of it with the word before it; and the rows' offsets in them."""
    words, offsets = word_hashes(texts)
    before = np.concatenate(([START], words[:-1]))[: len(words)]
    before[offsets[:-1][np.diff(offsets) > 0]] = START
    return words, mix(mix(before) + words), offsets


def find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``among``, and whether it does."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def in_target(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("in_target").to_numpy(zero_copy_only=False).astype(np.int64)


def fit_frequent(texts: DataFrame, frequent: float) -> tuple[Frequent, int]:
    """Sizes and frequent keys of both models over ``texts`` (text, in_target), and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in row_blocks(batches, "text"):
            words, both, offsets = text_keys(batch.column("text"))
            target, sizes = in_target(batch), np.diff(offsets)
            each, starts = np.repeat(target, sizes), target[sizes > 0]
            counter.add(np.append(words, np.full(len(starts), START)), np.append(each, starts))
            yield from counter.take(HELD // 2)
            # pairs that may be frequent: slots with few occurrences hold none
            slots = (both >> np.uint64(42)).astype(np.int64)
            least = SELDOM + frequent * len(words)
            often = np.flatnonzero(np.bincount(slots, minlength=1 << 22)[slots] > least)
            keys, first = np.unique(both[often], return_index=True)
            _, counts = counts_of(both[often], each[often])
            kept = counts.sum(1) > least
            yield counted_rows(keys[kept], words[often][first[kept]], counts[kept])
        yield from counter.take()

    rows = texts.mapInArrow(count, "key long, second long, other long, target long")
    counts = saved(rows.groupBy("key", "second").agg(F.sum(F.col("other") + F.col("target")).alias("n"), F.sum("target").alias("target")))
    words, start = counts.where("second IS NULL"), F.col("key") == int(START)
    every, target, different = words.where(~start).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0)), F.count("*")).first()

    def held(rows: DataFrame, *columns: str) -> list[np.ndarray]:
        table = rows.select(*columns).toArrow().sort_by("key")
        return [table[c].to_numpy().astype(np.int64) for c in columns]

    often = F.col("n") >= frequent * every
    keys, n, t = held(words.where(often | start).select(F.col("key"), "n", "target"), "key", "n", "target")
    order = np.argsort(keys.view(np.uint64))
    keys, both = keys.view(np.uint64)[order], np.stack([n, t], 1)[order]
    is_start = keys == START
    model = Frequent(target / max(every, 1), target + different + 1.0, keys[~is_start], both[~is_start], both[is_start].sum(0), np.zeros(0, np.uint64), np.zeros(0))

    pairs, second = held(counts.where(often & F.col("second").isNotNull()), "key", "second")
    order = np.argsort(pairs.view(np.uint64))
    pairs, second = pairs.view(np.uint64)[order], second.view(np.uint64)[order]
    if len(pairs):
        shared = texts.sparkSession.sparkContext.broadcast(pairs)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(shared.value), 2), np.int64)
            for batch in row_blocks(batches, "text"):
                _, both, offsets = text_keys(batch.column("text"))
                at, found = find(both, shared.value)
                total += np.bincount(at[found] * 2 + np.repeat(in_target(batch), np.diff(offsets))[found], minlength=total.size).reshape(-1, 2)
            seen = np.flatnonzero(total.sum(1))
            yield counted_rows(shared.value[seen], None, total[seen])

        exact = texts.mapInArrow(count_pairs, "key long, second long, other long, target long")
        keys, n, t = held(exact.groupBy("key").agg(F.sum(F.col("other") + F.col("target")).alias("n"), F.sum("target").alias("target")), "key", "n", "target")
        order = np.argsort(keys.view(np.uint64))
        at, _ = find(second, model.words)
        model.pairs, model.losses = pairs, model.together(np.stack([n, t], 1)[order], model.counts[at])
    return model, every


def packed(rows: np.ndarray) -> bytes:
    """Ascending row numbers as compressed steps."""
    return pa.compress(np.diff(rows, prepend=0).astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def unpacked(steps: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(steps, n * 4, codec="zstd", asbytes=True), np.int32), dtype=np.int64)


def deal(batch: pa.RecordBatch, model: Frequent, buckets: int) -> Iterator[dict]:
    """A block's documents with the losses that are known, and its other words and pairs for each bucket.

    Kind 0: the documents. Kind 1: rarer pairs of frequent words, with the word's place in the model. Kind 2: rarer
    words, each with the word before it and whether another follows.
    """
    target = in_target(batch)
    batch = batch.take(pa.array(np.argsort(target, kind="stable")))  # target texts come last
    words, both, offsets = text_keys(batch.column("text"))
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    follows = np.ones(len(words), bool)
    follows[offsets[1:][sizes > 0] - 1] = False
    at, often = find(words, model.words)
    pair, known = find(both, model.pairs)
    loss = np.where(sizes > 0, model.followed(model.start), 0.0)
    alone, followed = model.alone(model.counts), model.followed(model.counts)
    loss += np.bincount(row[often], alone[at[often]] + followed[at[often]] * follows[often], len(sizes))
    loss += np.bincount(row[known], model.losses[pair[known]], len(sizes))
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    block, first_target = int(ids[0]), len(target) - int(target.sum())
    yield {"bucket": int(mix(np.array([block], np.int64).view(np.uint64))[0] % np.uint64(buckets)), "block": block, "kind": 0, "first_target": first_target, "keys": loss.tobytes(), "contexts": sizes.astype(np.int64).tobytes(), "rows": None, "ids": ids.tobytes()}
    low = (np.uint64(1) << _PAIR_BITS) - np.uint64(1)
    for kind, chosen in ((1, np.flatnonzero(often & ~known)), (2, np.flatnonzero(~often))):
        if kind == 1:
            spread, keys = both[chosen] >> _PAIR_BITS, at[chosen].astype(np.uint64) << _PAIR_BITS | both[chosen] & low
            contexts = None
        else:
            spread, keys = words[chosen] >> _PAIR_BITS, words[chosen]
            contexts = (both[chosen] << np.uint64(1)).astype(np.uint32) | follows[chosen]
        bucket = (spread % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        for b in np.unique(bucket):
            mine = order[ends[b - 1] if b else 0 : ends[b]]
            yield {"bucket": int(b), "block": block, "kind": kind, "first_target": first_target, "keys": keys[mine].tobytes(), "contexts": None if contexts is None else contexts[mine].tobytes(), "rows": packed(row[chosen[mine]]), "ids": None}


def bucket_losses(kind: int, parts: list[dict], rows: list[np.ndarray], model: Frequent) -> np.ndarray:
    """The loss of each word or pair in a bucket's parts of one kind, in order."""
    keys = np.concatenate([np.frombuffer(p["keys"], np.uint64) for p in parts])
    target = np.concatenate([r >= p["first_target"] for p, r in zip(parts, rows, strict=True)]).astype(np.int64)

    def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, first, back = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(back * 2 + target, minlength=len(found) * 2).reshape(-1, 2)
        counts[:, 0] += counts[:, 1]
        return first, back, counts

    first, back, counts = counted(keys)
    if kind == 1:
        return model.together(counts, model.counts[(keys[first] >> _PAIR_BITS).astype(np.int64)])[back]
    contexts = np.concatenate([np.frombuffer(p["contexts"], np.uint32) for p in parts])
    first, pair, pairs = counted(back.astype(np.uint64) << np.uint64(32) | contexts >> np.uint32(1))
    return model.alone(counts)[back] + model.followed(counts)[back] * (contexts & 1) + model.together(pairs, counts[back[first]])[pair]


def difference_scores(docs: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """Per document: doc_id, n_words and loss_difference, the mean over its words of target less background loss.

    ``docs`` has doc_id (unique), text, and in_target: whether it is target text; all rows are background. The lower
    the difference, the more a text resembles the target. Texts that are null or have no words get 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("in_target", F.lit(False)).alias("in_target"))
    model, every = fit_frequent(texts.select("text", "in_target"), frequent)
    buckets = every // BUCKET_WORDS + 1
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("kind", pa.int32()), ("first_target", pa.int32()), *((c, pa.binary()) for c in ("keys", "contexts", "rows", "ids"))])

    def deal_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            yield pa.RecordBatch.from_pylist(list(deal(batch, shared.value, buckets)), schema)

    def look_up(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        out = [p for p in parts if p["kind"] == 0]
        for kind in (1, 2):
            mine = [p for p in parts if p["kind"] == kind]
            if mine:
                rows = [unpacked(p["rows"], len(p["keys"]) // 8) for p in mine]
                losses, end = bucket_losses(kind, mine, rows, shared.value), 0
                for part, row in zip(mine, rows, strict=True):
                    start, end = end, end + len(row)
                    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                    sums = np.add.reduceat(losses[start:end], first).astype(np.float32)
                    out.append(part | {"keys": sums.tobytes(), "contexts": None, "rows": packed(row[first])})
        return pa.Table.from_pylist(out, schema)

    def add_up(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        whole = next(p for p in parts if p["kind"] == 0)
        loss, sizes = np.frombuffer(whole["keys"], np.float64).copy(), np.frombuffer(whole["contexts"], np.int64)
        for part in sorted((p for p in parts if p["kind"]), key=lambda p: (p["kind"], p["bucket"])):
            loss[unpacked(part["rows"], len(part["keys"]) // 4)] += np.frombuffer(part["keys"], np.float32)
        return pa.table({"doc_id": np.frombuffer(whole["ids"], np.int64), "n_words": sizes, "loss_difference": loss / np.maximum(sizes, 1)})

    parts = texts.mapInArrow(deal_all, _PARTS).groupBy("bucket").applyInArrow(look_up, _PARTS)
    return parts.groupBy("block").applyInArrow(add_up, "doc_id long, n_words long, loss_difference double")
