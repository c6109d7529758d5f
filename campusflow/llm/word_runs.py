"""Stretches of text that repeat with a fixed period, word by word, and the text without their repeats.

A run with period q consists of copies of one Lyndon word of q words (smaller than all its own suffixes), under
the order of words or under its reverse. The first phase of a grouping suffix sorter finds, for every position,
the longest Lyndon word that starts there, and gives equal ones the same group: the highest group of words joins
whatever word stands before each of its members, again and again. Where a group follows itself, a run lies; it is
then extended word by word to both sides.

Nearly all text is spared that search. Within a run, any three consecutive words occur once a period, so words
around rarer triples can't belong to one; only the stretches between them are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import column_bytes, mix, row_blocks, runs, seeds, word_spans

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ROW_SEED = seeds(1, 11_001)[0]


def lyndon_groups(letters: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest Lyndon word from each position on: its length, and a number that only equal words share.

    ``letters`` are whole numbers from 0 without gaps; words don't reach over ``heads``, where new texts begin.
    """
    n, top = len(letters), int(letters.max()) + 1
    group, length = letters.tolist(), [1] * n
    before = np.arange(-1, n - 1)  # the word before each word, -1 if there is none that it could join
    before[heads] = -1
    before = before.tolist()
    sizes = np.bincount(letters, minlength=top)
    members = [part.tolist() for part in np.split(np.argsort(letters, kind="stable"), np.cumsum(sizes)[:-1])]
    below, above = list(range(-1, top - 1)), list(range(1, top + 1))  # groups in order; new ones come in between
    now = top - 1
    while now >= 0:
        joined: dict[tuple[int, int], list[int]] = {}
        for i in members[now]:
            if group[i] != now:
                continue  # has become part of a higher group
            end = i + length[i]
            follows = end < n and before[end] == i
            if follows and group[end] == now:
                continue  # the last of several equal words stands for them all
            copies, host = 1, before[i]
            while host >= 0 and group[host] == now:
                copies, host = copies + 1, before[host]
            if follows:
                before[end] = host
            if host >= 0:
                length[host] = end - host
                joined.setdefault((group[host], copies), []).append(host)
        # A longer word ranks right above the one that it began as, and the higher, the more copies it took in.
        for (old, _), hosts in sorted(joined.items(), key=lambda grown: grown[0], reverse=True):
            new, higher = len(members), above[old]
            members.append(hosts)
            below.append(old)
            above.append(higher)
            below[higher] = above[old] = new
            for host in hosts:
                group[host] = new
        members[now], now = None, below[now]
    return np.array(length, np.int64), np.array(group, np.int64)


def _equal_from(letters: np.ndarray, i: int, j: int, stop: int, step: int) -> int:
    """How many letters from ``i`` and from ``j`` on, one by one in direction ``step``, are equal before ``stop``."""
    found, size = 0, 64
    while True:
        size = min(size, (stop - max(i, j) if step > 0 else min(i, j) - stop))
        if size <= 0:
            return found
        differ = letters[i : i + size] != letters[j : j + size] if step > 0 else letters[i - size + 1 : i + 1][::-1] != letters[j - size + 1 : j + 1][::-1]
        first = int(differ.argmax())
        if differ[first]:
            return found + first
        found, i, j, size = found + size, i + step * size, j + step * size, 2 * size


def _runs_of(letters: np.ndarray, heads: np.ndarray, copies: int, words: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of each run in texts that begin at ``heads``."""
    n, found = len(letters), set()
    tails = np.append(heads[1:], n)
    text = np.repeat(np.arange(len(heads)), tails - heads)
    for order in (letters, letters.max() - letters):
        period, group = lyndon_groups(order, heads)
        at = np.arange(n)
        at = at[at + (copies - 1) * period <= tails[text]]
        for k in range(1, copies - 1):
            at = at[group[at + k * period[at]] == group[at]]
        back = at - period[at]
        at = at[(back < heads[text[at]]) | (group[np.maximum(back, 0)] != group[at])]  # the first of its copies
        for root in at.tolist():
            q, head, tail = int(period[root]), int(heads[text[root]]), int(tails[text[root]])
            start = root - _equal_from(letters, root - 1, root - 1 + q, head - 1, -1)
            end = root + q + _equal_from(letters, root, root + q, tail, 1)
            if end - start >= max(words, copies * q):
                found.add((start, end - start, q))
    return found


def word_runs(hashes: np.ndarray, at: np.ndarray, copies: int = 4, words: int = 6) -> np.ndarray:
    """Rows (first word, length, period) of all runs in texts whose word hashes lie between the offsets ``at``."""
    none = np.zeros((0, 3), np.int64)
    if len(hashes) < words:
        return none
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    triples = mix(runs(hashes, 3) + row[:-2].astype(np.uint64) * _ROW_SEED)
    inside = row[:-2] == row[2:]
    ranked = np.sort(triples[inside])
    often = np.unique(ranked[: len(ranked) - copies + 2][ranked[: len(ranked) - copies + 2] == ranked[copies - 2 :]])
    if not len(often):
        return none
    inside &= often[np.minimum(np.searchsorted(often, triples), len(often) - 1)] == triples
    edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    first, last = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) + 2
    # No triple reaches over the end of a row, so no stretch does.
    long = last - first >= words
    first, last = first[long], last[long]
    if not len(first):
        return none
    sizes = last - first
    heads = np.cumsum(sizes) - sizes
    shift = np.repeat(first - heads, sizes)
    _, letters = np.unique(hashes[np.arange(len(shift)) + shift], return_inverse=True)
    found = sorted((start + int(shift[start]), length, period) for start, length, period in _runs_of(letters, heads, copies, words))
    return np.array(found, np.int64).reshape(-1, 3)


def _without_repeats(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, found: np.ndarray) -> pa.Array:
    """Each row's words, joined by one space, but for those that a run repeats."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    starts, ends, base = starts[kept], ends[kept], int(offsets[0])
    seen = np.concatenate(([0], np.cumsum(kept)))[at]
    gaps = np.ones(len(starts), bool)
    gaps[seen[:-1][np.diff(seen) > 0]] = False  # no space before a row's first word
    text = data[base : int(offsets[-1])].copy()
    text[starts[gaps] - 1 - base] = 32
    edge = np.zeros(len(text) + 1, np.int8)
    edge[starts - gaps - base] += 1  # where a word ends, the next one's space may begin
    edge[ends - base] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    sizes = np.concatenate(([0], np.cumsum(ends - starts + gaps)))[seen]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[keep]))


def collapse_runs(docs: DataFrame, copies: int = 4, words: int = 6) -> DataFrame:
    """The runs of each whole text, and the text with only the first period of each.

    ``docs`` has doc_id and text; other columns are ignored. Words are what white space parts, numbered from 0, and
    compare exactly. A run is a longest stretch with smallest period q that holds ``copies`` periods and ``words``
    words at least; ``words`` must exceed ``copies``, and ``copies`` 2. Returns doc_id, n_words, runs (start, length
    and period, by start) and collapsed (words joined by one space). A null text is one without words.
    """
    if not 2 < copies < words:
        raise ValueError("words must exceed copies, and copies must exceed 2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            data, offsets = column_bytes(batch.column("text"))
            spans = list(word_spans(data, offsets)) or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            starts, ends, hashes = (np.concatenate(part) for part in zip(*spans, strict=True))
            at = np.searchsorted(starts, offsets, "left")
            found = word_runs(hashes, at, copies, words)
            collapsed = _without_repeats(data, offsets, starts, ends, at, found)
            row = np.searchsorted(at, found[:, 0], "right") - 1
            columns = [pa.array(found[:, 0] - at[row]), pa.array(found[:, 1]), pa.array(found[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(at))), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), listed, collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
