"""Words and their 64-bit hashes for whole columns of text, without a Python object per word.

Python tasks of this package see texts as Arrow arrays.  ``word_hashes`` walks the column's UTF-8 bytes in
blocks of about a megabyte, so that its memory follows the number of words and not the length of a text.
Hashes depend on the bytes of a word alone: the same on every machine, in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Texts hashed at a time where rows don't share work: their shingles take many times as much memory.
TEXT_BYTES = 2 * BLOCK_BYTES
#: ASCII white space ends a word; every other byte, punctuation included, belongs to one.
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and their inverses; made once in each worker."""
    if not _powers or len(_powers[0]) < n:
        out = np.ones((2, n), np.uint64)
        out[0, 1:], out[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers[:] = np.multiply.accumulate(out, 1)
    return _powers[0], _powers[1]


_BYTE_CODES = seeds(256, 7_001)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
#: Letters, digits and all bytes of other scripts: words without their punctuation.
_PLAIN = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: first byte, end and hash of each word, in order. Rows never share a word."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + BLOCK_BYTES, end)
        if stop < end:  # end the block with a row or a white space; a longer word makes a longer block
            row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if row > at:
                stop = row
            else:
                size = BLOCK_BYTES
                while not (gaps := np.flatnonzero(~in_word[data[at : at + size]])).size and at + size < end:
                    size *= 2
                next_row = int(offsets[np.searchsorted(offsets, at, "right")])
                stop = min(next_row, at + int(gaps[-1]) + 1 if gaps.size else end)
        block = data[at:stop]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = in_word[block]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cut = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop, "left")] - at
        cut = cut[inside[cut] & inside[cut + 1]]  # rows that meet without white space
        starts[cut] = ends[cut] = True
        s, e = np.flatnonzero(starts), np.flatnonzero(ends)
        if s.size:
            forward, back = powers(len(block) + 1)
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[block] * forward[: len(block)], out=sums[1:])
            yield s + at, e + at, mix((sums[e] - sums[s]) * back[s])
        at = stop


def word_hashes(texts: pa.Array, lower: bool = True, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, row after row, and the n + 1 offsets of the rows in them.

    ``lower`` takes A-Z as a-z and leaves every other letter as it is; ``plain`` leaves out ASCII punctuation.
    """
    data, offsets = column_bytes(texts)
    if lower and data.size:
        first, last = int(offsets[0]), int(offsets[-1])
        data, offsets = _LOWER[data[first:last]], offsets - first
    spans = list(word_spans(data, offsets, _PLAIN if plain else _IN_WORD))
    if not spans:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate([s for s, _, _ in spans])
    return np.concatenate([h for _, _, h in spans]), np.searchsorted(starts, offsets, "left")


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all k consecutive words, in order."""
    n = len(words) - k + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(k if n > 0 else 0):
        out = mix(out * _GOLDEN + words[i : i + n] + np.uint64(i))
    return out


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of the k-word shingles of one text; all its words as one if they are fewer."""
    return np.unique(runs(words, min(k, len(words)))) if len(words) else words


def row_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = column_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
