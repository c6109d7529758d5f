"""Token counts of whole texts under a vocabulary whose tokens never reach over white space.

What stands between white space is counted once and looked up afterwards, by hash and for a whole batch at a
time: first in a compact table of the corpus's most frequent words, which every worker gets, then in the
worker's own cache of rarer ones. Only words that neither holds go to the tokenizer. No word is shuffled but
each task's most frequent ones, to choose the shared table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import column_bytes, row_blocks, word_spans

#: Words in the shared table, and in each task's list of candidates for it. They decide speed, not counts.
SHARED_WORDS = 1 << 16
TASK_WORDS = 1 << 14
#: Slots of a worker's own cache (12 bytes each).
CACHE_SLOTS = 1 << 21


class LengthTable:
    """Token counts by word hash, in one slot for each hash; a later word takes over an earlier one's slot."""

    def __init__(self, slots: int):
        self.keys, self.lengths = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.mask = np.uint64(slots - 1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        at = hashes & self.mask
        self.keys[at], self.lengths[at] = hashes, lengths
        wrong = self.keys[at] != hashes  # two of them met in a slot
        self.lengths[at[~wrong]] = lengths[~wrong]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The token count of each word, or -1."""
        at = hashes & self.mask
        return np.where(self.keys[at] == hashes, self.lengths[at], -1)


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    whole = data.tobytes() if len(starts) * 20 > len(data) else None
    if whole is None:
        return [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return [whole[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def lengths_by(tokenizer, words: list[str]) -> np.ndarray:
    return np.array([len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], np.int32)


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, counts, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
    for batch in row_blocks(batches, "text"):
        data, offsets = column_bytes(batch.column("text"))
        for starts, ends, found in word_spans(data, offsets):
            new, first, n = np.unique(found, return_index=True, return_counts=True)
            keep = np.argsort(-n, kind="stable")[:TASK_WORDS]
            text = np.array(_words(data, starts[first[keep]], ends[first[keep]]) + [None], object)[:-1]
            hashes, back = np.unique(np.concatenate((hashes, new[keep])), return_inverse=True)
            total, named = np.bincount(back, np.concatenate((counts, n[keep]))), np.empty(len(hashes), object)
            named[back] = np.concatenate((words, text))
            top = np.argsort(-total, kind="stable")[: 4 * TASK_WORDS]
            hashes, counts, words = hashes[top], total[top].astype(np.int64), named[top]
    yield pa.RecordBatch.from_arrays([pa.array(hashes[:TASK_WORDS].view(np.int64)), pa.array(counts[:TASK_WORDS]), pa.array(words[:TASK_WORDS], pa.string())], ["hash", "n", "word"])


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Tokens of each whole text, as the tokenizers library counts them without added special tokens.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is read on the driver alone.
    Its tokens must never hold white space. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens); a null text has neither bytes nor tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    top = texts.select("text").mapInArrow(_frequent, "hash long, n long, word string").groupBy("hash").agg(F.sum("n").alias("n"), F.min("word").alias("word")).orderBy(F.desc("n"), "hash").limit(SHARED_WORDS).collect()
    shared = LengthTable(4 * SHARED_WORDS)
    if top:
        top = top[::-1]  # of two words that meet in a slot, the more frequent one stays
        shared.put(np.array([r.hash for r in top], np.int64).view(np.uint64), lengths_by(_tokenizer(definition), [r.word for r in top]))
    tables = context.broadcast((definition, shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, shared = tables.value
        tokenizer, own = _tokenizer(definition), LengthTable(CACHE_SLOTS)
        for batch in row_blocks(batches, "text"):
            data, offsets = column_bytes(batch.column("text"))
            totals = np.zeros(batch.num_rows, np.int64)
            for starts, ends, hashes in word_spans(data, offsets):
                n = shared.get(hashes)
                rare = np.flatnonzero(n < 0)
                n[rare] = own.get(hashes[rare])
                rare = rare[n[rare] < 0]
                if len(rare):
                    new, first, back = np.unique(hashes[rare], return_index=True, return_inverse=True)
                    lengths = lengths_by(tokenizer, _words(data, starts[rare[first]], ends[rare[first]]))
                    own.put(new, lengths)
                    n[rare] = lengths[back]
                rows = np.searchsorted(offsets, starts, "right") - 1
                totals += np.bincount(rows, n, batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(totals), pa.array(totals > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
