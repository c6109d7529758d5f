"""Ranked full-text search: the documents that match each of many short texts best.

All searches run side by side in one pass over the documents. Each task cuts its documents down to the terms that
are searched for and hangs them into a prefix tree, most frequent terms first, so that documents with the same
common terms share a path. Each node knows how often any document below it holds a term at most, and how short the
shortest one is, which bounds every score below it. A search goes down depth first, best bound first, and leaves out
what can't reach the best documents found so far. Only a task's best documents for each search leave the task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.hashing import row_blocks, word_hashes

#: Characters of searched texts in one pass over the documents; more of them take more passes.
PASS_CHARS = 500_000
#: Documents below a node that is not split any further.
LEAF_DOCS = 64
#: Lengths count three quarters; a document of average length has an ``m`` of 100.
LENGTH_SHARE = 75
#: Slices in which the tasks' finds are ranked before they are ranked together.
SLICES = 64


class Searches:
    """The terms of several texts, and how often each text holds each of its own."""

    def __init__(self, texts: list[str]):
        words, at = word_hashes(pa.array(texts, pa.string()), plain=True)
        self.terms = np.unique(words)
        self.own = [np.unique(np.searchsorted(self.terms, words[at[i] : at[i + 1]]), return_counts=True) for i in range(len(texts))]

    def restricted(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The terms of each text in all, then text, term and count for each searched term that a text holds."""
        words, at = word_hashes(texts, plain=True)
        if not len(words) or not len(self.terms):
            none = np.zeros(0, np.int64)
            return np.diff(at), none, none, none
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        hits = np.flatnonzero(self.terms[term] == words)
        row = np.searchsorted(at, hits, "right") - 1
        held, count = np.unique(row * len(self.terms) + term[hits], return_counts=True)
        return np.diff(at), held // len(self.terms), held % len(self.terms), count


def _share(count: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each point of its weight, in millionths."""
    return 1_000_000_000 * count // (1000 * count + 8 * m)


class TermTree:
    """Documents by their searched terms. ``rows`` (ascending), ``terms`` and ``counts`` tell which holds what."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, m: np.ndarray, ids: np.ndarray, n_terms: int):
        docs, first, size = np.unique(rows, return_index=True, return_counts=True)
        paths = terms.astype(">u4")
        order = np.array(sorted(range(len(docs)), key=lambda i: paths[first[i] : first[i] + size[i]].tobytes()), np.int64)
        size = size[order]
        self.at = np.concatenate(([0], np.cumsum(size)))
        entry = np.repeat(first[order] - self.at[:-1], size) + np.arange(len(rows))
        self.terms, self.ids, m = terms[entry], ids[docs[order]], m[docs[order]]
        self.share = _share(counts[entry], np.repeat(m, size))
        self.nodes, self.children = [(0, len(docs))], []
        depths = [0]
        for node, (a, b) in enumerate(self.nodes):  # grows while it is read
            parts = self._parts(a, b, depths[node])
            self.children.append(range(len(self.nodes), len(self.nodes) + len(parts)))
            self.nodes += parts
            depths += [depths[node]] * len(parts)
        most, self.first_id = np.zeros((len(self.nodes), n_terms), np.int64), np.zeros(len(self.nodes), np.int64)
        shortest = np.zeros(len(self.nodes), np.int64)
        for node in reversed(range(len(self.nodes))):
            a, b = self.nodes[node]
            below = self.children[node]
            if below:
                most[node] = most[below.start : below.stop].max(0)
            else:
                own = slice(self.at[a], self.at[b])
                np.maximum.at(most[node], self.terms[own], counts[entry[own]])
            shortest[node], self.first_id[node] = m[a:b].min(), self.ids[a:b].min()
        self.most_share = _share(most, shortest[:, None])

    def _parts(self, a: int, b: int, depth: int) -> list[tuple[int, int]]:
        """The documents from ``a`` to ``b`` by the first term after ``depth`` in which they differ; none if few or equal."""
        while b - a > LEAF_DOCS:
            longer = self.at[a + 1 : b + 1] - self.at[a:b] > depth
            term = np.where(longer, self.terms[np.minimum(self.at[a:b] + depth, len(self.terms) - 1)], -1)
            cuts = np.flatnonzero(np.diff(term)) + a + 1
            if len(cuts):
                parts = [(a, int(cuts[0]))]
                for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), b], strict=True):
                    if end - parts[-1][0] <= LEAF_DOCS:
                        parts[-1] = (parts[-1][0], end)  # small neighbours stay together
                    else:
                        parts.append((start, end))
                return parts
            if not longer[0]:
                break
            depth += 1
        return []

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int, scale: np.ndarray) -> None:
        """Put documents among the ``k`` best, a heap of (score, -id). ``scale`` is all zero, before and after."""
        bound = (self.most_share[:, terms] @ weights).tolist()
        scale[terms] = weights
        stack = [0]
        while stack:
            node = stack.pop()
            if not bound[node] or len(best) == k and (bound[node], -self.first_id[node]) <= best[0]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bound.__getitem__)
                continue
            a, b = self.nodes[node]
            own = slice(self.at[a], self.at[b])
            scores = np.add.reduceat(scale[self.terms[own]] * self.share[own], self.at[a:b] - self.at[a])
            near = np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1))
            for found in zip(scores[near].tolist(), (-self.ids[a:b][near]).tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        scale[terms] = 0


def _statistics(texts: DataFrame, searches) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and documents that hold each searched term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = searches.value
        counts = np.zeros(len(own.terms) + 2, np.int64)
        for batch in row_blocks(batches, "text"):
            n, _, terms, _ = own.restricted(batch.column("text"))
            counts[:-2] += np.bincount(terms, minlength=len(own.terms))
            counts[-2:] += np.count_nonzero(n), n.sum()
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    counts = np.zeros(len(searches.value.terms) + 2, np.int64)
    for term, n in texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _finds(texts: DataFrame, names: list[int | None], queries: list[str], k: int) -> DataFrame:
    """Each task's ``k`` best documents for each of ``queries``: rows (query number, item_id, doc_id, score)."""
    context = texts.sparkSession.sparkContext
    searches = context.broadcast(Searches(queries))
    n_docs, n_terms, held = _statistics(texts, searches)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(held))
    wanted = context.broadcast((names, rank, [(rank[terms], weight[terms] * n) for terms, n in searches.value.own]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (names, rank, items) = searches.value, wanted.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        scale = np.zeros(len(rank), np.int64)
        for batch in row_blocks(batches, "text"):
            n, rows, terms, counts = own.restricted(batch.column("text"))
            if not len(rows):
                continue
            terms = rank[terms]
            order = np.lexsort((terms, rows))
            m = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms
            tree = TermTree(rows[order], terms[order], counts[order], m, batch.column("doc_id").to_numpy(), len(rank))
            for (terms, weights), found in zip(items, best, strict=True):
                if len(terms):
                    tree.search(terms, weights, found, k, scale)
        finds = [(i, names[i], -doc, score) for i, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in finds], pa.int64()) for i in range(4)], ["query", "item_id", "doc_id", "score"])

    return texts.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. Terms are runs of ASCII
    letters, digits and all characters beyond ASCII; only A-Z are lower-cased. A term counts more the fewer documents
    hold it, and less for every repeat and for long documents. Equal scores rank by doc_id. Documents that share no
    term with an item, and those without an id, are left out; null texts have no terms. An item that occurs twice
    counts once; different texts under one item_id are ranked each by itself.
    """
    schema = "item_id long, rank int, doc_id long, score long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    passes = -(-items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // PASS_CHARS)
    out = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        if not part:
            continue
        finds = _finds(texts, [r.item_id for r in part], [r.text for r in part], k).withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
        for keys in (["query", "_slice"], ["query"]):
            place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
            finds = finds.withColumn("rank", place).where(F.col("rank") <= k)
        ranked = finds.select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.union(ranked)
    return docs.sparkSession.createDataFrame([], schema) if out is None else out
