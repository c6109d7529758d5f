"""Language identification by the nearest centroid.

A text is the vector of its hashed character n-grams, weighted by TF-IDF and scaled to length one. Each language
has several centroids, found by clustering its training texts, so that one language may have several styles. A
text gets the language of the centroid with the largest cosine. One that lies further from it than nearly all
training texts of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.hashing import BLOCK_BYTES, column_bytes, mix, row_blocks

FEATURES = 2048
#: Lengths of the n-grams, in bytes; a word's first and last ones hold the white space beside it.
LENGTHS = (1, 2, 3, 4)
CENTROIDS = 4
#: Most training texts that the centroids of all languages together are made from.
SAMPLE_ROWS = 6_000
UNKNOWN = "und"
#: Share of a language's training texts that may lie beyond its distance for rejection.
BEYOND = 0.005


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of the hashed n-grams of each text, in lower case and without ASCII digits and punctuation."""
    data, offsets = column_bytes(pc.utf8_lower(texts))
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    for row, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(first, last, BLOCK_BYTES):
            part = data[at : min(last, at + BLOCK_BYTES)]
            letters = ((part >= 97) & (part < 123)) | (part >= 128)
            codes = np.concatenate(([32], np.where(letters, part, 32), [32])).astype(np.uint64)
            keep = np.ones(len(codes), bool)
            keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)  # one space between words
            codes = codes[keep]
            key = np.zeros(len(codes), np.uint64)
            for n in range(1, max(LENGTHS) + 1):
                key = (key[: len(codes) - n + 1] << np.uint64(8)) | codes[n - 1 :]
                if n in LENGTHS:
                    out[row] += np.bincount((mix(key + np.uint64(n << 40)) >> np.uint64(53)).astype(np.int64), minlength=FEATURES)
    return out


class LanguageModel:
    """Centroids as unit rows, the language of each, the weights of the features and the cosines for rejection."""

    def __init__(self, weights: np.ndarray, centroids: np.ndarray, names: list[str], least: np.ndarray):
        self.weights, self.centroids, self.names, self.least = weights, centroids, names, least

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row, and its cosine."""
        cosines = unit(counts, self.weights) @ self.centroids.T
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def clustered(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of unit rows by cosine k-means, begun with rows far from one another."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.concatenate((centres, x[[(x @ centres.T).max(1).argmin()]]))
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        sums = np.stack([x[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Fit on ``texts`` (text, lang). Rows without text or language are left out.

    The features' document frequencies are counted over all rows, the centroids over a sample of about
    ``SAMPLE_ROWS`` different texts, with an equal part for each language.
    """
    rows = texts.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in row_blocks(batches, "text"):
            total += (gram_counts(batch.column("text")) > 0).sum(0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, n))], ["feature", "n"])

    found = dict(rows.mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect())
    documents = found.get(FEATURES, 0)
    weights = np.log((1 + documents) / (1 + np.array([found.get(i, 0) for i in range(FEATURES)]))).astype(np.float32) + 0.1

    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    each = max(SAMPLE_ROWS // max(len(sizes), 1), 1)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, 2 * each / n)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").distinct()
    # twice as many are drawn as are taken, so that a language has its part whatever the draw
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(1)), "text"))
    sample = sample.withColumn("place", place).where(F.col("place") <= each).select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            counts = gram_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([c.astype(np.float16).tobytes() for c in np.log1p(counts)], pa.binary())], ["lang", "logs"])

    taken = sample.mapInArrow(vectors, "lang string, logs binary").toArrow()
    langs = np.array(taken["lang"].to_pylist(), object)
    centroids, names, least = [np.zeros((0, FEATURES), np.float32)], [], []
    for name in sorted(set(langs)):
        own = np.stack([np.frombuffer(taken["logs"][int(i)].as_py(), np.float16) for i in np.flatnonzero(langs == name)])
        x = unit(np.expm1(own.astype(np.float32)), weights)
        centres = clustered(x, CENTROIDS)
        centroids.append(centres)
        names += [name] * len(centres)
        least += [np.quantile((x @ centres.T).max(1), BEYOND)] * len(centres)
    return LanguageModel(weights, np.concatenate(centroids), names, np.array(least))


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the language of each whole text in lang_pred, its cosine in lang_score, and lang_rejected.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in row_blocks(batches, "text"):
            texts = batch.column("text").cast(pa.string())
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if not own.names:
                known[:] = False
            names, scores, rejected = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
            if known.any():
                best, cosine = own.nearest(gram_counts(texts.filter(pa.array(known))))
                names[known], scores[known], rejected[known] = np.array(own.names, object)[best], cosine, cosine < own.least[best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)], [*batch.schema.names, *added])

    added = ["lang_pred", "lang_score", "lang_rejected"]
    docs = docs.drop(*added)
    fields = [T.StructField(n, t) for n, t in zip(added, (T.StringType(), T.DoubleType(), T.BooleanType()), strict=True)]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))
