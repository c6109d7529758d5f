"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic text too, so it can't stand for clean text. Non-negative positive-unlabelled learning
corrects for that: with the share of toxic texts (the class prior) known, the risk on clean text is the risk on
all text less the toxic part, held at zero or more. The classifier is logistic over the character n-grams of
words, and is trained in numpy on a bounded sample; it scores every whole text on the executors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.hashing import BLOCK_BYTES, TEXT_BYTES, column_bytes, mix, row_blocks

FEATURES = 1 << 18
#: Bytes of a feature: a stretch of a word, with the white space before it where the word begins.
GRAM = 5
#: Most texts of each kind that a classifier is fitted on.
SAMPLE_ROWS = 6_000

#: Toxic texts that a feature must occur in, and the estimated toxic share of all texts with it.
LEAST_TEXTS, LEAST_SHARE = 5, 0.3


def grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct features of each text, in order. Texts are in lower case; a null has none."""
    data, offsets = column_bytes(texts)
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        seen = np.zeros(FEATURES, bool)
        for at in range(int(first), int(last), BLOCK_BYTES):
            part = data[max(first, at - GRAM + 1) : min(last, at + BLOCK_BYTES)]
            part = np.concatenate((np.full(1, 32, np.uint8), part)) if at == first else part
            letters = ((part >= 97) & (part < 123)) | (part >= 128) | ((part >= 48) & (part < 58))
            codes = np.where(letters, part, 32).astype(np.uint64)
            n = len(codes) - GRAM + 1
            if n > 0:
                key, inside = np.zeros(n, np.uint64), np.ones(n, bool)
                for i in range(GRAM):
                    key = (key << np.uint64(8)) | codes[i : i + n]
                    inside &= letters[i : i + n] | (i == 0)
                seen[mix(key[inside]) % np.uint64(FEATURES)] = True
        yield np.flatnonzero(seen).astype(np.int32)


def flatten(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
    return np.concatenate(rows) if rows else np.zeros(0, np.int32), offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


class ToxicityModel:
    """Weights of features, and the intercept."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        features, offsets = flatten(rows)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums(self.weights[features], offsets), -500, 500)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.02, decay: float = 2e-3) -> ToxicityModel:
    """Minimise the non-negative risk by full-batch gradient steps with momentum scaling (Adam).

    Only features of enough toxic texts, many of whose texts must then be toxic, get a weight.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(FEATURES), np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    in_toxic = np.bincount(np.concatenate(positive), minlength=FEATURES)
    in_all = np.bincount(np.concatenate(unlabelled), minlength=FEATURES)
    toxic_share = prior * (in_toxic / len(positive)) / ((in_all + 1) / len(unlabelled))
    useful = (in_toxic >= LEAST_TEXTS) & (toxic_share > LEAST_SHARE)
    (p, p_at), (u, u_at) = (flatten([r[useful[r]] for r in rows]) for rows in (positive, unlabelled))
    weights = np.zeros(FEATURES + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    for step in range(1, steps + 1):
        zp, zu = (sums(weights[f], at) + weights[-1] for f, at in ((p, p_at), (u, u_at)))
        # logistic losses; their gradients in z: s - 1 for the toxic label, s for the clean one
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        sp, su = sigmoid(zp), sigmoid(zu)
        if clean_risk >= 0:
            gp, gu = prior * (sp - 1) / len(sp) - prior * sp / len(sp), su / len(su)
        else:  # below zero the classifier has begun to learn the sample by heart: step back
            gp, gu = prior * sp / len(sp), -su / len(su)
        gradient = decay * weights
        gradient[-1] = gp.sum() + gu.sum()
        for f, at, g in ((p, p_at, gp), (u, u_at, gu)):
            gradient[:-1] += np.bincount(f, np.repeat(g, np.diff(at)), FEATURES)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(weights[:-1], weights[-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_blocks(batches, "text", TEXT_BYTES):
        yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in grams(batch.column("text"))], pa.binary())], ["features"])


def _collected(texts: DataFrame) -> list[np.ndarray]:
    rows = texts.select(F.lower("text").alias("text")).mapInArrow(_features, "features binary").limit(SAMPLE_ROWS).collect()
    return [np.frombuffer(r.features, np.int32) for r in rows]


def _sample(rows: DataFrame, count: int) -> DataFrame:
    """About ``SAMPLE_ROWS`` of ``count`` rows, always the same ones."""
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(min(1.0, SAMPLE_ROWS / max(count, 1)) * 1_000_000))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` toxic texts and as many of all texts.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (1 for a confirmed toxic text, else 0 or null).
    The class prior is the toxic share of the labelled rows. Without toxic texts every text gets the prior.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    labelled, toxic = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    confirmed = _sample(known.where("toxic = 1"), toxic).select("doc_id").distinct().limit(2 * SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    positive = _collected(texts.join(F.broadcast(confirmed), "doc_id", "left_semi"))
    return fit(positive, _collected(_sample(texts, texts.count())), toxic / max(labelled, 1))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the estimated probability that each whole text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            table = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            parts = [shared.value.scores(list(grams(part.column("text")))) for part in row_blocks(iter([table]), "text", TEXT_BYTES)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(column, score(F.lower(F.col("text").cast("string"))))
