"""A training corpus from raw documents: toxic texts, recurring lines, near copies and leaked test items go, and
what is left is encoded.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns of ``documents``;
the last adds their ids. Between stages the documents are written as Parquet, so that a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.benchmark_leaks import without_leaks
from campusflow.llm.columns import unused
from campusflow.llm.line_templates import without_recurring_lines
from campusflow.llm.near_text import near_duplicates
from campusflow.llm.pieces import encode_pieces
from campusflow.llm.queries import TOXIC_FROM, table, tokenizer_file
from campusflow.llm.toxicity import fit_toxicity, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, by a classifier fitted on the labelled ones."""
    score = unused(docs, "_toxicity")
    scored = toxicity_scores(docs, fit_toxicity(docs, table(spark, folder, "labels")), score)
    return scored.where(F.col(score) < TOXIC_FROM).drop(score)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them; n_chars follows the text."""
    cleaned = without_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("n_dropped")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their SentencePiece ids in piece_ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each run writes to a new folder below the shared one."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    out = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
