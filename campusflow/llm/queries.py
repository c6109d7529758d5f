"""The operators of this package, each applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.benchmark_leaks import leaks
from campusflow.llm.graph import saved
from campusflow.llm.language_model import difference_scores
from campusflow.llm.languages import fit_languages, languages
from campusflow.llm.line_templates import without_recurring_lines
from campusflow.llm.near_text import near_duplicates
from campusflow.llm.near_vectors import near_vectors
from campusflow.llm.pieces import decode_pieces, encode_pieces
from campusflow.llm.ranked_search import ranked_search
from campusflow.llm.shards import sharded
from campusflow.llm.token_counts import token_counts
from campusflow.llm.toxicity import fit_toxicity, toxicity_scores
from campusflow.llm.web_archives import archive_records, page_id, read_records, split_archives, write_archives
from campusflow.sources.sinks import scratch_folder

#: Scores from which a text counts as toxic.
TOXIC_FROM = 0.3
#: Document ids that a broadcast may hold: some 200 MB.
HELD_IDS = 10_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of all documents, which no classifier learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~held_out()), table(spark, folder, "labels").where(~held_out()))
    scored = toxicity_scores(docs, model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return without_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The test items that documents hold, one row for each document and item."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the mixture of sources of the whole."""
    docs = table(spark, folder, "documents").select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))
    return sharded(docs, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = decode_pieces(encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model), model)
    same = F.col("decoded").eqNullSafe(F.replace("text", F.lit("▁"), F.lit(" ")))
    return docs.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("restored"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    found = languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles those labelled as good, by cross-entropy difference."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("in_target")).distinct()
    # Texts are read several times: few ids go to them, with many the join is made once and written.
    marked = docs.join(F.broadcast(good), "doc_id", "left") if good.count() <= HELD_IDS else saved(docs.join(good, "doc_id", "left"))
    return difference_scores(marked)


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each item of the benchmark best."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives below the session's shared folder, and what those archives hold."""
    out = scratch_folder(spark)
    write_archives(archive_records(table(spark, folder, "pages")), f"{out}/streams")
    records = read_records(split_archives(spark, f"{out}/streams", f"{out}/archives"))
    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))
