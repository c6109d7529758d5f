"""Structured Streaming forms of the warehouse jobs.

Each job reads raw topic records as a stream (Kafka, or Parquet files landed
in arrival order), keeps its state in Spark's checkpointed state store or in
replay-safe per-batch output, and writes append-only results.
"""
