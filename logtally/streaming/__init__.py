"""Structured Streaming jobs.

Sources are streaming DataFrames with the topic consumer's columns: Spark's
Kafka source in production, or a folder of archived topic files. Each job
does its per-batch work in ``foreachBatch`` with sinks that are idempotent
per batch id, and keeps its progress and state in a checkpoint folder on
the shared file system, so a restarted job continues where it stopped.
"""
