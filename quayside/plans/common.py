"""Shared set-up for plans: inputs, the offline topic log, scratch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import new_work_dir
from quayside.sources.tables import RecordTable, read_input
from quayside.sources.topics import TopicLog


def messages(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The message log, optionally only some topics (exact names; pushed to the scan)."""
    df = read_input(spark, data_dir, "topic_messages")
    return df if topics is None else df.where(F.col("topic").isin(topics))


def load_log(spark: SparkSession, data_dir: str, topics: list[str], work: str) -> TopicLog:
    """An offline topic log holding the given topics of the data folder's message log."""
    log = TopicLog(f"{work}/log")
    log.write_messages(messages(spark, data_dir, topics))
    log.ensure_topics(spark, topics)
    return log


def dump_log(data_dir: str) -> TopicLog:
    """The data folder's message log dump as a read-only topic log. A stream over it
    takes the whole dump in one micro-batch, with the topic filter pushed to the scan."""
    return TopicLog(data_dir.rstrip("/"), dump="topic_messages.parquet")


def topic_source(spark: SparkSession, data_dir: str, topics: list[str], work: str, per_partition: bool) -> TopicLog:
    """Where a job reads its topics: the log dump itself, or, when micro-batches must
    follow topic partitions (one partition file per trigger), a topic log loaded from it."""
    return load_log(spark, data_dir, topics, work) if per_partition else dump_log(data_dir)


def work(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def record_table(root: str, keyspace: str, table: str) -> RecordTable:
    return RecordTable(keyspace=keyspace, table=table, root=f"{root}/tables")
