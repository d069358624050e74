"""Batch reports and transforms over the input tables; each reads only what it needs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import utf8_status
from quayside.operators import audits, positions
from quayside.operators import requests as req
from quayside.operators.dead_letters import DEFAULT_ERROR_TOPIC, format_dead_letters, parse_dead_letters
from quayside.operators.records import (
    conform_schema,
    message_values,
    rejected_messages,
    split_tokens,
    stamp_ingest_time,
    tag_user,
    to_records,
)
from quayside.plans.common import messages, record_table, work
from quayside.sources.schemas import RECORD_COLUMNS
from quayside.sources.tables import read_input

SPLIT_TOPIC = "my_topic"
DEAD_LETTER_SOURCE = "topic_name"


# ---- message transforms ------------------------------------------------------------


def message_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value as text with its status; the key is dropped."""
    return message_values(messages(spark, data_dir)).select("topic", "partition", "offset", "text", "status")


def comma_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated token of every decodable message, with its position."""
    decoded = message_values(messages(spark, data_dir)).where(F.col("status") == "ok")
    return split_tokens(decoded, "text", ",").select("topic", "partition", "offset", F.col("pos").cast("int"), "token")


def stamp_ingest_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record time text of every message, clocked by its timestamp."""
    return stamp_ingest_time(messages(spark, data_dir)).select("topic", "partition", "offset", "create_date")


def tag_user_report(spark: SparkSession, data_dir: str, user: str = "api") -> DataFrame:
    """The writer tag on every message."""
    return tag_user(messages(spark, data_dir), user).select("topic", "partition", "offset", "create_user")


def unsplit_records(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC) -> DataFrame:
    """One record per message of the topic, with lineage; null values kept as null."""
    return to_records(messages(spark, data_dir, [topic]), split=False)


def conform_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsplit records of my_topic, with extra columns in any order, conformed to the
    three record columns."""
    shuffled = unsplit_records(spark, data_dir).select("offset", "raw_data", "topic", "create_user", "partition", "create_date")
    return conform_schema(shuffled)


def dead_letter_format_report(spark: SparkSession, data_dir: str, source_topic: str = DEAD_LETTER_SOURCE,
                              error_topic: str = DEFAULT_ERROR_TOPIC) -> DataFrame:
    """Dead-letter text of every split record of the source topic."""
    records = to_records(messages(spark, data_dir, [source_topic]), split=True)
    return format_dead_letters(records, source_topic, error_topic)


def dead_letter_parse_report(spark: SparkSession, data_dir: str, error_topic: str = DEFAULT_ERROR_TOPIC) -> DataFrame:
    """Dead letters of the error topic split into source topic and raw data."""
    return parse_dead_letters(messages(spark, data_dir, [error_topic]))


def message_rejects_report(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Messages the split jobs cannot store (null or undecodable), with the reason.

    Also written to a quarantine folder, as the split jobs do for each batch.
    """
    topics = topics or [SPLIT_TOPIC, DEAD_LETTER_SOURCE]
    out = rejected_messages(messages(spark, data_dir, topics), reject_null=True).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    )
    path = f"{work(spark, 'message-rejects')}/quarantine"
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---- log reports ---------------------------------------------------------------------


def redelivered_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.redelivered_messages(messages(spark, data_dir))


def topic_partition_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.topic_partition_volume(messages(spark, data_dir))


def hourly_topic_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, deliveries and bytes per topic and UTC hour of message time."""
    return audits.hourly_topic_volume(messages(spark, data_dir))


def replay_time_window_report(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC,
                              start: datetime = datetime(2026, 3, 4, tzinfo=timezone.utc),
                              end: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc)) -> DataFrame:
    """Unsplit records of every row whose offset lies between the first offsets at or
    after start and at or after end of its partition; late rows in that range are kept."""
    msgs = messages(spark, data_dir, [topic])
    ranges = audits.time_window_offsets(msgs, start, end)
    records = to_records(audits.within_offsets(msgs, ranges), split=False)
    return records.select("partition", "offset", *RECORD_COLUMNS)


# ---- positions -----------------------------------------------------------------------


def saved_positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.saved_positions(read_input(spark, data_dir, "group_offsets"))


def position_resets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.position_resets(read_input(spark, data_dir, "group_offsets"))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.consumer_lag(read_input(spark, data_dir, "group_offsets"), messages(spark, data_dir))


# ---- the record table ------------------------------------------------------------------


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_records")


def table_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored record table read back with its declared schema."""
    return stored_records(spark, data_dir).select(RECORD_COLUMNS)


def stored_daily_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stored_daily_counts(stored_records(spark, data_dir))


def stored_records_dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows with their copy counts, written as the deduplicated table."""
    out = audits.dedupe_records(stored_records(spark, data_dir))
    path = f"{work(spark, 'dedupe')}/stored_records_dedupe"
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def resplit_stored_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsplit stored records as one record per comma token, appended to a split table."""
    records = split_tokens(stored_records(spark, data_dir), "raw_data", ",")
    out = records.select("create_date", "create_user", F.col("token").alias("raw_data"))
    table = record_table(work(spark, "resplit"), "my_keyspace", "table_1")
    table.append(out)
    return table.read(spark)


def missing_records_audit_report(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC) -> DataFrame:
    """Split records of the topic (each message once) that the stored table lacks."""
    expected = to_records(audits.distinct_messages(messages(spark, data_dir, [topic])), split=True)
    return audits.missing_records(expected, stored_records(spark, data_dir)).select(
        "create_date", "raw_data", "expected", "stored", "missing"
    )


def batch_preview_report(spark: SparkSession, data_dir: str, n: int = 20, topic: str = SPLIT_TOPIC) -> DataFrame:
    """The first n unsplit records of the topic by message time, partition and offset.

    A top-n over the storable messages (no full sort), then the record conversion, so
    the preview has n rows whenever the batch has that many records.
    """
    storable = messages(spark, data_dir, [topic]).where(utf8_status("value") != "invalid_utf8")
    first = storable.orderBy("timestamp", "partition", "offset").limit(n)
    return to_records(first, split=False).select(RECORD_COLUMNS)


# ---- operations reports --------------------------------------------------------------


def unrouted_topics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics in the log that no route stores, with their message volume and time range."""
    return audits.unrouted_topics(messages(spark, data_dir), read_input(spark, data_dir, "topic_routes"))


def dead_letter_backlog_report(spark: SparkSession, data_dir: str, error_topic: str = DEFAULT_ERROR_TOPIC,
                               group: str = "dead-letter-reprocess") -> DataFrame:
    """Dead letters per source topic that the reprocessing group has yet to read, to plan replays."""
    commits = positions.commits_for_group(read_input(spark, data_dir, "group_offsets"), group, [error_topic])
    waiting = positions.from_positions(messages(spark, data_dir, [error_topic]), positions.saved_positions(commits))
    return audits.dead_letter_backlog(parse_dead_letters(waiting))


def route_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog of each route's consumer group on the route's topic."""
    saved = positions.saved_positions(read_input(spark, data_dir, "group_offsets"))
    return audits.route_lag(messages(spark, data_dir), read_input(spark, data_dir, "topic_routes"), saved)


def quarantine_summary_report(spark: SparkSession, data_dir: str, fixed_topic: str = "topic_name") -> DataFrame:
    """What the ingest path quarantines instead of storing, per source log, topic and reason.

    fixed_requests: rejected fixed-endpoint requests, under the one topic they were meant
    for. routed_requests: rejected routed requests; a rejected request names no topic
    that could be published to, so topic is null. topic_messages: messages of routed
    topics rejected by their routes (see audits.message_quarantine_counts).
    """
    fixed = req.rejects(req.extract_fields(read_input(spark, data_dir, "fixed_requests"), req.FIXED_FIELDS))
    routed = req.rejects(req.extract_routed(read_input(spark, data_dir, "routed_requests")))
    routes = read_input(spark, data_dir, "topic_routes")
    parts = [
        ("fixed_requests", audits.request_quarantine_counts(fixed, fixed_topic)),
        ("routed_requests", audits.request_quarantine_counts(routed, None)),
        ("topic_messages", audits.message_quarantine_counts(messages(spark, data_dir), routes)),
    ]
    cols = ["topic", "reason", "rows", "distinct_items", "first_time", "last_time"]
    out = [df.select(F.lit(name).alias("source"), *cols) for name, df in parts]
    return out[0].unionByName(out[1]).unionByName(out[2])


def offset_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset ranges missing from each topic partition: what was lost, and when."""
    return audits.offset_gaps(messages(spark, data_dir))


def message_read_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group stood when a message arrived, and when it had read it."""
    return positions.message_read_times(messages(spark, data_dir), read_input(spark, data_dir, "group_offsets"))


def catch_up_forecast_report(spark: SparkSession, data_dir: str, since: datetime | None = None) -> DataFrame:
    """When each consumer group will have read its backlog, or that the backlog grows."""
    return positions.catch_up_forecast(read_input(spark, data_dir, "group_offsets"), messages(spark, data_dir), since)
