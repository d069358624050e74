"""Jobs that watch the topics: silent periods, frequent tokens, and whether requests arrived.

Each streams the log into small summaries, which answer later questions without reading the log
again. A batch only adds its own summaries and replaces them when it runs again, so late
messages and any order of batches give the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import decode_utf8, split_literal
from quayside.operators import audits
from quayside.operators import requests as req
from quayside.operators.nearest import with_best_mark
from quayside.plans.common import dump_log, messages, work
from quayside.plans.ingest import FIXED_TOPIC
from quayside.sources import files
from quayside.sources.tables import RecordTable
from quayside.sources.topics import TopicLog
from quayside.streaming.delivery import run_batches, run_id_of

SLOT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
    ]
)


def silent_periods(spark: SparkSession, data_dir: str, limit_seconds: float = 300, root: str | None = None,
                   source: TopicLog | None = None, topics: list[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The times at which a topic received nothing for longer than the limit.

    A run with the root folder of an earlier one adds what has arrived since.
    """
    root = root or work(spark, "silent-periods")
    checkpoint = f"{root}/checkpoints/slots-{limit_seconds}"
    slots = RecordTable("activity", f"slots-{limit_seconds}", root=f"{root}/tables", schema=SLOT)

    def store(batch: DataFrame, batch_id: int) -> None:
        slots.append(audits.active_slots(batch, limit_seconds), run_id=run_id_of(checkpoint), batch_id=batch_id)

    run_batches((source or dump_log(data_dir)).read_stream(spark, topics, max_files_per_trigger), store, checkpoint)
    return audits.silences(slots.read(spark), limit_seconds)


def summarise_tokens(rows: DataFrame, folder: str) -> None:
    """Store a summary of the comma-separated tokens of each topic and hour, in folders by hour."""
    one = rows.select("topic", "partition", "offset", "timestamp", "value")
    tokens = audits.distinct_messages(one).select(
        "topic",
        F.floor(F.unix_micros("timestamp") / 3_600_000_000).alias("hour"),
        F.explode(split_literal(decode_utf8("value"), ",")).alias("token"),
    )
    audits.token_summaries(tokens, ["topic", "hour"]).write.mode("overwrite").partitionBy("hour").parquet(folder)


def frequent_tokens(spark: SparkSession, data_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
                    root: str | None = None) -> DataFrame:
    """The tokens that make up a hundredth of a topic's tokens in a period of whole hours.

    The log is summarised once for each root folder; every period is answered from the summaries.
    """
    root = root or work(spark, "frequent-tokens")
    if not files.exists(spark, f"{root}/token-hours/_SUCCESS"):
        summarise_tokens(messages(spark, data_dir), f"{root}/token-hours")
    hours = spark.read.parquet(f"{root}/token-hours")
    for time, holds in ((start, lambda h: F.col("hour") >= h), (end, lambda h: F.col("hour") < h)):
        if time is not None:
            hours = hours.where(holds(int(time.timestamp() // 3600)))
    return audits.frequent_tokens(hours)


def accepted_requests(fixed: DataFrame, routed: DataFrame, topic: str = FIXED_TOPIC) -> DataFrame:
    """The requests of both endpoints that are published, with their endpoint, topic and value."""
    of = lambda messages, endpoint: messages.select(F.lit(endpoint).alias("endpoint"), "request_id", "topic", "value", "received_at")
    sent = req.fixed_messages(req.extract_fields(fixed, req.FIXED_FIELDS), topic)
    return of(sent, "fixed").unionByName(of(req.routed_messages(req.extract_routed(routed)), "routed"))


def publish_events(requests: DataFrame, sent: DataFrame) -> DataFrame:
    """What a confirmation needs of accepted requests (endpoint, request_id, topic, value,
    received_at) and of messages: topic, a digest of the value, and the time."""
    digest = lambda value: F.sha2(value, 256).alias("digest")
    asked = requests.select("endpoint", "request_id", "topic", digest(F.encode("value", "UTF-8")), F.col("received_at").alias("time"))
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("endpoint", "string"), ("request_id", "long"))]
    return asked.unionByName(sent.where("value is not null").select(*none, "topic", digest(F.col("value")), F.col("timestamp").alias("time")))


def confirm(events: DataFrame, wait_seconds: int) -> DataFrame:
    """Each request of publish_events with the time of the first message that has its topic and
    value and came at most `wait_seconds` after it; null when none did."""
    timed = events.withColumn("at", F.unix_micros("time"))
    asked = timed.where("request_id is not null")
    sent = timed.where("request_id is null").withColumn("mark", F.col("at"))
    rows = with_best_mark(asked, sent, ["topic", "digest"], wait_seconds * 1_000_000, F.min, after=True)
    in_time = F.when(F.col("mark") <= F.col("at") + wait_seconds * 1_000_000, F.timestamp_micros("mark"))
    return rows.select("endpoint", "request_id", "topic", F.col("time").alias("received_at"), in_time.alias("confirmed_at"))


def confirm_publishes(spark: SparkSession, requests: DataFrame, sent: DataFrame, root: str, wait_seconds: int = 600,
                      until: dt.datetime | None = None) -> DataFrame:
    """Stream accepted requests and the messages of the log, and report for every request when
    its message came, or that none did within the wait.

    Each batch stores its events by hour and reports the hours that they can change anew, so a
    message that arrives late, or before its request, still counts, and a batch costs the hours
    it touches. With `until`, the time up to which the log is complete, requests that still wait
    for their message then are left out; a later run reports them. Runs with the same root folder go on
    where the last one stopped.
    """
    checkpoint, hours_of_wait = f"{root}/checkpoints/confirmations", -(-wait_seconds // 3600)
    kept, reported = f"{root}/events", f"{root}/reports"

    def replace(rows: DataFrame, folders: list[str], path: str) -> None:
        rows.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)

    def report(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_micros("time") / 3_600_000_000).alias("hour")
        replace(batch.select("*", hour, F.lit(f"{run_id_of(checkpoint)}-{batch_id}").alias("batch")), ["hour", "batch"], kept)
        events = spark.read.parquet(kept)
        added = events.where(F.col("batch") == f"{run_id_of(checkpoint)}-{batch_id}").select("hour", F.col("request_id").isNull().alias("sent"))
        # At most a row for each hour that the batch touches is read to the driver.
        touched = {r.hour - back for r in added.distinct().collect() for back in range(hours_of_wait + 1 if r.sent else 1)}
        needed = {h + later for h in touched for later in range(hours_of_wait + 1)}
        rows = confirm(events.where(F.col("hour").isin(sorted(needed))), wait_seconds)
        rows = rows.withColumn("hour", F.floor(F.unix_micros("received_at") / 3_600_000_000))
        replace(rows.where(F.col("hour").isin(sorted(touched))), ["hour"], reported)

    run_batches(publish_events(requests, sent), report, checkpoint)
    rows = spark.read.parquet(reported).drop("hour")
    if until is None:
        return rows
    return rows.where(F.col("confirmed_at").isNotNull() | (F.unix_micros("received_at") + wait_seconds * 1_000_000 < F.unix_micros(F.lit(until))))
