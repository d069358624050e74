"""Reports over the message log and the stored record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import utf8_status
from quayside.operators.joins import checked_broadcast
from quayside.operators.nearest import with_best_mark
from quayside.operators.positions import unread_counts

_MESSAGE_ID = ["topic", "partition", "offset"]


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages that occur in two or more rows, with copies, the number of rows."""
    counted = messages.groupBy(*_MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def topic_partition_volume(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct messages, deliveries, null and undecodable values,
    value bytes over distinct messages, offset range and time range.

    Values are reduced to their length and status before anything moves, so the shuffle
    carries a few numbers per message, never the payload. Copies of a message are
    identical, so the first aggregate collapses them map-side; the second runs over one
    row per message with partial aggregation.
    """
    status = utf8_status("value")
    slim = messages.select(
        *_MESSAGE_ID,
        "timestamp",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
        (status == "null").alias("_null"),
        (status == "invalid_utf8").alias("_invalid"),
    )
    per_message = slim.groupBy(*_MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("_bytes").alias("_bytes"),
        F.max("_null").alias("_null"),
        F.max("_invalid").alias("_invalid"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_message.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("long").alias("deliveries"),
        F.count(F.when(F.col("_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("_invalid"), 1)).alias("invalid_values"),
        F.sum("_bytes").cast("long").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )


def hourly_topic_volume(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per topic and tumbling window of message time (UTC, aligned to the epoch):
    distinct messages, deliveries, and value bytes over distinct messages.

    As in topic_partition_volume, values are reduced to their byte length before the
    first aggregate, which collapses copies of a message map-side; the windowed count
    then runs over one slim row per message.
    """
    slim = messages.select(*_MESSAGE_ID, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
    per_message = slim.groupBy(*_MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_bytes").alias("_bytes"), F.min("timestamp").alias("_time")
    )
    return per_message.groupBy("topic", F.window("_time", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("long").alias("deliveries"),
        F.sum("_bytes").cast("long").alias("value_bytes"),
    )


def message_sizes(messages: DataFrame) -> DataFrame:
    """The id, time and value length of each delivered message, without its payload."""
    return messages.select(*_MESSAGE_ID, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("value_bytes"))


def hourly_volume_of_sizes(sizes: DataFrame, width: str = "1 hour") -> DataFrame:
    """Distinct messages and value bytes per topic and window of message time.

    Copies of a message count once, whichever batches delivered them.
    """
    unique = sizes.groupBy(*_MESSAGE_ID).agg(F.min("timestamp").alias("_time"), F.max("value_bytes").alias("_bytes"))
    return unique.groupBy("topic", F.window("_time", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_bytes").cast("long").alias("value_bytes")
    )


def stored_daily_counts(records: DataFrame) -> DataFrame:
    """Rows and empty rows per (ingest_day, create_user); ingest_day is the first ten
    characters of create_date, null when it is null or shorter."""
    day = F.when(F.length("create_date") >= 10, F.substring("create_date", 1, 10))
    empty = F.col("raw_data").isNull() | (F.col("raw_data") == "")
    return records.groupBy(day.alias("ingest_day"), "create_user").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(empty, 1)).alias("empty_rows")
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct record with copies, the number of equal rows (nulls equal)."""
    return records.groupBy("create_date", "create_user", "raw_data").agg(F.count(F.lit(1)).alias("copies"))


def missing_records(expected: DataFrame, stored: DataFrame, user: str = "api") -> DataFrame:
    """(create_date, raw_data) pairs expected more often than stored by writer user.

    Both sides are counted per pair before the join, so the join sees one row per pair.
    """
    want = expected.groupBy("create_date", "raw_data").agg(F.count(F.lit(1)).alias("expected"))
    have = (
        stored.where(F.col("create_user") == user)
        .groupBy("create_date", "raw_data")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    joined = want.join(have, ["create_date", "raw_data"], "left").withColumn("stored", F.coalesce("stored", F.lit(0)).cast("long"))
    return joined.withColumn("missing", F.col("expected") - F.col("stored")).where(F.col("missing") > 0)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any is kept.

    Repeated ids are found from the id columns alone, and only their rows are deduplicated,
    so the payloads of all other messages stay where they are read.
    """
    repeated = checked_broadcast(redelivered_messages(messages).select(*_MESSAGE_ID))
    copies = messages.join(repeated, _MESSAGE_ID, "left_semi").dropDuplicates(_MESSAGE_ID)
    return messages.join(repeated, _MESSAGE_ID, "left_anti").unionByName(copies)


def missing_rows(missing: DataFrame, user: str = "api", block: int = 10_000) -> DataFrame:
    """The records to add for missing_records: each pair as often as it is missing.

    The repeats are made in blocks, so that a very frequent pair never needs a long array.
    """
    blocks = missing.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("missing") - 1, F.lit(block).cast("long"))).alias("_from"))
    repeats = F.array_repeat(F.lit(0), F.least(F.lit(block), F.col("missing") - F.col("_from")).cast("int"))
    return blocks.select("create_date", F.lit(user).alias("create_user"), "raw_data", F.explode(repeats)).drop("col")


def payload_field_counts(fields: DataFrame) -> DataFrame:
    """Per (topic, field, type) of payload_fields: the messages that hold it, the topic's
    messages with an object, and the first and last time. Copies of a message count once."""
    each = F.explode(F.concat(F.array(F.lit(None)), F.col("fields")))  # the null stands for the object itself
    rows = fields.dropDuplicates(_MESSAGE_ID).select("topic", "timestamp", each.alias("_f"))
    counts = rows.groupBy("topic", F.col("_f.field").alias("field"), F.col("_f.type").alias("type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    whole = F.max(F.when(F.col("type").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    return counts.withColumn("objects", whole).where(F.col("type").isNotNull()).select(
        "topic", "field", "type", "messages", "objects", "first_time", "last_time"
    )


def time_window_offsets(messages: DataFrame, start, end) -> DataFrame:
    """Per partition of the messages: first, the smallest offset with timestamp >= start
    and stop, the smallest offset with timestamp >= end (null: past the last offset).
    Partitions without a first offset are left out."""
    per_part = messages.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))).alias("_first"),
        F.min(F.when(F.col("timestamp") >= F.lit(end), F.col("offset"))).alias("_stop"),
    )
    return per_part.where(F.col("_first").isNotNull())


def within_offsets(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows with _first <= offset < _stop of their partition (no _stop: no upper end)."""
    joined = messages.join(checked_broadcast(ranges), ["topic", "partition"])
    keep = (F.col("offset") >= F.col("_first")) & (F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
    return joined.where(keep).drop("_first", "_stop")


def routed_topic_volume(messages: DataFrame) -> DataFrame:
    """Per topic: accepted messages, their UTF-8 bytes and first and last arrival."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def unrouted_topics(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Topics of the log that no route stores (exact case), with their volume.

    Their messages are read by nobody's ingest job, so this is data silently not stored.
    """
    routed = checked_broadcast(routes.select("topic").distinct())
    orphan = messages.join(routed, "topic", "left_anti")
    per_message = orphan.groupBy(*_MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return per_message.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("long").alias("deliveries"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )


def dead_letter_backlog(parsed: DataFrame) -> DataFrame:
    """Per source topic of parsed dead letters: how many wait, their bytes of raw data and
    the first and last time one arrived (source_topic null: letters without a colon)."""
    return parsed.groupBy("source_topic").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.sum(F.octet_length("raw_data")).cast("long").alias("raw_bytes"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def route_lag(messages: DataFrame, routes: DataFrame, saved: DataFrame) -> DataFrame:
    """Per route with a consumer group: the topic's partitions in the log, how many the
    group has a saved position for, and its lag, the distinct offsets at or after the
    saved position summed over partitions (a partition without one counts whole, since
    the group would read it from the earliest offset)."""
    grouped = routes.where(F.col("consumer_group").isNotNull()).select("route_name", "topic", "consumer_group")
    start = saved.select(F.col("group_id").alias("consumer_group"), "topic", "partition", F.col("committed_offset").alias("start"))
    partitions = messages.select("topic", "partition").distinct()
    readers = grouped.select("topic", "consumer_group").distinct().join(partitions, "topic")
    lags = unread_counts(messages, readers.join(start, ["consumer_group", "topic", "partition"], "left"))
    totals = lags.groupBy("topic", "consumer_group").agg(
        F.count(F.lit(1)).alias("partitions"), F.count("start").alias("committed_partitions"), F.sum("lag").alias("lag")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("partitions", "committed_partitions", "lag")]
    return grouped.join(totals, ["topic", "consumer_group"], "left").select("route_name", "topic", "consumer_group", *counts)


def message_quarantine_counts(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per (topic, reason): rows and distinct messages of routed topics that the routes'
    ingest jobs quarantine, with the first and last message time.

    Undecodable values are quarantined by every route; null values only when some route
    of the topic splits (direct routes store them as null). The routes are reduced to one
    row per topic and broadcast after a size check; copies of a message are collapsed by
    a partial aggregate on the message id before the per-topic count.
    """
    per_topic = routes.groupBy("topic").agg(F.max(F.col("mode") == "split").alias("_splits"))
    status = utf8_status("value")
    reason = (
        F.when(status == "invalid_utf8", F.lit("invalid_utf8"))
        .when((status == "null") & F.col("_splits"), F.lit("null_value"))
    )
    flagged = (
        messages.select(*_MESSAGE_ID, "timestamp", "value")
        .join(checked_broadcast(per_topic), "topic")
        .select(*_MESSAGE_ID, "timestamp", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    per_message = flagged.groupBy(*_MESSAGE_ID, "reason").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return per_message.groupBy("topic", "reason").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )


def request_quarantine_counts(rejected: DataFrame, topic) -> DataFrame:
    """Per reason: rejected requests (each request id is one item) and their first and
    last arrival; topic is the topic they were meant for (a Column or a name)."""
    t = F.lit(topic) if isinstance(topic, str) or topic is None else topic
    return rejected.groupBy(t.cast("string").alias("topic"), "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_items"),
        F.min("received_at").alias("first_time"),
        F.max("received_at").alias("last_time"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """The runs of offsets that no message of a topic partition has, between two that are there:
    first_missing, last_missing, missing, and the times of the messages on either side."""
    present = messages.groupBy(*_MESSAGE_ID).agg(F.min("timestamp").alias("timestamp"))
    # Each message marks the offset after it, so that the mark before a message is another one's.
    marks = present.select("topic", "partition", (F.col("offset") + 1).alias("at"), F.struct("offset", "timestamp").alias("mark"))
    rows = with_best_mark(present.withColumn("at", F.col("offset")), marks, ["topic", "partition"], 100_000)
    return rows.where(F.col("offset") > F.col("mark.offset") + 1).select(
        "topic",
        "partition",
        (F.col("mark.offset") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("mark.offset") - 1).alias("missing"),
        F.col("mark.timestamp").alias("before_time"),
        F.col("timestamp").alias("after_time"),
    )


def active_slots(messages: DataFrame, seconds: float) -> DataFrame:
    """The first and last message time of each topic in every slot of `seconds`."""
    slot = F.floor(F.unix_micros("timestamp") / F.lit(int(seconds * 1_000_000)))
    return messages.groupBy("topic", slot.alias("slot")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def silences(slots: DataFrame, seconds: float) -> DataFrame:
    """The pauses longer than `seconds` between neighbouring messages of a topic.

    A slot is as long as the pause allowed, so none lies within a slot, and the slots' first and
    last times tell all of them. Slots of several batches, overlapping or not, are merged first.
    """
    merged = slots.groupBy("topic", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("topic").orderBy("slot"))
    pauses = merged.select("topic", before.alias("silent_from"), F.col("first").alias("silent_to"))
    length = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return pauses.where(length > int(seconds * 1_000_000)).withColumn("seconds", length / 1e6)


def token_summaries(tokens: DataFrame, keys: list[str], tracked: int = 10_000) -> DataFrame:
    """Per key the number of tokens and a sketch of the most frequent ones, of limited size."""
    sketch = F.call_function("approx_top_k_accumulate", F.col("token"), F.lit(tracked))
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), sketch.alias("sketch"))


def frequent_tokens(summaries: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """The tokens that make up `share` of a topic's tokens, from its summaries of any period.

    With `tracked` tokens in each sketch a count is off by far less than a thousandth of the
    total, also after merging; the limit applied lies a tenth below `share`, so no token is missed.
    """
    merged = summaries.groupBy("topic").agg(
        F.sum("total").cast("long").alias("total"), F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias("sketch")
    )
    most = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / share)))
    rows = merged.select("topic", "total", F.explode(most).alias("found")).where(F.col("found.count") >= 0.9 * share * F.col("total"))
    return rows.select("topic", F.col("found.item").alias("token"), F.col("found.count").cast("long").alias("count"), "total")
