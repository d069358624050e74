"""Consumer-group positions from the commit log, and what they mean for readers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import checked_broadcast
from quayside.operators.nearest import with_best_mark
from quayside.sources import files

_PART_KEY = ["group_id", "topic", "partition"]
_HOUR = 3_600_000_000  # microseconds


def saved_positions(commits: DataFrame) -> DataFrame:
    """Each (group_id, topic, partition)'s saved position: the committed_offset of its
    latest commit by committed_at, ties going to the larger offset.

    A later reset to a lower offset wins over earlier higher commits. The max of a
    (time, offset) struct is one partial aggregate, so a partition with a great many
    commits is combined map-side and never gathered in one task.
    """
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    return commits.groupBy(*_PART_KEY).agg(latest).select(
        *_PART_KEY, F.col("_latest.committed_offset").alias("committed_offset"), F.col("_latest.committed_at").alias("committed_at")
    )


def position_resets(commits: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Commits whose offset is lower than that of the commit just before them.

    Commits equal in all five columns count once; order within a partition is
    committed_at, then committed_offset. To keep a partition with most of the log's
    commits from landing in one task, the predecessor is found within time buckets
    first, and each bucket's first commit takes the last commit of the nearest earlier
    bucket from a per-bucket summary.
    """
    distinct = commits.select(*_PART_KEY, "committed_offset", "committed_at").dropDuplicates()
    bucketed = distinct.withColumn("_bucket", F.window("committed_at", bucket).start)
    order = Window.partitionBy(*_PART_KEY, "_bucket").orderBy("committed_at", "committed_offset")
    within = bucketed.withColumn("previous_offset", F.lag("committed_offset").over(order))

    last_per_bucket = bucketed.groupBy(*_PART_KEY, "_bucket").agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("_last")
    )
    prev_order = Window.partitionBy(*_PART_KEY).orderBy("_bucket")
    carried = last_per_bucket.select(*_PART_KEY, "_bucket", F.lag("_last").over(prev_order).alias("_carried"))
    joined = within.join(carried, [*_PART_KEY, "_bucket"], "left")
    prev = F.coalesce(F.col("previous_offset"), F.col("_carried"))
    return joined.where(F.col("committed_offset") < prev).select(
        *_PART_KEY,
        "committed_at",
        prev.alias("previous_offset"),
        "committed_offset",
        (prev - F.col("committed_offset")).alias("reread"),
    )


def snapshot_positions(spark: SparkSession, positions: DataFrame, folder: str,
                       columns: tuple[str, ...] = ("topic", "partition", "committed_offset")) -> DataFrame:
    """A fixed copy of start positions for a stream, kept in the job's folder.

    The static side of a stream-static join is evaluated again for every micro-batch; a
    stream that commits to the log its positions come from would otherwise see its own
    commits and skip rows. The copy is written once per checkpoint folder and read back
    on every restart, so all batches of a run filter against the same positions.
    """
    cols = positions.select(*columns)
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        cols.write.mode("overwrite").parquet(folder)
    return spark.read.schema(cols.schema).parquet(folder)


def starting_offsets(positions: DataFrame, partitions: dict[str, int]) -> str:
    """Positions as the text of Kafka's startingOffsets option, which must name every
    partition: those without a position start at the earliest offset (-2). One row per
    partition of the given topics is read to the driver."""
    offsets = {topic: {str(p): -2 for p in range(count)} for topic, count in partitions.items()}
    for r in positions.where(F.col("topic").isin(list(partitions))).collect():
        offsets[r.topic][str(r.partition)] = r.committed_offset
    return json.dumps(offsets)


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position (columns topic, partition,
    committed_offset); partitions without one are read from the earliest offset.

    positions has one row per topic partition, so it is broadcast after a size check;
    a streaming messages side keeps its plan streaming (stream-static join), and then
    positions should be a snapshot (see snapshot_positions).
    """
    pos = checked_broadcast(positions.select("topic", "partition", F.col("committed_offset").alias("_start")))
    joined = messages.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")


def unread_counts(messages: DataFrame, readers: DataFrame) -> DataFrame:
    """readers with lag, the distinct offsets of their partition at or after their start.

    readers has topic, partition, start (null: the earliest offset) and columns of its own. A
    message is counted once, however many readers have yet to read it: offsets are counted
    between the successive starts of a partition, and each reader adds up the counts from its
    own start on. So what is shuffled is the ids of the backlog, once.
    """
    start = F.coalesce("start", F.lit(-1).cast("long"))
    steps = checked_broadcast(readers.groupBy("topic", "partition").agg(F.array_sort(F.collect_set(start)).alias("_starts")))
    passed = lambda offset: F.size(F.filter("_starts", lambda s: s <= offset))
    unread = messages.select("topic", "partition", "offset").join(steps, ["topic", "partition"])
    unread = unread.select("topic", "partition", "offset", passed(F.col("offset")).alias("_step")).where("_step > 0").dropDuplicates()
    counts = unread.groupBy("topic", "partition", "_step").agg(F.count(F.lit(1)).alias("_unread"))
    placed = readers.join(steps, ["topic", "partition"]).withColumn("_from", passed(start)).drop("_starts")
    both = placed.join(counts, ["topic", "partition"], "left")
    lag = F.coalesce(F.sum(F.when(F.col("_step") >= F.col("_from"), F.col("_unread"))), F.lit(0)).cast("long")
    return both.groupBy(*readers.columns).agg(lag.alias("lag"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition) with a saved position: committed_offset,
    end_offset (one past the largest offset in the log, null if none) and lag, the
    number of distinct offsets in the log at or after the saved position."""
    saved = saved_positions(commits).select(*_PART_KEY, F.col("committed_offset").alias("start"))
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return unread_counts(messages, saved).join(ends, ["topic", "partition"], "left").select(
        *_PART_KEY, F.col("start").alias("committed_offset"), "end_offset", "lag"
    )


def next_positions(group: str, read: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Positions a group commits after handling the rows in read: one past the largest
    offset read per partition, or the old saved position where nothing was read."""
    got = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
    if saved is None:
        return got.select(F.lit(group).alias("group_id"), "topic", "partition", F.col("_next").alias("committed_offset"))
    old = saved.select("topic", "partition", F.col("committed_offset").alias("_old"))
    both = old.join(got, ["topic", "partition"], "full")
    return both.select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        F.coalesce(F.greatest("_next", "_old"), "_next", "_old").alias("committed_offset"),
    )


def commits_for_group(commits: DataFrame, group: str, topics: list[str]) -> DataFrame:
    return commits.where((F.col("group_id") == group) & F.col("topic").isin(topics))


def message_read_times(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """For every message and group with commits on its partition: where the group stood when the
    message arrived (position), and when it had read it (read_at), each null without a commit.

    position is the latest commit's at or before the message's time, of equally late ones the
    largest; read_at is the first time any commit lay beyond the message. Copies of a message
    count once.
    """
    groups = checked_broadcast(commits.select(*_PART_KEY).distinct())
    unique = messages.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    rows = unique.join(groups, ["topic", "partition"])
    stands = commits.select(*_PART_KEY, F.unix_micros("committed_at").alias("at"), F.struct("committed_at", "committed_offset").alias("mark"))
    placed = with_best_mark(rows.withColumn("at", F.unix_micros("timestamp")), stands, _PART_KEY, _HOUR)
    placed = placed.withColumn("position", F.col("mark.committed_offset")).drop("mark")
    passed = commits.select(*_PART_KEY, F.col("committed_offset").alias("at"), F.col("committed_at").alias("mark"))
    read = with_best_mark(placed.withColumn("at", F.col("offset") + 1), passed, _PART_KEY, 100_000, F.min, after=True)
    return read.select(*_PART_KEY, "offset", "timestamp", "position", F.col("mark").alias("read_at"))


def catch_up_forecast(commits: DataFrame, messages: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Per group and partition with a commit: the backlog, how fast the group reads and the
    partition grows, and when the group will have caught up.

    The rates, in offsets per second, are slopes of least-squares lines through the commits and
    through the messages from `since` on; null without two different times. state is
    'caught_up', 'unknown' (no rate), 'catching_up' or 'growing'; seconds_left is null in the
    second and the last.
    """
    recent = lambda rows, time: rows if since is None else rows.where(F.col(time) >= F.lit(since))

    def rate(rows: DataFrame, keys: list[str], offset: str, time: str, name: str) -> DataFrame:
        seconds = F.unix_micros(time) / 1e6
        slope = F.when(F.min(time) < F.max(time), F.regr_slope(F.col(offset).cast("double"), seconds))
        return rows.groupBy(*keys).agg(slope.alias(name))

    unique = recent(messages, "timestamp").groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    arrivals = rate(unique, ["topic", "partition"], "offset", "timestamp", "arrival_rate")
    distinct = recent(commits, "committed_at").select(*_PART_KEY, "committed_offset", "committed_at").distinct()
    reads = rate(distinct, _PART_KEY, "committed_offset", "committed_at", "read_rate")
    both = consumer_lag(commits, messages).join(reads, _PART_KEY, "left").join(arrivals, ["topic", "partition"], "left")
    gain = F.col("read_rate") - F.col("arrival_rate")
    state = F.when(F.col("lag") == 0, "caught_up").when(gain.isNull(), "unknown").when(gain > 0, "catching_up").otherwise("growing")
    left = F.when(F.col("lag") == 0, 0.0).when(gain > 0, F.col("lag") / gain)
    return both.select(*_PART_KEY, "lag", "read_rate", "arrival_rate", state.alias("state"), left.alias("seconds_left"))
