"""Streaming ingest jobs and the stream readers they are built from.

Offline, a job streams the data folder's message log dump directly (the topic filter
reaches each micro-batch's scan); when micro-batches must follow topic partitions, it
first loads its topics into a topic log folder with one file per partition (the
stand-in for the brokers). Either way it runs a real Structured Streaming query and
returns what it stored. Unless a caller asks for smaller micro-batches, a run takes
everything available in one trigger.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import create_date_text
from quayside.operators import audits
from quayside.operators import positions as pos
from quayside.operators.dead_letters import DEFAULT_ERROR_TOPIC, parse_dead_letters
from quayside.operators.records import to_records
from quayside.operators.joins import checked_broadcast
from quayside.plans.common import dump_log, load_log, messages, record_table, topic_source, work
from quayside.plans.fanout import dead_letters_to, reprocess_dead_letters, route_fanout_stream, stored_in_routes
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import MESSAGE_REJECT, RECORD_COLUMNS, TOPIC_MESSAGE
from quayside.sources.tables import KeyedTable, RecordTable, read_input
from quayside.sources.topics import TopicLog, header_text
from quayside.streaming.delivery import DEAD_LETTER, DROP, FAIL, BatchWriter, IngestStream, run_batches, run_id_of

log = logging.getLogger("quayside.jobs")

SPLIT_TOPIC = "my_topic"
SPLIT_GROUP = "topic"
DEAD_LETTER_TOPIC = "topic_name"
DEAD_LETTER_GROUP = "spark-streaming-consumer"
DEAD_LETTER_REPROCESS_GROUP = "dead-letter-reprocess"

MESSAGE_ROWS = TOPIC_MESSAGE


def _quarantine(root: str) -> RecordTable:
    return RecordTable("quarantine", "messages", root=f"{root}/tables", schema=MESSAGE_REJECT)


def _message_table(root: str, name: str, schema: T.StructType = MESSAGE_ROWS) -> RecordTable:
    return RecordTable("streams", name, root=f"{root}/tables", schema=schema)


# ---- the three ingest jobs -----------------------------------------------------------


def split_job(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC, group: str = SPLIT_GROUP,
              on_error: str = DROP, write: BatchWriter | None = None, max_files_per_trigger: int | None = None,
              root: str | None = None, table: RecordTable | None = None, resume_from_commits: bool = False,
              source: TopicLog | None = None, max_offsets_per_trigger: int | None = None,
              deduplicate: bool = False) -> tuple[IngestStream, RecordTable]:
    """The split job over a topic under a consumer group: one record per comma token,
    stored in my_keyspace.table_1 every 5 seconds, a failed batch dropped, positions saved
    after each handled batch. A restart resumes from the checkpoint; a first run starts at
    the earliest offset, or, with resume_from_commits, at the group's latest positions in
    the data folder's commit log and the job's own. The topic is read from source, such as
    a Kafka cluster, when one is given. With deduplicate a message is stored once, however
    often and late it is delivered."""
    root = root or work(spark, "split-job")
    log = source or topic_source(spark, data_dir, [topic], root, per_partition=bool(max_files_per_trigger))
    table = table or record_table(root, "my_keyspace", "table_1")
    commits = CommitLog(f"{root}/commits", base=f"{data_dir.rstrip('/')}/group_offsets.parquet" if resume_from_commits else None)
    start = None
    if resume_from_commits:
        start = pos.saved_positions(pos.commits_for_group(commits.read(spark), group, [topic]))
    job = IngestStream(
        source=log, topics=[topic], table=table, checkpoint=f"{root}/checkpoints/{group}", split=True,
        on_error=on_error, group=group, commits=commits, quarantine=_quarantine(root), interval_seconds=5,
        write=write, max_files_per_trigger=max_files_per_trigger, start_positions=start,
        max_offsets_per_trigger=max_offsets_per_trigger, deduplicate=deduplicate,
    )
    return job, table


def deduplicated_stream_job(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC, root: str | None = None,
                            source: TopicLog | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The split job with every message stored once: the stream remembers the ids it has seen,
    across batches and restarts, and the table is only ever appended to."""
    job, table = split_job(spark, data_dir, topic, root=root, source=source, max_files_per_trigger=max_files_per_trigger,
                           deduplicate=True)
    job.run(spark)
    return table.read(spark)


def split_stream_job(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC) -> DataFrame:
    """Stream a topic under group 'topic' (first run: no saved position) into the split
    table, one record per comma-separated token, dropping batches whose write fails."""
    job, table = split_job(spark, data_dir, topic)
    job.run(spark)
    return table.read(spark)


def direct_job(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
               start: str | dict[tuple[str, int], int] = "earliest", write: BatchWriter | None = None,
               max_files_per_trigger: int | None = None, root: str | None = None,
               table: RecordTable | None = None, source: TopicLog | None = None,
               max_offsets_per_trigger: int | None = None, checkpoint: str | None = None) -> tuple[IngestStream, RecordTable]:
    """The direct job: topics without a consumer group from given starting offsets, one
    unsplit record per message into my_keyspace.tabel_name every 10 seconds, failed
    batches dropped.

    start is 'earliest' or {(topic, partition): first offset}; unlisted partitions start
    at the earliest offset. No position is saved and every job has a fresh checkpoint, also
    in a root folder in use, so each starts where its parameters say; to go on with a stopped
    job, run it again or pass its checkpoint. The topics are read from source, such as
    a Kafka cluster, when one is given.
    """
    topics = topics or [SPLIT_TOPIC]
    root = root or work(spark, "direct-job")
    log = source or topic_source(spark, data_dir, topics, root, per_partition=bool(max_files_per_trigger))
    table = table or record_table(root, "my_keyspace", "tabel_name")
    job = IngestStream(
        source=log, topics=topics, table=table, checkpoint=checkpoint or f"{root}/checkpoints/direct-{uuid.uuid4().hex[:12]}", split=False,
        on_error=DROP, group=None, quarantine=_quarantine(root), interval_seconds=10, write=write,
        max_files_per_trigger=max_files_per_trigger, start_positions=start_table(spark, start),
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
    return job, table


def start_table(spark: SparkSession, start: str | dict[tuple[str, int], int]) -> DataFrame | None:
    """Starting offsets as a (topic, partition, committed_offset) table, None for earliest."""
    if start == "earliest" or not start:
        return None
    if isinstance(start, str):
        raise ValueError("start is 'earliest' or a mapping of (topic, partition) to an offset")
    rows = [(t, int(p), int(o)) for (t, p), o in start.items()]
    return spark.createDataFrame(rows, "topic string, partition int, committed_offset long")


def direct_stream_job(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
                      start: str | dict[tuple[str, int], int] = "earliest", root: str | None = None) -> DataFrame:
    """Stream topics without a consumer group and store one unsplit record per message."""
    job, table = direct_job(spark, data_dir, topics, start, root=root)
    job.run(spark)
    return table.read(spark)


def dead_letter_job(spark: SparkSession, data_dir: str, topic: str = DEAD_LETTER_TOPIC,
                    group: str = DEAD_LETTER_GROUP, error_topic: str = DEFAULT_ERROR_TOPIC,
                    write: BatchWriter | None = None, max_files_per_trigger: int | None = None,
                    split: bool = True, root: str | None = None, table: RecordTable | None = None,
                    source: TopicLog | None = None, errors: TopicLog | None = None,
                    max_offsets_per_trigger: int | None = None, tries: int = 1,
                    on_error: str = DEAD_LETTER) -> tuple[IngestStream, RecordTable, TopicLog]:
    """The dead-letter job: the split job into my_keyspace.table_name every 10 seconds,
    except that every record of a batch whose write fails is published to the error
    topic; if that publish fails the query stops and the batch is retried on restart. The
    topic is read from source and dead letters go to errors when these are given. A write is
    tried the given number of times before its batch is given up. With on_error 'isolate' only
    the records that the table refuses go to the error topic."""
    root = root or work(spark, "dead-letter-job")
    log = source or topic_source(spark, data_dir, [topic], root, per_partition=bool(max_files_per_trigger))
    errors = errors or TopicLog(f"{root}/errors")
    table = table or record_table(root, "my_keyspace", "table_name")
    job = IngestStream(
        source=log, topics=[topic], table=table, checkpoint=f"{root}/checkpoints/{group}", split=split,
        on_error=on_error, error_log=errors, error_topic=error_topic, group=group,
        commits=CommitLog(f"{root}/commits"), quarantine=_quarantine(root), interval_seconds=10,
        write=write, max_files_per_trigger=max_files_per_trigger, max_offsets_per_trigger=max_offsets_per_trigger,
        tries=tries,
    )
    return job, table, errors


def dead_letters_of(spark: SparkSession, errors: TopicLog, error_topic: str = DEFAULT_ERROR_TOPIC) -> DataFrame:
    """Dead letters as published: (topic, value text)."""
    return errors.read(spark, [error_topic]).select("topic", F.decode("value", "UTF-8").alias("value"))


def labelled_destinations(spark: SparkSession, table: RecordTable, errors: TopicLog,
                          error_topic: str = DEFAULT_ERROR_TOPIC) -> DataFrame:
    """Stored records labelled 'table' and dead letters labelled 'dead_letter', the
    latter with the record columns carried in their headers."""
    stored = table.read(spark).select(F.lit("table").alias("destination"), *RECORD_COLUMNS,
                                      F.lit(None).cast("string").alias("dead_letter"))
    letters = errors.read(spark, [error_topic], with_headers=True)
    text = F.decode("value", "UTF-8")
    dead = letters.select(
        F.lit("dead_letter").alias("destination"),
        header_text("create_date").alias("create_date"),
        header_text("create_user").alias("create_user"),
        F.expr("substring(decode(value, 'UTF-8'), instr(decode(value, 'UTF-8'), ':') + 1)").alias("raw_data"),
        text.alias("dead_letter"),
    )
    return stored.unionByName(dead)


def dead_letter_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and split topic_name into the table; a failed batch goes to the error topic.
    Every row is labelled by where it went."""
    job, table, errors = dead_letter_job(spark, data_dir)
    job.run(spark)
    return labelled_destinations(spark, table, errors)


# ---- readers and delivery --------------------------------------------------------------


def _collect_rows(root: str, name: str, checkpoint: str) -> tuple[RecordTable, Callable[[DataFrame, int], None]]:
    out = _message_table(root, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        out.append(batch, run_id=run_id_of(checkpoint), batch_id=batch_id)

    return out, write


def resume_reader(spark: SparkSession, log: TopicLog, commits: CommitLog, group: str, topic: str, root: str,
                  checkpoint: str | None = None) -> RecordTable:
    """Deliver the rows of a topic at or after the group's saved positions, once.

    Saved positions are the latest commits of the group in the commit log (history and
    this reader's own commits alike); partitions without one start at the earliest
    offset. Rows are stored first and the group's new positions appended to the commit
    log after each batch, so a later run, from the same checkpoint or from the advanced
    positions, returns only rows not yet returned.
    """
    checkpoint = checkpoint or f"{root}/checkpoints/{group}"
    saved = pos.snapshot_positions(
        spark, pos.saved_positions(pos.commits_for_group(commits.read(spark), group, [topic])), f"{checkpoint}/start"
    )
    out, write_rows = _collect_rows(root, "resume", checkpoint)
    run = run_id_of(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, batch_id)
        commits.advance(pos.next_positions(group, batch), run_id=run, batch_id=batch_id)

    stream = pos.from_positions(log.read_stream(spark, [topic], starting_offsets=_offsets(log, [topic], saved)), saved)
    run_batches(stream, handle, checkpoint)
    return out


def _offsets(log: TopicLog, topics: list[str], start: DataFrame) -> str | None:
    """Where a Kafka log is read from, when the partition counts of the topics are known."""
    counts = {t: n for t, n in log.partitions.items() if t in topics}
    return pos.starting_offsets(start, counts) if len(counts) == len(topics) else None


def topic_stream_resume(spark: SparkSession, data_dir: str, group: str = SPLIT_GROUP, topic: str = SPLIT_TOPIC,
                        root: str | None = None) -> DataFrame:
    """Read a topic under a consumer group from its saved positions in the commit log."""
    root = root or work(spark, "resume")
    log = topic_source(spark, data_dir, [topic], root, per_partition=False)
    commits = CommitLog(f"{root}/commits", base=f"{data_dir.rstrip('/')}/group_offsets.parquet")
    return resume_reader(spark, log, commits, group, topic, root).read(spark)


def topic_stream_direct(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
                        start: str | dict[tuple[str, int], int] = "earliest", source: TopicLog | None = None) -> DataFrame:
    """Read topics straight from the log from given starting offsets, saving no position. The
    topics are read from source, such as a Kafka cluster, when one is given."""
    topics = topics or [SPLIT_TOPIC]
    root = work(spark, "direct-read")
    log = source or topic_source(spark, data_dir, topics, root, per_partition=False)
    out, write_rows = _collect_rows(root, "direct", f"{root}/checkpoints/fresh")
    starts = start_table(spark, start)
    stream = log.read_stream(spark, topics, starting_offsets=None if starts is None else _offsets(log, topics, starts))
    if starts is not None:
        stream = pos.from_positions(stream, starts)
    run_batches(stream, write_rows, f"{root}/checkpoints/fresh")
    return out.read(spark)


def micro_batch_trigger(spark: SparkSession, data_dir: str, interval_seconds: float = 5,
                        topic: str = SPLIT_TOPIC) -> DataFrame:
    """Process the topic at a fixed interval until caught up, then stop; the union of all
    batches has every row exactly once per occurrence."""
    root = work(spark, "trigger")
    log = topic_source(spark, data_dir, [topic], root, per_partition=False)
    out, write_rows = _collect_rows(root, "trigger", f"{root}/checkpoints/trigger")
    stream = log.read_stream(spark, [topic])
    run_batches(stream, write_rows, f"{root}/checkpoints/trigger", interval_seconds=interval_seconds)
    return out.read(spark).select("topic", "partition", "offset", "value")


BATCH_SUMMARY = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def per_batch_sink(spark: SparkSession, data_dir: str, writer: BatchWriter | None = None,
                   topic: str = SPLIT_TOPIC, max_files_per_trigger: int = 1) -> DataFrame:
    """Hand each micro-batch whole to a batch writer; by default one that stores a summary
    row per (batch, topic, partition) with its row count."""
    root = work(spark, "per-batch")
    log = load_log(spark, data_dir, [topic], root)
    summary = _message_table(root, "batches", BATCH_SUMMARY)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
        summary.append(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), run_id="summary", batch_id=batch_id)

    stream = log.read_stream(spark, [topic], max_files_per_trigger=max_files_per_trigger)
    run_batches(stream, writer or summarise, f"{root}/checkpoints/per-batch")
    return summary.read(spark)


# ---- keyed tables, fan-out and replays -------------------------------------------------


KEYED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("create_date", T.StringType()),
        T.StructField("create_user", T.StringType()),
        T.StructField("raw_data", T.StringType()),
    ]
)


def keyed_table(root: str) -> KeyedTable:
    """my_keyspace.table_1_keyed: split records under their lineage key, stored in
    folders per topic, partition and block of a million offsets."""
    return KeyedTable("my_keyspace", "table_1_keyed", key=("topic", "partition", "offset", "pos"),
                      schema=KEYED_RECORD, root=f"{root}/tables", clustering=("topic", "partition"),
                      block=("offset", 1_000_000))


def keyed_table_upsert(spark: SparkSession, data_dir: str, topic: str = SPLIT_TOPIC) -> DataFrame:
    """Split records of the topic upserted under their lineage key, so copies and
    replays overwrite instead of adding rows."""
    root = work(spark, "keyed")
    table = keyed_table(root)
    table.upsert(spark, to_records(messages(spark, data_dir, [topic]), split=True))
    return table.read(spark)


def route_streams(spark: SparkSession, routes: DataFrame, source: TopicLog, root: str,
                  error_log: TopicLog | None = None) -> list[IngestStream]:
    """One ingest job per route, with the route's mode, delimiter, consumer group, trigger
    interval and error policy, ready to run continuously.

    The routes table is a settings table (tens of rows that do not grow with the data),
    so it is read to the driver to configure the jobs.
    """
    streams = []
    for r in routes.orderBy("route_name").collect():
        policy = r.on_error if r.on_error in (FAIL, DROP, DEAD_LETTER) else FAIL
        streams.append(
            IngestStream(
                source=source,
                topics=[r.topic],
                table=RecordTable(r.keyspace, r.table_name, root=f"{root}/tables"),
                checkpoint=f"{root}/checkpoints/{r.route_name}",
                split=r.mode == "split",
                delimiter=r.delimiter if r.mode == "split" and r.delimiter is not None else ",",
                on_error=policy,
                error_log=(error_log or TopicLog(f"{root}/errors")) if policy == DEAD_LETTER else None,
                error_topic=r.error_topic or DEFAULT_ERROR_TOPIC,
                group=r.consumer_group,
                commits=CommitLog(f"{root}/commits") if r.consumer_group else None,
                quarantine=_quarantine(root),
                interval_seconds=r.batch_seconds,
            )
        )
    return streams


def topic_route_fanout(spark: SparkSession, data_dir: str, on_schedule: bool = False) -> DataFrame:
    """Store every routed topic into each of its target tables, in the route's mode, with
    one stream for each trigger interval that the routes ask for; every route's
    consumer-group positions are saved. By default each stream handles what is available
    and stops; on_schedule keeps to the interval between its batches until caught up."""
    root = work(spark, "fanout")
    routes = read_input(spark, data_dir, "topic_routes")
    # A settings table: its few distinct intervals are read to the driver to start the streams.
    for seconds in sorted({r.batch_seconds or 0 for r in routes.select("batch_seconds").distinct().collect()}):
        route_fanout_stream(
            spark, dump_log(data_dir), routes.where(F.coalesce("batch_seconds", F.lit(0)) == seconds), root,
            CommitLog(f"{root}/commits"), TopicLog(f"{root}/errors"), interval_seconds=seconds if on_schedule else None,
            quarantine=_quarantine(f"{root}/rejects"), name=f"fanout-{seconds}",
        )
    return stored_in_routes(spark, f"{root}/tables")


def dead_letter_replay(spark: SparkSession, data_dir: str, source: str = DEAD_LETTER_TOPIC,
                       error_topic: str = DEFAULT_ERROR_TOPIC, group: str = "dead-letter-replay",
                       root: str | None = None) -> DataFrame:
    """Re-store the dead letters of one source topic into that topic's table.

    The table is that of the topic's first route, by name, that sends dead letters to the
    error topic. Dead letters hold tokens, so they are stored as they are, clocked by their
    own timestamp. A replay starts at the positions that earlier ones saved under root for
    the source, and ends at positions fixed before it reads, which are saved after the
    append; letters that arrive meanwhile are left for the next replay.
    """
    root = root or work(spark, "dl-replay")
    group, run = f"{group}-{source}", uuid.uuid4().hex
    routes = read_input(spark, data_dir, "topic_routes").where((F.col("topic") == source) & dead_letters_to(error_topic))
    route = routes.orderBy("route_name").select("keyspace", "table_name").first() or ("my_keyspace", "table_name")
    commits = CommitLog(f"{root}/commits")
    everything = messages(spark, data_dir, [error_topic])
    saved = pos.snapshot_positions(
        spark, pos.saved_positions(pos.commits_for_group(commits.read(spark), group, [error_topic])), f"{root}/replays/{run}/start"
    )
    ends = pos.snapshot_positions(spark, pos.next_positions(group, everything, saved), f"{root}/replays/{run}/end")
    until = ends.select("topic", "partition", F.col("committed_offset").alias("_end"))
    letters = pos.from_positions(everything, saved).join(checked_broadcast(until), ["topic", "partition"])
    parsed = parse_dead_letters(letters.where(F.col("offset") < F.col("_end"))).where(F.col("source_topic") == F.lit(source))
    records = parsed.select(
        create_date_text("timestamp").alias("create_date"), F.lit("api").alias("create_user"), "raw_data"
    )
    table = record_table(root, *route)
    table.append(records, run_id=run)
    commits.append(ends.withColumn("group_id", F.lit(group)), run_id=run, batch_id=0)
    return table.read(spark)


def dead_letter_reprocess_stream(spark: SparkSession, data_dir: str, error_topic: str = DEFAULT_ERROR_TOPIC,
                                 group: str = DEAD_LETTER_REPROCESS_GROUP) -> DataFrame:
    """Stream the error topic from the group's saved positions and re-store each dead
    letter into its source topic's routed tables; returns what was stored."""
    root = work(spark, "dl-reprocess")
    commits = CommitLog(f"{root}/commits", base=f"{data_dir.rstrip('/')}/group_offsets.parquet")
    routes = read_input(spark, data_dir, "topic_routes")
    tables = reprocess_dead_letters(spark, dump_log(data_dir), routes, commits, root, error_topic, group)
    return stored_in_routes(spark, tables)


MESSAGE_SIZE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value_bytes", T.IntegerType()),
    ]
)


def hourly_topic_volume_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole log and return each topic's volume per hour of message time.

    Every batch stores its messages' ids, times and lengths; the totals are taken over that
    slim table, so late messages and copies from other batches count rightly in every hour.
    """
    root = work(spark, "hourly-volume")
    checkpoint = f"{root}/checkpoints/hourly-volume"
    sizes = _message_table(root, "sizes", MESSAGE_SIZE)

    def store(batch: DataFrame, batch_id: int) -> None:
        sizes.append(audits.message_sizes(batch), run_id=run_id_of(checkpoint), batch_id=batch_id)

    run_batches(dump_log(data_dir).read_stream(spark, None, max_files_per_trigger), store, checkpoint)
    return audits.hourly_volume_of_sizes(sizes.read(spark))


def offset_commit(spark: SparkSession, data_dir: str, group: str = SPLIT_GROUP, topic: str = SPLIT_TOPIC) -> DataFrame:
    """Positions the group saves after reading everything from its saved positions.

    The rows are read and handled by a stream that starts at the saved positions; the
    commits it appends after each handled batch are folded with the old positions, so a
    partition nothing was read from keeps its position and none moves back.
    """
    root = work(spark, "offset-commit")
    topic_stream_resume(spark, data_dir, group, topic, root=root)
    history = read_input(spark, data_dir, "group_offsets")
    saved = pos.saved_positions(pos.commits_for_group(history, group, [topic]))
    new = CommitLog(f"{root}/commits").read(spark).where(F.col("group_id") == group)
    latest = new.groupBy("topic", "partition").agg(F.max("committed_offset").alias("_next"))
    both = saved.select("topic", "partition", F.col("committed_offset").alias("_old")).join(
        latest, ["topic", "partition"], "full"
    )
    return both.select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        F.coalesce(F.greatest("_next", "_old"), "_next", "_old").alias("committed_offset"),
    )


def append_topic_records(spark: SparkSession, data_dir: str, table: RecordTable, topic: str = SPLIT_TOPIC) -> DataFrame:
    """Append the unsplit records of a topic to an existing table and read it back."""
    table.append(to_records(messages(spark, data_dir, [topic]), split=False))
    return table.read(spark)
