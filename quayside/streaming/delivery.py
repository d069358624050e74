"""Stream messages into a record table, one micro-batch at a time.

Each micro-batch of messages is handed whole to a batch handler (foreachBatch). The
handler persists the batch, turns its messages into records, writes rejected messages to
a quarantine, writes the records, and then saves the group's new positions. A failed
record write follows the job's policy:

    fail         the query stops; on restart Spark runs the same batch again
    drop         the error is logged, the batch is lost and the stream goes on
    dead_letter  every record of the batch is published to an error topic as
                 '<source topic>:<raw data>'; if that publish fails, the query stops
    isolate      the records that the table refuses are found by writing halves of the
                 batch; only they are published, and all others are stored

What becomes of a failed batch is saved before its first dead letter is published. A job that
stops after that follows the saved decision when the batch runs again, even if the table works
by then, so each record ends up in the table or on the error topic, never in both.

Spark saves its own progress in the checkpoint only after the handler returns, so a
crash between the write and that commit replays the batch with the same batch id. Record
writes are keyed by (run id, batch id), and the run id comes from the checkpoint, so the
replay replaces its earlier attempt and a fresh checkpoint never overwrites an earlier
run. Records are built from message columns only (the clock is the message timestamp,
or the batch time fixed in the streaming plan), so a replay builds the same records.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import STATUS_OK, dead_letter_text, decode_utf8, split_literal, utf8_status
from quayside.operators.dead_letters import DEFAULT_ERROR_TOPIC, text_headers
from quayside.operators.positions import from_positions, next_positions, snapshot_positions, starting_offsets
from quayside.operators.records import RecordPlan, record_plan, rejected_messages
from quayside.sources import files
from quayside.sources.commits import CommitLog
from quayside.sources.tables import RecordTable
from quayside.sources.topics import TopicLog
from quayside.streaming.isolation import record_id, refused_record, without

log = logging.getLogger("quayside.streaming")

FAIL = "fail"
DROP = "drop"
DEAD_LETTER = "dead_letter"
ISOLATE = "isolate"
POLICIES = (FAIL, DROP, DEAD_LETTER, ISOLATE)
RECENT_BATCHES = 1000

MESSAGE_ID = ["topic", "partition", "offset"]
BatchWriter = Callable[[DataFrame, int], None]


def run_id_of(checkpoint: str) -> str:
    """A run id that is the same for every restart from one checkpoint."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def run_batches(
    stream: DataFrame,
    handler: BatchWriter,
    checkpoint: str,
    interval_seconds: float | None = None,
    until_caught_up: bool = True,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start stream with handler called on each micro-batch.

    interval_seconds=None runs once over everything available and stops
    (availableNow). With an interval the query triggers at that interval; when
    until_caught_up is set it is stopped as soon as all available input is processed,
    otherwise it runs until stopped by the caller.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if interval_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    if until_caught_up:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


@dataclass
class IngestStream:
    """One ingest job: topics of a log into a record table, with a failure policy.

    split: one record per delimiter-separated token (split jobs) or one per message
    (direct jobs). group: the consumer group whose positions are saved to commits after
    each handled batch (None saves none). interval_seconds: the trigger of a continuous
    run. quarantine: table for rejected messages.
    write: the record writer, by default table.append. tries: how often a batch is written
    before the failure policy applies; what failed tries stored is withdrawn. most_refused: how
    many records of a batch the isolate policy looks for before it stops the query, since the
    table rather than the records is at fault then. It writes parts of a batch to find them, so
    the writer must replace what it stored of the batch before, as table.append does, or write
    under a key. deduplicate: hand on each message once, however late its copies arrive. preview_rows: log that many
    records of each batch before it is written. batches keeps (batch id, records) of
    the most recent batches.
    """

    source: TopicLog
    topics: list[str]
    table: RecordTable
    checkpoint: str
    split: bool = True
    delimiter: str = ","
    on_error: str = FAIL
    error_log: TopicLog | None = None
    error_topic: str = DEFAULT_ERROR_TOPIC
    group: str | None = None
    commits: CommitLog | None = None
    quarantine: RecordTable | None = None
    interval_seconds: float | None = None
    batch_clock: bool = False
    user: str = "api"
    write: BatchWriter | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    start_positions: DataFrame | None = None
    tries: int = 1
    most_refused: int = 100
    deduplicate: bool = False
    preview_rows: int = 0
    batches: deque = field(default_factory=lambda: deque(maxlen=RECENT_BATCHES))
    _restarted: bool = field(default=True, init=False, repr=False)
    _plans: dict = field(default_factory=dict, init=False, repr=False)
    _summary_cols: list | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.on_error not in POLICIES:
            raise ValueError(f"on_error must be one of {POLICIES}")
        letters = self.on_error in (DEAD_LETTER, ISOLATE)
        if letters and self.error_log is None:
            raise ValueError(f"the {self.on_error} policy needs an error topic log")
        if len(self.topics) != 1 and letters:
            raise ValueError("dead letters name one source topic")

    @property
    def run_id(self) -> str:
        return run_id_of(self.checkpoint)

    def messages(self, spark: SparkSession) -> DataFrame:
        start = offsets = None
        if self.start_positions is not None:
            start = snapshot_positions(spark, self.start_positions, f"{self.checkpoint}/start")
            counts = {t: n for t, n in self.source.partitions.items() if t in self.topics}
            if len(counts) == len(self.topics):
                offsets = starting_offsets(start, counts)
        stream = self.source.read_stream(
            spark,
            self.topics,
            max_files_per_trigger=self.max_files_per_trigger,
            max_offsets_per_trigger=self.max_offsets_per_trigger,
            starting_offsets=offsets,
        )
        if start is not None:
            stream = from_positions(stream, start)
        if self.deduplicate:
            # The ids of all messages are kept in the stream's state, one small entry each.
            stream = stream.dropDuplicates(MESSAGE_ID)
        if self.batch_clock:
            # Fixed per micro-batch in the offset log, so a replay sees the same time.
            stream = stream.withColumn("_clock", F.current_timestamp())
        return stream

    def _plan(self, batch: DataFrame) -> RecordPlan:
        """The record expressions, built on first use and reused for every batch."""
        clocked = "_clock" in batch.columns
        if self._plans.get(clocked) is None:
            clock = F.col("_clock") if clocked else None
            self._plans[clocked] = record_plan(split=self.split, delimiter=self.delimiter, clock=clock, user=self.user)
        return self._plans[clocked]

    def records(self, batch: DataFrame) -> DataFrame:
        return self._plan(batch).apply(batch)

    def _summary_columns(self) -> list[Column]:
        if self._summary_cols is None:
            status = utf8_status("value")
            if self.split:
                rejected = status != STATUS_OK
                produced = F.when(~rejected, F.size(split_literal(decode_utf8("value"), self.delimiter)))
            else:
                rejected = status == "invalid_utf8"
                produced = F.when(~rejected, F.lit(1))
            self._summary_cols = [
                F.count(F.when(rejected, 1)).alias("rejected"),
                F.sum(produced).alias("records"),
            ]
        return self._summary_cols

    def _summary(self, batch: DataFrame) -> DataFrame:
        """Per topic partition of the batch: rejected message count and record count.

        One small aggregate over the cached batch (a row per partition it touches). It
        decodes and splits every message, so a fault in the transform stops the query
        here, before the guarded write could take it for a sink failure; its rows, read
        to the driver, also skip the quarantine write when nothing is rejected.
        """
        return batch.groupBy("topic", "partition").agg(*self._summary_columns())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary = self._summary(batch).collect()
            self.batches.append((batch_id, sum(r.records or 0 for r in summary)))
            # Records are rebuilt from the cached batch by each action that needs them;
            # that is cheaper than caching the token rows, which outnumber the messages.
            records = self.records(batch)
            if self.preview_rows:
                log.info("batch %s preview:\n%s", batch_id, preview_text(records, self.preview_rows))
            if self.quarantine is not None and any(r.rejected for r in summary):
                self.quarantine.append(
                    rejected_messages(batch, reject_null=self.split), run_id=self.run_id, batch_id=batch_id
                )
            self._store(records, batch_id)
            if self.commits is not None and self.group is not None and summary:
                # Computed on the executors from the cached batch: a row per partition.
                self.commits.advance(
                    next_positions(self.group, batch), run_id=self.run_id, batch_id=batch_id,
                    metadata=f"batch {batch_id}",
                )
        finally:
            batch.unpersist()

    def _store(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch, or treat it by the failure policy; see the module's description."""
        spark, decision = records.sparkSession, f"{self.checkpoint}/decisions/{batch_id}"
        # Only the first batch of a run can be one that an earlier run left unfinished.
        saved = files.read_text(spark, decision) if self._restarted else None
        self._restarted = False
        refused = json.loads(saved) if saved else None
        if refused != "all":
            try:
                if self.on_error != ISOLATE:
                    return self._write(records, batch_id)
                refused = self._write_accepted(records, batch_id, refused or [])
                if not refused:
                    return None
                log.error("the table refuses %s records of batch %s of %s", len(refused), batch_id, self.topics)
            except Exception as exc:
                if self.on_error in (FAIL, ISOLATE):
                    raise
                log.error("batch %s of %s failed to write: %s", batch_id, self.topics, exc)
                refused = "all"
        if self.on_error != DROP:
            files.write_text(spark, decision, json.dumps(refused))
        if refused == "all":
            self.table.withdraw(spark, self.run_id, batch_id)
        if self.on_error != DROP:
            self._dead_letters(records if refused == "all" else records.where(record_id().isin(refused)), batch_id)

    def _write_accepted(self, records: DataFrame, batch_id: int, refused: list[int]) -> list[int]:
        """Write all records but those that the table refuses, and return the ids of these."""
        misses = 0
        while True:
            accepted = without(records, refused)
            try:
                self._write(accepted, batch_id)
                return refused
            except Exception:
                if misses == self.tries or len(refused) == self.most_refused:
                    raise
                found = refused_record(lambda part: (self.write or self._append)(part, batch_id), accepted)
                misses += found is None
                refused = refused + [found] if found is not None else refused

    def _write(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch, again after a failure while tries are left; the last error propagates."""
        for left in reversed(range(self.tries)):
            try:
                return (self.write or self._append)(records, batch_id)
            except Exception as exc:
                if not left:
                    raise
                log.warning("batch %s of %s failed to write, %s tries left: %s", batch_id, self.topics, left, exc)

    def _append(self, records: DataFrame, batch_id: int) -> None:
        self.table.append(records, run_id=self.run_id, batch_id=batch_id)

    def _dead_letters(self, records: DataFrame, batch_id: int) -> None:
        """Publish records of a batch to the error topic; errors propagate.

        The value is exactly '<source topic>:<raw data>'. The record's create_date and
        create_user and its table ride along as message headers, so a replay of the dead
        letters can rebuild the records without changing the value readers see.
        """
        table = F.lit(f"{self.table.keyspace}.{self.table.table}")
        headers = text_headers(create_date=F.col("create_date"), create_user=F.col("create_user"), table=table)
        letters = records.select(
            F.lit(self.error_topic).alias("topic"),
            dead_letter_text(self.topics[0], "raw_data").alias("value"),
            headers.alias("headers"),
        )
        self.error_log.publish(letters, batch=f"{self.run_id}-{batch_id}")

    def run(self, spark: SparkSession, once: bool = True) -> StreamingQuery:
        """Run the job. once=True processes everything available and stops; otherwise the
        query triggers every interval_seconds until the caller stops it."""
        self._restarted = True
        if once:
            return run_batches(self.messages(spark), self.handle, self.checkpoint, None)
        return run_batches(
            self.messages(spark), self.handle, self.checkpoint, self.interval_seconds or 0, until_caught_up=False
        )


def preview_text(records: DataFrame, n: int = 20) -> str:
    """The first n records of a batch as text, untruncated, for a log line."""
    rows = records.select("create_date", "create_user", "raw_data").limit(n).collect()
    return "\n".join(f"{r.create_date} | {r.create_user} | {r.raw_data}" for r in rows)
