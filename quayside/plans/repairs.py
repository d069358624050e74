"""Jobs that put right what an outage or a faulty release left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import decode_utf8, split_literal
from quayside.operators import audits
from quayside.operators import positions as pos
from quayside.operators.records import rejected_messages, to_records
from quayside.plans.common import messages, record_table, work
from quayside.sources import files
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import MESSAGE_REJECT
from quayside.sources.tables import RecordTable, read_input

_PARTITION = ["topic", "partition"]
# Offsets that are numbered together: no task ever orders more than these.
OFFSET_BLOCK = 1_000_000
# Batches of each partition that one write stores.
BATCHES_PER_WRITE = 1000


def restore_missing_records(spark: SparkSession, data_dir: str, table: RecordTable, topic: str = "my_topic") -> DataFrame:
    """Append to a table the records of a topic that it lacks, and read it back.

    A record is added as often as the topic's messages give it more often than the table holds
    it, so a second repair adds nothing.
    """
    expected = to_records(audits.distinct_messages(messages(spark, data_dir, [topic])))
    table.append(audits.missing_rows(audits.missing_records(expected, table.read(spark))))
    return table.read(spark)


def offset_batches(unread: DataFrame, limit: int) -> DataFrame:
    """Batches of `limit` distinct offsets per partition, in order and numbered from 0.

    Offsets are numbered within blocks, after the counts of the blocks before, so that a
    partition with most of the log is spread over many tasks.
    """
    text = decode_utf8("value")
    tokens = F.when(text.isNotNull(), F.size(split_literal(text, ","))).otherwise(0).cast("long")
    rows = unread.select(*_PARTITION, "offset", tokens.alias("tokens")).groupBy(*_PARTITION, "offset")
    ids = rows.agg(F.count(F.lit(1)).alias("deliveries"), F.sum("tokens").alias("records"))
    ids = ids.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    earlier = Window.partitionBy(*_PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ids.groupBy(*_PARTITION, "block").agg(F.count(F.lit(1)).alias("held"))
    blocks = blocks.select(*_PARTITION, "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*_PARTITION, "block").orderBy("offset")) - 1 + F.col("before")
    numbered = ids.join(blocks, [*_PARTITION, "block"]).withColumn("batch", F.floor(number / limit).cast("long"))
    return numbered.groupBy(*_PARTITION, "batch").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("committed_offset"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("records").cast("long").alias("records"),
    )


def group_rewind_job(spark: SparkSession, data_dir: str, group: str = "topic", topic: str = "my_topic",
                     since: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc), limit: int = 30,
                     root: str | None = None, batches_per_write: int = BATCHES_PER_WRITE) -> DataFrame:
    """Set a consumer group back to its positions at a time and store everything since again.

    Returns a row per partition and batch of `limit` offsets. The batches are planned once and
    kept in the root folder; each write stores the next ones of every partition and then saves
    their positions. A run with the root folder of a stopped one goes on behind the last batch
    whose position was saved.
    """
    root = root or work(spark, "rewind")
    log = messages(spark, data_dir, [topic])
    if not files.exists(spark, f"{root}/plan/_SUCCESS"):
        commits = pos.commits_for_group(read_input(spark, data_dir, "group_offsets"), group, [topic])
        start = pos.saved_positions(commits.where(F.col("committed_at") < F.lit(since)))
        offset_batches(pos.from_positions(log, start), limit).write.mode("overwrite").parquet(f"{root}/plan")
    plan = spark.read.parquet(f"{root}/plan")

    table = record_table(root, "my_keyspace", "table_1")
    rejects = RecordTable("quarantine", "messages", root=f"{root}/tables", schema=MESSAGE_REJECT)
    saved = CommitLog(f"{root}/commits")
    writes = ((plan.agg(F.max("batch")).first()[0] or 0) // batches_per_write + 1) if plan.head(1) else 0
    done = [int(name.removeprefix("batch=")) for name in files.child_names(spark, f"{root}/commits/run=rewind")
            if files.exists(spark, f"{root}/commits/run=rewind/{name}/_SUCCESS")]
    for write in range(max(done, default=-1) + 1, writes):
        part = plan.where(F.floor(F.col("batch") / batches_per_write) == write)
        ends = part.groupBy(*_PARTITION).agg(F.min("first_offset").alias("_first"), F.max("committed_offset").alias("_stop"))
        rows = audits.within_offsets(log, ends)
        rejects.append(rejected_messages(rows), run_id="rewind", batch_id=write)
        table.append(to_records(rows), run_id="rewind", batch_id=write)
        positions = ends.select(F.lit(group).alias("group_id"), *_PARTITION, F.col("_stop").alias("committed_offset"))
        saved.append(positions, run_id="rewind", batch_id=write, metadata=f"rewound to {since.isoformat()}")
    return plan.select(F.lit(group).alias("group_id"), *_PARTITION, "batch", "first_offset", "committed_offset", "deliveries", "records")
