"""Comparing two copies of a message log by checksums of blocks of offsets.

A block's checksum is the sum of its messages' digests, so it does not depend on their order,
and the sums of blocks add up to that of their partition. Partitions are compared first, then
the blocks of those that differ, then the messages of those blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import checked_broadcast
from quayside.operators.positions import from_positions
from quayside.sources import files

BLOCK = 10_000  # offsets
_PARTITION = ["topic", "partition"]
_SUMS = ["messages", "first_sum", "second_sum"]


def message_digests(messages: DataFrame) -> DataFrame:
    """Two 64-bit digests of every message's content, null and empty told apart; copies count once."""
    content = [F.col(c) for c in ("key", "value", "timestamp", "timestampType")]
    content += [c.isNull() for c in content]
    digest = lambda seed: F.min(F.xxhash64(F.lit(seed), "offset", *content))
    return messages.groupBy(*_PARTITION, "offset").agg(digest(1).alias("first"), digest(2).alias("second"))


def block_sums(messages: DataFrame) -> DataFrame:
    """The number of messages and the sums of their digests for each block of a partition."""
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).cast("decimal(38,0)")
    blocks = message_digests(messages).groupBy(*_PARTITION, F.expr(f"offset div {BLOCK}").alias("block"))
    return blocks.agg(F.count(F.lit(1)).alias("messages"), total("first").alias("first_sum"), total("second").alias("second_sum"))


def kept_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The latest sums of each block in a summary folder."""
    newest = F.max_by(F.struct(*_SUMS), "run").alias("sums")
    return spark.read.parquet(folder).groupBy(*_PARTITION, "block").agg(newest).select(*_PARTITION, "block", "sums.*")


def update_sums(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Bring the summary of one copy of the log up to date and return it.

    Blocks that were full at the last update are not summed again: only messages from each
    partition's last block on are. To look for changes in old blocks, start a new folder.
    """
    runs = [int(n.removeprefix("run=")) for n in files.child_names(spark, folder) if n.startswith("run=")]
    if runs:
        last = kept_sums(spark, folder).groupBy(*_PARTITION).agg((F.max("block") * BLOCK).alias("committed_offset"))
        messages = from_positions(messages, last)
    block_sums(messages).write.mode("overwrite").parquet(f"{folder}/run={max(runs, default=0) + 1}")
    return kept_sums(spark, folder)


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose sums differ, or that one side lacks."""
    total = lambda rows: rows.groupBy(*keys).agg(F.struct(*(F.sum(c).alias(c) for c in _SUMS)).alias("sums"))
    both = total(left).join(total(right).withColumnRenamed("sums", "others"), keys, "full")
    return both.where(~F.col("sums").eqNullSafe(F.col("others"))).select(keys)


def differing_messages(log: DataFrame, archive: DataFrame, log_sums: DataFrame, archive_sums: DataFrame) -> DataFrame:
    """topic, partition, offset and finding of each message that only the log has ('missing'),
    only the archive has ('extra'), or that differs between them ('changed')."""
    partitions = checked_broadcast(_differing(log_sums, archive_sums, _PARTITION))
    suspects = [sums.join(partitions, _PARTITION, "left_semi") for sums in (log_sums, archive_sums)]
    blocks = checked_broadcast(_differing(*suspects, [*_PARTITION, "block"]))

    def inside(messages: DataFrame, name: str) -> DataFrame:
        placed = messages.withColumn("block", F.expr(f"offset div {BLOCK}")).join(blocks, [*_PARTITION, "block"], "left_semi")
        return message_digests(placed).select(*_PARTITION, "offset", F.struct("first", "second").alias(name))

    both = inside(log, "ours").join(inside(archive, "theirs"), [*_PARTITION, "offset"], "full")
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(*_PARTITION, "offset", finding.alias("finding"))


def audit_archive(spark: SparkSession, log: DataFrame, archive: DataFrame, root: str) -> DataFrame:
    """The messages in which an archive differs from the log, with the summaries of both kept
    under the root folder for the next audit."""
    sums = [update_sums(spark, rows, f"{root}/{name}-sums") for name, rows in (("log", log), ("archive", archive))]
    return differing_messages(log, archive, *sums)
