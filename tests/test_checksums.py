"""Auditing an archive against the log by block checksums."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.checksums import BLOCK, audit_archive, kept_sums
from quayside.sources.schemas import TOPIC_MESSAGE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_every_difference_is_named_and_full_blocks_are_summed_once(spark, work):
    rows = [(None, bytearray(b"") if o % 7 else None, "t", o % 2, o * 100, T0, 0) for o in range(600)]
    log = spark.createDataFrame(rows + rows[:5], TOPIC_MESSAGE)
    empty = F.when(F.col("offset") == 700, F.lit(b"")).otherwise(F.col("value"))  # null in the log
    archive = log.where("offset != 300").withColumn("value", empty)
    extra = spark.createDataFrame([(bytearray(b"k"), None, "T", 0, 5, T0, 0)], TOPIC_MESSAGE)
    found = audit_archive(spark, log, archive.union(extra).repartition(3), work).collect()
    assert {(r.topic, r.offset, r.finding) for r in found} == {("t", 300, "missing"), ("t", 700, "changed"), ("T", 5, "extra")}

    more = [(None, bytearray(b"new"), "t", p, 60_000 + p, T0, 0) for p in (0, 1)]
    longer = log.union(spark.createDataFrame(more, TOPIC_MESSAGE))
    found = audit_archive(spark, longer, archive.union(extra), work).collect()
    assert {r.offset for r in found} == {300, 700, 5, 60_000, 60_001}
    assert spark.read.parquet(f"{work}/log-sums/run=2").agg(F.min("block")).first()[0] == 59_900 // BLOCK
    assert kept_sums(spark, f"{work}/log-sums").agg(F.sum("messages")).first()[0] == 602
