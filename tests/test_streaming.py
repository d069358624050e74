"""Streaming delivery: failure policies, replays, restarts and batch/stream parity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators.records import to_records
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import MESSAGE_REJECT, TOPIC_MESSAGE
from quayside.sources.tables import RecordTable
from quayside.sources.topics import TopicLog
from quayside.streaming.delivery import DEAD_LETTER, DROP, FAIL, IngestStream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, topic="t", partitions=3, per_partition=4, start_offset=0):
    """Messages with odd rows: a null value, invalid UTF-8, an empty value, a repeat."""
    rows = []
    for p in range(partitions):
        for i in range(per_partition):
            off = start_offset + i
            text = f"p{p},o{off},é"
            value = bytearray(text.encode())
            if i == 1:
                value = None
            elif i == 2 and p == 0:
                value = bytearray(b"a\xff")
            elif i == 3:
                value = bytearray(b"")
            rows.append((None, value, topic, p, off, T0 + dt.timedelta(seconds=p * 10 + off), 0))
    rows.append(rows[0])
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def _log(spark, work, df):
    log = TopicLog(f"{work}/log")
    log.write_messages(df)
    return log


def _tokens(df):
    return sorted(to_records(df, split=True).select("create_date", "raw_data").collect())


def _job(log, work, name="main", **kw):
    table = RecordTable("ks", name, root=f"{work}/tables")
    kw.setdefault("checkpoint", f"{work}/ck-{name}")
    job = IngestStream(
        source=log, topics=["t"], table=table, max_files_per_trigger=1,
        quarantine=RecordTable("q", name, root=f"{work}/tables", schema=MESSAGE_REJECT), **kw,
    )
    return job, table


def _failing_on(table, job_ref, partitions):
    def write(batch, batch_id):
        if batch.where(F.col("partition").isin(partitions)).limit(1).count():
            raise RuntimeError("sink down")
        table.append(batch, run_id=job_ref[0].run_id, batch_id=batch_id)

    return write


def test_split_job_stores_every_token_once_per_delivery(spark, work):
    msgs = _messages(spark)
    job, table = _job(_log(spark, work, msgs), work)
    job.run(spark)
    stored = sorted(table.read(spark).select("create_date", "raw_data").collect())
    assert stored == _tokens(msgs)
    quarantined = job.quarantine.read(spark)
    assert sorted(r.reason for r in quarantined.collect()) == ["invalid_utf8"] + ["null_value"] * 3


def test_drop_policy_loses_only_failed_batches(spark, work):
    msgs = _messages(spark)
    ref = []
    job, table = _job(_log(spark, work, msgs), work, on_error=DROP)
    ref.append(job)
    job.write = _failing_on(table, ref, [1])
    job.run(spark)
    stored = sorted(table.read(spark).select("create_date", "raw_data").collect())
    assert stored == _tokens(msgs.where("partition <> 1"))


def test_dead_letter_policy_publishes_every_record_of_failed_batch(spark, work):
    msgs = _messages(spark)
    errors = TopicLog(f"{work}/errors")
    ref = []
    job, table = _job(_log(spark, work, msgs), work, on_error=DEAD_LETTER, error_log=errors, error_topic="err")
    ref.append(job)
    job.write = _failing_on(table, ref, [1])
    job.run(spark)
    letters = sorted(r.v for r in errors.read(spark, ["err"]).select(F.decode("value", "UTF-8").alias("v")).collect())
    want = sorted("t:" + r.raw_data for r in to_records(msgs.where("partition = 1"), split=True).collect())
    assert letters == want
    stored = table.read(spark).count()
    assert stored + len(letters) == len(_tokens(msgs))


def test_failing_dead_letter_publish_fails_the_query(spark, work):
    msgs = _messages(spark)

    class BrokenLog(TopicLog):
        def publish(self, messages, partitions=1, batch=None):
            raise RuntimeError("error topic down")

    ref = []
    job, table = _job(_log(spark, work, msgs), work, on_error=DEAD_LETTER, error_log=BrokenLog(f"{work}/e"))
    ref.append(job)
    job.write = _failing_on(table, ref, [1])
    with pytest.raises(Exception, match="error topic down"):
        job.run(spark)


def test_fail_policy_redelivers_the_batch_after_restart(spark, work):
    msgs = _messages(spark)
    log = _log(spark, work, msgs)
    ref = []
    job, table = _job(log, work, on_error=FAIL)
    ref.append(job)
    job.write = _failing_on(table, ref, [1])
    with pytest.raises(Exception, match="sink down"):
        job.run(spark)
    job.write = None
    job.run(spark)
    stored = sorted(table.read(spark).select("create_date", "raw_data").collect())
    assert stored == _tokens(msgs)


def test_crash_after_write_leaves_no_second_copy(spark, work):
    msgs = _messages(spark)
    crashed = []
    ref = []
    job, table = _job(_log(spark, work, msgs), work, on_error=FAIL)
    ref.append(job)

    def write(batch, batch_id):
        table.append(batch, run_id=ref[0].run_id, batch_id=batch_id)
        if not crashed and batch.where("partition = 2").limit(1).count():
            crashed.append(batch_id)
            raise RuntimeError("crash before commit")

    job.write = write
    with pytest.raises(Exception, match="crash before commit"):
        job.run(spark)
    job.run(spark)
    stored = sorted(table.read(spark).select("create_date", "raw_data").collect())
    assert stored == _tokens(msgs)


def test_restart_reads_only_new_messages_and_commits_after_batches(spark, work):
    first = _messages(spark, partitions=2)
    log = _log(spark, work, first)
    commits = CommitLog(f"{work}/commits")
    job, table = _job(log, work, group="g", commits=commits)
    job.run(spark)
    before = table.read(spark).count()
    second = _messages(spark, partitions=2, start_offset=100)
    log.write_messages(second)
    job.batches.clear()
    job.run(spark)
    assert table.read(spark).count() == before + len(_tokens(second))
    assert sum(n for _, n in job.batches) == len(_tokens(second))
    latest = commits.read(spark).groupBy("partition").agg(F.max("committed_offset").alias("o"))
    assert {r.partition: r.o for r in latest.collect()} == {0: 104, 1: 104}


def test_fresh_checkpoints_do_not_overwrite_earlier_runs(spark, work):
    msgs = _messages(spark)
    log = _log(spark, work, msgs)
    job1, table = _job(log, work, checkpoint=f"{work}/ck-a")
    job1.run(spark)
    job2, _ = _job(log, work, checkpoint=f"{work}/ck-b")
    job2.run(spark)
    assert table.read(spark).count() == 2 * len(_tokens(msgs))


def test_batch_and_stream_give_the_same_records(spark, work):
    msgs = _messages(spark, partitions=4)
    job, table = _job(_log(spark, work, msgs), work, split=False)
    job.run(spark)
    streamed = sorted(table.read(spark).collect())
    batch = sorted(to_records(msgs, split=False).select("create_date", "create_user", "raw_data").collect())
    assert streamed == batch


def test_resume_reader_continues_where_the_group_stopped(spark, work):
    from quayside.plans.jobs import resume_reader

    first = _messages(spark, partitions=2)
    log = _log(spark, work, first)
    history = spark.createDataFrame(
        [("g", "t", 0, 2, T0, None), ("g", "t", 0, 1, T0 - dt.timedelta(hours=1), None), ("other", "t", 1, 3, T0, None)],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string",
    )
    history.write.parquet(f"{work}/history")
    commits = CommitLog(f"{work}/commits", base=f"{work}/history")
    out = resume_reader(spark, log, commits, "g", "t", f"{work}/r1")
    got = sorted((r.partition, r.offset) for r in out.read(spark).collect())
    want = sorted((r.partition, r.offset) for r in first.collect() if r.partition == 1 or r.offset >= 2)
    assert got == want
    # A fresh checkpoint starts at the positions the first run saved: nothing is left.
    again = resume_reader(spark, log, commits, "g", "t", f"{work}/r2")
    assert again.read(spark).count() == 0
    second = _messages(spark, partitions=2, start_offset=50)
    log.write_messages(second)
    more = resume_reader(spark, log, commits, "g", "t", f"{work}/r3")
    assert sorted((r.partition, r.offset) for r in more.read(spark).collect()) == sorted(
        (r.partition, r.offset) for r in second.collect()
    )


def test_positions_are_fixed_for_the_whole_run(spark, work):
    """A partition spread over several files, committed between batches, loses no rows;
    every batch filters against the positions saved before the run."""
    from quayside.operators.positions import commits_for_group, saved_positions

    rows = [(None, bytearray(f"v{o}".encode()), "t", 0, o, T0, 0) for o in range(12)]
    early = [r for r in rows if r[4] in (0, 1, 2, 10, 11)]
    late = [r for r in rows if r[4] not in (0, 1, 2, 10, 11)]
    log = TopicLog(f"{work}/log")
    log.write_messages(spark.createDataFrame(early, TOPIC_MESSAGE))
    log.write_messages(spark.createDataFrame(late, TOPIC_MESSAGE))
    commits = CommitLog(f"{work}/commits")
    commits.append(spark.createDataFrame([("g", "t", 0, 1)], "group_id string, topic string, partition int, committed_offset long"),
                   run_id="seed", batch_id=0)
    start = saved_positions(commits_for_group(commits.read(spark), "g", ["t"]))
    job, table = _job(log, work, split=False, group="g", commits=commits, start_positions=start)
    job.run(spark)
    assert len(job.batches) == 2
    assert sorted(r.raw_data for r in table.read(spark).collect()) == sorted(f"v{o}" for o in range(1, 12))


def test_batch_clock_stamps_one_time_per_batch(spark, work):
    msgs = _messages(spark)
    job, table = _job(_log(spark, work, msgs), work, batch_clock=True)
    job.run(spark)
    dates = {r.create_date for r in table.read(spark).collect()}
    assert len(dates) == len(job.batches)
    assert all(d >= "2026" for d in dates)


def test_preview_logs_the_first_records(spark, work, caplog):
    msgs = _messages(spark, partitions=1)
    job, _ = _job(_log(spark, work, msgs), work, preview_rows=2)
    with caplog.at_level("INFO", logger="quayside.streaming"):
        job.run(spark)
    previews = [r.getMessage() for r in caplog.records if "preview" in r.getMessage()]
    assert previews and all(len(p.splitlines()) == 3 for p in previews)
