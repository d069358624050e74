"""Every record ends up in exactly one place: stored once or on the error topic, also when a
job stops half-way and its table works, or refuses, differently after the restart."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.records import to_records
from quayside.plans import jobs
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import TOPIC_MESSAGE
from quayside.sources.tables import RecordTable
from quayside.sources.topics import TopicLog
from quayside.streaming.delivery import DEAD_LETTER, ISOLATE, IngestStream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def messages(spark, offsets, partitions=(0, 1)):
    rows = [(None, f"{p}-{o},x,{o}".encode(), "t", p, o, T0 + dt.timedelta(seconds=o), 0) for p in partitions for o in offsets]
    return spark.createDataFrame([(*r[:1], bytearray(r[1]), *r[2:]) for r in rows], TOPIC_MESSAGE)


def tokens(rows) -> Counter:
    return Counter(r.raw_data for r in to_records(rows).collect())


def places(spark, table, errors) -> tuple[Counter, Counter]:
    letters = errors.read(spark, ["err"]).select(F.decode("value", "UTF-8").alias("text")).collect()
    return Counter(r.raw_data for r in table.read(spark).collect()), Counter(r.text.removeprefix("t:") for r in letters)


class StopsOnce:
    """Stands in for one part of a job and stops the job around its first call."""

    def __init__(self, call, before: bool):
        self.call, self.before, self.stopped = call, before, False

    def __call__(self, *args, **kwargs):
        stop, self.stopped = not self.stopped, True
        if stop and self.before:
            raise RuntimeError("the job was stopped")
        self.call(*args, **kwargs)
        if stop:
            raise RuntimeError("the job was stopped")


@pytest.fixture()
def ingest(spark, work):
    def build(on_error, rows):
        log = TopicLog(f"{work}/log")
        log.write_messages(rows)
        errors, table = TopicLog(f"{work}/errors"), RecordTable("ks", "t", root=f"{work}/tables")
        job = IngestStream(
            source=log, topics=["t"], table=table, checkpoint=f"{work}/ck", on_error=on_error, error_log=errors, error_topic="err",
            group="g", commits=CommitLog(f"{work}/commits"),
        )
        errors.ensure_topics(spark, ["err"])
        return job, table, errors

    return build


@pytest.mark.parametrize("owner,name,before", [("table", "withdraw", True), ("error_log", "publish", False), ("commits", "advance", True)])
def test_a_stopped_batch_is_not_also_stored_when_the_table_works_again(spark, ingest, owner, name, before):
    rows = messages(spark, range(6))
    job, table, errors = ingest(DEAD_LETTER, rows)

    def write(batch, batch_id):  # stores part of the batch, then fails
        table.append(batch.where("pos = 0"), run_id=job.run_id, batch_id=batch_id)
        raise RuntimeError("table unavailable")

    job.write = write
    part = getattr(job, owner)
    object.__setattr__(part, name, StopsOnce(getattr(part, name), before))
    with pytest.raises(Exception, match="the job was stopped"):
        job.run(spark)
    job.write = None
    job.run(spark)
    stored, letters = places(spark, table, errors)
    assert stored + letters == tokens(rows) and not stored


def refusing(job, table, refused, tries):
    """A writer whose table takes no batch that holds a refused token, but part of it at first."""

    def write(batch, batch_id):
        tries.append(batch_id)
        hit = batch.where(F.col("raw_data").isin(refused)).limit(1).count()
        table.append(batch.where("pos = 1") if hit else batch, run_id=job.run_id, batch_id=batch_id)
        if hit:
            raise RuntimeError("refused")

    return write


def test_only_refused_records_become_dead_letters(spark, ingest):
    rows = messages(spark, range(40))
    rows = rows.union(rows.where("offset = 7"))  # redelivered copies are refused alike
    job, table, errors = ingest(ISOLATE, rows)
    tries = []
    job.write = refusing(job, table, ["1-7"], tries)
    job.run(spark)
    stored, letters = places(spark, table, errors)
    assert letters == {"1-7": 2} and stored + letters == tokens(rows)
    assert len(tries) <= 2 * math.log2(sum(stored.values())) + 3
    assert CommitLog(job.commits.path).read(spark).count() == 2


def test_isolated_records_stay_where_they_are_after_a_stop(spark, ingest):
    rows = messages(spark, range(10))
    job, table, errors = ingest(ISOLATE, rows)
    job.write = refusing(job, table, ["0-3", "1-9"], [])
    object.__setattr__(errors, "publish", StopsOnce(errors.publish, before=False))
    with pytest.raises(Exception, match="the job was stopped"):
        job.run(spark)
    job.write = refusing(job, table, ["1-5"], [])  # what it refused is accepted now, another record is not
    job.run(spark)
    stored, letters = places(spark, table, errors)
    assert letters == {"0-3": 1, "1-9": 1, "1-5": 1} and stored + letters == tokens(rows)


def test_a_table_that_refuses_everything_stops_the_query(spark, ingest):
    job, table, errors = ingest(ISOLATE, messages(spark, range(3)))
    job.most_refused = 2
    everything = [r.raw_data for r in to_records(messages(spark, range(3))).collect()]
    job.write = refusing(job, table, everything, [])
    with pytest.raises(Exception, match="refused"):
        job.run(spark)
    assert places(spark, table, errors)[1] == {}
    job.write = None
    job.run(spark)
    assert places(spark, table, errors) == (Counter(everything), Counter())


def test_copies_are_stored_once_across_batches_and_restarts(spark, small_dir, work):
    log = TopicLog(f"{work}/log")
    rows = messages(spark, range(8))
    log.write_messages(rows.union(rows.where("offset < 3")))
    run = lambda: jobs.deduplicated_stream_job(spark, small_dir, "t", root=f"{work}/job", source=log, max_files_per_trigger=1)
    assert Counter(r.raw_data for r in run().collect()) == tokens(rows)
    log.write_messages(rows)  # the whole topic again, with one new message far behind in time
    late = messages(spark, [99], partitions=[0]).withColumn("timestamp", F.lit(T0 - dt.timedelta(days=300)))
    log.write_messages(late)
    assert Counter(r.raw_data for r in run().collect()) == tokens(rows.union(late))


def test_direct_runs_on_one_root_start_where_each_is_told_to(spark, small_dir, work):
    whole = jobs.direct_stream_job(spark, small_dir, root=work).count()
    assert jobs.direct_stream_job(spark, small_dir, root=work).count() == 2 * whole
    starts = {("my_topic", p): 10**12 for p in range(100)}
    assert jobs.direct_stream_job(spark, small_dir, start=starts, root=work).count() == 2 * whole


def test_many_batches_leave_no_cached_table_and_no_growing_reads(spark, work):
    log = TopicLog(f"{work}/log")
    for n in range(12):
        log.publish(spark.createDataFrame([("t", f"{n},x")], "topic string, value string"))
    assert log.read(spark, ["t"]).select("offset").distinct().count() == 12
    job = IngestStream(
        source=log, topics=["t"], table=RecordTable("ks", "t", root=f"{work}/tables"), checkpoint=f"{work}/ck", group="g",
        commits=CommitLog(f"{work}/commits"), max_files_per_trigger=1,
        start_positions=spark.createDataFrame([("t", 0, 0)], "topic string, partition int, committed_offset long"),
    )
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    job.run(spark)
    assert len(job.batches) == 12 and job.table.read(spark).count() == 24
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_record_columns_are_nullable(spark):
    from quayside.operators.records import conform_schema

    out = conform_schema(spark.range(1).selectExpr("'a' as create_date", "'api' as create_user", "'b' as raw_data", "id"))
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in out.schema] == [
        (c, "string", True) for c in ("create_date", "create_user", "raw_data")
    ]
