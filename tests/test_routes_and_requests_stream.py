"""Per-route streams agree with the one-pass fan-out; the fan-out stream applies each
route's error policy and saves its group's positions; request streams agree with batches."""

import pytest
from pyspark.sql import functions as F

from quayside.operators.audits import message_quarantine_counts
from quayside.plans import jobs
from quayside.plans.common import dump_log, messages
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import MESSAGE_REJECT, ROUTED_RECORD
from quayside.sources.tables import RecordTable, read_input
from quayside.sources.topics import TopicLog


def _failing(records, batch_id):
    raise RuntimeError("table store unavailable")


def _fanout(spark, small_dir, work, names, write=None):
    routes = read_input(spark, small_dir, "topic_routes").where(F.col("route_name").isin(names))
    commits = CommitLog(f"{work}/commits")
    errors = TopicLog(f"{work}/errors")
    jobs.route_fanout_stream(spark, dump_log(small_dir), routes, work, commits, errors, write=write)
    return routes, commits, errors


def test_fanout_stream_stops_when_a_route_fails_on_error(spark, small_dir, work):
    with pytest.raises(Exception, match="table store unavailable"):
        _fanout(spark, small_dir, work, ["route_payments", "split_main"], write=_failing)


def test_fanout_stream_restart_stores_nothing_twice(spark, small_dir, work):
    names = ["route_audit_log", "split_main", "direct_main"]
    _fanout(spark, small_dir, work, names)
    first = spark.read.schema(ROUTED_RECORD).parquet(f"{work}/tables").count()
    assert first > 0
    # Same checkpoint, nothing new in the log: no batch runs and no commit is added.
    _, commits, _ = _fanout(spark, small_dir, work, names)
    assert spark.read.schema(ROUTED_RECORD).parquet(f"{work}/tables").count() == first
    assert commits.read(spark).select("committed_at").distinct().count() == 1


class _FlakyLog:
    """A topic log whose first publish fails after the quarantine is written."""

    def __init__(self, log):
        self.log = log
        self.failed = False

    def publish(self, messages, partitions=1, batch=None):
        if not self.failed:
            self.failed = True
            raise RuntimeError("broker unavailable")
        self.log.publish(messages, partitions, batch)


def test_fanout_stream_quarantines_what_its_routes_reject(spark, small_dir, work):
    routes = read_input(spark, small_dir, "topic_routes")
    held = RecordTable("quarantine", "messages", root=f"{work}/rejects", schema=MESSAGE_REJECT)
    jobs.route_fanout_stream(spark, dump_log(small_dir), routes, work, CommitLog(f"{work}/commits"),
                             TopicLog(f"{work}/errors"), quarantine=held)
    got = {}
    for r in held.read(spark).collect():
        got[(r.topic, r.reason)] = got.get((r.topic, r.reason), 0) + 1
    want = {(r.topic, r.reason): r.rows for r in message_quarantine_counts(messages(spark, small_dir), routes).collect()}
    assert got == want and got
