"""Saved positions with files out of offset order, Kafka start positions, one error policy
at a time in the fan-out, and repeated dead-letter replays."""

import json

import pytest
from pyspark.sql import functions as F

from quayside.operators.positions import starting_offsets
from quayside.plans import jobs
from quayside.plans.common import dump_log
from quayside.sources.commits import CommitLog
from quayside.sources.tables import read_input
from quayside.sources.topics import TopicLog

POSITIONS = "group_id string, topic string, partition int, committed_offset long"


def test_positions_of_a_run_never_move_back(spark, work):
    commits = CommitLog(f"{work}/commits")
    for batch_id, rows in enumerate([[("g", "t", 0, 8)], [("g", "t", 0, 3), ("g", "t", 1, 5)], [("g", "t", 1, 4)]]):
        commits.advance(spark.createDataFrame(rows, POSITIONS), run_id="r", batch_id=batch_id)
    last = spark.read.parquet(f"{work}/commits/run=r/batch=2").select("partition", "committed_offset").collect()
    assert sorted(map(tuple, last)) == [(0, 8), (1, 5)]


def test_kafka_start_positions_name_every_partition(spark):
    saved = spark.createDataFrame([("g", "t", 1, 7), ("g", "other", 0, 2)], POSITIONS)
    assert json.loads(starting_offsets(saved, {"t": 3, "u": 1})) == {"t": {"0": -2, "1": 7, "2": -2}, "u": {"0": -2}}


def test_a_failing_route_leaves_routes_of_other_policies_alone(spark, small_dir, work):
    routes = read_input(spark, small_dir, "topic_routes").where(F.col("route_name").isin("route_payments", "split_main"))
    policies = {r.table_name: r.on_error for r in routes.collect()}
    assert sorted(policies.values()) == ["drop", "fail"]
    stored = []

    def write(records, batch_id):
        tables = {r.table_name for r in records.select("table_name").distinct().collect()}
        if any(policies[t] == "fail" for t in tables):
            raise RuntimeError("table store unavailable")
        stored.extend(tables)

    with pytest.raises(Exception, match="table store unavailable"):
        jobs.route_fanout_stream(
            spark, dump_log(small_dir), routes, work, CommitLog(f"{work}/commits"), TopicLog(f"{work}/errors"), write=write
        )
    assert stored == [t for t, p in policies.items() if p == "drop"]


def test_a_second_replay_adds_nothing(spark, small_dir, work):
    first = jobs.dead_letter_replay(spark, small_dir, root=work).count()
    assert first > 0
    assert jobs.dead_letter_replay(spark, small_dir, root=work).count() == first


@pytest.mark.parametrize("failures,stored", [(1, True), (2, False)])
def test_failed_tries_leave_nothing_behind(spark, small_dir, work, failures, stored):
    tried = []

    def write(batch, batch_id):
        tried.append(batch_id)
        failing = len(tried) <= failures
        table.append(batch.where("pos = 0") if failing else batch, run_id=job.run_id, batch_id=batch_id)
        if failing:
            raise RuntimeError("table store lost its connection")

    job, table, errors = jobs.dead_letter_job(spark, small_dir, write=write, root=work, tries=2)
    job.run(spark)
    whole = job.batches[0][1]
    assert len(tried) == 2 and whole > 0
    assert table.read(spark).count() == (whole if stored else 0)
    assert stored or jobs.dead_letters_of(spark, errors).count() == whole
