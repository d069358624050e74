"""The quarantine summary against its parts, and restarts of the dead-letter reprocessing stream."""

from pyspark.sql import functions as F

from quayside.plans import jobs, reports
from quayside.plans import reference_sql as sql
from quayside.plans.common import dump_log
from quayside.sources import files
from quayside.sources.commits import CommitLog
from quayside.sources.schemas import ROUTED_RECORD
from quayside.sources.tables import read_input
from tests.compare import diff, duck


def test_message_part_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = reports.quarantine_summary_report(spark, folder).where(F.col("source") == "topic_messages").drop("source")
        problem = diff(got, duck(folder), sql.MESSAGE_QUARANTINE_COUNTS_SQL)
        assert problem is None, problem


def _stored(spark, tables):
    if not files.exists(spark, tables):
        return 0
    return spark.read.schema(ROUTED_RECORD).parquet(tables).count()


def test_reprocess_restart_stores_nothing_twice(spark, small_dir, work):
    routes = read_input(spark, small_dir, "topic_routes")
    commits = CommitLog(f"{work}/commits")
    first = jobs.reprocess_dead_letters(spark, dump_log(small_dir), routes, commits, f"{work}/a")
    stored = _stored(spark, first)
    assert stored > 0
    # Same checkpoint: nothing new arrived, so no batch runs.
    again = jobs.reprocess_dead_letters(spark, dump_log(small_dir), routes, commits, f"{work}/a")
    assert _stored(spark, again) == stored
    # Fresh checkpoint, same group: the saved positions are past every letter.
    fresh = jobs.reprocess_dead_letters(spark, dump_log(small_dir), routes, commits, f"{work}/b")
    assert _stored(spark, fresh) == 0
