"""Physical plan checks: the ingest path stays narrow and inside the JVM, scans prune."""

from quayside.operators.records import to_records
from quayside.plans.common import messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_path_has_no_exchange_and_no_python(spark, small_dir):
    plan = _plan(to_records(messages(spark, small_dir, ["my_topic"]), split=True))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    df = messages(spark, small_dir, ["my_topic"]).select("value")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,my_topic)]" in plan or "In(topic" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
