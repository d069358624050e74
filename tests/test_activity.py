"""Jobs over the log's activity and payloads, against plain computations over the same rows."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.operators.nearest import with_best_mark
from quayside.operators.positions import catch_up_forecast
from quayside.plans import activity, payloads, reports
from quayside.sources.schemas import GROUP_OFFSET, TOPIC_MESSAGE
from quayside.sources.tables import read_input
from quayside.sources.topics import TopicLog

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def message(value, topic="t", partition=0, offset=0, seconds=0.0, key=None):
    as_bytes = lambda text: None if text is None else bytearray(text if isinstance(text, bytes) else text.encode())
    return (as_bytes(key), as_bytes(value), topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


@pytest.fixture()
def log_of(spark, work):
    def build(*batches):
        log = TopicLog(f"{work}/log")
        for rows in batches:
            log.write_messages(spark.createDataFrame(rows, TOPIC_MESSAGE))
        return log

    return build


@pytest.mark.parametrize("after", [False, True])
def test_best_marks_against_all_pairs(spark, after):
    random = np.random.default_rng(3)
    rows = [("ab"[n % 2], int(at), n) for n, at in enumerate(random.integers(0, 60, 80))] + [("none", 5, 99)]
    marks = [("ab"[n % 2], int(at), n % 7) for n, at in enumerate(random.integers(10, 50, 25))]
    best, pick = (F.min, min) if after else (F.max, max)
    got = with_best_mark(
        spark.createDataFrame(rows, "k string, at long, n long"), spark.createDataFrame(marks, "k string, at long, mark long"), ["k"], 8, best, after
    )
    beyond = lambda row: [m for k, at, m in marks if k == row[0] and (at >= row[1] if after else at <= row[1])]
    assert {r.n: r.mark for r in got.collect()} == {row[2]: pick(beyond(row), default=None) for row in rows}


def test_forecasts_of_a_hand_made_log(spark):
    messages = spark.createDataFrame([message("x", offset=n, seconds=n) for n in range(100)], TOPIC_MESSAGE)
    commit = lambda group, offset, seconds: (group, "t", 0, offset, T0 + dt.timedelta(seconds=seconds), None)
    commits = [commit("fast", 0, 40), commit("fast", 60, 60), commit("slow", 0, 0), commit("slow", 25, 50)]
    commits += [commit("new", 10, 5), commit("done", 50, 50), commit("done", 100, 100), commit("fast", 60, 60)]
    rows = catch_up_forecast(spark.createDataFrame(commits, GROUP_OFFSET), messages).collect()
    found = {r.group_id: (r.lag, r.read_rate and round(r.read_rate, 9), round(r.arrival_rate, 9), r.state, r.seconds_left) for r in rows}
    assert found["fast"][:4] == (40, 3.0, 1.0, "catching_up") and found["fast"][4] == pytest.approx(20)
    assert found["slow"] == (75, 0.5, 1.0, "growing", None)
    assert found["new"] == (90, None, 1.0, "unknown", None)
    assert found["done"] == (0, 1.0, 1.0, "caught_up", 0.0)
    later = catch_up_forecast(spark.createDataFrame(commits, GROUP_OFFSET), messages, T0 + dt.timedelta(seconds=55)).collect()
    assert {r.group_id for r in later if r.state == "unknown"} == {"fast", "slow", "new"}


def test_late_messages_split_a_silence(spark, log_of, small_dir, work):
    log = log_of([message("a"), message(None, offset=1, seconds=1000.5)])
    run = lambda: sorted((r.silent_from, r.silent_to, r.seconds) for r in activity.silent_periods(
        spark, small_dir, root=f"{work}/job", source=log, topics=["t"]).collect())
    assert [s for *_, s in run()] == [1000.5]
    log.write_messages(spark.createDataFrame([message("b", offset=2, seconds=300), message("a")], TOPIC_MESSAGE))
    assert [s for *_, s in run()] == [700.5]  # exactly the limit is no silence


def test_frequent_tokens_of_any_period(spark, small_dir, work):
    rows = read_input(spark, small_dir, "topic_messages").dropDuplicates(["topic", "partition", "offset"]).collect()
    start, end = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=3, hours=5)
    for period in ((None, None), (start, end)):
        counts = defaultdict(Counter)
        for r in rows:
            time = r.timestamp.astimezone(dt.timezone.utc)
            if r.value is not None and (period[0] is None or period[0] <= time < period[1]):
                try:
                    counts[r.topic].update(bytes(r.value).decode().split(","))
                except UnicodeDecodeError:
                    pass
        found = {(r.topic, r.token): (r["count"], r.total) for r in activity.frequent_tokens(spark, small_dir, *period, root=work).collect()}
        assert found
        for topic, own in counts.items():
            total = sum(own.values())
            assert {t for t, n in own.items() if n >= 0.01 * total} <= {t for name, t in found if name == topic}
            for (name, token), (count, reported) in found.items():
                if name == topic:
                    assert reported == total and own[token] >= 0.008 * total and abs(count - own[token]) <= total / 1000


def test_requests_are_confirmed_by_the_first_message_in_time(spark, work):
    # Made-up requests and messages; they arrive in two runs, some messages before their requests.
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    asked = [("fixed", 1, "t", "a", at(0)), ("routed", 1, "t", "a", at(100)), ("fixed", 2, "t", "b", at(3599)), ("fixed", 3, "u", "a", at(0)),
             ("fixed", 4, "t", "a", at(650)), ("fixed", 5, "t", "", at(7000))]
    sent = [message("a", seconds=600), message("a", seconds=601), message("b", seconds=3700), message("b", seconds=3598), message(None), message("", seconds=7000)]
    schema = "endpoint string, request_id long, topic string, value string, received_at timestamp"
    expected = {("fixed", 1): at(600), ("routed", 1): at(600), ("fixed", 2): at(3700), ("fixed", 3): None, ("fixed", 4): None, ("fixed", 5): at(7000)}
    utc = lambda time: time and time.astimezone(dt.timezone.utc)
    for part in ((asked[::2], sent[1::2]), (asked[1::2], sent[::2]), ([], [])):
        spark.createDataFrame(part[0], schema).write.mode("append").parquet(f"{work}/asked")
        spark.createDataFrame(part[1], TOPIC_MESSAGE).write.mode("append").parquet(f"{work}/sent")
        streams = [spark.readStream.schema(s).parquet(f"{work}/{n}") for n, s in (("asked", schema), ("sent", TOPIC_MESSAGE))]
        rows = activity.confirm_publishes(spark, *streams, f"{work}/job").collect()
    assert len(rows) == len(expected) and {(r.endpoint, r.request_id): utc(r.confirmed_at) for r in rows} == expected
    waiting = activity.confirm_publishes(spark, *streams, f"{work}/job", until=at(1250)).collect()
    assert {(r.endpoint, r.request_id) for r in waiting} == set(expected) - {("fixed", 4)}


def test_documents_are_kept_whole(spark, log_of, small_dir, work):
    # Invented payloads: repeated names, types that look alike, and values that hold no object.
    good = {"a": {"b": [1, "1", True, None, {}, [], 0.1]}, "A": "é\u0000", " a": -0.5}
    texts = [json.dumps(good), '{"x": 1, "x": {"y": 12345678901234567890}} ', "{}"]
    bad = ['{"a": 1} x', "[1]", "7", '{"a": 1e999}', '{"a": NaN}', '{"a": "\\ud800"}', '{"\\udc00": 1}', b'{"a": "\xff"}', None, "", '{"a":' * 5000 + "1" + "}" * 5000]
    log = log_of([message(v, offset=n) for n, v in enumerate(texts + bad)])
    rows = payloads.json_document_job(spark, small_dir, root=work, source=log, topics=["t"]).collect()
    assert sorted((r.offset, tuple(r.path), r.type, r.text, r.number) for r in rows if r.offset) == [
        (1, ("x", "y"), "number", None, 12345678901234567890.0), (2, (), "object", None, None)
    ]
    assert {(tuple(r.path), r.type, r.text, r.number) for r in rows if r.offset == 0} == {
        (("a", "b", "0"), "number", None, 1.0), (("a", "b", "1"), "string", "1", None), (("a", "b", "2"), "boolean", "true", None),
        (("a", "b", "3"), "null", None, None), (("a", "b", "4"), "object", None, None), (("a", "b", "5"), "array", None, None),
        (("a", "b", "6"), "number", None, 0.1), (("A",), "string", "é\u0000", None), ((" a",), "number", None, -0.5),
    }
    rejected = spark.read.parquet(f"{work}/tables/keyspace=quarantine").where("offset >= 3").count()
    assert rejected == len(bad)


def test_deleted_keys_stay_deleted(spark, log_of, small_dir, work):
    log = log_of([message("old", key="k", seconds=5), message("1", key="", offset=1), message("x", offset=2)], [message(None, key="k", offset=3, seconds=9)])
    run = lambda: {bytes(r.key): bytes(r.value) for r in payloads.keyed_state_job(
        spark, small_dir, root=f"{work}/job", source=log, topics=["t"], max_files_per_trigger=1).collect()}
    assert run() == {b"": b"1"}
    log.write_messages(spark.createDataFrame([message("late", key="k", offset=4, seconds=7), message("2", key="", offset=5)], TOPIC_MESSAGE))
    assert run() == {b"": b"2"}
