"""Reports over a tiny log with expected rows worked out by hand.

The log, commits and records are made up for the test: copies, gaps, null and undecodable
values, late times, a reset, ties, and a position past the end.
"""

import datetime as dt

import pytest

from quayside.plans import jobs, payloads, repairs, reports
from quayside.plans.common import record_table
from quayside.sources.schemas import TABLE_SCHEMAS


def at(hour: int, minute: int = 0, day: int = 4) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def message(topic, partition, offset, time, value):
    return (None, value, topic, partition, offset, time, 0)


MESSAGES = [
    message("my_topic", 0, 1, at(1), b"a,b"),
    message("my_topic", 0, 1, at(1), b"a,b"),  # delivered twice
    message("my_topic", 0, 5, at(3), b"a"),
    message("my_topic", 0, 6, at(2), None),  # late
    message("my_topic", 0, 9, at(4, day=5), b"\xff"),
    message("my_topic", 1, 2, at(1), b""),
    message("error_topic_data", 0, 0, at(1), b"my_topic:x"),
    message("error_topic_data", 0, 1, at(2), b"my_topic:yz"),
    message("lonely", 0, 3, at(1), b'{"id": 1, "act": "go", "tags": ["u", null]}'),
    message("lonely", 0, 4, at(1), b'{"id": 2, "id": 3, "tags": ["u"], "more": 1.5} '),
    message("lonely", 0, 5, at(2), b'{"id": "4"}'),
]
COMMITS = [
    ("topic", "my_topic", 0, 9, at(1), None),
    ("topic", "my_topic", 0, 5, at(2), None),  # a reset
    ("topic", "my_topic", 0, 6, at(2), None),  # tie: the larger offset counts
    ("other", "my_topic", 0, 1, at(1), None),
    ("other", "my_topic", 1, 50, at(1), None),  # past the end
    ("dead-letter-reprocess", "error_topic_data", 0, 1, at(1), None),
]
RECORDS = [
    ("2026-03-04 01:00:00", "api", "a"),
    ("2026-03-04 01:00:00", "api", "a"),
    ("2026-03-04 03:00:00", "other", "a"),
    (None, None, ""),
]
ROUTES = [
    ("main", "my_topic", "k", "t", "split", ",", "topic", "drop", None, 5),
    ("second", "my_topic", "k", "u", "direct", None, "new", "drop", None, 5),
    ("dead", "error_topic_data", "k", "v", "direct", None, None, "fail", None, 5),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in [("topic_messages", MESSAGES), ("group_offsets", COMMITS), ("stored_records", RECORDS), ("topic_routes", ROUTES)]:
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    key = lambda row: tuple((v is not None, str(v).rjust(9)) for v in row)
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=key)


EXPECTED = [
    (reports.redelivered_messages_report, ["topic", "offset", "copies"], [("my_topic", 1, 2)]),
    (
        reports.topic_partition_volume_report,
        ["topic", "partition", "messages", "deliveries", "null_values", "invalid_values", "value_bytes", "min_offset", "max_offset"],
        [("lonely", 0, 3, 3, 0, 0, 101, 3, 5), ("my_topic", 0, 4, 5, 1, 1, 5, 1, 9), ("my_topic", 1, 1, 1, 0, 0, 0, 2, 2), ("error_topic_data", 0, 2, 2, 0, 0, 21, 0, 1)],
    ),
    # From the first offset of the 4th (1) up to the first of the 5th (9); the copy is kept.
    (reports.replay_time_window_report, ["partition", "offset", "raw_data"], [(0, 1, "a,b"), (0, 1, "a,b"), (0, 5, "a"), (0, 6, None), (1, 2, "")]),
    (
        reports.saved_positions_report,
        ["group_id", "partition", "committed_offset"],
        [("other", 0, 1), ("other", 1, 50), ("topic", 0, 6), ("dead-letter-reprocess", 0, 1)],
    ),
    (reports.position_resets_report, ["group_id", "previous_offset", "committed_offset", "reread"], [("topic", 9, 5, 4)]),
    (
        reports.consumer_lag_report,
        ["group_id", "partition", "committed_offset", "end_offset", "lag"],
        [("other", 0, 1, 10, 4), ("other", 1, 50, 3, 0), ("topic", 0, 6, 10, 2), ("dead-letter-reprocess", 0, 1, 2, 1)],
    ),
    (reports.route_lag_report, ["route_name", "partitions", "committed_partitions", "lag"], [("main", 2, 1, 3), ("second", 2, 0, 5)]),
    (reports.unrouted_topics_report, ["topic", "messages", "deliveries"], [("lonely", 3, 3)]),
    (reports.dead_letter_backlog_report, ["source_topic", "dead_letters", "raw_bytes"], [("my_topic", 1, 2)]),
    (reports.missing_records_audit_report, ["create_date", "raw_data", "expected", "stored", "missing"], [
        ("2026-03-04 01:00:00", "", 1, 0, 1), ("2026-03-04 01:00:00", "b", 1, 0, 1), ("2026-03-04 03:00:00", "a", 1, 0, 1),
    ]),
    (reports.stored_daily_counts_report, ["ingest_day", "create_user", "records", "empty_rows"], [(None, None, 1, 1), ("2026-03-04", "api", 2, 0), ("2026-03-04", "other", 1, 0)]),
    (reports.stored_records_dedupe_report, ["create_user", "raw_data", "copies"], [(None, "", 1), ("api", "a", 2), ("other", "a", 1)]),
    (reports.batch_preview_report, ["raw_data"], [(None,), ("",), ("a",), ("a,b",), ("a,b",)]),
    (jobs.offset_commit, ["partition", "committed_offset"], [(0, 10), (1, 3)]),
    (jobs.per_batch_sink, ["partition", "rows"], [(0, 5), (1, 1)]),
    (payloads.json_table_job, ["offset", "id", "act", "n", "tags", "note"], [(4, 3, None, None, ["u"], None)]),
    (
        payloads.payload_field_report,
        ["field", "type", "messages", "objects"],
        [("id", "number", 2, 3), ("id", "string", 1, 3), ("act", "string", 1, 3), ("more", "number", 1, 3), ("tags", "array", 2, 3)],
    ),
]


@pytest.mark.parametrize("query,columns,expected", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_expected_rows(spark, folder, query, columns, expected):
    assert rows(query(spark, folder), *columns) == sorted(expected, key=lambda row: tuple((v is not None, str(v).rjust(9)) for v in row))


def test_a_rewind_stores_every_batch_and_goes_on_after_a_stop(spark, folder, work):
    rewind = lambda: repairs.group_rewind_job(spark, folder, since=at(2), limit=1, root=work, batches_per_write=1)
    plan = [("my_topic", 0, 0, 9, 10, 1, 0), ("my_topic", 1, 0, 2, 3, 1, 1)]  # saved before 02:00: offset 9
    columns = ["topic", "partition", "batch", "first_offset", "committed_offset", "deliveries", "records"]
    assert rows(rewind(), *columns) == plan
    table = record_table(work, "my_keyspace", "table_1")
    assert rows(table.read(spark)) == [("2026-03-04 01:00:00", "api", "")]
    rewind()
    assert table.read(spark).count() == 1


def test_a_second_repair_adds_nothing(spark, folder, work):
    table = record_table(work, "my_keyspace", "table_1")
    table.append(reports.stored_records(spark, folder))
    assert repairs.restore_missing_records(spark, folder, table).count() == len(RECORDS) + 3
    assert repairs.restore_missing_records(spark, folder, table).count() == len(RECORDS) + 3


def test_archiving_again_adds_nothing(spark, folder, work):
    archive = lambda run: payloads.topic_archive_job(spark, folder, work, run)
    assert archive("first").count() == archive("first").count() == archive("second").count() == len(MESSAGES) - 1
    days = payloads.read_archive(spark, f"{work}/archive").where("day = date'2026-03-05'")
    assert [r.offset for r in days.collect()] == [9]


def test_payloads_of_any_depth_and_length(spark):
    deep = b'{"id": 7, "tags": [], "deep": ' + b"[" * 20_000 + b"]" * 20_000 + b"}"
    values = [deep, b'{"id": ' + b"9" * 5000 + b"}", b'{"note": "\\ud800"}', b"[1]", b"{} x", b'{"id": 9223372036854775807}', b'{"id": 1.0}', None]
    messages = spark.createDataFrame([message("t", 0, n, at(1), v) for n, v in enumerate(values)], TABLE_SCHEMAS["topic_messages"])
    found = {r.offset: r.reason for r in payloads.typed_payloads(messages, payloads.PAYLOAD).collect()}
    assert found == {0: None, 1: "wrong_type", 2: "wrong_type", 3: "not_object", 4: "not_json", 5: None, 6: "wrong_type", 7: "null_value"}
