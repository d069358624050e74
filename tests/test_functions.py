"""Column functions on literal edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quayside.functions.text import (
    create_date_text,
    dead_letter_text,
    decode_utf8,
    is_legal_topic_name,
    split_literal,
    utf8_status,
)

SPLIT_CASES = [
    ("a,b,c", ["a", "b", "c"]),
    ("abc", ["abc"]),
    ("", [""]),
    (",", ["", ""]),
    ("a,,b,", ["a", "", "b", ""]),
    (" a , b", [" a ", " b"]),
    ("x,x", ["x", "x"]),
    ('"x,y",z', ['"x', 'y"', "z"]),
    ('{"a":1,"b":2}', ['{"a":1', '"b":2}']),
    ("a\nb,c", ["a\nb", "c"]),
    ("甲，乙,é", ["甲，乙", "é"]),
    (",,,", ["", "", "", ""]),
]


def test_comma_split_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in SPLIT_CASES], "t string")
    got = [r.toks for r in df.select(split_literal("t").alias("toks")).collect()]
    assert got == [toks for _, toks in SPLIT_CASES]


@pytest.mark.parametrize(
    "delimiter,text,tokens",
    [
        (";", "a;b;;c", ["a", "b", "", "c"]),
        ("|", "a|b|", ["a", "b", ""]),
        (".", "a.b", ["a", "b"]),
        ("\\E", "a\\Eb", ["a", "b"]),
        ("::", "a::b:c", ["a", "b:c"]),
        ("*", "*", ["", ""]),
        ("x", "axbx", ["a", "b", ""]),
        ("$", "1$2", ["1", "2"]),
        ("\\", "a\\b", ["a", "b"]),
        ("é", "aébé", ["a", "b", ""]),
        ("[", "a[b", ["a", "b"]),
    ],
)
def test_literal_split_any_delimiter(spark, delimiter, text, tokens):
    df = spark.createDataFrame([(text, delimiter)], "t string, d string")
    by_value = df.select(split_literal("t", delimiter).alias("x")).first().x
    by_column = df.select(split_literal("t", F.col("d")).alias("x")).first().x
    assert by_value == tokens
    assert by_column == tokens


def test_split_law_tokens_rebuild_text(spark):
    texts = ["a,b", "", ",", "x,,y,", "no commas", "é,甲,🙂"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", split_literal("t").alias("toks"))
    for row in df.collect():
        assert ",".join(row.toks) == row.t
        assert len(row.toks) == row.t.count(",") + 1


def test_create_date_text(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    micros = [0, 1, 120000, 999999]
    df = spark.createDataFrame([(base + dt.timedelta(microseconds=m),) for m in micros], "ts timestamp")
    got = [r.c for r in df.select(create_date_text("ts").alias("c")).collect()]
    assert got == [
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00.000001",
        "2024-01-01 00:00:00.120000",
        "2024-01-01 00:00:00.999999",
    ]


def test_create_date_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_micros(1772445600120000) AS ts")
        assert df.select(create_date_text("ts").alias("c")).first().c == "2026-03-02 10:00:00.120000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utf8_status_and_decode(spark):
    values = [b"abc", b"", None, b"a\xff", "é".encode(), b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80"]
    df = spark.createDataFrame([(None if v is None else bytearray(v),) for v in values], "v binary")
    rows = df.select(utf8_status("v").alias("s"), decode_utf8("v").alias("t")).collect()
    assert [r.s for r in rows] == ["ok", "ok", "null", "invalid_utf8", "ok", "invalid_utf8", "invalid_utf8", "invalid_utf8"]
    assert [r.t for r in rows] == ["abc", "", None, None, "é", None, None, None]


def test_dead_letter_text(spark):
    df = spark.createDataFrame([("a",), ("",), ("a:b",), ("é",), (None,)], "raw string")
    got = [r.v for r in df.select(dead_letter_text("t", "raw").alias("v")).collect()]
    assert got == ["t:a", "t:", "t:a:b", "t:é", "t:"]


def test_topic_names(spark):
    names = ["my_topic", "a.b-c_9", "", " x", "a/b", "ünï", "x" * 249, "x" * 250, "abc\n", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.ok for r in df.select(is_legal_topic_name("n").alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, True, False, False, False]


# Request bodies below are made up for the test.
FIXED_CASES = [
    ('{"data":"a,b"}', "a,b", None),
    ('{"data":""}', "", None),
    ('{"data":"{\\"a\\":1}"}', '{"a":1}', None),
    ('{"data":"a","topic":"z"}', "a", None),
    ('  {"data":"a"}\n', "a", None),
    ('{"data":"first","data":"last"}', "last", None),
    ('{"d\\u0061ta":"esc"}', "esc", None),
    ('{"data":{"a":1}}', None, "not_string"),
    ('{"data":5}', None, "not_string"),
    ('{"data":null}', None, "not_string"),
    ('{"data":true}', None, "not_string"),
    ('{"data":["a"]}', None, "not_string"),
    ("{}", None, "missing_field"),
    ('{"Data":"a"}', None, "missing_field"),
    ('[{"data":"a"}]', None, "not_object"),
    ("null", None, "not_object"),
    ('"text"', None, "not_object"),
    ("nope", None, "not_json"),
    ('{"data":"a"} trailing', None, "not_json"),
    ('{"data":"a"', None, "not_json"),
    ('{"data":NaN}', None, "not_json"),
    ('{"data":"bad \\ud800 half"}', None, "not_encodable"),
    ('{"data":"pair \\ud83d\\ude42"}', "pair 🙂", None),
    (None, None, "no_body"),
]


def test_hourly_windows_are_utc_hours_in_any_session_zone(spark):
    import datetime as dt

    from quayside.operators.audits import hourly_topic_volume

    at = dt.datetime(2026, 3, 2, 10, 59, 59, tzinfo=dt.timezone.utc)
    rows = [("t", 0, 1, at, b"a"), ("t", 0, 1, at, b"a"), ("t", 0, 2, at + dt.timedelta(seconds=2), None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = sorted((r.window_start.timestamp(), r.messages, r.deliveries, r.value_bytes)
                     for r in hourly_topic_volume(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    ten = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc).timestamp()
    assert got == [(ten, 1, 2, 1), (ten + 3600, 1, 1, 0)]


def test_record_time_text_is_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from quayside.functions.text import create_date_text

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist on this day in New York.
        times = spark.createDataFrame([(1772937000_000000,), (1772937000_120000,)], "t long").select(
            create_date_text(F.timestamp_micros("t")).alias("text")
        )
        assert [r.text for r in times.collect()] == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.120000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
