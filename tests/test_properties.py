"""Properties of the split and the record time text over generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions.text import create_date_text, split_literal

TEXT = st.text(alphabet=st.sampled_from(list("ab,，é\n\t \"{}:") + ["🙂"]), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_rebuild_the_text(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", split_literal("t").alias("toks")).collect()
    for r in rows:
        assert ",".join(r.toks) == texts[r.i]
        assert len(r.toks) == texts[r.i].count(",") + 1


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_000_000_000_000_000), min_size=1, max_size=20))
def test_time_text_matches_python(spark, micros):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    stamps = [epoch + dt.timedelta(microseconds=m) for m in micros]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, ts timestamp")
    for r in df.select("i", create_date_text("ts").alias("c")).collect():
        want = str(stamps[r.i].replace(tzinfo=None))
        assert r.c == want
