"""Streams over tables stored as folders of part files, and over logs published in steps."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.plans import jobs
from quayside.sources.topics import TopicLog


@pytest.fixture(scope="module")
def many_files(spark, small_dir, tmp_path_factory) -> str:
    """The smallest tables with the message log and the requests in several part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in os.listdir(small_dir):
        if name in ("topic_messages.parquet", "fixed_requests.parquet"):
            spark.read.parquet(f"{small_dir}/{name}").repartition(3).write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{small_dir}/{name}", folder / name)
    return str(folder)


def rows(df, *drop) -> Counter:
    return Counter(tuple(r) for r in df.drop("create_date", *drop).collect())


@pytest.mark.parametrize(
    "job",
    [
        jobs.split_stream_job,
        jobs.direct_stream_job,
        jobs.topic_stream_resume,
        jobs.topic_stream_direct,
        jobs.micro_batch_trigger,
        jobs.topic_route_fanout,
        jobs.offset_commit,
        jobs.hourly_topic_volume_stream,
        jobs.dead_letter_reprocess_stream,
    ],
)
def test_streams_read_every_part_file(spark, small_dir, many_files, job):
    whole = rows(job(spark, small_dir))
    assert whole and rows(job(spark, many_files)) == whole


def test_hourly_volume_does_not_depend_on_the_batches(spark, small_dir, many_files):
    assert rows(jobs.hourly_topic_volume_stream(spark, many_files, 1)) == rows(jobs.hourly_topic_volume_stream(spark, small_dir))


def test_offsets_go_on_over_publishes(spark, tmp_path):
    log = TopicLog(path=f"{tmp_path}/log")
    last = -1
    for n in range(3):
        log.publish(spark.createDataFrame([("t", f"{n}-{k}") for k in range(4)], "topic string, value string"))
        offsets = sorted(r.offset for r in log.read(spark, ["t"]).where(F.col("value").cast("string").startswith(f"{n}-")).collect())
        assert len(set(offsets)) == 4 and offsets[0] > last
        last = offsets[-1]
