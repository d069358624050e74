"""Topic logs: publish messages, and read topics as a batch or a stream.

With format 'kafka' a TopicLog is a Kafka cluster reached through Spark's Kafka source
and sink (the options carry kafka.bootstrap.servers and the like). With format 'parquet'
it is a folder that stands in for one offline:

    <path>/_t=<hex of the UTF-8 topic name>/_p=<partition>/_w=<name of the write>/part-*.parquet

The hex folder name keeps topics that differ only in case, or that hold '/', spaces or
non-ASCII letters, apart on every file system, and lets a reader subscribe to a topic by
listing one folder. Files hold the message columns of Spark's Kafka source unchanged.
A stream over the folder takes one file per trigger when asked to, and every file holds
one topic partition, so batch boundaries fall on partition files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources import files
from quayside.sources.schemas import TOPIC_COLUMNS, TOPIC_MESSAGE

_TOPIC_DIR = "_t"
_PARTITION_DIR = "_p"
_WRITE_DIR = "_w"

# Files of a log dump in one micro-batch, unless a caller sets a limit.
DUMP_FILES_PER_TRIGGER = 1000


def _topic_hex(topic: str) -> str:
    return topic.encode("utf-8").hex().upper()


def as_message_value(text: Column) -> Column:
    """Text as a message value: its UTF-8 bytes, null for null."""
    return F.encode(text, "UTF-8")


@dataclass(frozen=True)
class TopicLog:
    """A topic log. dump names one Parquet file in path that holds a copy of a whole log
    (all topics, any row order); such a log is read-only. partitions holds the partition
    counts of Kafka topics; with them a stream starts reading at its saved positions
    instead of reading from the earliest offset and leaving rows out."""

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    dump: str | None = None
    partitions: dict[str, int] = field(default_factory=dict)

    # ---- writing -------------------------------------------------------------------

    def write_messages(self, messages: DataFrame) -> None:
        """Add messages that already carry every message column (a copy of a log).

        Used to load a dump of a topic log, with its partitions and offsets, into the
        offline log. Row order does not matter; each (topic, partition) lands in its own
        folder, with no shuffle.
        """
        if self.format != "parquet":
            raise ValueError("offsets of a Kafka topic are assigned by the brokers; use publish()")
        if self.dump:
            raise ValueError("a log dump is read-only")
        # The next publish looks for the last offset once more.
        files.write_text(messages.sparkSession, self._next_offset, "")
        _write_partition_files(messages.select(TOPIC_COLUMNS), self.path)

    @property
    def _next_offset(self) -> str:
        return f"{self.path.rstrip('/')}/_next_offset"

    def publish(self, messages: DataFrame, partitions: int = 1, batch: str | None = None) -> None:
        """Publish keyless messages: columns topic and value (text or bytes), optional
        key, timestamp (producer time, default now) and headers.

        The write is synchronous: it returns only after every message is acknowledged
        (Kafka sink) or committed (file log). Offline, a message's partition is a hash of
        its topic and value, and offsets are assigned after the rows are gathered per
        partition, increasing within a file and above every offset stored before, so a
        group that has read the log finds what is published later; a Kafka cluster assigns
        both itself. The next free offset is kept beside the log, so a publish reads nothing of
        it unless an earlier one was cut short.

        A batch that is published again under its name replaces its earlier messages offline;
        Kafka gets them a second time.
        """
        cols = set(messages.columns)
        value = F.col("value")
        if dict(messages.dtypes)["value"] == "string":
            value = as_message_value(value)
        key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
        if self.dump:
            raise ValueError("a log dump is read-only")
        if self.format == "kafka":
            out = [F.col("topic"), key.alias("key"), value.alias("value")]
            if "headers" in cols:
                out.append(F.col("headers"))
            messages.select(out).write.format("kafka").options(**self.options).save()
            return
        ts = F.col("timestamp").cast("timestamp") if "timestamp" in cols else F.current_timestamp()
        out = messages.select(
            key.alias("key"),
            value.alias("value"),
            F.col("topic"),
            F.pmod(F.xxhash64(F.col("topic"), value), F.lit(partitions)).cast("int").alias("partition"),
            ts.alias("timestamp"),
            F.lit(0).alias("timestampType"),
            (F.col("headers") if "headers" in cols else F.lit(None).cast(HEADERS)).alias("headers"),
        )
        spark = messages.sparkSession
        known = files.read_text(spark, self._next_offset)
        if not known and files.exists(spark, self.path):
            known = (self.read_all(spark).agg(F.max("offset")).first()[0] or 0) + 1
        files.write_text(spark, self._next_offset, "")
        last = _write_partition_files(out, self.path, first_offset=int(known or 0), name=batch)
        files.write_text(spark, self._next_offset, str(int(known or 0) if last is None else last + 1))

    # ---- reading -------------------------------------------------------------------

    def _topic_paths(self, topics: list[str]) -> list[str]:
        return [f"{self.path.rstrip('/')}/{_TOPIC_DIR}={_topic_hex(t)}" for t in topics]

    def read(self, spark: SparkSession, topics: list[str], with_headers: bool = False) -> DataFrame:
        """Every message of the topics (exact names) as a batch, with the declared schema."""
        schema = _schema(with_headers)
        if self.format == "kafka":
            df = (
                spark.read.format("kafka")
                .options(**self.options)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .option("includeHeaders", str(with_headers).lower())
                .load()
            )
            return df.select([f.name for f in schema.fields])
        if self.dump:
            whole = spark.read.schema(schema).parquet(f"{self.path.rstrip('/')}/{self.dump}")
            return whole.where(F.col("topic").isin(topics))
        paths = [p for p in self._topic_paths(topics) if files.exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(
            [f.name for f in schema.fields]
        )

    def read_all(self, spark: SparkSession, with_headers: bool = False) -> DataFrame:
        """Every message of every topic in an offline log, as a batch."""
        if self.format == "kafka":
            raise ValueError("name the topics to read from Kafka")
        schema = _schema(with_headers)
        if self.dump:
            return spark.read.schema(schema).parquet(f"{self.path.rstrip('/')}/{self.dump}")
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.path).select(
            [f.name for f in schema.fields]
        )

    def read_stream(
        self,
        spark: SparkSession,
        topics: list[str] | None,
        max_files_per_trigger: int | None = None,
        max_offsets_per_trigger: int | None = None,
        starting_offsets: str | None = None,
        with_headers: bool = False,
    ) -> DataFrame:
        """The topics as a streaming DataFrame with the declared message schema (topics
        None: every topic of a log dump).

        starting_offsets is Kafka's option text ('earliest', 'latest' or its JSON); the
        file log always starts at its first file and positions are applied as a filter
        (see operators.positions.from_positions).
        """
        schema = _schema(with_headers)
        columns = [*TOPIC_COLUMNS, *(["headers"] if with_headers else [])]
        if self.format == "kafka":
            reader = spark.readStream.format("kafka").options(**self.options).option("subscribe", ",".join(topics))
            reader = reader.option("startingOffsets", starting_offsets or "earliest")
            reader = reader.option("includeHeaders", str(with_headers).lower())
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
            return reader.load().select(columns)
        if self.dump:
            # The topic filter reaches each micro-batch's file scan; no topics: all of them.
            reader = spark.readStream.schema(schema)
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or DUMP_FILES_PER_TRIGGER)
            stream = reader.parquet(files.table_pattern(self.path, self.dump))
            if topics is not None:
                stream = stream.where(F.col("topic").isin(topics))
            return stream.select(columns)
        streams = []
        for path in self._topic_paths(topics):
            reader = spark.readStream.schema(schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            streams.append(reader.parquet(path).select(columns))
        out = streams[0]
        for s in streams[1:]:
            out = out.unionByName(s)
        return out

    def ensure_topics(self, spark: SparkSession, topics: list[str]) -> None:
        """Create empty topic folders so a stream can subscribe before the first message."""
        if self.format != "parquet" or self.dump:
            return
        for path in self._topic_paths(topics):
            if not files.exists(spark, path):
                spark.createDataFrame([], TOPIC_MESSAGE).write.parquet(f"{path}/{_PARTITION_DIR}=0/{_WRITE_DIR}=none")


def _write_partition_files(messages: DataFrame, path: str, first_offset: int | None = None, name: str | None = None) -> int | None:
    """Add messages to the log folder, one folder per topic partition, under the write's name;
    returns the largest offset written when offsets are assigned here.

    The rebalance hint gathers each topic partition's rows into few tasks before the
    write, so an unordered input does not leave a small file per task and partition;
    adaptive execution splits a partition that holds a large share of the rows over
    several tasks instead of one. Offsets, when assigned here, are numbered after that
    shuffle, so the shuffle's input stays deterministic and a lost task reruns cleanly.
    """
    gathered = (
        messages.withColumn(_TOPIC_DIR, F.hex(F.encode("topic", "UTF-8")))
        .withColumn(_PARTITION_DIR, F.col("partition"))
        .withColumn(_WRITE_DIR, F.lit(f"w{name or uuid.uuid4().hex}"))
        .hint("rebalance", _TOPIC_DIR, _PARTITION_DIR)
    )
    if first_offset is not None:
        gathered = gathered.withColumn("offset", F.monotonically_increasing_id() + first_offset)
    written = Observation()
    (
        gathered.select(*TOPIC_COLUMNS, *[c for c in gathered.columns if c not in TOPIC_COLUMNS])
        .observe(written, F.max("offset").alias("last"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_TOPIC_DIR, _PARTITION_DIR, _WRITE_DIR)
        .parquet(path)
    )
    return written.get.get("last")


HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))


def _schema(with_headers: bool) -> T.StructType:
    if not with_headers:
        return TOPIC_MESSAGE
    return T.StructType([*TOPIC_MESSAGE.fields, T.StructField("headers", HEADERS)])


def header_text(name: str) -> Column:
    """The text of the first header with this name, or null."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.decode(F.element_at(found, 1)["value"], "UTF-8")
