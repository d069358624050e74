"""Jobs over the messages of all topics: JSON messages as typed rows, the fields that they
hold, and an archive that outlives the topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.payloads import document_leaves, json_documents, payload_fields, typed_payloads
from quayside.functions.text import utc_wall_clock
from quayside.operators import audits
from quayside.plans.common import dump_log, messages, work
from quayside.sources import files
from quayside.sources.schemas import MESSAGE_REJECT, TOPIC_COLUMNS, TOPIC_MESSAGE
from quayside.sources.tables import KeyedTable, RecordTable
from quayside.sources.topics import TopicLog
from quayside.streaming.delivery import run_batches, run_id_of

PAYLOAD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("act", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("note", T.StringType()),
    ]
)
_IDS = ["topic", "partition", "offset"]
_WHERE = [f for f in TOPIC_MESSAGE.fields if f.name in (*_IDS, "timestamp")]


def json_table_job(spark: SparkSession, data_dir: str, schema: T.StructType = PAYLOAD, root: str | None = None,
                   source: TopicLog | None = None, topics: list[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON messages into a table with typed columns and read the table back.

    Messages that do not fit the schema are quarantined with the reason. A run with the root
    folder of an earlier one continues where that one stopped.
    """
    root = root or work(spark, "json-table")
    table = RecordTable("my_keyspace", "json_messages", root=f"{root}/tables", schema=T.StructType([*_WHERE, *schema.fields]))
    read = lambda batch: typed_payloads(batch, schema)
    stream = (source or dump_log(data_dir)).read_stream(spark, topics, max_files_per_trigger)
    _store_payloads(stream, read, ["payload.*"], table, f"{root}/checkpoints/json-table")
    return table.read(spark)


def _store_payloads(stream: DataFrame, read: Callable[[DataFrame], DataFrame], columns: list[str], table: RecordTable,
                    checkpoint: str) -> None:
    """Store what `read` finds in each batch's messages, and quarantine those with a reason."""
    rejects = RecordTable("quarantine", table.table, root=table.root, schema=MESSAGE_REJECT)
    run = run_id_of(checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        found = read(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects.append(found.where("reason is not null"), run_id=run, batch_id=batch_id)
            fits = found.where("reason is null")
            table.append(fits.select(*(f.name for f in _WHERE), *columns), run_id=run, batch_id=batch_id)
        finally:
            found.unpersist()

    run_batches(stream, store, checkpoint)


def json_document_job(spark: SparkSession, data_dir: str, root: str | None = None, source: TopicLog | None = None,
                      topics: list[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON messages into a table that keeps each document whole in a VARIANT column, so
    that any field can be queried by its path, and return the leaves of all stored documents.

    Messages that hold no JSON object, or one that is nested too deep for the column, are
    quarantined with the reason. A run with the root folder of an earlier one continues there.
    """
    root = root or work(spark, "json-documents")
    columns = T.StructType([*_WHERE, T.StructField("document", T.VariantType())])
    table = RecordTable("my_keyspace", "json_documents", root=f"{root}/tables", schema=columns)
    stream = (source or dump_log(data_dir)).read_stream(spark, topics, max_files_per_trigger)
    _store_payloads(stream, json_documents, ["document"], table, f"{root}/checkpoints/json-documents")
    return document_leaves(table.read(spark).select(*_IDS, "document"))


KEYED_STATE = T.StructType(
    [f for f in TOPIC_MESSAGE.fields if f.name != "timestampType"] + [T.StructField("slot", T.IntegerType())]
)
SLOTS = 64


def keyed_state_job(spark: SparkSession, data_dir: str, root: str | None = None, source: TopicLog | None = None,
                    topics: list[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of the newest value per topic and message key; a null value deletes the key.

    The stream's state holds the newest message of every key, deletions included, so an older
    message that arrives later changes nothing. Each batch writes the keys it changed; the table
    is cut into slots by key, of which only those touched are written.
    """
    root = root or work(spark, "keyed-state")
    table = KeyedTable("my_keyspace", "current_values", key=("topic", "key"), schema=KEYED_STATE, root=f"{root}/tables", block=("slot", 1))
    stream = (source or dump_log(data_dir)).read_stream(spark, topics, max_files_per_trigger).where("key is not null")
    newest = F.max(F.struct("timestamp", "offset", "partition", "value")).alias("newest")
    current = stream.groupBy("topic", "key").agg(newest).select("topic", "key", "newest.*")

    def store(changed: DataFrame, batch_id: int) -> None:
        table.upsert(spark, changed.withColumn("slot", F.pmod(F.xxhash64("topic", "key"), F.lit(SLOTS)).cast("int")))

    run_batches(current, store, f"{root}/checkpoints/keyed-state", output_mode="update")
    return table.read(spark).where("value is not null").select("topic", "key", "value", "partition", "offset", "timestamp")


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON fields and types that each topic's messages hold, to declare a schema from."""
    return audits.payload_field_counts(payload_fields(messages(spark, data_dir)))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """An archive's messages with their day. A filter on day, or on topic_hex (the topic's
    UTF-8 bytes in hex, which keeps topics of different case apart), reads only its folders."""
    folders = [T.StructField("topic_hex", T.StringType()), T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())]
    return spark.read.schema(T.StructType([*TOPIC_MESSAGE.fields, *folders])).parquet(archive)


def archive_topics(spark: SparkSession, source: TopicLog, topics: list[str] | None, archive: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Add what a stream delivers to an archive in folders by topic and day, once per message.

    A batch only adds files. Messages that the archive holds already are found by their ids,
    without reading stored payloads; a batch that runs again replaces its own files.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        name = f"{run_id_of(checkpoint)}-{batch_id}"
        new = audits.distinct_messages(batch)
        if files.exists(spark, archive):
            new = new.join(read_archive(spark, archive).where(F.col("batch") != name).select(*_IDS), _IDS, "left_anti")
        placed = new.select(
            *TOPIC_COLUMNS,
            # A letter first, so that no folder name reads as a number.
            F.concat(F.lit("h"), F.hex(F.encode("topic", "UTF-8"))).alias("topic_hex"),
            utc_wall_clock("timestamp").cast("date").alias("day"),
            F.lit(name).alias("batch"),
        )
        written = placed.hint("rebalance", "topic_hex", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy("topic_hex", "day", "batch").parquet(archive)

    run_batches(source.read_stream(spark, topics, max_files_per_trigger), store, checkpoint)


def topic_archive_job(spark: SparkSession, data_dir: str, root: str | None = None, run: str = "archive",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the whole message log by topic and day and read the archive back. Runs with one
    root folder share the archive; those with one name also continue where the last stopped."""
    root = root or work(spark, "archive")
    archive_topics(spark, dump_log(data_dir), None, f"{root}/archive", f"{root}/checkpoints/{run}", max_files_per_trigger)
    return read_archive(spark, f"{root}/archive").select(*TOPIC_COLUMNS, "day")
