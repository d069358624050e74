"""Declared schemas. Readers always pass them, never infer."""

from pyspark.sql import types as T

# A message as a topic reader returns it (the column names of Spark's Kafka source).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_MESSAGE.fields]

# A stored record: all nullable text.
RECORD = T.StructType(
    [
        T.StructField("create_date", T.StringType()),
        T.StructField("create_user", T.StringType()),
        T.StructField("raw_data", T.StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD.fields]

# Lineage of a record: the message and token it came from. Unique per split record.
LINEAGE_COLUMNS = ["topic", "partition", "offset", "pos"]

# A request log of either publish endpoint.
REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The consumer-group commit log.
GROUP_OFFSET = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Per-topic storage settings.
TOPIC_ROUTE = T.StructType(
    [
        T.StructField("route_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("keyspace", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("consumer_group", T.StringType()),
        T.StructField("on_error", T.StringType()),
        T.StructField("error_topic", T.StringType()),
        T.StructField("batch_seconds", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "topic_messages": TOPIC_MESSAGE,
    "stored_records": RECORD,
    "fixed_requests": REQUEST,
    "routed_requests": REQUEST,
    "group_offsets": GROUP_OFFSET,
    "topic_routes": TOPIC_ROUTE,
}

# A quarantined message: where it was and why it could not be stored.
MESSAGE_REJECT = T.StructType(
    [f for f in TOPIC_MESSAGE.fields if f.name in ("topic", "partition", "offset", "timestamp", "value")]
    + [T.StructField("reason", T.StringType())]
)

# Record tables under a shared root, as one partitioned read sees them.
ROUTED_RECORD = T.StructType(
    [
        *RECORD.fields,
        T.StructField("keyspace", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("batch", T.IntegerType()),
    ]
)
