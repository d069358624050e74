"""From messages to records: decode, reject, split, stamp, tag and conform.

A record is (create_date, create_user, raw_data). Records keep their lineage columns
topic, partition, offset and pos until they are written, so sinks can key them and
failure policies can tell which message they came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (
    DEFAULT_USER,
    STATUS_INVALID_UTF8,
    STATUS_OK,
    create_date_text,
    decode_utf8,
    split_literal,
    utf8_status,
)
from quayside.sources.schemas import LINEAGE_COLUMNS, RECORD_COLUMNS


def message_values(messages: DataFrame) -> DataFrame:
    """Add text (the value decoded as UTF-8, null when null or invalid) and status
    ('ok', 'null' or 'invalid_utf8'); the key is dropped."""
    return messages.drop("key").withColumn("text", decode_utf8("value")).withColumn("status", utf8_status("value"))


def rejected_messages(messages: DataFrame, reject_null: bool = True) -> DataFrame:
    """Messages a job cannot store, with reason 'null_value' or 'invalid_utf8'.

    Split jobs reject null values; direct jobs store them as null and reject only bytes
    that are not valid UTF-8. An empty value is valid.
    """
    status = utf8_status("value")
    reason = F.when(status == "null", F.lit("null_value")).when(status == "invalid_utf8", F.lit("invalid_utf8"))
    out = messages.withColumn("reason", reason)
    keep = F.col("reason").isNotNull() if reject_null else F.col("reason") == "invalid_utf8"
    return out.where(keep)


def split_tokens(df: DataFrame, text: str = "text", delimiter: str | Column = ",") -> DataFrame:
    """One row per token of text with its 0-based pos; rows with null text give none."""
    return df.select("*", F.posexplode(split_literal(text, delimiter)).alias("pos", "token"))


def stamp_ingest_time(df: DataFrame, clock: Column | str | None = None) -> DataFrame:
    """Add create_date, the record time text of clock (default: the message timestamp).

    Pass the clock in rather than reading the wall clock inside a batch writer: a
    replayed batch then gets the same text again.
    """
    return df.withColumn("create_date", create_date_text(clock if clock is not None else F.col("timestamp")))


def tag_user(df: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Add the constant writer tag create_user."""
    return df.withColumn("create_user", F.lit(user))


def conform_schema(df: DataFrame, lineage: bool = False) -> DataFrame:
    """Exactly the record columns create_date, create_user, raw_data, as nullable text, in
    order; with lineage=True the lineage columns follow them."""
    # nullif with null changes no value, but makes a column nullable whatever it is built from.
    cols = [F.nullif(F.col(c).cast("string"), F.lit(None)).alias(c) for c in RECORD_COLUMNS]
    if lineage:
        cols += [F.col(c) for c in LINEAGE_COLUMNS]
    return df.select(cols)


@dataclass(frozen=True)
class RecordPlan:
    """The expressions that turn messages into records with lineage: a filter and two
    projections. Built once and applied to any number of DataFrames; a micro-batch
    handler applies it to every batch without rebuilding the expressions."""

    keep: Column
    tokens: list[Column]
    records: list[Column]

    def apply(self, messages: DataFrame) -> DataFrame:
        return messages.where(self.keep).select(*self.tokens).select(*self.records)


def record_plan(
    split: bool = True,
    delimiter: str | Column = ",",
    clock: Column | str | None = None,
    user: str = DEFAULT_USER,
) -> RecordPlan:
    """The steps of message_values, split_tokens, stamp_ingest_time, tag_user and
    conform_schema, fused into one filter and two projections (see to_records)."""
    status = utf8_status("value")
    text = decode_utf8("value")
    when = F.col(clock) if isinstance(clock, str) else (clock if clock is not None else F.col("timestamp"))
    lineage = [F.col("topic"), F.col("partition"), F.col("offset"), when.alias("_clock")]
    if split:
        keep = status == STATUS_OK
        tokens = [*lineage, F.posexplode(split_literal(text, delimiter)).alias("pos", "raw_data")]
    else:
        keep = status != STATUS_INVALID_UTF8
        tokens = [*lineage, F.lit(0).alias("pos"), text.alias("raw_data")]
    records = [
        create_date_text("_clock").alias("create_date"),
        F.lit(user).cast("string").alias("create_user"),
        F.col("raw_data").cast("string").alias("raw_data"),
        *[F.col(c) for c in LINEAGE_COLUMNS],
    ]
    return RecordPlan(keep, tokens, records)


def to_records(
    messages: DataFrame,
    split: bool = True,
    delimiter: str | Column = ",",
    clock: Column | str | None = None,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Records with lineage from messages, as the ingest jobs store them.

    split=True: null and undecodable values are left out (see rejected_messages), and
    each text gives one record per token. split=False: one record per message with the
    whole text; a null value gives a null raw_data, undecodable bytes are left out.
    """
    return record_plan(split, delimiter, clock, user).apply(messages)
