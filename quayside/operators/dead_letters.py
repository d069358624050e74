"""Dead letters: '<source topic>:<raw data>' messages on an error topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import dead_letter_text, decode_utf8

DEFAULT_ERROR_TOPIC = "error_topic_data"


def format_dead_letters(records: DataFrame, source_topic: str, error_topic: str = DEFAULT_ERROR_TOPIC) -> DataFrame:
    """(topic, value) dead letters of records: value is the source topic, ':' and the
    raw data, with no time, user or cause; a null raw data gives '<source topic>:'."""
    return records.select(F.lit(error_topic).alias("topic"), dead_letter_text(source_topic, "raw_data").alias("value"))


def text_headers(**values: Column) -> Column:
    """Message headers of these names and texts."""
    return F.array(*(F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value")) for name, text in values.items()))


def parse_dead_letters(messages: DataFrame, *extra: str) -> DataFrame:
    """Split each dead letter at its first ':' into source_topic and raw_data.

    Null and undecodable values are left out. A text without ':' gives a null
    source_topic and the whole text as raw_data; nothing is trimmed. Extra columns are kept.
    """
    text = decode_utf8("value")
    decoded = messages.select("partition", "offset", "timestamp", *extra, text.alias("text")).where(F.col("text").isNotNull())
    cut = F.instr("text", ":")
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        *extra,
        F.when(cut > 0, F.substring("text", F.lit(1), cut - 1)).alias("source_topic"),
        F.when(cut > 0, F.expr("substring(text, instr(text, ':') + 1)")).otherwise(F.col("text")).alias("raw_data"),
    )
