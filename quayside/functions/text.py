"""Text, time and naming expressions for messages and records.

Every function here returns a Column built only from Spark built-ins, so plans that use
them keep whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of a message value, in the order they are checked.
STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_INVALID_UTF8 = "invalid_utf8"

# Writer tag the ingest jobs put in create_user.
DEFAULT_USER = "api"

# Record time text: date and time with six fraction digits; the fraction is left out
# when it is zero, as Python's str(datetime) prints it.

# A legal topic name: 1 to 249 characters, each an ASCII letter, digit, '.', '_' or '-'.
_TOPIC_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary value as text; null when the value is null or not strictly valid UTF-8.

    Strict means no overlong forms, no encoded surrogates and nothing past U+10FFFF, so
    no replacement character is ever produced.
    """
    return F.try_validate_utf8(_col(value).cast("string"))


def utf8_status(value: Column | str) -> Column:
    """'ok', 'null' or 'invalid_utf8' for a binary message value."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(STATUS_NULL))
        .when(F.try_validate_utf8(v.cast("string")).isNull(), F.lit(STATUS_INVALID_UTF8))
        .otherwise(F.lit(STATUS_OK))
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def create_date_text(ts: Column | str) -> Column:
    """Record time text of an instant in UTC: 'yyyy-MM-dd HH:mm:ss.ffffff', or without the
    fraction when the microseconds are zero (never '.12' for '.120000')."""
    t = _col(ts)
    wall = utc_wall_clock(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.pmod(F.unix_micros(t), F.lit(1_000_000)) == 0, wall.cast("string"))
        .otherwise(F.rpad(wall.cast("string"), 26, "0"))
    )


# Characters with a meaning in java.util.regex; a single one is matched literally when
# preceded by a backslash.
_REGEX_META = ".$|()[]{}^?*+\\"


def _quote_literal(delimiter: str) -> str:
    """Regex matching delimiter literally. A single character keeps to the form that
    String.split handles without compiling a pattern (the character itself, or a
    backslash and a non-alphanumeric character); longer delimiters use \\Q...\\E the way
    Pattern.quote does, so a delimiter containing the end-quote marker stays literal."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_META else delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _quoted_pattern(delimiter: Column) -> Column:
    """_quote_literal as a column expression, for a delimiter that differs per row."""
    long_form = F.concat(F.lit("\\Q"), F.replace(delimiter, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    single_meta = F.concat(F.lit("\\"), delimiter)
    return (
        F.when(F.length(delimiter) != 1, long_form)
        .when(F.lit(_REGEX_META).contains(delimiter), single_meta)
        .otherwise(delimiter)
    )


def split_literal(text: Column | str, delimiter: Column | str = ",") -> Column:
    """Array of tokens of text cut at every occurrence of delimiter, taken literally.

    k delimiters give k+1 tokens; empty tokens are kept, nothing is trimmed, and an empty
    text gives one empty token. A plain string delimiter is quoted once on the driver; a
    Column delimiter (one per row, as in per-route settings) is quoted per row.
    """
    t = _col(text)
    if isinstance(delimiter, str):
        return F.split(t, _quote_literal(delimiter), -1)
    return F.split(t, _quoted_pattern(delimiter), F.lit(-1))


def dead_letter_text(source_topic: Column | str, raw_data: Column | str) -> Column:
    """'<source topic>:<raw data>'; a null raw data gives '<source topic>:'."""
    src = F.lit(source_topic) if isinstance(source_topic, str) else source_topic
    return F.concat(src, F.lit(":"), F.coalesce(_col(raw_data), F.lit("")))


def is_legal_topic_name(topic: Column | str) -> Column:
    """True when the topic is 1 to 249 ASCII letters, digits, '.', '_' or '-'."""
    return F.coalesce(_col(topic).rlike(_TOPIC_NAME_PATTERN), F.lit(False))
