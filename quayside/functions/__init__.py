"""Column expressions shared by the operators; all of them stay inside the JVM except
the request-body validator, which is an Arrow-batched pandas UDF."""

from quayside.functions.text import (
    create_date_text,
    dead_letter_text,
    decode_utf8,
    is_legal_topic_name,
    split_literal,
    utc_wall_clock,
    utf8_status,
)

__all__ = [
    "create_date_text",
    "dead_letter_text",
    "decode_utf8",
    "is_legal_topic_name",
    "split_literal",
    "utc_wall_clock",
    "utf8_status",
]
