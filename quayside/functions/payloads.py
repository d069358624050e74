"""JSON message values: their top-level fields, and values that fit typed columns.

Spark's JSON readers convert values ("5" becomes a number, 5 a text) and accept trailing
text, so values are read over Arrow batches with the strict decoder of request bodies.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.requests import NOT_ENCODABLE, NOT_JSON, NOT_OBJECT, without_nesting

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
WRONG_TYPE = "wrong_type"
NUMBER_TOO_LARGE = "number_too_large"
TOO_DEEP = "too_deep"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _whole_number(digits: str) -> int:
    """The number, or one beyond 64 bits for digits too many to be worth reading."""
    return int(digits) if len(digits) <= 20 else 1 << 64


def payload_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_constant=_no_constant, parse_int=_whole_number)


def read_object(value: bytes | None, decoder: json.JSONDecoder) -> tuple[dict | None, str | None]:
    """The JSON object that a message value holds, or the reason why it holds none.

    In objects nested too deep for the decoder, only the two outer levels are kept.
    """
    if value is None:
        return None, NULL_VALUE
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, INVALID_UTF8
    try:
        try:
            found = decoder.decode(text)
        except RecursionError:
            found = decoder.decode(without_nesting(text, levels=2))
    except ValueError:
        return None, NOT_JSON
    return (found, None) if isinstance(found, dict) else (None, NOT_OBJECT)


def is_text(value) -> bool:
    """Whether a value is a string that UTF-8 can hold, so without unpaired surrogates."""
    if not isinstance(value, str):
        return False
    try:
        value.encode("utf-8")
    except UnicodeEncodeError:
        return False
    return True


_FITS = {
    "bigint": lambda v: type(v) is int and -(1 << 63) <= v < 1 << 63,
    "string": is_text,
    "array<string>": lambda v: isinstance(v, list) and all(map(is_text, v)),
}
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def typed_payloads(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """topic, partition, offset and timestamp of every message, with the fields of schema.

    Fields are BIGINT, STRING or ARRAY<STRING>, and nothing is converted. reason is null when
    a message fits; otherwise all fields are null and value holds the message's bytes. The
    fields are one column, payload, so that no name clashes with a message column.
    """
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    if unknown := set(kinds.values()) - set(_FITS):
        raise ValueError(f"payload columns cannot be {sorted(unknown)}")
    ids = ["topic", "partition", "offset", "timestamp"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = payload_decoder()
        for batch in batches:
            values, reasons, objects = batch.column(len(ids)).to_pylist(), [], []
            for value in values:
                found, reason = read_object(value, decoder)
                if found is not None and not all(found.get(n) is None or _FITS[k](found[n]) for n, k in kinds.items()):
                    found, reason = None, WRONG_TYPE
                reasons.append(reason)
                objects.append(found or {})
            fields = [pa.array([o.get(n) for o in objects], _ARROW[k]) for n, k in kinds.items()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(ids)],
                    pa.array([v if r else None for v, r in zip(values, reasons)], pa.binary()),
                    pa.array(reasons, pa.string()),
                    pa.StructArray.from_arrays(fields, list(kinds)),
                ],
                [*ids, "value", "reason", "payload"],
            )

    rows = messages.select(*ids, "value")
    out = T.StructType([*rows.schema.fields, T.StructField("reason", T.StringType()), T.StructField("payload", schema)])
    return rows.mapInArrow(read, out)


def _kind(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return {str: "string", dict: "object", list: "array"}.get(type(value), "number")


def payload_fields(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and timestamp of the messages that hold a JSON object, with
    fields: name and type of each top-level field. Names UTF-8 cannot hold are left out."""
    ids = ["topic", "partition", "offset", "timestamp"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = payload_decoder()
        kind = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
        for batch in batches:
            objects = [read_object(v, decoder)[0] for v in batch.column(len(ids)).to_pylist()]
            held = pa.array([o is not None for o in objects], pa.bool_())
            fields = [[{"field": n, "type": _kind(v)} for n, v in o.items() if is_text(n)] for o in objects if o is not None]
            kept = [c.filter(held) for c in batch.columns[: len(ids)]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(fields, kind)], [*ids, "fields"])

    rows = messages.select(*ids, "value")
    fields = T._parse_datatype_string("array<struct<field:string,type:string>>")
    return rows.mapInArrow(read, T.StructType([*rows.schema.fields[:-1], T.StructField("fields", fields)]))


def plain_document(value: bytes | None) -> tuple[str | None, str | None]:
    """A message's JSON object written anew, with one value per name, or why it is none."""
    if value is None:
        return None, NULL_VALUE
    number = lambda digits: int(digits) if len(digits) <= 18 else float(digits)
    try:
        found = json.JSONDecoder(parse_constant=_no_constant, parse_int=number).decode(value.decode("utf-8"))
        if not isinstance(found, dict):
            return None, NOT_OBJECT
        text = json.dumps(found, ensure_ascii=False, allow_nan=False)
        text.encode("utf-8")
        return text, None
    except UnicodeDecodeError:
        return None, INVALID_UTF8
    except UnicodeEncodeError:
        return None, NOT_ENCODABLE
    except RecursionError:
        return None, TOO_DEEP
    except ValueError as exc:
        return None, NUMBER_TOO_LARGE if "Out of range" in str(exc) else NOT_JSON


def json_documents(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp and document, the whole JSON object of each message
    as a VARIANT; where a message holds none, reason says why and value keeps its bytes."""
    ids = ["topic", "partition", "offset", "timestamp", "value"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [plain_document(v) for v in batch.column(4).to_pylist()]
            texts, reasons = (pa.array([r[i] for r in read], pa.string()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, reasons], [*ids, "text", "reason"])

    rows = messages.select(ids)
    text, reason = (T.StructField(n, T.StringType()) for n in ("text", "reason"))
    documents = rows.mapInArrow(read, T.StructType([*rows.schema.fields, text, reason]))
    documents = documents.withColumn("document", F.try_parse_json("text")).drop("text")
    # What the decoder reads but a VARIANT cannot hold is nested too deep.
    return documents.withColumn("reason", F.coalesce("reason", F.when(F.col("document").isNull(), TOO_DEEP)))


LEAF = T.StructType(
    [
        T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)


def document_leaves(documents: DataFrame) -> DataFrame:
    """One row per string, number, boolean, null and empty object or array of each `document`:
    the names and positions that lead to it, its type, and its value as text or number."""
    ids = [c for c in documents.columns if c != "document"]

    def leaves(text: str) -> list[dict]:
        found, open_ = [], [([], json.loads(text))]
        while open_:
            path, value = open_.pop()
            kind = _kind(value)
            if kind in ("object", "array") and value:
                inner = value.items() if kind == "object" else enumerate(value)
                open_ += [([*path, str(name)], v) for name, v in inner]
                continue
            words = value if kind == "string" else json.dumps(value) if kind == "boolean" else None
            found.append({"path": path, "type": kind, "text": words, "number": float(value) if kind == "number" else None})
        return found

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("path", pa.list_(pa.string())), ("type", pa.string()), ("text", pa.string()), ("number", pa.float64())])
        for batch in batches:
            found = [leaves(text) for text in batch.column(len(ids)).to_pylist()]
            places = pa.array([n for n, own in enumerate(found) for _ in own], pa.int64())
            rows = pa.array([leaf for own in found for leaf in own], kind)
            yield pa.RecordBatch.from_arrays([*(c.take(places) for c in batch.columns[:-1]), *rows.flatten()], [*ids, *LEAF.names])

    rows = documents.select(*ids, F.to_json("document").alias("document"))
    return rows.mapInArrow(read, T.StructType([*rows.schema.fields[:-1], *LEAF.fields]))
