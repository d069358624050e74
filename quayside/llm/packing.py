"""Packing token sequences into fixed windows by non-negative least squares.

Every text is tokenised once and closed with an end token. Whole windows of a long text
stand alone. For what is left of each text, a histogram of the lengths is matched by repeat
counts of shallow patterns, two or three lengths that fill a window exactly: the counts are
the non-negative least-squares solution, rounded down to what the histogram holds. The rest
is packed greedily, each piece where the last one ended, cut at window borders. The
histogram and the patterns have a fixed size, so only they pass through the driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.shared import stored
from quayside.llm.vocabulary import SPACE, WORD, read_vocabulary

END_TOKEN = 0
GROUPS = 64
LONG_RUN_CHARS = 50_000
LONG_RUN = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_RUN_CHARS},}}")


class Encoder:
    """The tokenizer of a file; its merges must be in the order of the ids they make.

    The splitter steps back over white space, which fails on very long runs. They are cut out
    of the text and encoded by themselves, with the ids they have inside it.
    """

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        made = [vocabulary.ids[a + b] for a, b in vocabulary.merges]
        if made != sorted(made):
            raise ValueError(f"{path}: token ids do not follow the order of the merges")
        self.special = tuple(vocabulary.special)
        self.text, self.space = (
            tiktoken.Encoding("packing", pat_str=p, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special) for p in (WORD, r"\s+")
        )

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for run in LONG_RUN.finditer(text) if len(text) >= LONG_RUN_CHARS else ():
            # The last character of a run goes with the word that follows.
            before_word = run.end() < len(text) and not text.startswith(self.special, run.end())
            end = run.end() - before_word
            parts.append(self.text.encode_to_numpy(text[start : run.start()], allowed_special="all"))
            parts.append(self.space.encode_to_numpy(text[run.start() : end]))
            start = end
        return np.concatenate([*parts, self.text.encode_to_numpy(text[start:], allowed_special="all")])


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def tokenise(documents: DataFrame, tokenizer_path: str, window: int) -> DataFrame:
    """Per document: its tokens with the end token, checksums of whole windows, ids of the rest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(tokenizer_path).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths, sums, rests = [], [], []
                for text in part.column(1).to_pylist():
                    ids = np.append(encode_text(text or ""), END_TOKEN).astype("<u4")
                    whole = len(ids) // window * window
                    lengths.append(len(ids))
                    sums.append([zlib.crc32(ids[i : i + window].tobytes()) for i in range(0, whole, window)])
                    rests.append(ids[whole:].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(rests, pa.binary())],
                    ["doc_id", "doc_tokens", "whole", "rest"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, doc_tokens long, whole array<long>, rest binary")


def patterns(window: int) -> np.ndarray:
    """Two or three lengths that fill the window; a missing third length is 0."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = [(a, (window - a) // 2, window - a - (window - a) // 2) for a in range(1, window - 1)]
    return np.array(pairs + [t for t in triples if min(t) > 0])


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, steps: int = 400) -> np.ndarray:
    """Whole repeats per pattern: least squares by multiplicative updates, then rounded to fit."""
    target = histogram.astype(float)
    target[0] = 0
    held = combinations > 0
    repeats = np.ones(len(combinations))
    for _ in range(steps):
        made = np.bincount(combinations.ravel(), (repeats[:, None] * held).ravel(), len(target))
        repeats *= (target[combinations] * held).sum(1) / np.maximum((made[combinations] * held).sum(1), 1e-9)
    left = histogram.copy()
    counts = np.zeros(len(combinations), dtype=np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(combinations[k][held[k]], return_counts=True)
        counts[k] = min(round(repeats[k]), *(left[lengths] // times))
        left[lengths] -= counts[k] * times
    return counts


def places(histogram: np.ndarray, window: int) -> tuple[pd.DataFrame, int]:
    """Where the texts of each rest length go, by their rank, and the first free sequence.

    The text of rank r lies at position (first + (r - low) * step) of the endless row of
    sequences.
    """
    combinations, used, sequence, rows = patterns(window), np.zeros(window, dtype=np.int64), 0, []
    for lengths, times in zip(combinations, repeat_counts(histogram, combinations)):
        offset = 0
        for length in lengths[lengths > 0] if times else []:
            rows.append((length, used[length], used[length] + times, sequence * window + offset, window))
            used[length] += times
            offset += length
        sequence += int(times)
    position = sequence * window
    for length in range(window - 1, 0, -1):
        if rest := int(histogram[length] - used[length]):
            rows.append((length, used[length], used[length] + rest, position, length))
            position += rest * length
    return pd.DataFrame(rows, columns=["length", "low", "high", "first", "step"], dtype="int64"), -(-position // window)


def pack(documents: DataFrame, tokenizer_path: str, window: int = 1024) -> DataFrame:
    """Pieces of all texts with their place: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Null and empty texts are a single end token. Repeated rows are packed once each. An
    empty table gives no pieces.
    """
    spark = documents.sparkSession
    tokens = (
        stored(tokenise(documents, tokenizer_path, window), "packing-tokens")
        .withColumn("rest_tokens", F.col("doc_tokens") % window)
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(GROUPS)))
    )
    # At most window x GROUPS rows: where each group's ranks and whole windows begin.
    groups = tokens.groupBy("rest_tokens", "group").agg(F.count("*").alias("texts"), F.sum(F.size("whole")).alias("windows")).toPandas()
    groups = groups.astype("int64").sort_values(["rest_tokens", "group"])
    histogram = np.bincount(groups.rest_tokens, groups.texts, window).astype(np.int64)
    slots, free = places(histogram, window)
    groups["rank_before"] = groups.groupby("rest_tokens").texts.cumsum() - groups.texts
    groups["windows_before"] = free + groups.windows.cumsum() - groups.windows
    begin = spark.createDataFrame(groups.drop(columns=["texts", "windows"]), "rest_tokens long, group long, rank_before long, windows_before long")
    slots = spark.createDataFrame(slots, "length long, low long, high long, first long, step long")

    order = Window.partitionBy("rest_tokens", "group").orderBy("doc_id", "doc_tokens", F.xxhash64("whole", "rest"))
    ranked = (
        tokens.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("windows", F.sum(F.size("whole")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.size("whole"))
        .join(F.broadcast(begin), ["rest_tokens", "group"])
        .withColumn("rank", F.col("rank") + F.col("rank_before"))
        .withColumn("sequence", F.col("windows") + F.col("windows_before"))
    )
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("rest_tokens") == F.col("length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
        "left",
    ).withColumn("position", F.col("first") + (F.col("rank") - F.col("low")) * F.col("step"))

    size = F.lit(window).cast("long")
    offset = F.col("position") % size
    front = F.least(F.col("rest_tokens"), size - offset)
    begins = F.col("doc_tokens") - F.col("rest_tokens")

    def piece(start, length, checksum, sequence, at):
        values = {"start": start, "length": length, "ids_crc32": checksum, "sequence_id": sequence, "offset": at}
        return F.struct(*(v.cast("long").alias(k) for k, v in values.items()))

    whole = F.transform("whole", lambda crc, i: piece(i * size, size, crc, F.col("sequence") + i, F.lit(0)))
    sequence = F.floor(F.col("position") / size)
    rest = F.array(
        piece(begins, front, F.crc32(F.substring("rest", F.lit(1), (front * 4).cast("int"))), sequence, offset),
        piece(
            begins + front,
            F.col("rest_tokens") - front,
            F.crc32(F.substring("rest", (front * 4 + 1).cast("int"), F.lit(4 * window))),
            sequence + 1,
            F.lit(0),
        ),
    )
    rest = F.when(F.col("rest_tokens") > 0, F.filter(rest, lambda p: p["length"] > 0)).otherwise(F.array().cast(placed.select(rest.alias("r")).schema["r"].dataType))
    return placed.select("doc_id", "doc_tokens", F.explode(F.concat(whole, rest)).alias("piece")).select(
        "doc_id", "piece.start", "piece.length", "piece.ids_crc32", "doc_tokens", "piece.sequence_id", "piece.offset"
    )
