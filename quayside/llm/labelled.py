"""Labelled documents for fitting classifiers: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared import may_hold, with_small_side


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never used for learning."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and `target` of every labelled document that is not held out; 1 if any of its rows says so."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(label).alias("target"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """text, lang and `target` of all labelled documents that are not held out."""
    known = known_labels(labels, label)
    texts = documents.select("doc_id", "text", "lang").where("text is not null").where(may_hold(known, "doc_id"))
    return with_small_side(texts, known, "doc_id", "inner").select("text", "lang", "target")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Up to `rows_per_class` documents of either label that are not held out, with column `target`.

    The choice follows a hash of doc_id, so it is the same in every run and not tied to row order.
    """
    known = known_labels(labels, label)
    chosen = [known.where(F.col("target") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for t in (0, 1)]
    texts = documents.select("doc_id", "text", *(["lang"] if "lang" in documents.columns else []))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where("text is not null")
