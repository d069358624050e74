"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns the documents it keeps, with all
their columns; the last returns the packed pieces. A stage's result is written before the
next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.near_copies import near_copies
from quayside.llm.packing import pack
from quayside.llm.quality_classifier import MIN_SCORE, fit_quality, quality_score
from quayside.llm.quality_rules import quality_rules
from quayside.llm.repeated_lines import remove_repeated_lines
from quayside.llm.shared import stored, with_small_side


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts."""
    model = fit_quality(docs, queries.table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= MIN_SCORE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that pass the base rules and resemble the trusted ones."""
    return quality_rules(docs, queries.trusted_ids(spark, data_dir)).where("kept").select("document.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, without the lines that stand elsewhere."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def deduplicate_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, and none without words."""
    dropped = stored(near_copies(docs, percent=80).where("not kept or n_shingles = 0").select("doc_id").distinct(), "dropped-documents")
    return with_small_side(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack(docs, queries.tokenizer_path(queries.BYTE_TOKENIZER))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate documents", deduplicate_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
