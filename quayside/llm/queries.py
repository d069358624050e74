"""The operators over the documents of a data folder, with production parameters.

Each function takes (spark, data folder) and covers the whole table. Tokenizer files are
looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe_codec import encode_and_decode
from quayside.llm.exact_copies import exact_copies
from quayside.llm.licences import licences
from quayside.llm.near_copies import near_copies
from quayside.llm.packing import pack
from quayside.llm.quality_classifier import fit_quality, score_quality
from quayside.llm.quality_rules import quality_rules
from quayside.llm.repeated_lines import remove_repeated_lines
from quayside.llm.token_counts import token_count
from quayside.llm.toxicity import fit_toxicity, score_toxicity
from quayside.llm.whitening import whiten

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT = 512


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose quality people have approved."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of 512 tokens."""
    counted = table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path(BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a network fitted on the labelled ones."""
    documents = table(spark, data_dir, "documents")
    return score_toxicity(documents, *fit_toxicity(documents, table(spark, data_dir, "labels")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which one stays."""
    return near_copies(table(spark, data_dir, "documents"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and which one stays."""
    return exact_copies(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a discriminant fitted on the labelled ones."""
    documents = table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality(documents, table(spark, data_dir, "labels")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licences(table(spark, data_dir, "documents"))


def document_codec_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to, to compare tokenizer versions."""
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand elsewhere."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept."""
    return quality_rules(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)).drop("document")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight whitened principal components; a deviation beyond a long is null."""
    return whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
