"""Exact deduplication by sorting contents.

Texts are range-partitioned between sampled splitters and sorted, so equal texts stand next
to each other; comparing neighbours in full gives the groups, and the smallest identifier
of each stays. A text with so many copies that one range could not hold them is spread over
several ranges, whose few partial results are then merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.shared import SPACES, stored

# A text is spread when it makes up more than this share of a sample of one row in 64.
SPREAD_SHARE = 1 / 1000
SPREAD_OVER = 64


def exact_copies(documents: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Texts are equal when identical after each run of ASCII white space becomes one space;
    null counts as empty. Of rows that also share their doc_id exactly one is kept. A null
    doc_id is kept only where its group has no other.
    """
    texts = documents.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ").alias("content"))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).groupBy(F.xxhash64("content").alias("digest")).count()
    sampled = sample.agg(F.sum("count")).first()[0] or 0
    many = [r.digest for r in sample.where(F.col("count") > max(8, sampled * SPREAD_SHARE)).collect()]

    digest = F.xxhash64("content")
    part = F.when(F.col("digest").isin(many), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD_OVER)) + 1).otherwise(0) if many else F.lit(0)
    # The range keys are short, whatever the texts' length; the full text decides within a range.
    keyed = texts.select("doc_id", "content", F.substring("content", 1, 32).alias("beginning"), digest.alias("digest")).withColumn("part", part)
    same = Window.partitionBy("beginning", "digest", "part", "content")
    first = same.orderBy(F.col("doc_id").asc_nulls_last())
    groups = (
        keyed.repartitionByRange("beginning", "digest", "part")
        .withColumn("keep_id", F.min("doc_id").over(same))
        .withColumn("group_size", F.count("*").over(same))
        .withColumn("kept", F.row_number().over(first) == 1)
        .withColumn("text_sha256", F.sha2("content", 256))
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    if not many:
        return groups.select(columns)

    parts = stored(groups.select(*columns, F.when(F.col("kept") & (F.col("part") > 0), F.col("content")).alias("content")), "exact-copies")
    # At most SPREAD_OVER rows for each of at most 1 / SPREAD_SHARE texts.
    merged = (
        parts.where("content is not null")
        .groupBy("content", "text_sha256")
        .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("copies"))
        .drop("content")
    )
    return parts.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("copies", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("first_id").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id")))).alias("kept"),
        "text_sha256",
    )
