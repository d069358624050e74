"""Removing repeated lines across documents, also those that differ a little.

A line is the set of its 20-character windows that begin at a word or lie within one, so that
every character of a long word counts, as in addresses and in scripts without spaces. MinHash
signatures of the sets are banded so that lines of 0.8 similarity almost surely share a band.
Lines that share one are compared in full with its most central line, and then, across the
components found so far, with every line that can be similar. The first line of each component
stays. Lines are named by 64-bit hashes of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared import may_hold, merged_components, rarest_first, similar_pairs, smallest_reachable, stored, with_small_side

BANDS, ROWS = 8, 3
PERCENT = 80
# A window is looked at from where it begins; then a word's last 20 letters are passed as a whole,
# and those before them one by one, so that a full window is left within the word.
_WINDOWS = r"(?=(\S[^\r]{0,19}+))(?:\S{1,20}+(?!\S)|\S)"


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _windows(line: Column) -> Column:
    """A line's windows as text; those that begin near its end are shorter."""
    return F.regexp_extract_all(line, F.lit(_WINDOWS), F.lit(1))


def _lines(documents: DataFrame) -> DataFrame:
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(_has_word(F.col("line")))
    return lines.select(F.xxhash64("line").alias("key"), "line")


def _signatures(documents: DataFrame) -> DataFrame:
    """For each distinct line its bands. The k-th value is the window hash nearest to a fixed point."""
    count = BANDS * ROWS
    points = [((2 * k + 1) * (1 << 63) // count - (1 << 63) + (k * 0x9E3779B97F4A7C15 >> 8) % (1 << 50)) for k in range(count)]
    nearest = [F.min(F.col("window").bitwiseXOR(F.lit(p))).alias(f"m{k}") for k, p in enumerate(points)]
    # Windows are hashed after the explode, in generated code; a function inside transform() is interpreted.
    windows = _lines(documents).select("key", F.explode(_windows(F.col("line"))).alias("window")).select("key", F.xxhash64("window").alias("window"))
    # Rows of one band are taken from all over the points, so that they are independent.
    bands = [F.xxhash64(F.lit(b), *(f"m{b + r * BANDS}" for r in range(ROWS))) for b in range(BANDS)]
    return windows.groupBy("key").agg(*nearest).select("key", F.array(*bands).alias("bands"))


def similar_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components (id, component) of lines with a similar other line, named by their keys."""
    signatures = stored(_signatures(documents), "lines-signatures").select("key", F.explode("bands").alias("band"))
    crowded = stored(signatures.groupBy("band").agg(F.count("*").alias("lines")).where("lines > 1"), "lines-bands")
    members = stored(signatures.where(may_hold(crowded, "band")).join(crowded, "band"), "lines-members")
    keys = members.select("key").distinct()
    sets = _lines(documents).where(may_hold(keys, "key")).groupBy("key").agg(F.first("line").alias("line"))
    hashes = F.array_distinct(F.transform(_windows(F.col("line")), lambda w: F.xxhash64(w)))
    sets = stored(sets.select("key", F.col("key").alias("id"), hashes.alias("items")), "lines-sets")
    # The original of many edited lines has common windows only; each of the others has some of its own.
    ranked = rarest_first(sets, percent)
    central = members.join(ranked.select("key", "score"), "key").groupBy("band").agg(F.max(F.struct("score", "key"))["key"].alias("other"))
    pairs = members.join(central, "band").where("key != other")
    pairs = pairs.select(F.least("key", "other").alias("left"), F.greatest("key", "other").alias("right")).distinct()
    return merged_components(smallest_reachable(similar_pairs(pairs, sets, percent).toDF("a", "b")), sets, ranked, percent)


def remove_repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with only the first line of every group of similar lines, and `n_removed`.

    A column n_removed of the input is replaced. First is the line of the smallest doc_id, and
    within it the smallest line number. Lines without a word stay. All columns keep their names and order; null texts stay null, and a
    text whose lines all stand elsewhere becomes empty. Rows equal in doc_id and text are one
    document and stay equal.
    """
    text_key = F.xxhash64("text").alias("text_key")
    places = documents.select("doc_id", text_key, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    places = places.where(_has_word(F.col("line"))).select("doc_id", "text_key", "line_no", F.xxhash64("line").alias("key")).distinct()
    groups = with_small_side(places, similar_lines(documents, percent).toDF("key", "component"), "key", "left")
    places = stored(groups.withColumn("component", F.coalesce("component", "key")).drop("key"), "lines-places")
    place = F.struct("doc_id", "text_key", "line_no")
    first = places.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    removed = (
        places.join(first, "component")
        .where(place != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line_no").alias("removed"))
    )
    removed = stored(removed, "lines-removed").toDF("_doc_id", "_text_key", "_removed")

    keep = lambda lines: F.filter(lines, lambda line, i: ~F.array_contains("_removed", i))
    joined = documents.join(removed, documents["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(documents["text"]) == F.col("_text_key")), "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(keep(F.split("text", "\n")), "\n"))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "n_removed"),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
    )
