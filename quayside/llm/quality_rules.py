"""Rule-based quality filter: base rules, and likeness to a trusted corpus.

Words and word pairs are hashed into buckets. The buckets' shares in a trusted corpus and in
the whole raw corpus are two multinomials; a text's score is the mean log-likelihood ratio of
its n-grams, so that long and short texts compare. Texts below a fixed score are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared import bind, with_small_side, words

BUCKETS = 16_384
MIN_SCORE = -0.35
WINDOW = 5


def _read(text: Column, use) -> Column:
    """`use(words, hashes of the words, hashes of neighbouring pairs)`, each computed once.

    All of it is one expression: a filter on the result may then be moved below it by the
    optimiser without computing the words anew for each of them.
    """
    pairs = lambda hashes: F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, hashes[i]))
    hashed = lambda found: F.transform(found, lambda w: F.xxhash64(w))
    return bind(words(text), lambda found: bind(hashed(found), lambda hashes: bind(pairs(hashes), lambda both: use(found, hashes, both))))


def _repeated_words(hashes: Column, pairs: Column) -> Column:
    """Words inside windows of five that the text holds twice or more."""
    windows = F.transform(
        F.slice(hashes, WINDOW, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
        lambda last, i: F.xxhash64(pairs[i], pairs[i + 2], last),
    )

    def covered(found: Column) -> Column:
        def same(ordered: Column) -> Column:
            at = F.filter(
                ordered,
                lambda w, i: ((i > 0) & (F.get(ordered, i - 1)["window"] == w["window"]))
                | F.coalesce(F.get(ordered, i + 1)["window"] == w["window"], F.lit(False)),
            )
            starts = F.array_sort(F.transform(at, lambda w: w["at"]))
            gaps = bind(starts, lambda s: F.transform(s, lambda p, i: F.when(i == 0, WINDOW).otherwise(F.least(p - F.get(s, i - 1), F.lit(WINDOW)))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

        ordered = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(bind(ordered, same))

    return bind(windows, covered)


def _measures(text: Column, ratios: Column) -> Column:
    """Counts of a whole text and the sum of its n-grams' log ratios; a null text has none."""
    plain = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(plain, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda ngrams: F.aggregate(ngrams, F.lit(0.0), lambda so_far, g: so_far + F.get(ratios, _bucket(g)))

    def counts(found: Column, hashes: Column, pairs: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(plain, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes, pairs).alias("n_repeat_words"),
            (total(hashes) + total(pairs)).alias("ratio"),
        )

    return _read(text, counts)


def _bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def likelihood_ratios(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with the log ratio of every bucket; all 0 when either corpus has no words."""
    marked = with_small_side(documents.select("doc_id", "text"), trusted_ids.select("doc_id").distinct().withColumn("good", F.lit(1)), "doc_id", "left")
    counts = (
        marked.select("good", F.explode(_read(F.col("text"), lambda found, hashes, pairs: F.concat(hashes, pairs))).alias("ngram"))
        .groupBy(_bucket(F.col("ngram")).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("good").alias("good"))
    )
    totals = (
        documents.sparkSession.range(BUCKETS)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(counts, "bucket", "left")
        .na.fill(0, ["raw", "good"])
        .agg(F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good"), F.array_sort(F.collect_list(F.struct("bucket", "raw", "good"))).alias("counts"))
    )
    share = lambda n, total: F.log((n + 1.0) / (total + float(BUCKETS)))
    ratio = lambda c: share(c["good"], F.col("all_good")) - share(c["raw"], F.col("all_raw"))
    known = (F.col("all_raw") > 0) & (F.col("all_good") > 0)
    return totals.select(F.transform("counts", lambda c: F.when(known, ratio(c)).otherwise(0.0)).alias("ratios"))


def quality_rules(documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, the base counts, base_failed, score and kept for every document, and the row as `document`.

    base_failed marks texts under 10 words or with over a fifth of the words in repeated
    five-word windows. `trusted_ids` names the documents whose kind is wanted. Null and empty
    texts have no words, score 0 and fail.
    """
    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        score = m["ratio"] / F.greatest(2 * m["n_words"] - 1, F.lit(1))
        counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*counts, failed.alias("base_failed"), score.alias("score"), (~failed & (score >= min_score)).alias("kept"))

    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    scored = rows.withColumn("ratios", likelihood_ratios(documents, trusted_ids).scalar())
    measures = bind(_measures(F.col("text"), F.col("ratios")), judged)
    return scored.select("doc_id", measures.alias("measures"), "document").select("doc_id", "measures.*", "document")
