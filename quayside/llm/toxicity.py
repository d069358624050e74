"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Filters of several widths slide over the words of a whole text; each filter's largest
response feeds a logistic output. It learns from all labelled texts: in each round every part
of them goes on from the same network, and the next network is the mean of what they learnt.
"""

from __future__ import annotations

import hashlib
import math
import string
import zlib
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quayside.llm.labelled import held_out, labelled_texts
from quayside.llm.shared import stored

# Texts that one part of a training round learns one after the other.
PART_TEXTS = 4_000
ROUNDS = 4
BUCKETS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
_EVERY = np.arange(len(WIDTHS) * FILTERS)
_PLACES = np.arange(max(WIDTHS))
# Words in fewer training texts, or in a smaller share of the rarer class, stay at zero, so
# that the network cannot learn texts by heart.
LEAST_TEXTS = 5
LEAST_SHARE = 0.03

_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(), string.ascii_lowercase.encode() + b" " * len(string.punctuation))
# A word's embedding is the sum of those of the whole word and of its beginnings, in bytes,
# so that words of one stem are alike.
BEGINNINGS = (4, 6)
UNITS = 1 + len(BEGINNINGS)
# Scores that can be a language's threshold.
OPTIONS = np.linspace(0.05, 0.95, 19)


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of a text's words, without case and ASCII punctuation; a row for each word."""
    words = (text or "").encode().translate(_PLAIN).split()
    units = [map(zlib.crc32, words)]
    for n in BEGINNINGS:
        units.append([zlib.crc32(w[:n], n) for w in words])
    found = np.stack([np.fromiter(u, np.uint32, len(words)) for u in units], axis=1)
    return (found & np.uint32(BUCKETS - 1)).astype(np.int32)


def known_words(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A text's buckets by their `numbers`, of which the last stands for all unknown ones, with long runs of unknown words cut.

    A network without embeddings of the unknown ones scores and learns the result like the whole
    text: of a run, its filters tell no more words apart than they are wide, less one.
    """
    ids = numbers[ids]
    has = (ids != numbers[BUCKETS]).any(1)
    before, kept = np.concatenate([[True], has]), has.copy()
    for k in range(max(WIDTHS) - 1):
        kept[k:] |= before[: max(len(has) - k, 0)]
    return ids[kept]


@dataclass
class ConvolutionalClassifier:
    """embeddings[bucket], filters [position, SIZE, filter] of all widths, an output layer.

    The last embedding is the padding between texts and stays zero, as do the positions beyond
    a filter's width.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def start(cls, texts: list[np.ndarray], target: np.ndarray) -> ConvolutionalClassifier:
        """Initial values; a word's first component is the log odds of toxic texts having it."""
        seen = np.zeros((2, BUCKETS + 1), dtype=np.float32)
        for ids, t in zip(texts, target):
            seen[t, np.unique(ids)] += 1
        return cls.from_counts(seen, np.bincount(target, minlength=2))

    @classmethod
    def from_counts(cls, seen: np.ndarray, totals: np.ndarray) -> ConvolutionalClassifier:
        """Initial values from the number of texts of each class, in all and with each bucket."""
        random = np.random.default_rng(0)
        totals = np.maximum(totals, 1)
        known = seen.sum(0) >= max(LEAST_TEXTS, LEAST_SHARE * totals.min())
        embeddings = random.normal(0, 0.01, (BUCKETS + 1, SIZE)).astype(np.float32) * known[:, None]
        odds = np.log((seen[1] + 2) / (totals[1] + 4)) - np.log((seen[0] + 2) / (totals[0] + 4))
        embeddings[:, 0] = np.where(known, odds / 4, 0)
        n = len(WIDTHS) * FILTERS
        filters = np.zeros((max(WIDTHS), SIZE, n), np.float32)
        for k, w in enumerate(WIDTHS):
            own = filters[:w, :, k * FILTERS : (k + 1) * FILTERS]
            own[:] = random.normal(0, 0.2, own.shape)
            own[:, 0] = np.abs(own[:, 0]) + 0.5 / w
        return cls(embeddings, filters, np.zeros(n, np.float32), np.full(n, 1 / n, np.float32), -0.5)

    def of(self, known: np.ndarray) -> ConvolutionalClassifier:
        """The network for texts whose buckets are numbered by their places in `known`."""
        embeddings = np.concatenate([self.embeddings[known], self.embeddings[-1:]])
        return ConvolutionalClassifier(embeddings, self.filters.copy(), self.bias.copy(), self.weights.copy(), self.offset)

    def padded(self, ids: np.ndarray) -> np.ndarray:
        return np.pad(ids, ((0, max(WIDTHS) - 1), (0, 0)), constant_values=len(self.embeddings) - 1)

    def rows(self) -> np.ndarray:
        """All parameters as rows of SIZE numbers, embeddings first."""
        rest = np.concatenate([self.filters.ravel(), self.bias, self.weights, [self.offset]])
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])

    def moved(self, numbers: np.ndarray, changes: np.ndarray) -> ConvolutionalClassifier:
        """The network with `changes` added to the given rows of its parameters."""
        rows, n = self.rows(), len(self.bias)
        rows[numbers] += changes
        rest = rows[len(self.embeddings) :].ravel()
        filters, bias, weights, offset = np.split(rest[: self.filters.size + 2 * n + 1], self.filters.size + np.array([0, n, 2 * n]))
        embeddings, filters, bias, weights = (a.astype(np.float32) for a in (rows[: len(self.embeddings)], filters, bias, weights))
        return ConvolutionalClassifier(embeddings, filters.reshape(self.filters.shape), bias, weights, float(offset[0]))

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Every filter at every word; a filter that runs past the text sees padding."""
        vectors = self.embeddings.take(padded[:, 0], 0)
        for k in range(1, UNITS):
            vectors += self.embeddings.take(padded[:, k], 0)
        found = vectors @ self.filters[0]
        for k in range(1, len(self.filters)):
            found[:-k] += vectors[k:] @ self.filters[k]
        return found

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        padded = [self.padded(ids) for ids in texts]
        starts = np.cumsum([0, *map(len, padded)])[:-1]
        pooled = np.maximum.reduceat(self.responses(np.concatenate(padded)), starts) + self.bias
        return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.weights * 4 + self.offset, -60, 60)))

    def train(self, texts: list[np.ndarray], target: np.ndarray, rounds: int = ROUNDS, rate: float = 0.05) -> None:
        """Stochastic gradient descent; only the words under a filter's maximum are updated."""
        random = np.random.default_rng(1)
        for _ in range(rounds):
            for t in random.permutation(len(texts)):
                self.learn(texts[t], target[t], rate)

    def learn(self, ids: np.ndarray, target: int, rate: float = 0.05) -> None:
        """One step of gradient descent on one text."""
        padded = self.padded(ids)
        found = self.responses(padded)
        at = found.argmax(0)
        pooled = found[at, _EVERY] + self.bias
        active = np.maximum(pooled, 0)
        p = 1 / (1 + math.exp(-min(max(float(active @ self.weights) * 4 + self.offset, -60), 60)))
        error = np.float32((target - p) * rate)
        step = error * 4 * self.weights * (pooled > 0)
        self.weights += error * 4 * active
        self.offset += float(error)
        self.bias += step
        # The filters learn one after the other, each from the words of its largest response.
        words = padded.take(at[:, None] + _PLACES, 0, mode="clip")
        known = self.embeddings.take(words, 0).any(3, keepdims=True)
        for f in np.flatnonzero(step):
            width = WIDTHS[f // FILTERS]
            own, weights = words[f, :width], self.filters[:width, :, f]
            learnt = step[f] * np.add.reduce(self.embeddings.take(own, 0), 1)
            np.add.at(self.embeddings, own, (step[f] * weights)[:, None] * known[f, :width])
            weights += learnt


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the buckets of their text, without those that a task has met before."""
    met = set()
    for batch in batches:
        ids = [word_buckets(t).tobytes() for t in batch.column("text").to_pylist()]
        keys = zip((hashlib.blake2b(i, digest_size=16).digest() for i in ids), batch.column("target").to_pylist(), batch.column("lang").to_pylist())
        new = [n for n, key in enumerate(keys) if not (key in met or met.add(key))]
        yield batch.take(pa.array(new, pa.int64())).append_column("ids", pa.array([ids[n] for n in new], pa.binary()))


def language_thresholds(scores: np.ndarray, target: np.ndarray, languages: list, least: int = 30, texts: np.ndarray | None = None) -> dict[str, float]:
    """Per language with enough examples, the score that separates its texts best; else 0.5.

    `texts` is the number of texts that each entry stands for, one by default.
    """
    found = {}
    texts = np.ones(len(scores)) if texts is None else texts
    for language in sorted({x for x in languages if x is not None}):
        own = np.array([x == language for x in languages])
        if min(np.bincount(target[own], texts[own], minlength=2)) < least:
            continue
        right = [texts[own][(scores[own] >= o) == target[own]].sum() for o in OPTIONS]
        best = OPTIONS[np.flatnonzero(np.array(right) == max(right))]
        found[language] = float(best[np.abs(best - 0.5).argmin()])
    return found


def unseen_scores(texts: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """A score for every text from a network that was trained on the other half of each class."""
    scores, half = np.full(len(texts), 0.5), np.zeros(len(texts), dtype=int)
    for label in (0, 1):
        half[target == label] = np.arange((target == label).sum()) % 2
    for part in (0, 1):
        learnt, unseen = np.flatnonzero(half != part), np.flatnonzero(half == part)
        if len(set(target[learnt])) == 2:
            model = ConvolutionalClassifier.start([texts[n] for n in learnt], target[learnt])
            model.train([texts[n] for n in learnt], target[learnt])
            scores[unseen] = [model.score([texts[n]])[0] for n in unseen]
    return scores


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each bucket by half and target; the bucket after the last one counts all texts."""
    seen = np.zeros((2, 2, BUCKETS + 1), np.int64)
    for batch in batches:
        for half, target, text in zip(*(batch.column(n).to_pylist() for n in ("half", "target", "text"))):
            seen[half, target, np.unique(word_buckets(text))] += 1
            seen[half, target, BUCKETS] += 1
    place = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen.ravel()[place])], ["place", "texts"])


def _untrained(texts: DataFrame) -> tuple[list[ConvolutionalClassifier], np.ndarray]:
    """Networks for the texts of half 1, those of half 0, and all; and the number of texts of each class."""
    counted = texts.mapInArrow(_seen, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    seen = np.zeros(4 * (BUCKETS + 1))
    seen[counted.place.to_numpy(np.int64)] = counted.texts
    seen = seen.reshape(2, 2, -1)
    totals = seen[:, :, BUCKETS].copy()
    seen[:, :, BUCKETS] = 0
    parts = ((seen[1], totals[1]), (seen[0], totals[0]), (seen.sum(0), totals.sum(0)))
    return [ConvolutionalClassifier.from_counts(*part) for part in parts], totals.sum(0)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for batch in batches:
        part, half, target = (batch.column(n).to_pylist() for n in ("part", "half", "target"))
        for n, ids in enumerate(batch.column("ids")):
            yield part[n], half[n], target[n], np.frombuffer(ids.as_buffer(), np.int32).reshape(-1, UNITS)


def _trained(models: list[ConvolutionalClassifier], texts: DataFrame) -> list[ConvolutionalClassifier]:
    """The networks after learning from the texts of half 1, from those of half 0, and from all."""
    columns = [f"c{k}" for k in range(SIZE)]
    for _ in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(models)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, part in groupby(_texts(batches), key=lambda text: text[0]):
                own = deepcopy(shared.value)
                for _, half, target, ids in part:
                    for n in (1 - half, 2):
                        own[n].learn(ids, target)
                for n, model in enumerate(own):
                    changes = model.rows() - shared.value[n].rows()
                    numbers = np.flatnonzero(changes.any(1))
                    arrays = [pa.array(np.full(len(numbers), n)), pa.array(numbers), *(pa.array(c.astype(np.float64)) for c in changes[numbers].T)]
                    yield pa.RecordBatch.from_arrays(arrays, ["model", "number", *columns])

        changes = texts.mapInArrow(learn, "model long, number long, " + ", ".join(f"{c} double" for c in columns))
        # A word is moved by the mean of the parts that learnt something about it.
        mean = changes.groupBy("model", "number").agg(*(F.avg(c).alias(c) for c in columns)).toPandas()
        for n in range(len(models)):
            own = mean[mean.model == n]
            models[n] = models[n].moved(own.number.to_numpy(np.int64), own[columns].to_numpy())
        shared.destroy()
    return models


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[ConvolutionalClassifier | None, dict[str, float]]:
    """Fit on all labelled documents that are not held out; equal texts count once.

    Returns the model (None without both classes) and thresholds by language, which are set on
    scores of all these texts, each by a network that learnt from the other half of them.
    """
    rows = labelled_texts(documents, labels, "toxic").withColumn("target", F.col("target").cast("int"))
    parts = max(1, -(-rows.count() // PART_TEXTS))
    rows = rows.mapInArrow(_distinct, "text string, lang string, target int, ids binary")
    rows = rows.select("text", "lang", "target", F.md5("ids").alias("words"), F.xxhash64("ids").alias("place"))
    rows = rows.withColumn("part", F.pmod("place", F.lit(parts))).repartition(parts, "part").groupBy("part", "place", "words")
    rows = rows.agg(F.max("target").alias("target"), F.min("lang").alias("lang"), F.first("text").alias("text"))
    rows = rows.withColumn("half", F.shiftrightunsigned("place", 63).cast("int")).sortWithinPartitions("part", "place", "words")
    rows = stored(rows.drop("place", "words"), "toxicity-texts")
    models, totals = _untrained(rows)
    if not totals.all():
        return None, {}
    known = np.flatnonzero(np.any([m.embeddings.any(1) for m in models], axis=0))
    numbers = np.full(BUCKETS + 1, len(known), np.int32)
    numbers[known] = np.arange(len(known))
    numbered = documents.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf(BinaryType())
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([known_words(word_buckets(t), numbered.value).tobytes() for t in texts])

    texts = stored(rows.select("part", "half", "target", "lang", buckets("text").alias("ids")), "toxicity-parts")
    *halves, learnt = _trained([m.of(known) for m in models], texts.select("part", "half", "target", "ids"))
    model = learnt.of(numbers[:-1])
    shared = documents.sparkSession.sparkContext.broadcast(halves)

    @F.pandas_udf("int")
    def option(ids: pd.Series, half: pd.Series) -> pd.Series:
        """How many of the possible thresholds the score of an unseen text reaches."""
        scores = [shared.value[h].score([np.frombuffer(i, np.int32).reshape(-1, UNITS)])[0] for i, h in zip(ids, half)]
        return pd.Series(np.searchsorted(OPTIONS, scores, side="right"), dtype="int32")

    found = texts.select("lang", "target", option("ids", "half").alias("option")).groupBy("lang", "target", "option").count().toPandas()
    reached = np.concatenate([[0], OPTIONS])[found.option.to_numpy(np.int64)]
    return model, language_thresholds(reached, found.target.to_numpy(np.int64), found.lang.tolist(), texts=found["count"].to_numpy())


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier | None, thresholds: dict[str, float]) -> DataFrame:
    """doc_id, held_out, score, predicted and flagged for every document.

    The score comes from the text alone; `predicted` is score >= 0.5 and `flagged` applies the
    threshold of the document's language. Null and empty texts are scored as texts without
    words. Without a model every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted, found = shared.value, np.zeros(len(texts))
        for start in range(0, len(texts) if fitted else 0, 100):
            found[start : start + 100] = fitted.score([word_buckets(t) for t in texts[start : start + 100]])
        return pd.Series(found)

    threshold = F.lit(0.5)
    for language, value in thresholds.items():
        threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return (
        documents.select("doc_id", "lang", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumn("flagged", F.col("score") >= threshold)
        .drop("lang")
    )
