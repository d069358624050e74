"""Near-duplicate documents by an LSH forest of MinHash signatures.

Texts are sets of five-word shingles. Each tree of the forest sorts the signatures by its own
hash functions, so texts that agree in the first few stand together. A region of texts with a
common prefix is compared when it is small; a larger one is split by a longer prefix, as deep
as its density asks. Candidates are confirmed on the full sets, and linked texts form
components. Texts of crowded regions are compared with the most central ones there, and then,
across the components found so far, with every text of such regions that can be similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared import may_hold, merged_components, similar_pairs, smallest_reachable, stored, with_small_side

SHINGLE = 5
TREES = 12
DEPTH = 8
REGION = 64
# Texts of 0.8 similarity agree in the first three values of some tree but for 2 pairs in 10,000.
SURE = 3
CENTRAL = 4
# Estimates from TREES * DEPTH functions are within 0.16 of the similarity (over four deviations).
MARGIN = 0.16
# Counters of how often shingles are used; a shingle's last bits name its counter.
COUNTERS = 1 << 22

_random = np.random.default_rng(20)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z lower-cased.

    A text of fewer than five words is one shingle; without words it has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        return _mixed((hashes * _PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if words else hashes
    count = len(words) - SHINGLE + 1
    return np.unique(_mixed(sum(hashes[k : k + count] * _PLACES[k] for k in range(SHINGLE))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, over blocks of a long text's shingles."""
    short, found = (hashes >> np.uint64(32)).astype(np.uint32), np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(found, (short[start : start + 4096, None] * _FACTORS + _SHIFTS).min(0), out=found)
    return found


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s).astype(">u4").tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "content", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            sets = [s for s in map(shingles, batch.column(0).slice(start, 1000).to_pylist()) if len(s)]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["content", "shingles"])


@lru_cache(maxsize=None)
def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size, 1)


def regions(shared: np.ndarray, limit: int = REGION) -> Iterator[tuple[int, int]]:
    """Stretches of sorted rows to compare; shared[i] is the prefix length of rows i - 1 and i.

    Each is the largest region of a common prefix that holds at most `limit` rows. Rows that
    agree in the whole key and are more than that are taken in overlapping stretches.
    """
    todo = [(0, len(shared), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low < 2:
            continue
        if depth and high - low <= limit:
            yield low, high
        elif depth == DEPTH:
            yield from ((start, min(start + limit, high)) for start in range(low, high - limit // 2, limit // 2))
        else:
            cuts = [low, *(np.flatnonzero(shared[low + 1 : high] <= depth) + low + 1), high]
            todo += [(a, b, depth + 1) for a, b in zip(cuts, cuts[1:]) if b - a > 1]


def crowds(shared: np.ndarray, limit: int = REGION) -> Iterator[tuple[int, int]]:
    """Regions of SURE common values whose rows need more than the pairs of `regions`.

    They hold more than `limit` rows, or may go on in the part before or after this one.
    """
    cuts = [*np.flatnonzero(shared < SURE), len(shared)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b - a > limit or a == 0 or b == len(shared))


def central(sketches: np.ndarray) -> np.ndarray:
    """The rows that agree most with the commonest value of each column."""
    commonest = np.array([np.bincount(column, minlength=256).argmax() for column in sketches.T])
    return np.argsort(-(sketches == commonest).sum(1), kind="stable")[:CENTRAL]


def _candidates(least: float):
    """Pairs of neighbours in one part of a tree whose signatures look similar enough.

    A text of a crowd is also paired with itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        order, contents, sketches = (table.column(n).to_pylist() for n in ("place", "content", "sketch"))
        keys = np.frombuffer(b"".join(order), np.uint8).reshape(len(order), -1)
        same = np.ones((len(keys), DEPTH + 1), dtype=bool)  # the tree's number and each hash value
        same[0] = False
        equal = keys[1:] == keys[:-1]
        same[1:, 0] = equal[:, 0]
        same[1:, 1:] = equal[:, 1:].reshape(len(equal), DEPTH, 4).all(2)
        shared = np.maximum(np.logical_and.accumulate(same, axis=1).sum(1) - 1, 0)
        sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(order), -1)
        left, right = [], []
        crowded = np.zeros(len(order), dtype=bool)
        for low, high in crowds(shared):
            crowded[low:high] = high - low > REGION
        for low, high in regions(shared):
            if crowded[low]:
                continue
            a, b = _pairs(high - low)
            close = (sketches[low + a] == sketches[low + b]).mean(1) >= least
            left += [contents[low + i] for i in a[close]]
            right += [contents[low + i] for i in b[close]]
        for low, high in crowds(shared):
            left += contents[low:high]
            right += contents[low:high]
            for n in central(sketches[low:high]) + low:
                close = np.flatnonzero((sketches[low:high] == sketches[n]).mean(1) >= least) + low
                left += [contents[n]] * len(close)
                right += [contents[i] for i in close]
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["left", "right"])

    return find


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        np.add.at(uses, batch.column(0).flatten().to_numpy() & (COUNTERS - 1), 1)
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["counter", "uses"])


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """key, id, size and first of `sets` (key, id, items), for merged_components.

    `first` holds the rarest shingles of a set, as many as a set of `percent` similarity may
    lack and one more. Each task adds up its shingles in a fixed number of counters, so no
    shingle becomes a row. Shingles that share a counter only look more common than they are:
    the order stays the same for all sets, which is all that finding every pair needs.
    """
    counted = sets.select("items").mapInArrow(_uses, "counter long, uses long").groupBy("counter").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.zeros(COUNTERS, np.int64)
    uses[counted.counter.to_numpy(np.int64)] = counted.uses
    shared = sets.sparkSession.sparkContext.broadcast(uses)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for items in batch.column(2):
                items = items.values.to_numpy()
                order = np.lexsort((items, shared.value[items & (COUNTERS - 1)]))
                found.append(items[order[: len(items) * (100 - percent) // 100 + 1]])
            sizes = batch.column(2).value_lengths()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(found, pa.list_(pa.int64()))], ["key", "id", "size", "first"])

    kind = sets.schema["id"].dataType.simpleString()
    return stored(sets.select("key", "id", "items").mapInArrow(rank, f"key binary, id {kind}, size int, first array<long>"), "rarest-shingles")


def near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Texts are linked when the intersection of their shingle sets is at least `percent` of the
    union. component_id is the smallest doc_id reachable over links; that document is kept.
    Null and empty texts are linked with nothing. Rows with one doc_id count as one document
    for links; a null doc_id takes the component of its equals, or null.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    read = stored(texts.mapInArrow(_signatures, f"doc_id {kind}, n_shingles long, content binary, signature binary"), "near-copies-signatures")
    # Documents with equal sets are one node from here on.
    nodes = read.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "near-copies-nodes")

    trees = F.array(
        *(F.concat(F.unhex(F.lit(f"{t:02x}")), F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH)) for t in range(TREES))
    )
    # One byte of every value is enough to estimate the similarity.
    sketch = F.unhex(F.concat(*(F.hex(F.substring("signature", 4 * k + 4, 1)) for k in range(TREES * DEPTH))))
    forest = nodes.select("content", sketch.alias("sketch"), F.explode(trees).alias("place"))
    sorted_ = forest.repartitionByRange("place", "content").sortWithinPartitions("place", "content")
    pairs = sorted_.mapInArrow(_candidates(percent / 100 - MARGIN), "left binary, right binary")
    pairs = stored(pairs.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct(), "near-copies-pairs")

    paired = pairs.select(F.col("left").alias("content")).union(pairs.select("right")).distinct().join(nodes.select("content", "id"), "content")
    sets = stored(
        texts.where(may_hold(paired.select(F.col("id").alias("doc_id")), "doc_id") | F.col("doc_id").isNull())
        .select("text")
        .mapInArrow(_sets, "content binary, shingles array<long>")
        .dropDuplicates(["content"])
        .join(paired, "content")
        .select(F.col("content").alias("key"), "id", F.col("shingles").alias("items")),
        "near-copies-sets",
    )
    ids = lambda name, node: paired.select(F.col("content").alias(name), F.col("id").alias(node))
    links = similar_pairs(pairs.where("left != right"), sets, percent).join(ids("left", "a"), "left").join(ids("right", "b"), "right")
    crowded = pairs.where("left = right").select(F.col("left").alias("key"))
    ranked = rarest_shingles(with_small_side(sets, crowded, "key", "left_semi"), percent)
    found = merged_components(smallest_reachable(links.select("a", "b")), sets, ranked, percent)
    classes = nodes.select("content", "id").join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return read.select("doc_id", "n_shingles", "content").join(classes, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
