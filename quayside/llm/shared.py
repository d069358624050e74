"""Helpers of the corpus operators: tables in the shared folder, joins that check sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import new_work_dir

SPACES = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 2_000_000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the cluster's shared folder and read them from there.

    Later steps then survive the loss of an executor without repeating the work. The table
    stays, since results are lazy reads of it.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_small_side(large: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Join narrow rows of keys, written once: broadcast after counting them, shuffled when they are many."""
    keys = stored(keys, "join-side")
    return large.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def may_hold(keys: DataFrame, key: str, largest: int = 1 << 26) -> Column:
    """A condition on column `key` that holds for every row of `keys`, and for few others.

    It tests one bit per hashed value, so that a scan can leave out most rows before a join.
    The bits have a fixed limit: with more keys than that more other rows pass, never fewer.
    """
    bits = min(largest, max(1 << 16, 1 << (16 * keys.count()).bit_length()))
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    word = lambda column: F.shiftright(place(column), 6).cast("int")
    bit = lambda column: F.pmod(place(column), F.lit(64)).cast("int")
    found = keys.groupBy(word(key).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(key))).alias("bits"))
    words_ = keys.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("word")).join(found, "word", "left")
    packed = words_.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
    return F.getbit(F.get(packed.select(F.col("all.bits")).scalar(), word(key)), bit(key)) == 1


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): a row (id, component) for each linked id.

    The component is its smallest id. Each round links every id's larger neighbours to its
    smallest one and then its smaller neighbours likewise, which turns each component into a
    star in few rounds; a round's links are written to the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("id", "other")
        smallest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("smallest"))
        larger = both.where("other > id").join(smallest, "id").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        edges = (
            larger.join(lowest, "high")
            .where("low != smallest")
            .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
            .union(lowest)
            .distinct()
        )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of pairs (left, right) whose items in `sets` (key, items) share `percent` of their union."""
    both = F.size(F.array_intersect("left_items", "right_items"))
    return (
        pairs.join(sets.select(F.col("key").alias("left"), F.col("items").alias("left_items")), "left")
        .join(sets.select(F.col("key").alias("right"), F.col("items").alias("right_items")), "right")
        .where(100 * both >= percent * (F.size("left_items") + F.size("right_items") - both))
        .select("left", "right")
    )


def rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """key, id, size, score and first of `sets` (key, id, items).

    `first` holds the rarest items of a set, as many as a set of `percent` similarity may lack
    and one more; `score` is how common its items are on average.
    """
    items = sets.select("key", "id", F.size("items").alias("size"), F.explode("items").alias("item"))
    items = with_small_side(items, items.groupBy("item").agg(F.count("*").alias("uses")).where("uses > 4"), "item", "left")
    ordered = F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "item"))).alias("ordered")
    ranked = items.groupBy("key", "id", "size").agg(ordered, F.avg(F.coalesce("uses", F.lit(1))).alias("score"))
    first = F.slice(F.col("ordered.item"), 1, F.expr(f"int(size * {100 - percent} div 100) + 1"))
    return stored(ranked.select("key", "id", "size", "score", first.alias("first")), "rarest-first")


def merged_components(found: DataFrame, sets: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The components `found` (id, component), merged wherever two of `sets` (key, id, items) are similar.

    `ranked` are the sets to compare, by rarest_first. This misses no pair: with all items in one
    order, rarest first, two similar sets share an item before either has passed more items than
    it may have of its own, which depends on both sizes. Sets in one component are not compared,
    and of a dense group, whose members have their own items first, few pairs are left. So the
    pairs grow with the sets, not with the square of a group.
    """
    named = ranked.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = named.select("key", "component", "size", F.posexplode("first").alias("before", "item"))
    mixed = first.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    first = with_small_side(first, mixed.select("item"), "item", "left_semi").select("item", "key", "component", "size", "before")
    first = stored(first, "shared-first-items")
    # Two similar sets have percent / (100 + percent) of their joint size in common, so as many
    # items must be left from the shared one on. A set meets those no smaller than itself.
    fits = lambda size, before: f"({size} - {before}) * {100 + percent} >= {percent} * (size + other_size)"
    smaller = first.where(f"(size - before) * {100 + percent} >= {2 * percent} * size")
    pairs = (
        smaller.toDF("item", "left", "a", "size", "before")
        .join(first.toDF("item", "right", "b", "other_size", "other_before"), "item")
        .where("a != b and (size < other_size or size = other_size and left < right)")
        .where(f"{fits('size', 'before')} and {fits('other_size', 'other_before')}")
        .select("left", "right")
        .distinct()
    )
    of = lambda key, name: named.select(F.col("key").alias(key), F.col("component").alias(name))
    links = similar_pairs(pairs, sets, percent).join(of("left", "a"), "left").join(of("right", "b"), "right").select("a", "b")
    links = stored(links.distinct(), "merging-links")
    if links.isEmpty():
        return found
    # A component is named by its smallest id, so merging the names is enough.
    merged = smallest_reachable(links)
    moved = with_small_side(found, merged.toDF("component", "joined"), "component", "left")
    moved = moved.select("id", F.coalesce("joined", "component").alias("component"))
    return moved.union(merged.join(found, "id", "left_anti").select("id", "component"))
