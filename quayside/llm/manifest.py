"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs.

Every row is a leaf. In each tree (one per source, say) three neighbours at a time are hashed
into their parent until one node, the subroot, is left; the subroots are the leaves of a last
tree, whose root stands for the whole table. A parent keeps a copy of its hash state from
before each child, so a replaced child is folded by resuming the state before it with the
replacement and the siblings to its right only.

Trees are cut into blocks of a few levels, each hashed in one task, so a tree with a large
share of the rows is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.shared import stored, with_small_side

FANOUT = 3
LEVELS = 7  # hashed in one task: up to 2,187 nodes

PATH = "array<struct<slot int, children array<string>>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as text behind its byte count and a colon, null as '-'."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A node with its children and the hash state before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children, self.before = children, []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """This node's digest with another child in the slot."""
        state = self.before[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()


def subtree(digests: list[str], size: int, levels: int) -> list[list[Parent]]:
    """The parents above one block of a tree that has `size` such nodes, level by level."""
    built: list[list[Parent]] = []
    while size > 1 and len(built) < levels:
        built.append([Parent(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests, size = [p.digest for p in built[-1]], -(-size // FANOUT)
    return built


def steps(built: list[list[Parent]], place: int) -> list[tuple[int, Parent]]:
    """The way from a node of the block to its top: the slot in each parent, and the parent."""
    way = []
    for parents in built:
        way.append((place % FANOUT, parents[place // FANOUT]))
        place //= FANOUT
    return way


def numbered(rows: DataFrame) -> DataFrame:
    """Nodes (tree, key, digest, ...) with their place in the tree, by key, and the tree's size.

    Rows are sorted over all tasks; what each task holds of each tree gives the places, so no
    tree is numbered by one task.
    """
    order = ["tree", "key", "digest"]
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(spread.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest-nodes")
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    shifts = runs.select(
        "tree",
        "part",
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return with_small_side(placed, shifts, ["tree", "part"], "inner").withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes and, stage by stage, the tops of their blocks, until each tree has one node."""
    width = FANOUT**levels

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, size = table["digest"].to_pylist(), table["size"][0].as_py()
        built = subtree(digests, size, levels)
        values = [[table["tree"][0].as_py()], [built[-1][0].digest if built else digests[0]], [table["block"][0].as_py()], [-(-size // width)]]
        return pa.table([pa.array(v, t) for v, t in zip(values, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["tree", "digest", "place", "size"])

    stages = [nodes]
    while len(stages) == 1 or (stages[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = stages[-1].select("tree", "digest", "place", "size", F.expr(f"place div {width}").alias("block")).groupBy("tree", "block")
        stages.append(stored(blocks.applyInArrow(top, "tree string, digest string, place long, size long"), "manifest-blocks"))
    return stages


def below(nodes: DataFrame, above: DataFrame, levels: int, use, schema: str) -> DataFrame:
    """`use(nodes, above, ways)` for each block of nodes, its row in `above` and each node's way to the block's top."""
    width = FANOUT**levels

    def block(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        built = subtree(table["digest"].to_pylist(), table["size"][0].as_py(), levels)
        return use(table, top.to_pylist()[0], [steps(built, i) for i in range(table.num_rows)])

    blocks = nodes.withColumn("block", F.expr(f"place div {width}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(block, schema)


def with_paths(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Lead the paths of the last stage's nodes down to the first one's: tree, place, subroot, path."""

    def extend(table: pa.Table, top: dict, ways: list) -> pa.Table:
        paths = [[{"slot": s, "children": p.children} for s, p in way] + top["path"] for way in ways]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
        subroots = pa.array([top["subroot"]] * table.num_rows, pa.string())
        return pa.table([table["tree"], table["place"], subroots, pa.array(paths, kind)], ["tree", "place", "subroot", "path"])

    for nodes in reversed(stages[:-1]):
        plain = nodes.select("tree", "digest", "place", "size")
        above = stored(below(plain, above, levels, extend, f"tree string, place long, subroot string, path {PATH}"), "manifest-paths")
    return above


def prove(rows: DataFrame, key: str, tree: str, leaf: Column, presented: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """key, leaf, subroot, root, proof_sha256 and folded_root for every row.

    `leaf` is the recorded digest of a row, `presented` that of the version to verify (by
    default the same): it is folded with the recorded siblings, and the row is as recorded
    when folded_root equals root. proof_sha256 is the digest of those siblings. A null `tree`
    is a tree of its own and comes first, as a null `key` does within its tree. Rows that
    share their key follow the order of their digests. An empty table has no rows and no root.
    """
    named = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    changed = F.nullif(presented, leaf) if presented is not None else F.lit(None).cast("string")
    leaves = numbered(rows.select(named.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), changed.alias("changed")))
    stages = climb(leaves, levels)

    subroots = numbered(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    tops = climb(subroots, levels)
    root = getattr(tops[-1].first(), "digest", None)
    path = with_paths(tops, tops[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path")), levels)
    above = subroots.join(path, "place").select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")
    above = with_paths(stages[1:], above, levels)

    def fold(table: pa.Table, top: dict, ways: list) -> pa.Table:
        upper = [(step["slot"], Parent(step["children"])) for step in top["path"]]
        proofs, folded = [], []
        for leaf_digest, new, way in zip(table["digest"].to_pylist(), table["changed"].to_pylist(), ways):
            proof, digest = sha256(), new or leaf_digest
            for slot, parent in way + upper:
                proof.update("".join(parent.children[:slot] + parent.children[slot + 1 :]).encode())
                digest = parent.fold(slot, digest)
            proofs.append(proof.hexdigest())
            folded.append(digest)
        same = [pa.array([v] * table.num_rows, pa.string()) for v in (top["subroot"], root)]
        columns = [table["key"], table["digest"], *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.table(columns, ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return below(leaves, above, levels, fold, schema).withColumnRenamed("key", key)
