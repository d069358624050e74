from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quayside.llm.manifest import prove, row_digest


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_text(*values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def way(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for nodes in levels[:-1]:
        first = place // 3 * 3
        steps.append((nodes[first:place], nodes[place + 1 : first + 3]))
        place //= 3
    return steps


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_proof_against_a_plain_tree(spark, levels):
    # Invented rows: one large source, one with a single row, one without a name.
    rows = [(n, "ab"[n % 9 == 1], f"text é {n}") for n in range(70)] + [(70, None, None), (71, None, ""), (72, "z", "alone")]
    documents = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, text string, place string, size string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("text"))
    leaf = lambda text: row_digest(F.col("doc_id"), text)
    got = {r.doc_id: r for r in prove(documents.repartition(4), "doc_id", "source", leaf(F.col("text")), leaf(changed), levels).collect()}

    names = [None, "a", "b", "z"]
    members = {s: [r for r in rows if r[1] == s] for s in names}
    trees = {s: tree([row_text(r[0], r[2]) for r in members[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    assert len(got) == len(rows)
    for rank, name in enumerate(names):
        for place, (doc_id, _, text) in enumerate(members[name]):
            steps = way(trees[name], place) + way(top, rank)
            folded = row_text(doc_id, "changed" if doc_id % 5 == 0 else text)
            for left, right in steps:
                folded = digest([*left, folded, *right])
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root) == (row_text(doc_id, text), trees[name][-1][0], top[-1][0])
            assert r.proof_sha256 == digest(s for left, right in steps for s in left + right)
            assert r.folded_root == folded and (folded == r.root) == (doc_id % 5 > 0)


def test_repeated_rows_one_row_and_none(odd_documents, no_documents):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    rows = prove(odd_documents, "doc_id", "source", leaf).collect()
    assert len(rows) == odd_documents.count() and all(r.folded_root == r.root for r in rows)
    (alone,) = prove(odd_documents.where("doc_id = 7"), "doc_id", "source", leaf).collect()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.proof_sha256 == digest([])
    assert prove(no_documents, "doc_id", "source", leaf).count() == 0
