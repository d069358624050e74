"""Keyed upserts: equal keys replace, repeats change nothing, untouched folders stay as written."""

import os

from quayside.plans import jobs
from quayside.sources.tables import KeyedTable

SCHEMA = "topic string, partition int, offset long, pos int, create_date string, create_user string, raw_data string"


def _table(work):
    return KeyedTable("ks", "t", key=("topic", "partition", "offset", "pos"), schema=jobs.KEYED_RECORD,
                      root=work, clustering=("topic", "partition"), block=("offset", 10))


def _rows(table, spark):
    return sorted(tuple(r) for r in table.read(spark).collect())


def _files(root):
    out = set()
    for folder, _, names in os.walk(root):
        out |= {os.path.join(folder, n) for n in names if n.endswith(".parquet")}
    return out


def test_upsert_replaces_equal_keys_and_repeats_change_nothing(spark, work):
    table = _table(work)
    first = [("a", 0, 1, 0, "d1", "api", "x"), ("a", 0, 1, 0, "d1", "api", "x"), ("a", 0, 25, 1, "d1", "api", "y"),
             ("Odd/topic é", 3, 2, 0, "d1", "api", None), ("1", 0, 1, 0, "d1", "api", "")]
    table.upsert(spark, spark.createDataFrame(first, SCHEMA))
    assert _rows(table, spark) == sorted(set(first))
    table.upsert(spark, spark.createDataFrame(first, SCHEMA))
    assert _rows(table, spark) == sorted(set(first))
    table.upsert(spark, spark.createDataFrame([("a", 0, 25, 1, "d2", "api", "z")], SCHEMA))
    assert _rows(table, spark) == sorted((set(first) - {("a", 0, 25, 1, "d1", "api", "y")}) | {("a", 0, 25, 1, "d2", "api", "z")})


def test_upsert_rewrites_only_touched_folders(spark, work):
    table = _table(work)
    rows = [("a", 0, o, 0, "d", "api", f"v{o}") for o in (1, 2, 15, 31)] + [("b", 1, 5, 0, "d", "api", "w")]
    table.upsert(spark, spark.createDataFrame(rows, SCHEMA))
    before = _files(table.path)
    table.upsert(spark, spark.createDataFrame([("a", 0, 16, 0, "d", "api", "new")], SCHEMA))
    after = _files(table.path)
    untouched = {f for f in before if "_block=1" not in f}
    assert untouched and untouched <= after
    assert not any("_staging" in f for f in after)
    assert len(_rows(table, spark)) == len(rows) + 1


def test_upsert_reads_only_touched_folders(spark, work):
    table = _table(work)
    rows = [("a", p, o, 0, "d", "api", "v") for p in range(3) for o in (1, 12)]
    table.upsert(spark, spark.createDataFrame(rows, SCHEMA))
    incoming = table._with_folders(spark.createDataFrame([("a", 1, 13, 0, "d", "api", "w")], SCHEMA))
    (folder,) = table.touched_folders(incoming)
    assert folder.endswith("/_k0=h61/_k1=h31/_block=1")
    assert os.path.isdir(folder)
