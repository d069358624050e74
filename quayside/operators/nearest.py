"""For each row the best of the marks before or after it, without a range join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_best_mark(rows: DataFrame, marks: DataFrame, keys: list[str], width: int, best: Callable[..., Column] = F.max,
                   after: bool = False) -> DataFrame:
    """rows with `mark`: the largest (F.max) or smallest (F.min) `mark` of their key's marks at
    or before their `at`, or at or after it; null where there is none.

    Both sides have the keys and a whole number `at`. They are compared within stretches of
    `width`, and a summary of a value per stretch carries over what lies beyond. So a key with
    most of the rows is spread over many tasks, and each row is read once.
    """
    union = rows.withColumn("_row", F.lit(True)).unionByName(
        marks.select(*keys, "at", "mark").withColumn("_row", F.lit(False)), allowMissingColumns=True
    )
    union = union.withColumn("_stretch", F.expr(f"at div {width}"))
    order = lambda column: F.col(column).desc() if after else F.col(column)
    inside = Window.partitionBy(*keys, "_stretch").orderBy(order("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(order("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    stretches = union.groupBy(*keys, "_stretch").agg(best("mark").alias("_own"))
    carried = stretches.select(*keys, "_stretch", best("_own").over(earlier).alias("_carried"))
    found = union.withColumn("_inside", best("mark").over(inside)).where("_row").join(carried, [*keys, "_stretch"], "left")
    either = F.greatest if best is F.max else F.least
    return found.select(*rows.columns, either("_inside", "_carried").alias("mark"))
