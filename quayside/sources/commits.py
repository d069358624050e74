"""The consumer-group commit log: where groups save their positions.

Offline it is a Parquet folder with the columns of the commit log table; each append is
its own sub-folder, so a replayed batch rewrites its own commit instead of adding one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quayside.sources import files
from quayside.sources.schemas import GROUP_OFFSET


@dataclass(frozen=True)
class CommitLog:
    path: str
    base: str | None = None  # an existing commit log file or folder read along with it

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.base:
            parts.append(spark.read.schema(GROUP_OFFSET).parquet(self.base))
        try:
            parts.append(spark.read.schema(GROUP_OFFSET).option("recursiveFileLookup", "true").parquet(self.path))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        if not parts:
            return spark.createDataFrame([], GROUP_OFFSET)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, positions: DataFrame, run_id: str, batch_id: int, metadata: str | None = None) -> None:
        """Append (group_id, topic, partition, committed_offset) rows, stamped now."""
        out = positions.select(
            F.col("group_id").cast("string"),
            F.col("topic").cast("string"),
            F.col("partition").cast("int"),
            F.col("committed_offset").cast("long"),
            F.current_timestamp().alias("committed_at"),
            F.lit(metadata).cast("string").alias("metadata"),
        )
        out.write.mode("overwrite").parquet(f"{self.path}/run={run_id}/batch={batch_id}")

    def advance(self, positions: DataFrame, run_id: str, batch_id: int, metadata: str | None = None) -> None:
        """Append the positions of a batch, none below what the run committed before.

        The files of an offline log are not read in offset order, so the end of one batch
        may lie below the end of an earlier one. Each commit repeats the positions of the
        commit before it, which is therefore the only one to read.
        """
        spark, run = positions.sparkSession, f"{self.path}/run={run_id}"
        before = batch_id - 1 if files.exists(spark, f"{run}/batch={batch_id - 1}/_SUCCESS") else None
        if before is None and batch_id:
            stored = [int(n.removeprefix("batch=")) for n in files.child_names(spark, run) if n.startswith("batch=")]
            before = max((b for b in stored if b < batch_id), default=None)
        if before is not None:
            columns = ["group_id", "topic", "partition", "committed_offset"]
            earlier = spark.read.schema(GROUP_OFFSET).parquet(f"{run}/batch={before}").select(columns)
            both = positions.select(columns).unionByName(earlier)
            positions = both.groupBy(columns[:3]).agg(F.max("committed_offset").alias("committed_offset"))
        self.append(positions, run_id, batch_id, metadata)
