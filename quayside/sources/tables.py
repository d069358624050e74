"""Input tables of a data folder and record tables that jobs append to.

A record table is addressed by keyspace and table name. With the Cassandra connector it
is that table. Offline, all tables share a root folder laid out as

    <root>/keyspace=<keyspace>/table_name=<table>/run=<run id>/batch=<batch id>/

so one partitioned write can feed many tables at once (route fan-out). Each write owns
its (run, batch) folder: a replayed micro-batch replaces its own earlier attempt instead
of adding a second copy, and a fresh run never touches an earlier run's files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.sources import files
from quayside.sources.schemas import RECORD, TABLE_SCHEMAS

CASSANDRA = "org.apache.spark.sql.cassandra"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables of a data folder, read with its declared schema.

    The declared schema is applied to the columns the file holds; extra columns of the
    file are ignored. Tables without a declared schema are read as stored.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_partitioned(records: DataFrame, root: str, run_id: str, batch_id: int) -> None:
    """Write records that carry keyspace and table_name columns into the tables under
    root in one pass, replacing only this (run, batch) of each table they touch."""
    (
        records.withColumn("run", F.lit(run_id))
        .withColumn("batch", F.lit(int(batch_id)))
        .hint("rebalance", "keyspace", "table_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("keyspace", "table_name", "run", "batch")
        .parquet(root)
    )


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of the schema, in its order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RecordTable:
    """A record table: keyspace and table name, plus where and how it is stored."""

    keyspace: str
    table: str
    root: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    schema: T.StructType = RECORD

    @property
    def path(self) -> str:
        if self.root is None:
            raise ValueError("a file-based record table needs a root folder")
        return f"{self.root.rstrip('/')}/keyspace={self.keyspace}/table_name={self.table}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def append(self, df: DataFrame, run_id: str | None = None, batch_id: int = 0) -> None:
        """Append df's record columns; extra columns are dropped, duplicates kept.

        Writing the same (run_id, batch_id) again replaces that write, which makes a
        replayed micro-batch idempotent.
        """
        out = _conform(df, self.schema)
        if self.format == "parquet":
            run = run_id or uuid.uuid4().hex
            out.write.mode("overwrite").parquet(f"{self.path}/run={run}/batch={int(batch_id)}")
        else:
            (
                out.write.format(self.format)
                .options(keyspace=self.keyspace, table=self.table, **self.options)
                .mode("append")
                .save()
            )

    def withdraw(self, spark: SparkSession, run_id: str, batch_id: int) -> None:
        """Take back what failed writes of a batch stored.

        Stores without batches, such as Cassandra, keep it: there, write batches that must be
        withdrawn under a key.
        """
        if self.format == "parquet":
            self.append(spark.createDataFrame([], self.schema), run_id=run_id, batch_id=batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every stored row once per occurrence, with the declared schema."""
        if self.format != "parquet":
            # Connectors read a table's own schema; many refuse a declared one.
            return _conform(
                spark.read.format(self.format).options(keyspace=self.keyspace, table=self.table, **self.options).load(), self.schema
            )
        try:
            return (
                spark.read.schema(self.schema)
                .option("recursiveFileLookup", "true")
                .parquet(self.path)
            )
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A record table with a primary key, written by upsert.

    In Cassandra the key is the table's primary key and a write is an upsert. Offline,
    the table is a Parquet folder partitioned by the clustering columns (each value
    hex-encoded in the folder name, so any text is a safe folder) and by a block of the
    block column (value div block size, e.g. offsets in blocks of a million). An upsert
    rewrites only the folders its rows fall into: it reads just those folders, and their
    stored rows whose key is not upserted, plus the upserted rows, are staged and then
    swapped in with a dynamic partition overwrite. A micro-batch of new messages touches the newest block
    of each partition it reads, so its cost follows the batch, not the table.
    """

    keyspace: str
    table: str
    key: tuple[str, ...]
    schema: T.StructType
    root: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    clustering: tuple[str, ...] = ()
    block: tuple[str, int] | None = None

    @property
    def path(self) -> str:
        if self.root is None:
            raise ValueError("a file-based keyed table needs a root folder")
        return f"{self.root.rstrip('/')}/{self.keyspace}/{self.table}"

    @property
    def _folders(self) -> list[str]:
        return [f"_k{i}" for i in range(len(self.clustering))] + (["_block"] if self.block else [])

    def _with_folders(self, df: DataFrame) -> DataFrame:
        # A letter before the hex keeps partition type inference from reading it as a number.
        cols = {
            f"_k{i}": F.concat(F.lit("h"), F.hex(F.encode(F.col(c).cast("string"), "UTF-8")))
            for i, c in enumerate(self.clustering)
        }
        if self.block:
            column, size = self.block
            cols["_block"] = F.floor(F.col(column) / F.lit(size)).cast("long")
        return df.withColumns(cols) if cols else df

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        if not files.exists(spark, self.path):
            return None
        folder_types = [T.StructField(f, T.LongType() if f == "_block" else T.StringType()) for f in self._folders]
        stored_schema = T.StructType([*self.schema.fields, *folder_types])
        return spark.read.schema(stored_schema).option("basePath", self.path).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format != "parquet":
            # Connectors read a table's own schema; many refuse a declared one.
            return _conform(
                spark.read.format(self.format).options(keyspace=self.keyspace, table=self.table, **self.options).load(), self.schema
            )
        stored = self._stored(spark)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return stored.select([f.name for f in self.schema.fields])

    def touched_folders(self, placed: DataFrame) -> list[str]:
        """The folders rows with folder columns fall into. One row per clustering value
        and block is read to the driver: a batch touches at most a few blocks of each
        partition it reads."""
        folders = self._folders
        rows = placed.select(*folders).distinct().collect()
        return [f"{self.path}/" + "/".join(f"{c}={r[c]}" for c in folders) for r in rows]

    def _read_folders(self, spark: SparkSession, paths: list[str]) -> DataFrame | None:
        """The stored rows of the given folders only, with their folder columns."""
        existing = [p for p in paths if files.exists(spark, p)]
        if not existing:
            return None
        folder_types = [T.StructField(f, T.LongType() if f == "_block" else T.StringType()) for f in self._folders]
        stored_schema = T.StructType([*self.schema.fields, *folder_types])
        return spark.read.schema(stored_schema).option("basePath", self.path).parquet(*existing)

    def upsert(self, spark: SparkSession, df: DataFrame) -> None:
        """Store df's rows, replacing stored rows with an equal key.

        Rows of df that share a key are copies of one message token, so any one of them
        is kept; dropDuplicates combines them map-side before the shuffle, so a key with
        many copies never reaches one task whole.
        """
        cols = [f.name for f in self.schema.fields]
        incoming = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        incoming = incoming.dropDuplicates(list(self.key))
        if self.format != "parquet":
            (
                incoming.write.format(self.format)
                .options(keyspace=self.keyspace, table=self.table, **self.options)
                .mode("append")
                .save()
            )
            return
        folders = self._folders
        if not folders:
            raise ValueError("a file-based keyed table needs clustering columns or a block column")
        if not files.exists(spark, self.path):
            self._with_folders(incoming).hint("rebalance", *folders).write.partitionBy(*folders).parquet(self.path)
            return
        # Used three times (folders touched, keys replaced, rows written): built once.
        placed = self._with_folders(incoming).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = self._read_folders(spark, self.touched_folders(placed))
            if current is None:
                kept = placed.limit(0)
            else:
                kept = current.join(placed.select(*self.key), list(self.key), "left_anti")
            merged = kept.select(*cols, *folders).unionByName(placed.select(*cols, *folders))
            # Staged first: a job may not overwrite the folders it reads. Names starting
            # with '_' are skipped by readers of the table.
            staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
            # Rows are gathered per folder first, so each folder gets few files however
            # the key shuffle spread them; a large folder is split over several tasks.
            merged.hint("rebalance", *folders).write.partitionBy(*folders).parquet(staging)
        finally:
            placed.unpersist()
        staged = spark.read.schema(merged.schema).option("basePath", staging).parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders)
            .parquet(self.path)
        )
        files.delete(spark, staging)
