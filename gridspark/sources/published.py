"""Tables that change as a whole: new files beside the old ones, then one small file that switches to them.

A published table is a folder.  ``data`` holds Parquet files by partition and publication;
``current.json`` names the folders that make up the table, and its schema.  A write first adds its
files, which nobody reads yet, and then replaces ``current.json`` by a rename.  So a run stopped
at any step leaves the old table or the new one, a table exists only once it is complete, and
DataFrames read before a change still find their files.  Files of earlier publications stay until
someone removes them.  One writer at a time is assumed, and a file system that renames atomically.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.session import ensure_checkpoint_dir

PUBLICATION = "_publication"


class _Folder:
    """The pointer file and the data folders of one table, through Hadoop's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self.fs = self.path(path).getFileSystem(self.conf)
        self.data = path.rstrip("/") + "/data"
        self.pointer = path.rstrip("/") + "/current.json"

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def current(self) -> dict | None:
        if not self.fs.exists(self.path(self.pointer)):
            return None
        stream = self.fs.open(self.path(self.pointer))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def folders_of(self, publication: str, depth: int) -> list[str]:
        found = self.fs.globStatus(self.path(f"{self.data}{'/*' * depth}/{PUBLICATION}={publication}"))
        return sorted("/".join(f.getPath().toString().split("/")[-depth - 1 :]) for f in found or [])

    def switch(self, content: dict) -> None:
        """Replace the pointer file in one step."""
        new = self.path(f"{self.pointer}.{uuid.uuid4().hex}")
        stream = self.fs.create(new, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        how = self.jvm.java.lang.reflect.Array.newInstance(rename.OVERWRITE.getClass(), 1)
        how[0] = rename.OVERWRITE
        self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf).rename(new, self.path(self.pointer), how)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last published, or None when no publication was ever completed."""
    folder = _Folder(spark, path)
    current = folder.current()
    if current is None:
        return None
    schema = StructType.fromJson(current["schema"])
    if not current["folders"]:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", folder.data).parquet(*(f"{folder.data}/{f}" for f in current["folders"]))
    return files.select(*(F.col(f"`{name}`") for name in schema.names))


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows brought together by partition.

    Spark follows the rebalance hint, which also splits large partitions, only in adaptive plans.  Streams
    plan their batches without; there a shuffle by the partition columns keeps each partition in one file.
    """
    if partition_by and df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df.repartition(*map(F.col, partition_by))
    return df.hint("rebalance", *map(F.col, partition_by))


def publish(df: DataFrame, path: str, partition_by=(), change: str = "all", in_order: bool = False) -> DataFrame:
    """Write ``df`` and make it part of the table at ``path``; returns the table.

    ``change="all"`` replaces the whole table, ``"partitions"`` only the partitions that ``df`` has
    rows in, and ``"add"`` keeps all earlier rows.  Rows are gathered by partition first, so the
    number of files follows the amount of data and not the number of tasks; ``in_order`` leaves them in
    the order they have, over files sorted by name.
    """
    if change not in ("all", "partitions", "add"):
        raise ValueError("change must be 'all', 'partitions' or 'add'")
    spark, partition_by = df.sparkSession, list(partition_by)
    folder, publication = _Folder(spark, path), uuid.uuid4().hex
    current = None if change == "all" else folder.current()
    if current and StructType.fromJson(current["schema"]).simpleString() != df.schema.simpleString():
        raise ValueError(f"{path} holds other columns than the rows to add")
    rows = (df if in_order else _gathered(df, partition_by)).withColumn(PUBLICATION, F.lit(publication))
    rows.write.mode("append").partitionBy(*partition_by, PUBLICATION).parquet(folder.data)
    new = folder.folders_of(publication, len(partition_by))
    replaced = {f.rpartition("/")[0] for f in new} if change == "partitions" else ()
    kept = [f for f in current["folders"] if f.rpartition("/")[0] not in replaced] if current else []
    folder.switch({"schema": df.schema.jsonValue(), "folders": kept + new})
    return read_published(spark, path)


def in_partitions_of(rows: DataFrame, partition_by) -> Column:
    """A filter on the partitions that ``rows`` has, in literal values, so that a scan opens no others."""
    found = rows.select(*partition_by).distinct().collect()
    return reduce(Column.__or__, (
        reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(row[c])) for c in partition_by)) for row in found), F.lit(False))


def upsert(rows: DataFrame, path: str, keys, partition_by) -> DataFrame:
    """Insert or replace ``rows`` by ``keys`` in a published table; returns the table.

    A key must always fall into the same partition.  Only the partitions that ``rows`` touches are
    read and written again.  Applying the same rows again changes nothing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    current = read_published(rows.sparkSession, path)
    if current is not None:
        old = current.where(in_partitions_of(rows, partition_by)).join(rows.select(*keys), list(keys), "left_anti")
        rows = rows.unionByName(old)
    return publish(rows, path, partition_by, "partitions")
