"""Exactly-once landing of micro-batches and versioned result tables.

``foreachBatch`` may run a batch again after a failure. Each batch is written to
``landed/batch=<id>/attempt=<uuid>`` and marked complete; a batch that already has
a complete attempt is not written again, and readers use the first complete
attempt of every batch. Results are published as ``version=<batch id>-<uuid>``
folders, newest complete one current, which hold only what the batch changed. A
replayed batch republishes identical contents and nothing written earlier is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchcredit.sources.sinks import _exists, filesystem, latest_complete, mark_complete

_COMPLETE = "_COMPLETE"
#: Parts of a result table.
PARTS = 64


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    if not _exists(spark, batch_dir):
        return None
    fs, hpath = filesystem(spark, batch_dir)
    for st in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        path = os.path.join(batch_dir, st.getPath().getName())
        if st.isDirectory() and _exists(spark, os.path.join(path, _COMPLETE)):
            return path
    return None


class Landing:
    """Append-only, idempotent store of the raw rows of every micro-batch."""

    def __init__(self, root: str):
        self.root = os.path.join(root, "landed")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = os.path.join(self.root, f"batch={_batch_name(batch_id)}")
        if _complete_attempt(spark, batch_dir) is not None:
            return
        attempt = os.path.join(batch_dir, f"attempt={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(attempt)
        mark_complete(spark, attempt)

    def table(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame | None:
        """All landed rows (first complete attempt of every batch), or those of batches before ``before``: None if there are none."""
        paths = []
        if _exists(spark, self.root):
            fs, hpath = filesystem(spark, self.root)
            for name in sorted(s.getPath().getName() for s in fs.listStatus(hpath)):
                found = None if before is not None and name >= f"batch={_batch_name(before)}" else _complete_attempt(spark, os.path.join(self.root, name))
                if found:
                    paths.append(found)
        if not paths:
            if before is not None:
                return None
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)


class ResultTable:
    """A result kept in parts by a hash of its ``key``, of which a batch writes only those that it changes.

    Each version holds the parts its batch wrote and a short list of where the others lie.
    """

    def __init__(self, root: str, name: str, key: str, schema: StructType | str):
        self.folder, self.key, self.schema = os.path.join(root, name), key, schema

    def _versions(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The version that holds each part, as of the last batch or the one before ``before``."""
        latest = latest_complete(spark, self.folder, below=None if before is None else _batch_name(before))
        return {} if latest is None else {r.part: r.version for r in spark.read.parquet(os.path.join(latest, "parts")).collect()}

    def _read(self, spark: SparkSession, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(os.path.join(self.folder, v, "rows", f"part={p}") for p, v in versions.items()))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, as of the last batch or the one before ``before``."""
        return self._read(spark, self._versions(spark, before))

    def replace(self, changed: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """Put ``fresh`` in place of the rows whose key is in ``changed`` (one column).

        It starts from what earlier batches left, so a batch that runs again gives the same rows.
        """
        spark, value = changed.sparkSession, F.col(changed.columns[0])
        versions = self._versions(spark, batch_id)
        touched = {r[0] for r in changed.select(_part_of(value)).distinct().collect()}  # at most PARTS numbers
        kept = self._read(spark, {p: v for p, v in versions.items() if p in touched}).join(changed, F.col(self.key).eqNullSafe(value), "left_anti")
        version = f"version={_batch_name(batch_id)}-{uuid.uuid4().hex[:8]}"
        rows = os.path.join(self.folder, version, "rows")
        (kept.unionByName(fresh.select(*kept.columns)).withColumn("part", _part_of(F.col(self.key)))
         .hint("rebalance", F.col("part")).write.partitionBy("part").parquet(rows))
        fs, hpath = filesystem(spark, rows)
        written = {int(st.getPath().getName().removeprefix("part=")): version for st in fs.listStatus(hpath) if st.isDirectory()}
        left = {p: v for p, v in versions.items() if p not in touched} | written
        spark.createDataFrame(list(left.items()), "part int, version string").coalesce(1).write.parquet(os.path.join(self.folder, version, "parts"))
        mark_complete(spark, os.path.join(self.folder, version))


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _part_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
