"""Near-duplicate vectors by an exact metric range join.

On the unit sphere a cosine of at least c means a distance of at most r = sqrt(2 - 2c).
Pivots taken from the vectors part them into cells by the nearest pivot, and large cells
into blocks of bounded size. A vector x can have partners in the cell of pivot p only if
the triangle inequality allows it: d(x, p) <= r + the largest distance in that cell, and
x is within r of the border between its own cell and that one. So each vector is sent to
the pairs of its own block with every block that passes, and each pair of blocks is joined
by itself. Nothing is approximate: every link is found, and none that is not there.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import merge_links, smallest_ids
from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

#: Vectors in a block, on average at most.
_BLOCK = 4096
_MAX_PIVOTS = 1024
#: Rounding that a distance may be off by.
_SLACK = 1e-6


def unit_rows(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * x @ pivots.T, 0))


def reachable(x: np.ndarray, home: np.ndarray, pivots: np.ndarray, widths: np.ndarray, radius: float) -> np.ndarray:
    """Whether vectors (rows) may have partners within ``radius`` in the cells of pivots (columns)."""
    d, between = _distances(x, pivots), _distances(pivots, pivots)
    own = d[np.arange(len(x)), home]
    border = (d**2 - own[:, None] ** 2) <= 2 * (radius + _SLACK) * between[home]
    return (d <= widths + radius + _SLACK) & (border | (between[home] == 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return unit_rows(np.stack(column.to_numpy())) if len(column) else np.empty((0, 1))


def range_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links of distinct vectors (node, vector, copies), summed up by pair of blocks.

    Returns node, linked (copies of the vectors that a block pair links it to) and root, the
    first vector that it is connected to within the pair.
    """
    n, radius = vectors.count(), math.sqrt(2 - 2 * min_cosine)
    n_pivots = min(_MAX_PIVOTS, max(1, math.ceil(n / _BLOCK)))
    pivots = vectors.orderBy(F.xxhash64("node"), "node").limit(n_pivots).select("vector").collect()
    if not n:
        return vectors.selectExpr("node", "copies linked", "node root")
    pivots = unit_rows(np.array([r.vector for r in pivots]))

    @F.pandas_udf("cell int, distance double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        d = _distances(_matrix(column), pivots) if len(column) else np.empty((0, 1))
        return pd.DataFrame({"cell": d.argmin(1), "distance": d.min(1)})

    placed = cut_lineage(vectors.withColumn("at", nearest("vector")).select("node", "vector", "copies", "at.*"))
    sizes = np.zeros((n_pivots, 2))
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("width")).collect():  # a row for each pivot at most
        sizes[r.cell] = r.n, r.width
    parts, widths = np.maximum(1, np.ceil(sizes[:, 0] / _BLOCK)).astype(int), sizes[:, 1]
    first = np.cumsum(parts) - parts
    cell_of = np.repeat(np.arange(n_pivots), parts)
    n_blocks = len(cell_of)

    @F.pandas_udf("block int, pairs array<long>")
    def pairs(column: pd.Series, cell: pd.Series, node: pd.Series) -> pd.DataFrame:
        cell = cell.to_numpy()
        own = first[cell] + node.to_numpy() % parts[cell]
        near = reachable(_matrix(column), cell, pivots, widths, radius)[:, cell_of] if len(cell) else np.empty((0, n_blocks), bool)
        near[np.arange(len(own)), own] = True
        blocks = [np.flatnonzero(row) for row in near]
        return pd.DataFrame({"block": own, "pairs": [np.minimum(b, o) * n_blocks + np.maximum(b, o) for b, o in zip(blocks, own)]})

    sent = placed.withColumn("to", pairs("vector", "cell", "node")).select("node", "copies", "vector", "to.block", F.explode("to.pairs").alias("pair"))

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        left, right = divmod(key[0].as_py(), n_blocks)
        rows = rows.combine_chunks()
        node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        vector = rows["vector"].combine_chunks()
        x = unit_rows(vector.flatten().to_numpy(zero_copy_only=False).reshape(len(node), -1))
        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        linked, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0, len(a), 1024):
            part = a[at:at + 1024]
            near = x[part] @ x[b].T >= min_cosine
            i, j = np.nonzero(near)
            i, j = part[i], b[j]
            if left == right:
                i, j = i[i != j], j[i != j]
            else:
                linked += np.bincount(j, copies[i], len(node)).astype(np.int64)
            linked += np.bincount(i, copies[j], len(node)).astype(np.int64)
            labels = merge_links(labels, i, j)
        has = linked > 0
        return pa.table({"node": node[has], "linked": linked[has], "root": node[labels[has]]})

    return sent.groupBy("pair").applyInArrow(join, "node long, linked long, root long")


def vector_groups(rows: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Links and connected groups of ``rows`` (vec_id, embedding) by cosine.

    Returns a row for each of them: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable) and kept (whether that is its own). Vectors
    that are null, zero or hold null or non-finite values link with nothing; shorter
    vectors count as filled up with zeros. Equal vectors are compared once. Other columns are ignored.
    """
    usable = F.col("embedding").isNotNull() & F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    rows = rows.withColumn("vector", filled).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = cut_lineage(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    links = cut_lineage(range_links(distinct, min_cosine))
    groups = smallest_ids(distinct.select("node", "first_id"), links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    found = cut_lineage(distinct.select("node", "copies").join(groups, "node").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.when(F.col("links") > 0, F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings: cosine of at least 0.9."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
