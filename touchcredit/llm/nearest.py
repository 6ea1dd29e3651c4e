"""Exact top-k search by inner product, by a three-phase uniform threshold.

The components of all vectors are parted in two halves, so a score is the sum of two partial
scores. Vectors lie in packed blocks, and each block of queries meets each block of vectors.

1. Every block lists, for each query, the best vectors of each half by partial score, with
   their whole scores. Gathered over all blocks, the k-th best of them is a safe cutoff: the
   true k-th best score cannot be lower.
2. A score that reaches the cutoff needs a partial score of at least half of it. With the
   cutoffs handed out, each half collects the entries that have one.
3. The whole scores of these entries, and no others, are worked out and ranked.

Scores are whole numbers and nothing is approximate. What a task returns is bounded by k for
each of its queries, also where thousands of equal vectors tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.sources.sinks import write_scratch
from touchcredit.sources.tables import read_table

#: Vectors and queries in a block, at most.
_BLOCK, _QUERIES = 2048, 512
_LOWEST = np.iinfo(np.int64).min


def _pack(ids: np.ndarray, values: np.ndarray, width: int) -> dict:
    """A block as one row; components take as few bytes as they need."""
    limit = int(np.abs(values).max(initial=0))
    kind = next(k for k in ("i1", "i2", "i4", "i8") if limit <= np.iinfo(k).max)
    return {"ids": ids.astype("<i8").tobytes(), "values": values.astype("<" + kind).tobytes(), "kind": kind, "width": width}


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` (vec_id, vector) in packed blocks of at most ``size``, without a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                vector = part["vector"]
                lengths = vector.value_lengths().to_numpy(zero_copy_only=False)
                width = int(lengths.max(initial=0))
                values = np.zeros((len(part), width), np.int64)
                values[np.arange(width) < lengths[:, None]] = vector.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pylist([_pack(part["vec_id"].to_numpy(), values, width)])

    return vectors.mapInArrow(pack, "ids binary, values binary, kind string, width long")


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}_ids"], "<i8")
    return ids, np.frombuffer(row[f"{side}_values"], "<" + row[f"{side}_kind"]).reshape(len(ids), row[f"{side}_width"])


def _halves(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Partial scores of all pairs over each half of the components, exactly; missing components count as 0."""
    width = min(queries.shape[1], vectors.shape[1])
    bound = width * int(np.abs(queries.astype(np.int64)).max(initial=0)) * int(np.abs(vectors.astype(np.int64)).max(initial=0))
    exact = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    queries, vectors = queries[:, :width].astype(exact), vectors[:, :width].astype(exact)
    return [queries[:, part] @ vectors[:, part].T for part in (slice(0, width // 2), slice(width // 2, width))]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k highest values of each row, padded with the lowest number."""
    if scores.shape[1] < k:
        scores = np.pad(scores, ((0, 0), (0, k - scores.shape[1])), constant_values=_LOWEST)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]


def _listed(row: dict, k: int) -> np.ndarray:
    """Phase 1 in a block: whole scores of the vectors that lead either half's list."""
    (qid, q), (vid, v) = _unpack(row, "q"), _unpack(row, "v")
    halves = _halves(q, v)
    own = qid[:, None] == vid
    take = min(k + 1, len(vid))
    # One more than k, since a query may lead its own list.
    lead = np.concatenate([np.argpartition(h, len(vid) - take, axis=1)[:, -take:] for h in halves], axis=1)
    lead.sort(axis=1)
    scores = sum(np.take_along_axis(h, lead, 1) for h in halves).astype(np.int64)
    again = np.pad(lead[:, 1:] == lead[:, :-1], ((0, 0), (1, 0)))
    scores[again | np.take_along_axis(own, lead, 1)] = _LOWEST
    return _best(scores, k)


def _reaching(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phases 2 and 3 in a block: queries, vectors and whole scores that reach the cutoff, at most k for a query."""
    (qid, q), (vid, v) = _unpack(row, "q"), _unpack(row, "v")
    cutoff = np.frombuffer(row["cutoffs"], "<i8")[:, None]
    first, second = _halves(q, v)
    half = np.where(cutoff == _LOWEST, _LOWEST, -(-cutoff // 2))
    half = half.astype(first.dtype)  # rounding lets more through, never less, or is exact
    i, j = np.nonzero((first >= half) | (second >= half))
    score = (first[i, j] + second[i, j]).astype(np.int64)
    good = (score >= cutoff[i, 0]) & (qid[i] != vid[j])
    i, j, score = i[good], j[good], score[good]
    order = np.lexsort((vid[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    top = place < k
    return qid[i[top]], vid[j[top]], score[top]


def top_inner_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for each query, itself left out.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers; ``is_query`` is a condition
    on them. Returns query_id, rank (from 1), vec_id and score. Ties go to the smaller vec_id,
    and fewer than k rows come back where there are fewer vectors. Rows without an id or a
    vector take no part. Shorter vectors count as filled up with zeros.
    """
    rows = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    named = lambda df, side: df.select(*(F.col(c).alias(f"{side}_{c}") for c in ("ids", "values", "kind", "width")))
    blocks = named(write_scratch(_blocks(rows.select("vec_id", "vector"), _BLOCK), "vector_blocks"), "v")
    queries = named(write_scratch(_blocks(rows.filter(is_query).select("vec_id", "vector"), _QUERIES), "query_blocks"), "q")
    queries = queries.withColumn("q_block", F.sha2("q_ids", 256))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}  # the lists of a task's blocks are merged before they leave it
        pack = lambda: pa.RecordBatch.from_pydict({"q_block": list(found), "scores": [s.astype("<i8").tobytes() for s in found.values()]})
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                scores, key = _listed(row, k), row["q_block"]
                found[key] = _best(np.concatenate([found[key], scores], axis=1), k) if key in found else scores
            if len(found) > 256:
                yield pack()
                found.clear()
        if found:
            yield pack()

    def cut(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for scores in batch["scores"].to_pylist():
                scores = np.frombuffer(scores, "<i8").reshape(-1, k)
                best = scores if best is None else _best(np.concatenate([best, scores], axis=1), k)
        yield pa.RecordBatch.from_pydict({"q_block": [key[0].as_py()], "cutoffs": [best.min(1).astype("<i8").tobytes()]})

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _reaching(batch.slice(i, 1).to_pylist()[0], k)], ["query_id", "vec_id", "score"])

    # The stated queries meet all vectors block by block; the planner broadcasts their blocks only where they are small.
    lists = blocks.crossJoin(queries).mapInArrow(listed, "q_block string, scores binary")
    cutoffs = lists.groupBy("q_block").applyInArrow(cut, "q_block string, cutoffs binary")
    queries = write_scratch(queries.join(cutoffs, "q_block"), "query_cutoffs")
    entries = blocks.crossJoin(queries).mapInArrow(reaching, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the twenty with the highest inner product of components in steps of 1/64."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.floor(v * 64))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(F.coalesce(finite, F.lit(False)), steps).alias("vector"))
    return top_inner_products(rows, F.col("vec_id") % 20 == 0)
