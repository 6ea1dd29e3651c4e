"""Aligns two tokenizers over a corpus, and tells how usual each document's alignments are.

Tokens of both cover the same bytes. Where tokens of both end, a group ends; tokens whose
bytes overlap are linked. A pair of ids counts once for each document that links it, over the
whole corpus, and every document gets back what the counts of its pairs come to.

Pairs with their documents are many times the tokens, so they are counted outside memory.
Tasks sort them into runs by first id, second id and document, parted by the first id and
compressed. For each part a heap merges the runs, all records of one first id at a time: these
hold the counts of all its pairs, and so the highest one. What each record adds to its
document streams into sums by run, which a last step adds up.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.packing import _token_bytes
from touchcredit.sources.sinks import write_scratch
from touchcredit.sources.tables import read_table

FIRST_VOCABULARY, SECOND_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the first tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in a row beyond which the split pattern would backtrack too far for the fast encoder.
_LONG_SPACE = " " * 10_000
#: Parts of the first ids, records that a task sorts at once, and texts aligned at once.
_PARTS, _RECORDS, _TEXTS = 128, 4_000_000, 256
_RECORD = np.dtype([("b", "<u2"), ("doc", "<u4"), ("times", "<u4")])
_SUMMARY = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")


class Aligner:
    """Tokens of both vocabularies in texts, and where they meet."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_file(os.path.join(folder, FIRST_VOCABULARY))
        self._exact.encode_special_tokens = True
        special = {t.content for t in self._exact.get_added_tokens_decoder().values()}
        first = {_token_bytes(t): i for t, i in self._exact.get_vocab().items() if t not in special}
        self._first = tiktoken.Encoding("first", pat_str=_SPLIT, mergeable_ranks=first, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_VOCABULARY))
        ids = range(self._second.get_piece_size())
        self._pieces = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in zip(ids, map(self._second.id_to_piece, ids))]
        self._sizes = np.zeros(max(first.values()) + 1, np.int64), np.array([len(p) for p in self._pieces])
        for piece, i in first.items():
            self._sizes[0][i] = len(piece)
        # An id in decimal with what may follow it: the next id of its side, the other side, the next group, the end.
        self._names = [f"{i}{end}".encode() for i in range(max(map(len, self._sizes))) for end in (",", "|", ";", "")]

    def _encode(self, text: str) -> np.ndarray:
        if len(text) > len(_LONG_SPACE) and _LONG_SPACE in text.translate(dict.fromkeys(map(ord, "\t\n\r\x0b\x0c\xa0　"), " ")):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.int64)
        return self._first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """Counts of first and second tokens, groups and links of each text, digests, and the links (first id, second id, text)."""
        counts, digests = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
        used, a, b = [], [], []
        for k, (text, second) in enumerate(zip(texts, self._second.encode([t or "" for t in texts], num_threads=1))):
            if text:
                data, first = b" " + text.encode("utf-8", "surrogatepass"), self._encode(" " + text)
                if b"".join(map(self._pieces.__getitem__, second)) == data and self._sizes[0][first].sum() == len(data):
                    used.append(k)
                    a.append(first)
                    b.append(np.array(second, np.int64))
        if not used:
            return counts, digests, (np.empty(0, np.int64),) * 3
        lengths = np.array([list(map(len, a)), list(map(len, b))])
        a, b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = self._sizes[0][a].cumsum(), self._sizes[1][b].cumsum()
        # Between two neighbouring ends lies exactly one pair of overlapping tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        new = np.append(ends[1:] != ends[:-1], True)
        shared = ends[1:][~new[:-1]]
        ends = ends[new]
        text_ends = ends_a[lengths[0].cumsum() - 1]
        of_text = np.searchsorted(text_ends, ends)
        counts[used, 0], counts[used, 1] = lengths
        counts[used, 2] = np.bincount(np.searchsorted(text_ends, shared), minlength=len(used))
        counts[used, 3] = np.bincount(of_text, minlength=len(used))
        links = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)], np.array(used)[of_text]
        for k, digest in zip(used, self._digests(a, b, ends_a, ends_b, shared, lengths.sum(0).cumsum())):
            digests[k] = digest
        return counts, digests, links

    def _digests(self, a, b, ends_a, ends_b, shared, text_ends) -> Iterator[str]:
        """Hashes of the groups of each text, written as first ids | second ids ; and so on."""
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        before = np.concatenate([[0], np.searchsorted(ends_b, shared, "right")])  # second tokens in earlier groups
        until = np.searchsorted(ends_a, shared, "right")  # first tokens up to and with a group
        at_a, at_b = np.arange(len(a)) + before[group_a], np.arange(len(b)) + until[group_b]
        ids, group, side = (np.empty(len(a) + len(b), np.int64) for _ in range(3))
        for at, values in ((at_a, (a, group_a, 0)), (at_b, (b, group_b, 1))):
            ids[at], group[at], side[at] = values
        follows = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
        names = 4 * ids + np.append(follows, 3)
        names[text_ends - 1] = 4 * ids[text_ends - 1] + 3
        start = 0
        for end in text_ends.tolist():
            yield hashlib.sha256(b"".join(map(self._names.__getitem__, names[start:end].tolist()))).hexdigest()
            start = end


@functools.cache
def _aligner(folder: str) -> Aligner:
    return Aligner(folder)


def _runs(keys: np.ndarray, run: int) -> Iterator[dict]:
    """Sorted, compressed records of each part. A key holds part, first id, second id and document."""
    keys.sort()
    new = np.append(True, keys[1:] != keys[:-1])
    starts = np.flatnonzero(new)
    keys, times = keys[starts], np.diff(np.append(starts, len(keys)))
    records = np.empty(len(keys), _RECORD)
    records["b"], records["doc"], records["times"] = keys >> 24 & 0x7FFF, keys & 0xFFFFFF, times
    heads = keys >> 39
    first = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
    sizes, heads = np.diff(np.append(first, len(keys))), heads[first]
    press = zstandard.ZstdCompressor(level=1).compress
    for part in np.unique(heads >> 16).tolist():
        lo, hi = np.searchsorted(heads, (part << 16, part + 1 << 16))
        rows = records[first[lo]:first[lo] + sizes[lo:hi].sum()]
        yield {"part": part, "run": run, "ids": (heads[lo:hi] & 0xFFFF).astype("<u2").tobytes(), "sizes": sizes[lo:hi].astype("<u4").tobytes(), "data": press(rows.tobytes())}


def _merge(runs: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run, what the counts of this part's pairs add to its documents: sums of counts, and links of the highest count."""
    def heads(k: int, run: dict) -> Iterator[tuple]:
        stream = zstandard.ZstdDecompressor().stream_reader(run["data"])
        for a, n in zip(np.frombuffer(run["ids"], "<u2").tolist(), np.frombuffer(run["sizes"], "<u4").tolist()):
            yield a, k, np.frombuffer(stream.read(n * _RECORD.itemsize), _RECORD)

    starts = np.cumsum([0] + [r["docs"] for r in runs])
    total, best = np.zeros(starts[-1], np.int64), np.zeros(starts[-1], np.int64)
    waiting, size = [], 0

    def add() -> None:
        doc, links, share = (np.concatenate(c) for c in zip(*waiting))
        np.add.at(total, doc, share)
        top = links > 0
        np.add.at(best, doc[top], links[top])
        waiting.clear()

    for _, parts in groupby(heapq.merge(*(heads(k, r) for k, r in enumerate(runs)), key=lambda h: h[:2]), key=lambda h: h[0]):
        parts = list(parts)
        records = np.concatenate([p[2] for p in parts])
        doc = records["doc"] + np.repeat(starts[[p[1] for p in parts]], [len(p[2]) for p in parts])
        counts = np.bincount(records["b"])
        count, times = counts[records["b"]], records["times"].astype(np.int64)
        waiting.append((doc, np.where(count == counts.max(), times, 0), count * times))
        size += len(doc)
        if size > _RECORDS:
            add()
            size = 0
    if waiting:
        add()
    for k, run in enumerate(runs):
        yield run["run"], total[starts[k]:starts[k + 1]], best[starts[k]:starts[k + 1]]


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in ``docs`` (doc_id, text), and how usual that is in the corpus.

    Returns for each row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent of its first id), count_sum (documents that share each link,
    summed up) and groups_sha256. Null and empty texts, and texts that the second vocabulary
    does not give back byte for byte, have no tokens: zeros and an empty digest. Repeated rows
    count as documents of their own; other columns are ignored. ``tokenizer_dir`` defaults to
    the environment variable TOKENIZER_DIR of the executors.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        run, keys, rows, size = TaskContext.get().partitionId() << 32, [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            summary = pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], _SUMMARY)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, summary.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(summary)
            parts = _runs(np.concatenate(keys), run) if size else ()
            for row in ({"part": -1, "run": run, "ids": None, "sizes": None, "data": sink.getvalue().to_pybytes()}, *parts):
                yield pa.RecordBatch.from_pylist([row | {"docs": len(rows)}], _RUNS)

        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.slice(at, _TEXTS)
                counts, digests, (a, b, doc) = aligner(part["text"].to_pylist())
                spread = a * 40503 % 65521 % _PARTS
                keys.append((spread << 16 | a) << 39 | b << 24 | doc + len(rows))
                rows += zip(part["doc_id"].to_pylist(), *counts.T.tolist(), digests)
                size += len(a)
                if size > _RECORDS:
                    yield from flush()
                    run, keys, rows, size = run + 1, [], [], 0
        if rows:
            yield from flush()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [row for batch in batches for row in batch.to_pylist()]
        press = zstandard.ZstdCompressor(level=1).compress
        for run, total, best in _merge(runs):
            yield pa.RecordBatch.from_pydict({"run": [run], "data": [press(np.stack([total, best]).astype("<i8").tobytes())]})

    def finish(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, sums = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["summary"]:
                    summary = pa.ipc.open_stream(row["data"]).read_all()
                else:
                    sums = sums + np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), "<i8").reshape(2, -1)
        total, best = sums if np.ndim(sums) else np.zeros((2, len(summary)), np.int64)
        columns = dict(zip(_SUMMARY, summary.columns)) | {"n_best": pa.array(best), "count_sum": pa.array(total)}
        yield from pa.table({f.split()[0]: columns[f.split()[0]] for f in _RESULT.split(", ")}).combine_chunks().to_batches()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, "part int, run long, docs int, ids binary, sizes binary, data binary")
    runs = write_scratch(rows, "alignment_runs")
    sums = runs.filter("part >= 0").groupBy("part").applyInArrow(merge, "run long, data binary")
    parts = sums.select("run", "data", F.lit(False).alias("summary")).unionByName(runs.filter("part < 0").select("run", "data", F.lit(True).alias("summary")))
    return parts.groupBy("run").applyInArrow(finish, _RESULT)


_RUNS = pa.schema([("part", pa.int32()), ("run", pa.int64()), ("docs", pa.int32()), ("ids", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())])
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents."""
    return aligned_documents(read_table(spark, data_dir, "documents"))
