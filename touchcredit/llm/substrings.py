"""Exact removal of long repeated byte strings, one bucket of suffixes at a time.

Sorting every suffix of a corpus would move many times its size, so only a cover sample of
positions is compared across documents. The sample is chosen by content: each string of
``length`` bytes is represented by the 16-byte gram with the smallest hash inside it.
Equal strings choose the same gram at the same offset, so they always meet at a common
sample position, which a difference cover gives by arithmetic, but with about 2 in 86
positions instead of 1 in 8.

1. Each sample position goes to the bucket of its gram, with a name for the piece of text
   that holds all strings it represents. Buckets are worked off in sorted order. A gram that
   occurs once is done with, and of equal pieces all but the first are marked whole.
2. Only where a bucket has different pieces is their text fetched. Among their strings, all
   but the first of each kind are marked; memory holds one block of a bucket and a number
   for each string seen in it.
3. Each document drops the bytes that marked strings cover.

A passage that a large share of all documents hold must not end up in one task. So copies are
first marked within each block of texts, and only the first of a block goes to the bucket; the
others travel by document. And a bucket with more than ``MAX_PIECES`` different pieces is taken
apart: its strings are compared one by one, spread by their content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

LENGTH = 100
_GRAM = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Most different pieces of one gram that are compared in one task.
MAX_PIECES = 1 << 16
#: What becomes of a piece: it repeats an earlier one, or is compared with the others of its bucket or string by string.
_REPEATED, _OPEN, _CROWDED = range(3)
#: Bytes and strings handled at a time.
_BLOCK_BYTES, _BLOCK_STRINGS = 1 << 22, 1 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as integers."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def _mix(x: np.ndarray) -> np.ndarray:
    x *= _ODD
    x ^= x >> np.uint64(32)
    return x


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    w = _words(data)
    h = _mix(w[:-8].copy())
    h ^= w[8:]
    return _mix(_mix(h))


def cover(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sample positions of texts that stand one after the other in ``data`` and end at ``ends``.

    Returns each position, its gram's hash, and the first and last start of the strings of
    ``length`` bytes that it represents.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none
    h = _gram_hashes(data)
    low = np.uint64(0xFFFFFFFF)
    key = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # the first of equal hashes is smallest
    width, span = length - _GRAM + 1, 1
    while 2 * span <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if width > span:
        key = np.minimum(key[:span - width], key[width - span:])
    at = (key & low).astype(np.int64)
    begins = np.r_[0, ends[:-1]]
    for a, b in zip(np.maximum(begins, ends - length + 1), ends):  # strings that would run into the next text
        at[a:b] = -1
    edge = np.flatnonzero(np.diff(at)) + 1
    first, last = np.r_[0, edge], np.r_[edge, len(at)] - 1
    real = at[first] >= 0
    first, last = first[real], last[real]
    return at[first], h[at[first]], first, last


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Rows that are handled together, their bytes and where each ends."""
    rows, parts, size = [], [], 0
    for k, text in enumerate(texts):
        if text:
            rows.append(k)
            parts.append(text)
            size += len(text)
        if parts and (size >= _BLOCK_BYTES or k == len(texts) - 1):
            yield rows, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
            rows, parts, size = [], [], 0
    if parts:
        yield rows, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def _packed(data: Column | str = "data") -> Column:
    """Bytes as they travel between executors: compressed, since texts are most of what is moved."""

    @F.pandas_udf("binary")
    def udf(rows: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return rows.map(compress, na_action="ignore")

    return udf(data)


def _unpacked(rows: list[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, rows))


def _pieces(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]


def _copies(name: np.ndarray, doc_id: pa.Array, version: pa.Array, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have the name of another row that stands earlier, and for each row a key that spreads by document."""
    known = doc_id.is_valid().to_numpy(zero_copy_only=False)
    doc, text = doc_id.fill_null(0).to_numpy(), version.to_numpy()
    order = np.argsort(name)
    same = name[order[1:]] == name[order[:-1]]
    twice = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    place = [start[twice], text[twice], doc[twice], known[twice]]
    order = np.lexsort([*place, name[twice]])
    twice, place = twice[order], [x[order] for x in place]
    first = np.maximum.accumulate(np.where(np.r_[True, name[twice[1:]] != name[twice[:-1]]][:len(twice)], np.arange(len(twice)), 0))
    copy = np.zeros(len(name), bool)
    copy[twice[np.any([x != x[first] for x in place], axis=0)]] = True  # a row delivered twice is no copy of itself
    return copy, _mix(doc.astype(np.uint64) + text.astype(np.uint64))


def _sample(docs: DataFrame, length: int) -> DataFrame:
    """Every sample position: its gram, and the document, start, end and name of its piece of text.

    A ``copy`` repeats an earlier piece of its block; it has a key of its document in place of the gram.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, data, ends in _blocks(batch["data"].to_pylist()):
                at, gram, first, last = cover(data, ends, length)
                doc = np.searchsorted(ends, at, "right")
                begin = first - np.r_[0, ends][doc]
                # where the gram stands in the piece is part of its name
                names = np.fromiter(map(xxhash.xxh64_intdigest, _pieces(data, first, last, length)), np.uint64, len(at)) + _ODD * (at - first).astype(np.uint64)
                take = pa.array(np.array(own)[doc])
                doc_id, version = batch["doc_id"].take(take), batch["version"].take(take)
                copy, spread = _copies(names, doc_id, version, begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(copy, spread, gram).view(np.int64)), pa.array(names.view(np.int64)), doc_id, version,
                     pa.array(begin.astype(np.int32)), pa.array((begin + last - first + length).astype(np.int32)), pa.array(copy)],
                    ["gram", "piece", "doc_id", "version", "begin", "end", "copy"])

    return docs.mapInArrow(rows, "gram long, piece long, doc_id long, version int, begin int, end int, copy boolean")


def _same_as_before(batch: pa.RecordBatch, before: pa.RecordBatch | None, *columns: str) -> np.ndarray:
    """Whether each row has the values of the row before it."""
    same = np.ones(len(batch), bool)
    for c in columns:
        x = batch[c].fill_null(-1).to_numpy()
        same &= np.r_[False if before is None else before[c].fill_null(-1)[0].as_py() == x[0], x[1:] == x[:-1]]
        if batch[c].null_count:
            null = batch[c].is_null().to_numpy(zero_copy_only=False)
            same &= np.r_[before is not None and before[c].is_null()[0].as_py() == null[0], null[1:] == null[:-1]]
    return same


def _sort_out(max_pieces: int):
    """From sorted sample positions, pieces that repeat an earlier one whole, and those to be compared."""

    def released(held: list[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        if size > 1:  # a gram with one piece has nothing to compare
            for part in held:
                yield _result(part, np.full(len(part), _OPEN if size <= max_pieces else _CROWDED))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, size = None, [], 0  # the last row; the different pieces of its gram, until their number is known
        for batch in batches:
            copy = batch["copy"]
            yield _result(batch.filter(copy), np.full(copy.true_count, _REPEATED))
            batch = batch.filter(pc.invert(copy))
            if not len(batch):
                continue
            same_gram = _same_as_before(batch, before, "gram")
            same_piece = same_gram & _same_as_before(batch, before, "piece")
            again = same_piece & _same_as_before(batch, before, "doc_id", "version", "begin")  # a row delivered twice
            yield _result(batch.filter(pa.array(same_piece & ~again)), np.full(np.sum(same_piece & ~again), _REPEATED))
            before = batch.slice(len(batch) - 1, 1)
            new = np.flatnonzero(~same_piece)
            if not len(new):
                continue
            group = np.cumsum(~same_gram[new])  # 0 goes on with the gram of the batch before
            if group[0] == 0:
                held.append(batch.take(pa.array(new[group == 0])))
                size += len(held[-1])
            if group[-1] > 0:
                yield from released(held, size)
                many = np.bincount(group)[group]
                inner = (group > 0) & (group < group[-1]) & (many > 1)
                yield _result(batch.take(pa.array(new[inner])), np.where(many[inner] <= max_pieces, _OPEN, _CROWDED))
                held = [batch.take(pa.array(new[group == group[-1]]))]
                size = len(held[0])
            if size > max_pieces:
                yield from released(held, size)
                held = []
        yield from released(held, size)

    return rows


def _result(batch: pa.RecordBatch, fate: np.ndarray) -> pa.RecordBatch:
    names = ["doc_id", "version", "begin", "end"]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(fate.astype(np.int8))], [*names, "fate"])


def _open_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The text of the pieces that begin at ``places``, with their grams.

    Pieces that begin at ``crowded`` come as strings instead: their name stands for the gram, they
    have no text, and ``lead`` is 0. Strings that repeat earlier ones of their block come as one
    row for each stretch, with a key of the document for the gram and their number as ``lead``.
    """
    names = ["gram", "doc_id", "version", "start", "lead", "piece"]

    def strings(data, at, gram, first, last, begin, doc_id, version) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(at), _BLOCK_STRINGS // length):
            part = slice(a, a + _BLOCK_STRINGS // length)
            count = (last - first + 1)[part]
            row = np.repeat(np.arange(len(count)), count)
            position = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[part][row]
            name = _string_names(data, position, gram[part][row], at[part][row] - position, length)
            start = position - begin[part][row]
            doc, text = (x[part].take(pa.array(row)) for x in (doc_id, version))
            copy, spread = _copies(name, doc, text, start)
            # neighbouring copies of a piece become one row
            head = np.flatnonzero(~copy | np.r_[True, ~copy[:-1] | (row[1:] != row[:-1])])
            number = np.where(copy[head], np.diff(np.r_[head, len(row)]), 0)
            take = pa.array(head)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(copy, spread, name)[head].view(np.int64)), doc.take(take), text.take(take), pa.array(start[head].astype(np.int32)),
                 pa.array(number.astype(np.int32)), pa.nulls(len(head), pa.binary())], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, data, ends in _blocks(_unpacked(batch["data"].to_pylist())):
                at, gram, first, last = cover(data, ends, length)
                begins = np.r_[0, ends]
                doc = np.searchsorted(ends, at, "right")
                for column in ("places", "crowded"):
                    hit = np.isin(first, np.concatenate([begins[k] + batch[column][row].values.to_numpy() for k, row in enumerate(own)]))
                    if not hit.any():
                        continue
                    take = pa.array(np.array(own)[doc[hit]])
                    found = at[hit], gram[hit], first[hit], last[hit], begins[doc[hit]]
                    doc_id, version = batch["doc_id"].take(take), batch["version"].take(take)
                    if column == "crowded":
                        yield from strings(data, *found, doc_id, version)
                        continue
                    a, g, f, l, begin = found
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(g.view(np.int64)), doc_id, version, pa.array((f - begin).astype(np.int32)),
                         pa.array((a - f).astype(np.int32)), pa.array(_pieces(data, f, l, length), pa.binary())], names)

    return docs.mapInArrow(rows, "gram long, doc_id long, version int, start int, lead int, piece binary")


def _string_names(data: np.ndarray, starts: np.ndarray, gram: np.ndarray, lead: np.ndarray, length: int) -> np.ndarray:
    """A number for each string. Equal ones have their gram at the same offset (``lead``); the gram itself keeps buckets apart."""
    w = _words(data)
    name = _mix(w[starts])
    for offset in [*range(8, length - 8, 8), length - 8]:
        name ^= w[starts + offset]
        name = _mix(name)
    return name ^ _mix(gram + lead.astype(np.uint64))


def _mark_repeats(length: int):
    """Marked stretches of rows that come sorted by gram, document and start."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_gram, seen, before = None, np.empty(0, np.uint64), None
        for whole in batches:
            if not len(whole):
                continue
            again = _same_as_before(whole, before, "gram", "doc_id", "version", "start")  # a row delivered twice
            single = whole["piece"].is_null().to_numpy(zero_copy_only=False)
            if single.any():  # strings on their own: all but the first of a name are marked
                number = whole["lead"].to_numpy()
                marked = single & ~again & ((number > 0) | _same_as_before(whole, before, "gram"))
                begin, number = whole["start"].to_numpy()[marked], number[marked]
                take = pa.array(np.flatnonzero(marked))
                yield pa.RecordBatch.from_arrays(
                    [whole["doc_id"].take(take), whole["version"].take(take), pa.array(begin), pa.array((begin + np.maximum(number, 1) - 1 + length).astype(np.int32))],
                    ["doc_id", "version", "begin", "end"])
            before = whole.slice(len(whole) - 1, 1)
            whole = whole.take(pa.array(np.flatnonzero(~again & ~single)))
            for at in range(0, len(whole), _BLOCK_STRINGS // length):
                batch = whole.slice(at, _BLOCK_STRINGS // length)
                gram, start, lead = (batch[c].to_numpy() for c in ("gram", "start", "lead"))
                pieces = batch["piece"].to_pylist()
                sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
                data, begins = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
                count = sizes - length + 1
                row = np.repeat(np.arange(len(sizes)), count)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                name = _string_names(data, begins[row] + inside, gram.view(np.uint64)[row], lead[row] - inside, length)
                _, first = np.unique(name, return_index=True)
                repeat = np.ones(len(name), bool)
                repeat[first] = False
                if gram[0] == open_gram:
                    repeat |= np.isin(name, seen) & (gram[row] == open_gram)
                tail = gram[row] == gram[-1]
                seen = np.union1d(seen, name[tail]) if gram[-1] == open_gram else np.unique(name[tail])
                open_gram = gram[-1]
                flips = np.diff(np.r_[0, repeat.astype(np.int8), 0])
                cut = np.flatnonzero(np.diff(row)) + 1  # a stretch ends with its row
                cut = cut[repeat[cut] & repeat[cut - 1]]
                a, b = np.sort(np.r_[np.flatnonzero(flips == 1), cut]), np.sort(np.r_[np.flatnonzero(flips == -1), cut])
                take = pa.array(row[a])
                begin = start[row[a]] + inside[a]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(take), batch["version"].take(take), pa.array(begin.astype(np.int32)), pa.array((begin + b - a - 1 + length).astype(np.int32))],
                    ["doc_id", "version", "begin", "end"])

    return rows


def merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes."""
    found: list[tuple[int, int]] = []
    for a, b in sorted(stretches):
        if found and a <= found[-1][1]:
            found[-1] = found[-1][0], max(b, found[-1][1])
        else:
            found.append((a, b))
    return found


def repeated_stretches(docs: DataFrame, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """Stretches of each text that a string of ``length`` bytes covers which also starts earlier.

    ``docs`` has doc_id, version (a number for the text) and data (its bytes). Returns
    doc_id, version and stretches (begin and end in bytes) for the texts that have any.
    Read again after the loss of an executor, ``docs`` must come in the same order, as files do.
    """
    keys = ["doc_id", "version"]
    sample = _sample(docs, length).repartition("gram").sortWithinPartitions("gram", "piece", *keys, "begin")
    sorted_out = sample.mapInArrow(_sort_out(max_pieces), "doc_id long, version int, begin int, end int, fate byte")
    stretch = F.struct("begin", "end")
    found = cut_lineage(sorted_out.groupBy(keys).agg(*(
        F.collect_set(F.when(F.col("fate") == fate, value)).alias(name)
        for fate, value, name in ((_OPEN, F.col("begin"), "places"), (_CROWDED, F.col("begin"), "crowded"), (_REPEATED, stretch, "whole")))))
    places = found.where((F.size("places") > 0) | (F.size("crowded") > 0)).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "places", "crowded")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    pieces = _open_pieces(docs.withColumn("data", _packed()).join(places, same).select(*keys, "data", "places", "crowded"), length)
    marked = pieces.repartition("gram").sortWithinPartitions("gram", *keys, "start").mapInArrow(_mark_repeats(length), "doc_id long, version int, begin int, end int")
    marked = cut_lineage(marked.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set(stretch).alias("parts")))
    stretches = F.concat("whole", F.coalesce("parts", F.array().cast("array<struct<begin: int, end: int>>")))
    return cut_lineage(found.join(marked, same, "left").select(*keys, stretches.alias("stretches")).where(F.size("stretches") > 0))


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """``docs`` (doc_id, text) with ``data``, the UTF-8 bytes left of the text, and ``removed``, the runs taken out.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a
    document with a smaller doc_id, or further up in the same one. Null ids come first,
    different texts of one id are ordered by a hash, and fully repeated rows are one
    document. Null texts count as empty. Further columns are passed on, except for those two names.
    """
    text = F.coalesce("text", F.lit(""))
    version = F.xxhash64(text).bitwiseAND(0x7FFFFFFF).cast("int")
    found = repeated_stretches(docs.select("doc_id", version.alias("version"), text.cast("binary").alias("data")), length, max_pieces)
    found = found.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "stretches")

    @F.pandas_udf("data binary, removed array<struct<begin: int, end: int>>")
    def cut(data: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        rows = []
        for d, s in zip(_unpacked(data), stretches):
            runs = merged([(x["begin"], x["end"]) for x in s]) if s is not None else []
            kept = b"".join(d[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(d)])) if runs else d
            rows.append((kept, [{"begin": a, "end": b} for a, b in runs]))
        return pd.DataFrame(rows, columns=["data", "removed"])

    names = [c for c in docs.columns if c not in ("data", "removed")]
    packed = docs.select(*names, version.alias("_of"), _packed(text.cast("binary")).alias("_data"))
    joined = packed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_of") == F.col("_version")), "left")
    return joined.withColumn("_cut", cut("_data", "stretches")).select(*names, "_cut.data", "_cut.removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and checksum of what is left of every document without repeated strings of 100 bytes."""
    docs = read_table(spark, data_dir, "documents")
    left = remove_repeats(docs.select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return left.select(
        "doc_id", (F.length("data") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("data", 256).alias("kept_sha256"))
