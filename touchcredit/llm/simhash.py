"""Near-duplicate texts by SimHash fingerprints, joined in a distributed binary trie.

Fingerprints are sorted into binary tries and each trie is joined with itself: pairs
of nodes are walked down together, bit by bit, adding up the bits in which they
differ, and a pair is dropped as soon as it has spent its error budget.

Two fingerprints that differ in at most k bits differ in at most k // 2 bits of one
half. So two tries are walked, one from either half, with a budget of k // 2 over the
first half and k over all bits. The top levels of a trie are dealt out by Spark: a
fingerprint goes to the node of its own prefix and to those nodes with a smaller prefix
that are still within the budget, and each node is then walked on its own.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.components import merge_links, smallest_ids
from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

_HASH = functools.partial(xxhash.xxh64_intdigest, seed=42)
_HALF = 32
#: Node pairs walked at a time, and the number of fingerprint pairs under which a node pair is compared directly.
_CHUNK = 1 << 18
_SMALL = 16
#: Fingerprints that a dealt-out node holds on average, at most.
_NODE_ROWS = 8192


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's lower-cased word shingles (0 for a text without words)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return _HASH(b" ".join(words))
    shingles = zip(*(itertools.islice(words, k, None) for k in range(shingle_words)))
    n = len(words) - shingle_words + 1
    total = np.zeros(64, np.int64)
    hashes = map(_HASH, map(b" ".join, shingles))
    while len(part := np.fromiter(itertools.islice(hashes, 65536), np.uint64)):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed bigint column."""

    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, udf(F.col("text")))


def _children(ones: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A sorted node's bounds and the place where the next bit turns to 1."""
    return low, high - (ones[high] - ones[low]), high


def walk(a: np.ndarray, b: np.ndarray, depth: int, spent: np.ndarray | None, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of sorted fingerprints that differ in at most ``most`` bits.

    Without ``spent``, ``a`` is joined with itself. Otherwise the pairs of nodes are the
    runs of equal ``depth``-bit prefixes in ``b`` against all of ``a``, and ``spent`` gives
    the bits in which these prefixes differ, one for each element of ``b``.
    """
    top = most // 2
    ones: dict[tuple[int, int], np.ndarray] = {}

    def ones_at(side: int, bit: int) -> np.ndarray:
        if (side, bit) not in ones:
            x = (a, b)[side] >> np.uint64(63 - bit) & np.uint64(1)
            ones[side, bit] = np.concatenate([[0], np.cumsum(x.astype(np.int64))])
        return ones[side, bit]

    if not len(a) or not len(b):
        return
    if spent is None:
        roots = np.array([[0, len(a), 0, len(a), 0]])
    else:
        cut = np.flatnonzero(np.diff(b >> np.uint64(64 - depth))) + 1 if depth else np.array([], int)
        low, high = np.r_[0, cut], np.r_[cut, len(b)]
        roots = np.stack([np.zeros_like(low), np.full_like(low, len(a)), low, high, spent[low]], axis=1)
    stack = [(depth, roots)]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > _CHUNK:
            stack += [(bit, nodes[:_CHUNK]), (bit, nodes[_CHUNK:])]
            continue
        size = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        done = size <= _SMALL if bit < 64 else np.ones(len(nodes), bool)
        if done.any():
            for part in np.array_split(nodes[done], max(1, int(size[done].sum()) // (1 << 22))):
                yield from _compare(a, b, part, most, spent is None)
            nodes = nodes[~done]
        if not len(nodes):
            continue
        al, am, ah = _children(ones_at(0, bit), nodes[:, 0], nodes[:, 1])
        bl, bm, bh = _children(ones_at(1, bit), nodes[:, 2], nodes[:, 3])
        e = nodes[:, 4]
        same = (al == bl) & (ah == bh) if spent is None else np.zeros(len(nodes), bool)
        crossed = np.stack([am, ah, bl, bm, e + 1], axis=1)[~same]  # a node with itself has this pair already
        below = np.concatenate([np.stack(x, axis=1) for x in ((al, am, bl, bm, e), (am, ah, bm, bh, e), (al, am, bm, bh, e + 1))] + [crossed])
        budget = top if bit < _HALF else most
        below = below[(below[:, 4] <= budget) & (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        if len(below):
            stack.append((bit + 1, below))


def _compare(a: np.ndarray, b: np.ndarray, nodes: np.ndarray, most: int, own: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    wide = nodes[:, 3] - nodes[:, 2]
    size = (nodes[:, 1] - nodes[:, 0]) * wide
    at = np.repeat(np.arange(len(nodes)), size)
    k = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
    i, j = nodes[at, 0] + k // wide[at], nodes[at, 2] + k % wide[at]
    near = np.bitwise_count(a[i] ^ b[j]) <= most
    if own:
        near &= i < j
    if near.any():
        yield i[near], j[near]


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values within ``max_distance`` bits.

    Only as many links as join the fingerprints of a trie node into groups are returned,
    not every pair.
    """
    depth = max(8, math.ceil(math.log2(max(prints.count(), 1) / _NODE_ROWS)))
    masks = [sum(1 << i for i in flip) for k in range(1, max_distance // 2 + 1) for flip in itertools.combinations(range(depth), k)]
    key = F.col("simhash")
    turned = F.shiftleft(key, _HALF).bitwiseOR(F.shiftrightunsigned(key, 64 - _HALF))
    tries = prints.select(F.explode(F.array(F.struct(F.lit(0).alias("trie"), key.alias("key")), F.struct(F.lit(1).alias("trie"), turned.alias("key")))).alias("t")).select("t.*")
    prefix = F.shiftrightunsigned("key", 64 - depth)
    near = F.filter(F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda m: prefix.bitwiseXOR(m)), lambda p: p < prefix)
    nodes = F.concat(F.array(prefix), near) if masks else F.array(prefix)
    dealt = tries.select("trie", "key", F.explode(nodes).alias("node"))

    def join(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(rows["key"].to_numpy().view(np.uint64))
        prefixes = keys >> np.uint64(64 - depth)
        own = prefixes == np.uint64(group[1])
        a, b = keys[own], keys[~own]
        spent = np.bitwise_count(prefixes[~own] ^ np.uint64(group[1])).astype(np.int64)
        both, labels = np.concatenate([a, b]), np.arange(len(keys))
        for i, j in walk(a, a, depth, None, max_distance):
            labels = merge_links(labels, i, j)
        for i, j in walk(a, b, depth, spent, max_distance):
            labels = merge_links(labels, i, j + len(a))
        linked = np.flatnonzero(labels != np.arange(len(keys)))
        pairs = np.stack([both[linked], both[labels[linked]]])
        if group[0]:
            pairs = pairs << np.uint64(64 - _HALF) | pairs >> np.uint64(_HALF)
        return pd.DataFrame(pairs.view(np.int64).T, columns=["a", "b"])

    return dealt.groupBy("trie", "node").applyInPandas(join, "a long, b long")


def simhash_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``simhash``, ``root`` (one fingerprint of its group) and ``component_id``, the smallest doc_id that its links reach.

    ``prints`` has doc_id and simhash. A group of which no row has a doc_id has a null component_id.
    """
    distinct = cut_lineage(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    named = smallest_ids(distinct.withColumnRenamed("simhash", "node"), fingerprint_links(distinct, max_distance))
    return named.withColumnRenamed("node", "simhash")


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id. Null and empty
    texts have the fingerprint zero and are linked like any other; repeated rows are
    returned as often as they come; further columns are ignored.
    """
    prints = cut_lineage(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"))
    groups = cut_lineage(simhash_groups(prints, max_distance))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return prints.join(groups, "simhash").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Null ids come last, different texts of one id are ordered by a hash, and of fully
    repeated rows one stays. All texts without words form one group, so one of them stays.
    """
    version = F.xxhash64("text")
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", version.alias("version"), "simhash")
    prints = cut_lineage(prints)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    kept = prints.join(simhash_groups(prints, max_distance), "simhash").groupBy("root").agg(first)
    kept = cut_lineage(kept.select(F.col("first.doc_id").alias("_id"), F.col("first.version").alias("_version")))
    found = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (version == F.col("_version")))
    return found.dropDuplicates(["_id", "_version"]).select(*docs.columns)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, at most three differing bits."""
    return simhash_near_duplicates(read_table(spark, data_dir, "documents"))
