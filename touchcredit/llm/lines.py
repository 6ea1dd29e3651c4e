"""Line deduplication by aligning each document with earlier ones that hold the same lines.

Every line of some length is looked up in the corpus and paired with the first document
that has it. A line shared by many documents costs one pair for each of them, so frequent
lines need no limit. Each pair of documents is aligned as in patience diff: the longest run
of matches in the same order stands, first among lines that are unique in both, then among
repeated ones in each gap between these. Aligned lines form common blocks, which go from the
later document with the short lines inside them. A copied line that no order explains goes
alone: the short lines around it belong to the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

#: Words of a line that can be matched by itself; shorter lines repeat by chance.
MIN_WORDS = 5


def units(text: str | None, min_words: int = MIN_WORDS) -> list[tuple[int, int, str, str]]:
    """First line, last line, matched line and surrounding short lines of each unit of a text.

    A unit is a line of at least ``min_words`` words with the shorter ones up to the next such
    line; short lines at the start belong to the first unit.
    """
    lines = (text or "").split("\n")
    long = [i for i, line in enumerate(lines) if len(line.split(None, min_words - 1)) == min_words]
    bounds = [0, *long[1:], len(lines)]
    return [(a, b, lines[i], "\n".join([*lines[a:i], "", *lines[i + 1:b]])) for i, a, b in zip(long, bounds, bounds[1:])]


def _hash(s: str, seed: int) -> int:
    h = xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass"), seed)
    return h - (h >> 63 << 64)


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for each unit: its document (id and version), place, line (two hashes), whether it is unique there, and its short lines."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, version, text in zip(batch["doc_id"].array, batch["version"], batch["text"]):
                found = units(text, min_words)
                times = Counter(line for _, _, line, _ in found)
                out += [(doc_id, version, k, _hash(line, 1), _hash(line, 2), times[line] == 1, _hash(short, 3)) for k, (_, _, line, short) in enumerate(found)]
            yield pd.DataFrame(out, columns=["doc_id", "version", "place", "line", "check", "alone", "short"]).astype({"doc_id": "Int64"})

    versions = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("version"), "text")
    return versions.mapInPandas(rows, "doc_id long, version long, place int, line long, check long, alone boolean, short long")


def longest_order(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of (later place, earlier place) that rises in both."""
    matches = sorted(matches, key=lambda m: (m[0], -m[1]))
    ends: list[int] = []  # least earlier place that ends a run of each length
    tops: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(matches):
        at = bisect_left(ends, b)
        ends[at:at + 1], tops[at:at + 1] = [b], [k]
        before.append(tops[at - 1] if at else -1)
    run, k = [], tops[-1] if tops else -1
    while k >= 0:
        run.append(matches[k])
        k = before[k]
    return run[::-1]


def aligned(matches: list[tuple[int, int, bool]]) -> set[int]:
    """Places of a later document that align with an earlier one.

    ``matches`` has the place in either document and whether the line is unique in both.
    """
    anchors = longest_order([(a, b) for a, b, alone in matches if alone])
    gaps = defaultdict(list)
    for a, b, alone in matches:
        gap = bisect_left(anchors, (a, b))
        if not alone and gap == bisect_left(anchors, b, key=itemgetter(1)):
            gaps[gap].append((a, b))
    return {a for run in (anchors, *map(longest_order, gaps.values())) for a, _ in run}


def without_copied(text: str, matches: list, min_words: int) -> tuple[str, int]:
    """``text`` without the lines that earlier documents have, and the number of lines deleted."""
    pairs = defaultdict(list)
    for m in matches:
        pairs[m["of"], m["of_version"]].append((m["place"], m["of_place"], m["alone"]))
    in_block = set().union(*map(aligned, pairs.values()))
    whole = {m["place"]: m["same_short"] and m["place"] in in_block for m in matches}
    lines, kept, end = text.split("\n"), [], 0
    for k, (a, b, line, _) in enumerate(units(text, min_words)):
        if k not in whole:
            kept += lines[a:b]
        elif not whole[k]:
            part = lines[a:b]
            part.remove(line)
            kept += part
        end = b
    kept += lines[end:]
    return "\n".join(kept), len(lines) - len(kept)


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that earlier documents have, and ``removed_lines``.

    Earlier means a smaller doc_id; null ids come first, and different texts of one id are
    ordered by a hash. Fully repeated rows are one document and all keep their text. A
    document may end up empty. Null texts stay null. Further columns are passed on, but
    removed_lines is replaced.
    """
    table = _line_table(docs, min_words)
    here = F.struct("doc_id", "version")
    first = table.groupBy("line", "check").agg(F.min(F.struct("doc_id", "version", "place", "alone", "short")).alias("first"), F.max(here).alias("last"))
    first = cut_lineage(first.where(F.struct("first.doc_id", "first.version") < F.col("last")).drop("last"))
    match = F.struct(
        "place", F.col("first.doc_id").alias("of"), F.col("first.version").alias("of_version"), F.col("first.place").alias("of_place"),
        (F.col("alone") & F.col("first.alone")).alias("alone"), (F.col("short") == F.col("first.short")).alias("same_short"),
    )
    later = table.join(first, ["line", "check"]).where(F.struct("first.doc_id", "first.version") < here)
    matches = cut_lineage(later.groupBy("doc_id", "version").agg(F.collect_set(match).alias("_matches")).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_matches"))

    @F.pandas_udf("text string, lines int")
    def clean(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else without_copied(t, m, min_words) for t, m in zip(texts, found)], columns=["text", "lines"])

    names = [c for c in docs.columns if c != "removed_lines"]
    hit = F.col("_matches").isNotNull()
    joined = docs.select(*names).join(matches, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    joined = joined.withColumn("_clean", clean(F.when(hit, F.col("text")), F.col("_matches")))
    text = F.when(hit, F.col("_clean.text")).otherwise(F.col("text")).alias("text")
    return joined.select(*(text if c == "text" else c for c in names), F.col("_clean.lines").alias("removed_lines"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones have."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
