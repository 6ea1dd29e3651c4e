"""How far the sources of a language differ in their words, by one-hot level products.

Sources are compared by the chi-square distance of their smoothed term shares. A term's share
in a source depends only on its count there, its level. So for two sources it is enough to
know how many terms have each pair of levels. These joint tables come from matrix products:
every source and level is an indicator column over the terms, and the columns times their
transpose count the terms that two columns share. Terms are multiplied in blocks of bounded
width, counts of the blocks are added up, and each pair of levels is priced once.

All numbers are whole: shares are in parts of 10^9.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import write_scratch
from touchcredit.sources.tables import read_table

#: A term is kept if so many documents of its language have it.
MIN_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Different words that a task counts before it hands them on, terms of a block, and columns that a block may have.
_WORDS, _TERMS, _COLUMNS = 1_000_000, 4096, 2048
#: Letters are A to Z in either case and all beyond ASCII; A to Z become lower case, the rest of ASCII divides terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    counts: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms, held = list(found), docs[lang, source]
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(part), "source": [source] * len(part), "term": part,
                                                  "n": [found[t] for t in part], "docs": [held[t] for t in part]})
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            words = text.translate(_LETTERS).split()
            counts.setdefault((lang, source), Counter()).update(words)
            docs.setdefault((lang, source), Counter()).update(set(words))
        if sum(map(len, counts.values())) > _WORDS:
            yield from rows()
    yield from rows()


def joint_levels(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many rows (terms) have each pair of (column, count) levels in two different columns.

    Returns rows of column, count, other column, other count, and their numbers of terms.
    """
    n, groups = counts.shape
    levels, at = np.unique((np.arange(groups) + counts * groups).ravel(), return_inverse=True)
    if len(levels) > _COLUMNS and n > 1:
        parts = [joint_levels(counts[:n // 2]), joint_levels(counts[n // 2:])]
        return tuple(np.concatenate(p) for p in zip(*parts))
    one_hot = np.zeros((n, len(levels)), np.float32)  # exact, as a block has far less than 2^24 terms
    one_hot[np.repeat(np.arange(n), groups), at.ravel()] = 1
    product = one_hot.T @ one_hot
    i, j = np.nonzero(product)
    i, j = i[levels[i] % groups != levels[j] % groups], j[levels[i] % groups != levels[j] % groups]
    count, group = np.divmod(levels, groups)
    return np.stack([group[i], count[i], group[j], count[j]], axis=1), product[i, j].astype(np.int64)


def _joint_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joint tables of terms (lang, groups, at, n), each with the places of the sources that have it and its counts there.

    Tables of a task's blocks are added up before they leave it.
    """
    columns, tables = ["at", "n", "other_at", "other_n"], {}

    def added(lang: str) -> pd.DataFrame:
        return pd.concat(tables[lang]).groupby(columns, sort=False, as_index=False).sum()

    for batch in batches:
        langs = batch["lang"].to_pylist()
        by_lang: dict[str, list[int]] = {}
        for i, lang in enumerate(langs):
            by_lang.setdefault(lang, []).append(i)
        for lang, rows in by_lang.items():
            part = batch.take(pa.array(rows))
            groups = part["groups"][0].as_py()
            counts = np.zeros((len(part), groups), np.int64)
            lengths = part["at"].value_lengths().to_numpy(zero_copy_only=False)
            counts[np.repeat(np.arange(len(part)), lengths), part["at"].flatten().to_numpy()] = part["n"].flatten().to_numpy()
            counts = counts[np.argsort(counts.max(1), kind="stable")]  # rare terms share their levels
            for at in range(0, len(counts), _TERMS):
                levels, terms = joint_levels(counts[at:at + _TERMS])
                tables.setdefault(lang, []).append(pd.DataFrame(levels, columns=columns).assign(terms=terms))
                if len(tables[lang]) > 16:
                    tables[lang] = [added(lang)]
    for lang in tables:
        yield from pa.Table.from_pandas(added(lang).assign(lang=lang)[["lang", *columns, "terms"]], preserve_index=False).replace_schema_metadata().to_batches(100_000)


_SHARE = "(1 + 1000000000 * ({n} + 1) div ({total} + {v}))"
_PRICE = "(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has text, lang and source; null ones count as empty. Part 'pair' has a row for every other
    source of the language, with its distance; part 'term' has the (at most) 200 terms that the source uses more than
    its language does, by their share of the distance from it. Returns lang, source, part, item,
    value and rank, which counts from 1 by falling value and then by item. Sources without any
    term take part; repeated rows count as often as they come; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, docs long")
    # One shuffle serves both sums: the tasks have added up their counts before it.
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = write_scratch(
        by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= MIN_DOCUMENTS).select("lang", F.col("term").cast("string").alias("term"), "n", "counts"), "terms")
    sql = functools.partial(docs.sparkSession.sql, docs=docs, terms=terms)
    groups = write_scratch(sql("""
        WITH used AS (SELECT lang, c.source, sum(c.n) AS total FROM (SELECT lang, explode(counts) AS c FROM {terms}) GROUP BY ALL),
             size AS (SELECT lang, count(*) AS v, sum(n) AS lang_total FROM {terms} GROUP BY lang)
        SELECT g.lang, g.source, coalesce(total, 0) AS total, coalesce(v, 0) AS v, coalesce(lang_total, 0) AS lang_total,
               row_number() OVER (PARTITION BY g.lang ORDER BY g.source) - 1 AS at, count(*) OVER (PARTITION BY g.lang) AS groups
        FROM (SELECT DISTINCT lang, source FROM {docs}) g LEFT JOIN used USING (lang, source) LEFT JOIN size USING (lang)"""), "sources")

    # Each term lists its sources by their place among those of the language.
    places = groups.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "at"))).alias("places"), F.count("*").alias("groups"))
    placed = terms.join(places, "lang").select("lang", "groups", F.transform("counts", lambda c: F.col("places")[c["source"]]).alias("at"), F.col("counts.n").alias("n"))
    joint = (placed.mapInArrow(_joint_tables, "lang string, at long, n long, other_at long, other_n long, terms long")
             .groupBy("lang", "at", "n", "other_at", "other_n").agg(F.sum("terms").alias("terms")))
    p, q = _SHARE.format(n="n", total="g.total", v="g.v"), _SHARE.format(n="other_n", total="o.total", v="o.v")
    pairs = docs.sparkSession.sql(f"""
        WITH priced AS (
          SELECT lang, at, other_at, sum(cast(terms AS decimal(19,0)) * {_PRICE.format(p="p", q="q")}) AS value
          FROM (SELECT j.lang, j.at, j.other_at, terms, {p} AS p, {q} AS q
                FROM {{joint}} j JOIN {{groups}} g ON g.lang = j.lang AND g.at = j.at JOIN {{groups}} o ON o.lang = j.lang AND o.at = j.other_at)
          GROUP BY lang, at, other_at)
        SELECT g.lang, g.source, 'pair' AS part, o.source AS item, bigint(coalesce(value, 0)) AS value
        FROM {{groups}} g JOIN {{groups}} o ON g.lang = o.lang AND g.at != o.at
             LEFT JOIN priced ON priced.lang = g.lang AND priced.at = g.at AND priced.other_at = o.at""", joint=joint, groups=groups)
    p, q = _SHARE.format(n="c.n", total="total", v="v"), _SHARE.format(n="t.n", total="lang_total", v="v")
    marked = docs.sparkSession.sql(f"""
        SELECT lang, source, 'term' AS part, term AS item, bigint({_PRICE.format(p="p", q="q")}) AS value
        FROM (SELECT t.lang, c.source, term, {p} AS p, {q} AS q
              FROM (SELECT lang, term, n, explode(counts) AS c FROM {{terms}}) t JOIN {{groups}} g ON g.lang = t.lang AND g.source = c.source)
        WHERE p > q""", terms=terms, groups=groups)
    ranked = "SELECT *, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM {rows}"
    sql = docs.sparkSession.sql
    return sql(ranked, rows=pairs).unionByName(sql(f"SELECT * FROM ({ranked}) WHERE rank <= {TOP_TERMS}", rows=marked))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and their telling terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
