"""Line-first quality rules: drop bad lines, then reject texts that lose too much.

Every line is judged by itself: on punctuation (runs of symbols between the words), on
navigation (short items between separators) and on boilerplate (set phrases of web pages,
and lines that stutter one word).
Failing lines are removed. A document is rejected if they held too large a share of its
words, or if it fails one of the base rules on the whole text: too few words, or too many
words in passages that repeat.
"""

from __future__ import annotations

import operator
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.tables import read_table

#: Phrases of notices and page furniture, matched in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript", "log in to", "privacy policy",
    "sign up for our newsletter", "subscribe to our newsletter", "terms of service", "terms of use", "this site uses cookies",
    "we use cookies",
)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A line fails with more than this many symbols, or separators, to a word.
MAX_SYMBOLS_PER_WORD = 0.3
#: A line fails if more than this share of its words equal the word before them.
MAX_STUTTER = 0.3
#: A document is rejected if failing lines hold more than this share of its words.
MAX_LOST = 0.5
WINDOW = 8

_WORD = re.compile(r"[^ \t-\r]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_SEPARATOR = re.compile(r"(?<!\S)(?:[|>»•·/-]|::)(?!\S)")
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))
_FIELDS = "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` (a power of two) words that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[str, int] = {}
    names = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    step = 1
    while step < window:  # the name of a window twice as wide is the pair of the names of its halves
        names = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(names, return_inverse=True)[1]
        step *= 2
    starts = np.bincount(names)[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(starts), 1)
    np.add.at(edges, np.flatnonzero(starts) + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def line_fails(line: str, words: list[str]) -> bool:
    """Whether the punctuation, navigation or boilerplate rule removes a line."""
    n_words = len(words)
    return (
        len(_SYMBOL.findall(line)) > MAX_SYMBOLS_PER_WORD * n_words
        or len(_SEPARATOR.findall(line)) > MAX_SYMBOLS_PER_WORD * n_words
        or sum(map(operator.eq, words, words[1:])) > MAX_STUTTER * n_words
        or _BOILERPLATE.search(line.lower()) is not None
    )


def judge(text: str | None) -> tuple:
    """Cleaned text, base figures and verdict of one text."""
    words: list[str] = []
    seen: set[str] = set()
    clean, repeats, lost = [], 0, 0
    for line in (text or "").split("\n"):
        if found := _WORD.findall(line):
            repeats += line in seen
            seen.add(line)
            words += found
            if line_fails(line, found):
                lost += len(found)
                continue
        clean.append(line)
    n = len(words)
    repeated = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    return "\n".join(clean), n, sum(map(len, words)), len(_SYMBOL.findall(text or "")), repeats, repeated, failed, not failed and lost <= MAX_LOST * n


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality``: the text without failing lines, the base figures and ``kept``.

    Null and empty texts have no words and are rejected; repeated rows are judged alike.
    Further columns are passed on.
    """
    names = [f.split()[0] for f in _FIELDS.split(", ")]

    @F.pandas_udf(_FIELDS)
    def udf(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=names)

    return docs.withColumn("quality", udf(F.col("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base figures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_documents(docs).select("doc_id", "quality.*").drop("text")
