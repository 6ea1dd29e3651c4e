"""Personal data: certain formats by rule, uncertain ones by boosted trees over candidates.

Addresses, card numbers and international phone numbers have formats that can be checked,
so a rule decides on them. For the rest, generous generators propose spans that may
overlap (numbers in groups, long tokens, assignments, spelled-out addresses). Boosted trees
score each candidate on its format and on the words around it; a span is taken if it
reaches its kind's threshold, better ones first, and overlaps nothing taken before.

The trees are fitted on invented examples, of which a held-out part calibrates the
thresholds, so that no real personal data is needed for training.
"""

from __future__ import annotations

import functools
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.boosting import BoostedTrees, fit_trees
from touchcredit.sources.tables import read_table

Span = tuple[str, int, int]

CHECKED = ("email", "ip", "card", "phone")
SCORED = ("contact", "number", "secret")
#: Share of right spans that a threshold must reach among held-out examples.
PRECISION = 0.995

_ADDRESS_START = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _ADDRESS_START.match(text, start - 1):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(s: str) -> str:
    return "".join(_DIGIT.findall(s))


def checked_spans(text: str) -> list[Span]:
    """Spans whose format can be checked, by kind and then by start."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    small = lambda part: len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


_GENERATORS = (
    ("number", re.compile(r"[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,19}(?![0-9])")),
    ("secret", re.compile(r"[A-Za-z0-9+/_-]{12,}+")),
    ("secret", re.compile(r"(?<=[=:\"'])[^\s\"',;]{6,}+")),
)
_SPELLED = re.compile(r"[\w.+-]{1,64} ?(?:[(\[]at[)\]]| at ) ?[\w-]{1,64}(?: ?(?:[(\[]dot[)\]]| dot ) ?[\w-]{1,64}){1,4}", re.I)
_DOT = re.compile(r"[(\[ ]dot[)\] ]", re.I)
_HINT_FOR = re.compile(r"phone|tel|call|mobile|fax|contact|mail|write|reach|pass|pwd|secret|token|key|auth|credential|ssn|passport|iban|account", re.I)
_HINT_AGAINST = re.compile(r"version|release|page|chapter|isbn|issue|section|figure|table|price|total|order|year|http|www|commit|sha|build|part", re.I)


def candidates(text: str) -> Iterator[Span]:
    """Spans that might be personal data; they may overlap."""
    if _DIGIT.search(text):
        for kind, pattern in _GENERATORS:
            for m in pattern.finditer(text):
                if _DIGIT.search(m[0]):
                    yield kind, *m.span()
    if _DOT.search(text):
        yield from (("contact", *m.span()) for m in _SPELLED.finditer(text))


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a candidate and hints in the words around it."""
    s, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 15]
    n = len(s)
    digits, upper, lower = sum(map(str.isdigit, s)), sum(map(str.isupper, s)), sum(map(str.islower, s))
    groups = [len(g) for g in re.split(r"[^A-Za-z0-9]+", s) if g]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in s]
    switches = sum(a != b for a, b in zip(kinds, kinds[1:]))
    spread = -sum(c / n * math.log2(c / n) for c in Counter(s).values())
    return [
        SCORED.index(kind), n, digits, digits / n, upper / n, lower / n, len(groups), max(groups, default=0), min(groups, default=0),
        switches / n, spread, sum(c in "aeiouAEIOU" for c in s) / n, s.count("-"), s.count("."), s[0] == "(",
        before.rstrip(" \"'")[-1:] in ("=", ":"), bool(_HINT_FOR.search(before)), bool(_HINT_AGAINST.search(before)),
        before[-1:].isalnum() or after[:1].isalnum(),
    ]


def invented_examples(n: int, seed: int) -> Iterator[tuple[str, Span, int]]:
    """Invented texts with one span each, and whether that span is personal data."""
    rng = random.Random(seed)
    some = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    digits, hexa, small = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = small + small.upper() + digits
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    grouped = lambda sizes, mark: mark.join(some(digits, k, k) for k in sizes)
    ours = (
        lambda: ("number", rng.choice(["", "call ", "phone: ", "tel. "]), f"({some(digits, 3, 3)}) {grouped((3, 4), '-')}"),
        lambda: ("number", rng.choice(["", "call ", "phone ", "mobile "]), grouped((3, 3, 4), rng.choice("-."))),
        lambda: ("number", rng.choice(["", "ssn ", "SSN: "]), grouped((3, 2, 4), "-")),
        lambda: ("secret", rng.choice(["password=", "pwd: ", "pass=", "secret = "]), some(mixed, 8, 24) + "7"),
        lambda: ("secret", rng.choice(['token = "', "api_key=", "auth: ", "key "]), some(hexa, 32, 48) + "3"),
        lambda: ("secret", "", rng.choice(["AKIA", "ASIA"]) + some(small.upper() + "234567", 15, 15) + "5"),
        lambda: ("secret", "", rng.choice(["ghp_", "sk-", "xoxb-"]) + some(mixed, 24, 40) + "2"),
        lambda: ("contact", rng.choice(["", "write to ", "mail "]), f"{word()}.{word()} {rng.choice(['at', '(at)', '[at]'])} {word()} {rng.choice(['dot', '(dot)', '[dot]'])} com"),
    )
    others = (
        lambda: ("number", rng.choice(["isbn ", "order ", "total ", ""]), some(digits, 7, 13)),
        lambda: ("number", rng.choice(["", "on ", "date "]), f"{rng.randint(1900, 2060)}-{rng.randint(10, 12)}-{rng.randint(10, 31)}"),
        lambda: ("number", rng.choice(["", "isbn "]), f"978-{rng.randint(0, 9)}-{grouped((2, 6), '-')}-{rng.randint(0, 9)}"),
        lambda: ("number", rng.choice(["version ", "section ", "v"]), grouped((1, 2, 2, 3), ".")),
        lambda: ("number", "", grouped((4, 4), rng.choice(" -"))),
        lambda: ("number", "in ", " ".join(str(rng.randint(1, 99)) for _ in range(7))),
        lambda: ("secret", rng.choice(["", "see ", "the "]), "-".join(word() for _ in range(rng.randint(3, 6))) + f"-{rng.randint(1, 2030)}"),
        lambda: ("secret", "www/", "/".join(word() for _ in range(4)) + str(rng.randint(1, 99))),
        lambda: ("secret", rng.choice(["", "page:", "size="]), word() + word() + word() + str(rng.randint(1, 2030))),
        lambda: ("secret", rng.choice(["", "order:", "total="]), some(digits, 6, 16)),
        lambda: ("secret", rng.choice(["commit ", "sha "]), some(hexa, 40, 40)),
        lambda: ("contact", rng.choice(["", "the "]), f"{word()} at {word()} dot {word()}"),
    )
    for _ in range(n):
        label = rng.random() < 0.5
        kind, hint, s = rng.choice(ours if label else others)()
        before = " ".join(word() for _ in range(rng.randint(0, 5)))
        start = len(before) + bool(before) + len(hint)
        yield f"{before}{' ' * bool(before)}{hint}{s}{rng.choice(['', '.', ' ' + word(), chr(10)])}", (kind, start, start + len(s)), int(label)


@functools.cache
def fitted(n: int = 4000, seed: int = 11) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees and each kind's threshold, calibrated on as many further examples."""
    def table(s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = list(invented_examples(n, s))
        return np.array([features(t, *span) for t, span, _ in rows], float), np.array([y for *_, y in rows]), np.array([span[0] for _, span, _ in rows])

    trees = fit_trees(*table(seed)[:2])
    x, y, kinds = table(seed + 1)
    p, limits = trees.probability(x), {}
    for kind in SCORED:
        order = np.argsort(-(own := p[kinds == kind]), kind="stable")
        right = np.cumsum(y[kinds == kind][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        limits[kind] = max(0.5, float(own[order[good[-1]]])) if len(good) else 1.1
    return trees, limits


def scored_spans(texts: list[str], taken: list[list[Span]], model: tuple[BoostedTrees, dict[str, float]]) -> list[list[Span]]:
    """The candidates to redact in each text beside the spans ``taken``."""
    trees, limits = model
    found = [(i, span) for i, t in enumerate(texts) for span in candidates(t)]
    chosen: list[list[Span]] = [[] for _ in texts]
    if found:
        p = trees.probability(np.array([features(texts[i], *span) for i, span in found], float))
        for k in np.argsort(-p, kind="stable"):
            i, (kind, start, end) = found[k]
            if p[k] >= limits[kind] and all(end <= a or b <= start for _, a, b in taken[i] + chosen[i]):
                chosen[i].append((kind, start, end))
    return [sorted(spans) for spans in chosen]


def with_private_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``docs`` with ``private``: the spans that hold personal data (kind, start, end).

    Positions are code points, the end is exclusive. Spans come by kind (checked kinds
    first) and then by start. With ``redact``, the text is returned with each span
    replaced by its kind in square brackets. Null and empty texts have no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted())

    @F.pandas_udf("spans array<struct<kind: string, start: int, end: int>>, text string")
    def udf(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        certain = [checked_spans(t) for t in texts]
        spans = [a + b for a, b in zip(certain, scored_spans(texts, certain, model.value))]
        clean = [redacted(t, s) for t, s in zip(texts, spans)] if redact else None
        return pd.DataFrame({"spans": [[dict(zip(("kind", "start", "end"), x)) for x in s] for s in spans], "text": clean})

    return docs.withColumn("private", udf(F.col("text")))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by the kind of its first."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join(parts) + text[end:]


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by checked kind, a digest of these spans, and all spans."""
    found = with_private_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "private.spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CHECKED))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, CHECKED), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
