import random
import re
from collections import Counter, defaultdict

import numpy as np

from touchcredit.llm import divergence


def _plain(rows):
    """The distances and telling terms, stated term by term."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for (lang, source), mine in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = sum((c for (la, _), c in groups.items() if la == lang), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept))
        f = lambda p, q: (p - q) ** 2 // q
        pairs = [(-sum(f(share(mine, t), share(c, t)) for t in kept), s.encode()) for (la, s), c in groups.items() if la == lang and s != source]
        terms = [(-f(share(mine, t), share(whole, t)), t.encode()) for t in kept if mine[t] and share(mine, t) > share(whole, t)]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
            out |= {(lang, source, part, item.decode(), -v, r) for r, (v, item) in enumerate(items, 1)}
    return out


def test_equals_plain_statement(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "_WORDS", 50)
    rng = random.Random(1)
    words = [*"abcdefghij", "Été", "ÉTÉ", "日本", "Don't", "x1y", "A", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    rows = [(" ".join(words[min(int(rng.paretovariate(0.7)), len(words)) - 1] for _ in range(rng.randrange(80))), rng.choice(["en", "fr"]), rng.choice(["s1", "s2", "s3", "Z"])) for _ in range(150)]
    rows += [(None, None, None), ("a a a", None, "s"), ("", "de", "s1"), ("b", "de", "é"), ("12 !", "en", "none"), *[("a b", "en", "s1")] * 40]
    df = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, n int")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = divergence.document_divergence(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == _plain(rows)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_joint_levels_in_narrow_blocks(monkeypatch):
    counts = np.random.default_rng(2).integers(0, 5, (60, 4))
    want = Counter((g, row[g], o, row[o]) for row in counts for g in range(4) for o in range(4) if g != o)
    for columns in (2048, 6):
        monkeypatch.setattr(divergence, "_COLUMNS", columns)
        found = Counter()
        for level, n in zip(*divergence.joint_levels(counts)):
            found[tuple(level)] += int(n)
        assert found == want
