import random
import re

import numpy as np

from touchcredit.llm.private_data import checked_spans, features, fitted, invented_examples, redacted, with_private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_checked_formats_match_their_patterns_on_random_texts():
    rng = random.Random(4)
    for letters in ("a1@.- ", "01.2 -", "+19( )-.", "a@.%é٣\n", "4 -0"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            assert checked_spans(text) == plain(text), text


def test_trees_separate_further_invented_examples():
    trees, limits = fitted()
    rows = list(invented_examples(3000, 99))
    p = trees.probability(np.array([features(t, *s) for t, s, _ in rows], float))
    taken = np.array([q >= limits[s[0]] for q, (_, s, _) in zip(p, rows)])
    y = np.array([y for *_, y in rows])
    assert y[taken].mean() > 0.98 and taken[y == 1].mean() > 0.9


def test_odd_rows(spark):
    # The address, keys and numbers are made up for the test.
    text = "Mail jo.doe@mail.example.com or call (555) 010-7788, password=e3b3ed3cc8548923d6 now, version 3.0.1"
    rows = [(1, None, "x"), (2, "", "x"), (None, text, None), (4, text, "y"), (4, text, "y"), (5, "1" * 200000 + "x" * 200000 + "@", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, private string")
    got = {r.doc_id: r.private for r in with_private_data(df, redact=True).collect()}
    assert got[1].spans == got[2].spans == got[5].spans == []
    assert got[4].text == got[None].text == "Mail [email] or call [number], password=[secret] now, version 3.0.1"
    assert redacted("abcdef", [("x", 1, 3), ("y", 2, 5)]) == "a[x]f"
    assert with_private_data(df.limit(0)).count() == 0
