import random

import pytest

from touchcredit.llm.substrings import remove_repeats


def plain(docs, length):
    """Left bytes of each (doc_id, text) in order of ids, by looking every string up."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("max_pieces", [1 << 16, 3, 1])  # the smaller, the more buckets are taken apart into strings
def test_same_bytes_as_looking_up_every_string(spark, max_pieces):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    docs = []
    for i in range(150):
        parts = [" ".join(word() for _ in range(rng.randrange(40))) for _ in range(4)]
        parts += [p[rng.randrange(80):rng.randrange(100, 400)] for p in rng.choices(passages, k=rng.randrange(4))]
        rng.shuffle(parts)
        docs.append((i, "".join(parts)))
    docs += [(200, "ab" * 300), (201, "b" * 99), (202, "b" * 99), (203, "b" * 100), (204, "b" * 101), (205, docs[3][1]), (206, "")]
    df = spark.createDataFrame(rng.sample(docs, len(docs)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: bytes(r.data) for r in remove_repeats(df, max_pieces=max_pieces).collect()}
    assert got == plain(docs, 100)


@pytest.mark.parametrize("max_pieces", [1 << 16, 1])
def test_odd_rows(spark, max_pieces):
    text, long_text = "one passage of text " * 3 + "that stands in several documents and is long enough to be found", "".join(map(str, range(60000)))
    rows = [(1, None, "x"), (2, "", "x"), (None, text, None), (4, text, "y"), (5, long_text, "y"), (5, long_text, "y"), (6, long_text + "é", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, data string")
    got = sorted(((r.doc_id, bytes(r.data).decode()) for r in remove_repeats(df, max_pieces=max_pieces).collect()), key=str)
    assert got == sorted([(1, ""), (2, ""), (None, text), (4, ""), (5, long_text), (5, long_text), (6, "é")], key=str)
    assert remove_repeats(df.limit(0)).count() == 0
