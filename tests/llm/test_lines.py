import random
import time
from itertools import combinations

from touchcredit.llm.lines import aligned, deduplicate_lines, without_copied

A = [f"line {w} has five words" for w in "abcdefgh"]


def test_alignment_is_a_longest_common_order():
    rng = random.Random(3)
    for _ in range(200):
        order = rng.sample(range(7), 7)
        got = sorted(aligned([(a, b, True) for a, b in enumerate(order)]))
        assert [order[a] for a in got] == sorted(order[a] for a in got)
        assert len(got) == max(n for n in range(1, 8) for c in combinations(order, n) if list(c) == sorted(c))
    assert aligned([(0, 4, True), (1, 5, False), (2, 6, False), (5, 1, False)]) == {0, 1, 2}


def test_common_blocks_go_from_later_documents(spark):
    texts = {
        1: [*A[:4], "short"],
        2: ["own first line of text", *A[1:4], "short", "own last line of text"],
        3: ["Hi", A[0], "other", "x", A[6]],
        4: [A[6], "quite another line of text", A[3]],
        5: [*A[:4], "short"],
    }
    df = spark.createDataFrame([(k, "\n".join(v), "x") for k, v in texts.items()], "doc_id long, text string, removed_lines string")
    got = {r.doc_id: (r.text.split("\n"), r.removed_lines) for r in deduplicate_lines(df).collect()}
    assert got[1] == (texts[1], 0)
    assert got[2] == (["own first line of text", "own last line of text"], 4)
    assert got[3] == (["Hi", "other", "x", A[6]], 1)
    assert got[4] == (["quite another line of text"], 2)
    assert got[5] == ([""], 5) or got[5][0] == [""]


def test_odd_rows(spark):
    long_text = "\n".join(f"this is line {i} of many" for i in range(30000))
    rows = [(1, None, "a"), (2, "", "a"), (None, A[0], None), (4, A[0] + "\nand", "a"), (4, A[0] + "\nand", "a"), (5, long_text, "b"), (6, "own line with five words\n" + long_text, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, place string")
    out = deduplicate_lines(df)
    assert out.columns == ["doc_id", "text", "place", "removed_lines"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert got == sorted([(1, None), (2, ""), (None, A[0]), (4, "and"), (4, "and"), (5, long_text), (6, "own line with five words")], key=str)
    assert deduplicate_lines(df.limit(0)).count() == 0


def test_repeated_and_moved_lines_go_too(spark):
    texts = {
        1: [A[0], A[1], A[0], A[2], A[3]],
        2: [A[0], "own first line of text"],
        3: [A[1], "own second line of text", A[1]],
        4: [A[3], A[2], "own third line of text", A[1], A[0], A[0]],
    }
    df = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in deduplicate_lines(df).collect()}
    assert got == {1: "\n".join(texts[1]), 2: "own first line of text", 3: "own second line of text", 4: "own third line of text"}


def test_short_lines_go_only_with_aligned_blocks(spark):
    texts = {
        1: [A[0], "Yes.", A[1], "No.", A[2], "Maybe."],
        2: [A[0], "Yes.", A[1], "No.", "own last line of text"],
        3: [A[2], "Maybe.", A[0], "Yes.", A[1], "No."],
    }
    df = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in deduplicate_lines(df).collect()}
    assert got == {1: "\n".join(texts[1]), 2: "own last line of text", 3: "Maybe."}


def test_repeated_lines_align_between_unique_ones():
    assert aligned([(0, 0, True), (1, 2, False), (2, 1, False), (3, 3, True), (4, 2, False)]) in ({0, 1, 3}, {0, 2, 3})
    assert aligned([(0, 0, False), (1, 0, False), (2, 1, False)]) in ({0, 2}, {1, 2})
    assert aligned([]) == set()


def test_a_reversed_document_takes_one_pass():
    n = 30000
    text = "\n".join(f"this is line {i} of many" for i in range(n))
    matches = [{"of": 1, "of_version": 1, "place": i, "of_place": n - 1 - i, "alone": True, "same_short": True} for i in range(n)]
    start = time.monotonic()
    assert without_copied(text, matches, 5) == ("", n)
    assert time.monotonic() - start < 5
