import random

from touchcredit.llm.quality import clean_documents, judge, repeated_words


def test_repeated_words_against_a_plain_statement():
    rng = random.Random(5)
    for n in (0, 7, 8, 9, 40, 300):
        for letters in ("ab", "abcdefghijkl"):
            words = rng.choices(letters, k=n)
            words += words[3:3 + rng.randrange(12)]
            windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
            inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
            assert repeated_words(words) == len(inside)


def test_bad_lines_go_and_losing_most_rejects():
    prose = "\n".join(f"Here the {w} comes down to the {w} harbour on a {w} day." for w in ["cold", "warm", "late"])
    text, n, *_, failed, kept = judge(prose + "\nHome | News | Sport | About\nWe use cookies on this site.")
    assert text == prose and not failed and kept and n == 52
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | About{i} | Jobs{i}" for i in range(20))
    text, *_, failed, kept = judge("A single line of prose stands here.\n" + menu)
    assert text == "A single line of prose stands here." and not failed and not kept
    assert judge("x" * 5 + "\n\n" + "x" * 5 + "\x85y $")[1:6] == (3, 13, 1, 0, 0)


def test_odd_rows(spark):
    long_text = "\n".join(f"This is line {i} of a {i} text." for i in range(20000))
    rows = [(1, None, "q"), (2, "", "q"), (None, long_text, None), (4, "same line\nsame line\n", "q"), (4, "same line\nsame line\n", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {r.doc_id: r.quality for r in clean_documents(docs).collect()}
    assert not got[1].kept and not got[2].kept and got[1].n_words == 0
    assert got[None].kept and got[None].text == long_text
    assert got[4].n_dup_lines == 1 and got[4].base_failed
    assert clean_documents(docs.limit(0)).count() == 0
