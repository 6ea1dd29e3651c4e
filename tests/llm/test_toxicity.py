import random

from touchcredit.llm.toxicity import document_score, fit, score_toxicity

# Made-up sentences for the test; "zorgle" and "blixed" stand for offending words.
WORDS = "sun rain wind road tree stone river cloud field house".split()


def invented(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        rows = [" ".join(rng.choices(WORDS, k=8)) for _ in range(rng.randrange(1, 12))]
        if bad := rng.random() < 0.3:
            rows[rng.randrange(len(rows))] += rng.choice([" zorgle", " blixed"])
        yield ". ".join(rows) + ".", int(bad != (rng.random() < 0.05))


def test_sentences_are_located_from_document_labels():
    model = fit(invented(600, 1))
    right = [(document_score(z for *_, z in model.sentences(t)) >= 0.5) == ("zorgle" in t or "blixed" in t) for t, _ in invented(300, 2)]
    assert sum(right) >= 295
    text = "Sun and rain. You zorgle!\nStone house"
    assert [text[a:b].strip() for a, b, z in model.sentences(text) if z >= 0] == ["You zorgle"]


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(invented(300, 3))]
    rows += [(500, None, "x"), (501, "", None), (None, "a zorgle", "x"), (7, "again", "x"), (502, "sun rain wind. " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = [(i, y) for i, (_, y) in enumerate(invented(300, 3))] + [(3, None), (None, 1), (4, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[500].score == by_id[501].score == 0 and by_id[502].predicted == 0
    assert by_id[None].predicted == 1 and by_id[None].held_out is False
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert all(r.score < 1e-3 for r in score_toxicity(docs, labels.limit(0)).collect())
