import math
from collections import Counter

from pyspark.sql import functions as F

from touchcredit.llm.mixing import mix_sources, poisson_steps, repetition_rates


def test_steps_are_the_cumulative_distribution(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate))).first()[0]
        total = 0.0
        for k, got in enumerate(steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert abs(got - total) < 1e-9
        assert abs(steps[-1] - 1) < 1e-9


def test_sources_meet_their_weights(spark):
    docs = spark.range(30000).selectExpr("id doc_id", "'ten chars.' text", "case when id % 3 > 0 then 'big' when id % 2 = 0 then 'mid' else 'low' end source")
    got = Counter(r.source for r in mix_sources(docs, {"big": 1, "mid": 2, "low": 1}).select("source").collect())
    for source, want in (("big", 7500), ("mid", 15000), ("low", 7500)):
        assert abs(got[source] - want) < 6 * math.sqrt(want)
    again = mix_sources(docs, {"big": 1, "mid": 2, "low": 1}).groupBy("source").count().collect()
    assert got == {r.source: r["count"] for r in again}
    assert set(r.source for r in mix_sources(docs, {"low": 1}).select("source").distinct().collect()) == {"low"}
    ids = [r.doc_id for r in mix_sources(docs).select("doc_id").take(200)]
    assert ids != sorted(ids)


def test_odd_rows(spark):
    long_text = "word " * 50000
    rows = [(1, None, "empty", "x"), (2, "", "empty", "x"), (None, long_text, None, None), (4, "same", "s", "y"), (4, "same", "s", "y"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    out = mix_sources(docs)
    assert out.columns == ["doc_id", "text", "source", "copy"]
    counts = Counter((r.doc_id, r.copy) for r in out.collect() if r.doc_id == 4)
    assert set(counts.values()) <= {2}
    rates = {r.source: r.rate for r in repetition_rates(docs).collect()}
    assert rates["empty"] == 1 and 0.9 < rates[None] < 1
    assert mix_sources(docs.limit(0)).count() == 0 and mix_sources(docs, {}).where("source is not null and source <> 'empty'").count() == 0
