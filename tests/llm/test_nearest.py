import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import nearest


def _brute(rows, k, step):
    out = set()
    known = [(i, v) for i, v in rows if i is not None and v is not None]
    for q, x in known:
        if q % step == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in known if i != q)
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("scale", [3, 60, 10**7])
def test_equals_brute_force(spark, monkeypatch, scale):
    """Ties, copies, short and missing vectors, in many blocks."""
    monkeypatch.setattr(nearest, "_BLOCK", 37)
    monkeypatch.setattr(nearest, "_QUERIES", 5)
    rng = random.Random(scale)
    rows = [(i, [rng.randrange(-scale, scale + 1) for _ in range(9)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(60)] + [(400, None), (401, []), (402, [5]), (None, [1, 2])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, score string").repartition(4)
    got = nearest.top_inner_products(df, F.col("vec_id") % 7 == 0, 6)
    assert {tuple(r) for r in got.collect()} == _brute(rows, 6, 7)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1]), (20, [-2]), (3, [4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest.top_inner_products(df, F.col("vec_id") % 20 == 0).collect())) == [(0, 1, 3, 4), (0, 2, 20, -2), (20, 1, 0, -2), (20, 2, 3, -8)]
    assert nearest.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).tolist() for _ in range(90)] + [None, [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7]
    spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int).tolist()) for i, v in enumerate(vectors[:90])]
    assert {tuple(r) for r in nearest.embedding_neighbours(spark, str(tmp_path)).collect()} == _brute(rows, 20, 20)
