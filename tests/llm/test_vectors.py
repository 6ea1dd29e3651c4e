import numpy as np
import pytest

from touchcredit.llm import vectors
from touchcredit.llm.vectors import vector_groups


def invented(n, dims, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims))
    for i in range(1, n):
        if rng.random() < 0.6:
            x[i] = x[rng.integers(i)] * rng.uniform(0.5, 2) + rng.normal(size=dims) * rng.choice([0, 0.1, 0.3])
    return x.astype(np.float32)


def compared(ids, x):
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.array(ids)
    while True:
        new = np.array([min(root[i], root[near[i]].min(initial=root[i])) for i in range(len(root))])
        if (new == root).all():
            return {i: (int(near[k].sum()), int(root[k])) for k, i in enumerate(ids)}
        root = new


@pytest.mark.parametrize("dims", [3, 24])
def test_same_links_as_comparing_all_pairs(spark, monkeypatch, dims):
    monkeypatch.setattr(vectors, "_BLOCK", 60)
    x = invented(700, dims, dims)
    ids = [int(i) for i in np.random.default_rng(1).permutation(5000)[:700]]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(df).collect()}
    assert got == compared(ids, x)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (9, [2.0, 4.0]), (None, [1.0, 2.0]), (11, [1.0]), (12, [5.0, 0.0])]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, node int")
    got = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_groups(df).collect()), key=str)
    want = [(i, 0, i, True) for i in range(1, 7)] + [(7, 3, 7, True)] * 2 + [(9, 3, 7, False), (None, 3, 7, False), (11, 1, 11, True), (12, 1, 11, False)]
    assert got == sorted(want, key=str)
    assert vector_groups(df.limit(0)).count() == 0
