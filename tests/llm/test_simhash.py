import random

import numpy as np
import xxhash

from touchcredit.llm.components import connected_components
from touchcredit.llm.simhash import fingerprint, fingerprint_links, simhash_near_duplicates, walk


def groups(values, linked):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def near_values(seed, n=400):
    rng = random.Random(seed)
    values = [0, 2**64 - 1]
    while len(values) < n:
        base = rng.choice(values) if rng.random() < 0.6 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randrange(6)):
            base ^= 1 << bit
        values.append(base)
    return sorted(set(values))


def test_fingerprint_matches_plain_statement():
    text = "One two\tTHREE four\x0bÉcole deux  trois\n" * 3
    words = "one two three four École deux trois".split() * 3
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint("A b") == xxhash.xxh64_intdigest("a b", seed=42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_walk_finds_exactly_the_near_pairs_within_the_first_half_budget():
    values = np.array(near_values(1), np.uint64)
    got = {(int(i), int(j)) for a, b in walk(values, values, 0, None, 3) for i, j in zip(a, b)}
    xor = values[:, None] ^ values[None, :]
    near = (np.bitwise_count(xor) <= 3) & (np.bitwise_count(xor >> np.uint64(32)) <= 1)
    want = {(int(i), int(j)) for i, j in np.argwhere(near) if i < j}
    assert want <= got
    assert all(np.bitwise_count(xor[i, j]) <= 3 for i, j in got)


def test_links_give_the_same_groups_as_comparing_all_pairs(spark):
    for distance in (0, 3, 4):
        values = near_values(2 + distance)
        signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
        df = spark.createDataFrame([(signed[v],) for v in values], "simhash long")
        found = {r.node: r.component for r in connected_components(fingerprint_links(df, distance)).collect()}
        want = groups(values, lambda a, b: (a ^ b).bit_count() <= distance)
        got = {v: found.get(signed[v], signed[v]) for v in values}
        assert len(set(zip(want.values(), got.values()))) == len(set(want.values())) == len(set(got.values()))


def test_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(30000))
    rows = [(1, None, "x"), (2, "", "x"), (3, long_text, None), (3, long_text, None), (5, long_text + " more", "y"), (None, long_text, "y"), (7, "alone here now", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_near_duplicates(df).collect()), key=str)
    assert got == sorted([(1, 1), (2, 1), (3, 3), (3, 3), (5, 3), (None, 3), (7, 7)], key=str)
    assert simhash_near_duplicates(df.limit(0)).count() == 0
