import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from touchcredit.llm.packing import document_packing, fill, pack_documents


def test_fill_is_as_close_as_any_subset():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randrange(1, 15) for _ in range(rng.randrange(9))]
        room = rng.randrange(1, 40)
        used = fill(room, Counter(lengths))
        assert not Counter(used) - Counter(lengths)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= room)
        assert sum(k * n for k, n in used.items()) == best


def test_round_trip(spark):
    rng = random.Random(8)
    letters = ["the", "Straße", "naïve,", "don't", "42", "3.14", "́x", "ΑΣ", "\x1c", "a\x85b", "<|endoftext|>", "\n", "\t", "  ", "...", "日本語", " "]
    texts = [None, "", " ", "<|ENDOFTEXT|>x", *("".join(rng.choices([*letters, " ", " "], k=rng.randrange(600))) for _ in range(300)), "long text " * 20000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None), (5, "again", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(df).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for _, ids in sorted(found[doc_id, len(want)]) for i in ids] == want, text
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(p.length for p in pieces)
    assert len(sequences) <= total // 2048 + 6
    assert pack_documents(df.limit(0)).count() == 0


def test_places_and_checksums_of_a_table(spark, tmp_path):
    """The job's rows over a table: each piece's checksum is that of the tokenizer's ids."""
    rng = random.Random(3)
    texts = ["", None, "word " * 5000, *("".join(rng.choices("abcdefghijklmnop éß.,1-'", k=rng.randrange(3000))) for _ in range(40))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = document_packing(spark, str(tmp_path)).collect()
    assert set(rows[0].asDict()) == {"doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"}
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
