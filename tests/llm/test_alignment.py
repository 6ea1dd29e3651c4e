import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchcredit.llm import alignment


def _plain(rows):
    """The same results from byte ranges, pair by pair."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size_a = lambda i: len(first.id_to_token(i))  # a character for each byte
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or b"".join(map(piece, b)) != b" " + text.encode():
            a = b = []
        spans = []
        for ids, size in ((a, size_a), (b, lambda i: len(piece(i)))):
            at = 0
            spans.append([])
            for i in ids:
                spans[-1].append((i, at, at + size(i)))
                at += size(i)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[str(i) for i, _, e in side if lo < e <= hi] for side in spans] for lo, hi in zip([0, *shared], shared)]
        digest = ";".join("|".join(map(",".join, g)) for g in groups)
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(digest.encode()).hexdigest() if a else ""))
        counts.update(set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return Counter((d, a, b, g, len(li), sum(counts[p] == best[p[0]] for p in li), sum(counts[p] for p in li), h) for d, a, b, g, li, h in found)


@pytest.mark.parametrize("records", [4_000_000, 700])
def test_equals_plain_statement(spark, monkeypatch, tmp_path, records):
    monkeypatch.setattr(alignment, "_RECORDS", records)
    monkeypatch.setattr(alignment, "_TEXTS", 7)
    rng = random.Random(6)
    words = ["the", "Straße", "naïve,", "don't", "1234", "\n\n", "  ", "日本語", "🙂", "<|endoftext|>", "<s>", "unbelievable", "xqzt", "\t", "a▁b", "\x00", "é", "."]
    rows = [(i, " ".join(rng.choices(words[:14] if i % 5 else words, k=rng.randrange(60)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " "), (83, "same text"), (83, "same text"), (84, "x" * 3000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(3)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    assert Counter(map(tuple, alignment.document_alignment(spark, str(tmp_path)).collect())) == _plain(rows)


def test_long_white_space_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a" + " " * 200_000 + "b")], "doc_id long, text string")
    assert alignment.aligned_documents(df).first().n_links > 0
    assert alignment.aligned_documents(df.limit(0)).count() == 0
