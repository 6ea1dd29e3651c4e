"""Pack tokenised documents into sequences of fixed length by minimum bin slack.

A document's ids are cut into whole sequences and one shorter rest. The rests are packed
together: each new sequence starts with the longest rest at hand, and a subset-sum search
picks the lengths that fill what is left as closely as possible. The search keeps the set
of reachable sums as the bits of an integer, one snapshot for each length and multiplicity,
and walks the snapshots back to see how many rests of each length were used.

Packing happens within each partition over a bounded pool of rests, so documents are never
shuffled and memory does not depend on the size of a partition.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
#: Rests that a pool gathers before sequences are built, and rests that stay for later company.
_POOL, _STAY = 8192, 1024
#: Words whose ids each worker remembers.
_KNOWN_WORDS = 600_000
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to ``room`` as can be, but not above."""
    mask, reach, taken = (1 << room + 1) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... of a length and a rest give every count
            part = min(part, left)
            taken.append((length, part, reach))
            reach |= reach << length * part & mask
            left, part = left - part, 2 * part
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, part, before in reversed(taken):
        if not before >> total & 1:
            used[length] += part
            total -= length * part
    return dict(used)


def _token_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for, with the encoder's mark for the end of a word.

    Entries spell each byte as one character: printable Latin-1 ones as themselves, all others counted on from U+0100.
    """
    ends = token.endswith("</w>") and token != "</w>"
    return bytes(map(_BYTES.__getitem__, token.removesuffix("</w>") if ends else token)) + b"\x01" * ends


_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, by a lower-casing tokenizer that never joins words across white space.

    Most words of a corpus come again, so their ids are remembered. New words are encoded
    many at a time, with a mark between them. Words of lower-case letters alone need no
    normalising or splitting; the same merges are applied to them by a leaner encoder, for
    which the mark also stands for the end of a word.
    """

    _MARK = "\x01"
    _LONG_WORD = 200  # letters from which the leaner encoder would slow down

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        pieces = {_token_bytes(token): i for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()}
        self._letters = tiktoken.Encoding("letters", pat_str=f"[^{self._MARK}]*{self._MARK}", mergeable_ranks=pieces, special_tokens={})
        self._ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self._ends_word[[i for piece, i in pieces.items() if piece.endswith(self._MARK.encode()) and len(piece) > 1]] = True
        (self._mark_id,) = self._ids(self._MARK)
        self._known: dict[str, bytes] = {}
        self._stops = {c: np.array(self._ids(c), "<u4").tobytes() for c in ".,"}

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @staticmethod
    def _words(text: str) -> list[str]:
        if "<|" not in text:  # names of special tokens are told apart by case
            text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def _learn_letters(self, words: list[str]) -> None:
        if words:
            ids = self._letters.encode_to_numpy(self._MARK.join([*words, ""]), disallowed_special=()).astype("<u4", copy=False)
            data, start = ids.tobytes(), 0
            for word, end in zip(words, (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist(), strict=True):
                self._known[word] = data[start:end]
                start = end

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 5_000):
            part = words[at:at + 5_000]
            ids = np.array(self._ids(f" {self._MARK} ".join([*part, ""])), "<u4")
            ends = np.flatnonzero(ids == self._mark_id).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self._known[word] = data[4 * start:4 * end]
                start = end + 1

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = list(map(self._words, texts))
        if len(self._known) > _KNOWN_WORDS:
            self._known = {}
        known = self._known
        new = set().union(*split).difference(known)
        stopped = [w for w in new if w[-1:] in self._stops and w[:-1].isalpha()]
        new = new.difference(stopped).union({w[:-1] for w in stopped}.difference(known))
        marked = {w for w in new if self._MARK in w}
        known.update((w, np.array(self._ids(w), "<u4").tobytes()) for w in marked)
        letters = {w for w in new if w.isalpha() and len(w) < self._LONG_WORD and w == w.lower() and unicodedata.is_normalized("NFC", w)}
        self._learn_letters(list(letters))
        self._learn(list(new - marked - letters))
        known.update((w, known[w[:-1]] + self._stops[w[-1]]) for w in stopped)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@functools.cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


class _Packer:
    """Gathers rests and turns them into sequences."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.n = 0

    def whole(self, piece: tuple) -> tuple:
        self.next_id += 1
        return (*piece[:4], self.next_id - 1, 0, piece[4])

    def add(self, piece: tuple) -> None:
        self.rests[piece[2]].append(piece)
        self.n += 1

    def build(self, until: int) -> Iterator[tuple]:
        """Rows of new sequences, until so many rests are left."""
        while self.n > until:
            longest = max(self.rests)
            lengths = [longest]
            counts = {k: len(v) - (k == longest) for k, v in self.rests.items()}
            for length, times in fill(self.size - longest, {k: c for k, c in counts.items() if c and k <= self.size - longest}).items():
                lengths += [length] * times
            offset = 0
            for length in lengths:
                piece = self.rests[length].pop()
                if not self.rests[length]:
                    del self.rests[length]
                yield (*piece[:4], self.next_id, offset, piece[4])
                offset += length
            self.n -= len(lengths)
            self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) and their places in packed sequences.

    A document is its token ids and the end-of-text id; null and empty texts are just that
    id. Returns a row for each piece: doc_id, start (ids of the document before it), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (little-endian 32-bit
    integers). Repeated rows are packed as often as they come; other columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR of the executors.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        packer = _Packer(sequence_tokens, TaskContext.get().partitionId() << 33)
        table = lambda rows: pd.DataFrame(rows, columns=[f.split()[0] for f in _SCHEMA.split(", ")]).astype({"doc_id": "Int64"})
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at:at + 256], []
                for doc_id, ids in zip(part["doc_id"].array, encode([t or "" for t in part["text"]])):
                    ids += END_OF_TEXT.to_bytes(4, "little")
                    total = len(ids) // 4
                    for start in range(0, total, sequence_tokens):
                        piece = ids[4 * start:4 * (start + sequence_tokens)]
                        row = (doc_id, start, len(piece) // 4, total, piece)
                        if row[2] == sequence_tokens:
                            rows.append(packer.whole(row))
                        else:
                            packer.add(row)
                if packer.n > _POOL:
                    rows += packer.build(_STAY)
                if rows:
                    yield table(rows)
        if packer.n:
            yield table(list(packer.build(0)))

    rows = docs.select(F.col("doc_id").cast("string"), "text")  # pandas would make floats of ids beside nulls
    return rows.mapInPandas(pack, _SCHEMA)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32, by which a reader can tell that a piece's ids arrived whole."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 ids, with a checksum of each piece's ids."""
    return with_checksum(pack_documents(read_table(spark, data_dir, "documents"))).drop("ids")
