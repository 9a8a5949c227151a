"""Pack tokenised documents into training sequences of balanced cost.

A document's attention cost is a linear plus a quadratic function of its
length.  Documents are assigned longest first, each to the sequence of lowest
cost that still has room; one that fits nowhere is cut where the roomiest
sequence ends.  The number of sequences is the least that holds all tokens, so
fewer than one sequence of padding is left per packed group.

Packing needs no shuffle: every task packs the documents of its own partition
in groups of about ``GROUP_TOKENS`` tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

GROUP_TOKENS = 2_000_000
_CACHED_WORDS = 250_000
_MARKS = frozenset(b".,;:!?")
_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class WordEncoder:
    """Token ids of texts, remembered by word.

    Valid for tokenizers that lower-case and split at white space and between
    letters and marks, such as the word-end BPE files: a text's ids are then
    those of its words in turn.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[code for token, code in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        split = [self._words(text or "") for text in texts]
        new = set().union(*split).difference(known)
        # A mark that ends a word is a token of its own.
        marked = {word for word in new if word[-1] in _MARKS and word[-2:-1].isalpha()}
        plain = new.difference(marked)
        plain.update(part for word in marked for part in (word[:-1], word[-1:]) if part not in known)
        self._learn([word.decode() for word in plain])
        known.update((word, known[word[:-1]] + known[word[-1:]]) for word in marked)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of letters only as lines of text, which is faster."""
        letters = [word for word in words if word.isalpha()]
        others = [word for word in words if not word.isalpha()]
        for at in range(0, len(letters), 200):
            line = letters[at : at + 200]
            ids = self._ids([" ".join(line)])[0]
            stops = np.flatnonzero(self._ends[ids]) + 1
            if len(stops) == len(line):
                data, cuts = ids.tobytes(), [0, *(4 * stops).tolist()]
                parts = (data[a:b] for a, b in pairwise(cuts))
                self._known.update((word.encode(), part) for word, part in zip(line, parts, strict=True))
            else:  # a letter whose lower case isn't one letter
                others += line
        self._known.update((word.encode(), ids.tobytes()) for word, ids in zip(others, self._ids(others), strict=True))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        coded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(code.ids, "<u4") for code in coded]

    @staticmethod
    def _words(text: str) -> list[bytes]:
        data = text.encode()
        # Names of special tokens are the one thing whose case matters.
        return data.split() if b"<|" in data else data.lower().split()


@cache
def _encoder(model: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(model)


def balance(
    lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024
) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences.

    Returns (document, start, length, sequence, offset) per piece.  Every token
    of every document lies in exactly one piece, and offsets leave no gap.
    """
    pieces, sequences = [], 0
    starts = np.zeros(len(lengths), np.int64)
    for doc in np.flatnonzero(lengths > capacity):
        while lengths[doc] - starts[doc] > capacity:
            pieces.append((int(doc), int(starts[doc]), capacity, sequences, 0))
            starts[doc] += capacity
            sequences += 1
    rest = lengths - starts
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(starts[doc]), int(rest[doc])
        while left:
            fits = np.flatnonzero(room >= left)
            at = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((int(doc), start, length, sequences + at, capacity - int(room[at])))
            room[at] -= length
            cost[at] += linear * length + quadratic * length * length
            start, left = start + length, left - length
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``; null text counts as
    empty, so every document has a token.  One row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of
    its ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Null and repeated ids are packed like any other.  Only ``doc_id`` and
    ``text`` are read.  Sequence ids are unique, not consecutive.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([end_id], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        ids: list = []
        coded: list[bytes] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(c) // 4 for c in coded], np.int64)
            rows = balance(lengths, capacity)
            out = [
                (ids[d], s, n, zlib.crc32(memoryview(coded[d])[4 * s : 4 * (s + n)]), int(lengths[d]), sequence + q, o)
                for d, s, n, q, o in rows
            ]
            sequence += 1 + max(q for _, _, _, q, _ in rows)
            names = [column.split()[0] for column in re.split(", ", _PIECES)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids += part.column(0).to_pylist()
                new = [code + end for code in encoder.encode(part.column(1).to_pylist())]
                coded += new
                tokens += sum(map(len, new)) // 4
                if tokens >= GROUP_TOKENS:
                    yield packed()
                    ids, coded, tokens = [], [], 0
        if ids:
            yield packed()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack_partition, _PIECES)
