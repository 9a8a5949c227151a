"""Align the tokens of two tokenizers over the same text.

A byte-level BPE (A) and a sentencepiece model (B) cut one byte string in two
ways.  Two tokens are linked when their byte ranges overlap, and where both end
at the same byte the text is cut into groups.  The two token streams are merged
in lockstep: one NumPy state vector holds the A and B position of every open
stretch of a batch, each step links the tokens they stand at and advances
whichever ends first, and finished stretches leave the vector.  A long text
enters as several stretches between words, so it doesn't outlast its batch.

How many documents link a pair of ids is counted over the whole corpus.  A task
keeps its documents' links by their place in a list of the distinct pairs of a
block of documents, so only these lists are exchanged to count pairs.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import fresh_dir

#: Words of one stretch of the lockstep merge.
STRETCH = 256
#: Distinct links of documents that a task holds before it writes a block.
BLOCK_LINKS = 2_000_000
_CACHED_WORDS = 250_000
#: How byte-level BPE files of this kind split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word with the white space before it.  Neither tokenizer has a token that
# reaches over the place where a space or line feed follows another character.
_WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
_BLOCK = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, n_distinct array<int>, places binary, times binary,"
    " pairs array<long>, documents array<int>"
)
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _byte_tokens(model: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token of a byte-level BPE file.

    Such files write printable Latin-1 characters as themselves and the other
    bytes, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): code for token, code in json.loads(model)["model"]["vocab"].items()}


class PairEncoder:
    """Ids of texts under both tokenizers, remembered by word."""

    def __init__(self, byte_model: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = _byte_tokens(byte_model)
        self._a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size = self._b.get_piece_size()
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(size)))
        ]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, code in ranks.items():
            self.a_lengths[code] = len(token)
        self.b_lengths = np.array([len(piece) for piece in self.pieces], np.int64)
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        # A mark after a letter is a token of its own where no piece of B joins the two.
        joined = {right for i in range(size) for left, right in pairwise(self._b.id_to_piece(i)) if left.isalpha()}
        self._marks = {
            mark: (array("i", [ranks[mark.encode()]]).tobytes(), array("i", [self._b.piece_to_id(mark)]).tobytes())
            for mark in ".,;:!?"
            if mark not in joined and not self._b.is_unknown(self._b.piece_to_id(mark))
        }

    def encode(self, texts: list[str | None]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Ids of a space and each text, in stretches of ``STRETCH`` words.

        Empty for a text that is null or empty or that B's pieces don't spell.
        """
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        new = set().union(*split).difference(known)
        marked = {word for word in new if word[-1] in self._marks and word[-2:-1].isalpha()}
        self._learn(list(new.difference(marked).union(word[:-1] for word in marked).difference(known)))
        for word in marked:
            plain, mark = known[word[:-1]], self._marks[word[-1]]
            known[word] = plain and (plain[0] + mark[0], plain[1] + mark[1])
        return [self._stretches([known[word] for word in words]) for words in split]

    @staticmethod
    def _stretches(codes: list[tuple[bytes, bytes] | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        if None in codes:
            return []
        parts = (zip(*codes[at : at + STRETCH], strict=True) for at in range(0, len(codes), STRETCH))
        return [(np.frombuffer(b"".join(a), "<i4"), np.frombuffer(b"".join(b), "<i4")) for a, b in parts]

    def _learn(self, words: list[str]) -> None:
        # B puts a space before every text but an empty one: it stands for the
        # word's own, or is a token of its own before a line feed.
        coded = self._b.encode([(word[1:] or "\n") if word[0] == " " else word for word in words], num_threads=1)
        encode, pieces, known = self._a.encode_ordinary, self.pieces, self._known
        for word, b in zip(words, coded, strict=True):
            b = b[:1] if word == " " else b if word[0] == " " else b[1:]
            spelled = b"".join([pieces[code] for code in b]) == word.encode()
            known[word] = (array("i", encode(word)).tobytes(), array("i", b).tobytes()) if spelled else None


@cache
def _encoder(byte_model: str, piece_model: bytes) -> PairEncoder:
    """One encoder for all tasks of a worker."""
    return PairEncoder(byte_model, piece_model)


def merge(
    a_ends: np.ndarray, b_ends: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of many stretches, merged in lockstep.

    ``a_ends`` and ``b_ends`` are the byte ends of all tokens, stretch after
    stretch; ``a_stops`` and ``b_stops`` tell where each stretch's tokens stop.
    Every stretch has tokens and the same bytes in both.  Returns the A and B
    positions of all links, and those of the last tokens of all groups.
    """
    a, b = np.append(0, a_stops[:-1]), np.append(0, b_stops[:-1])
    stops = a_stops
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        ahead = a_ends[a] - b_ends[b]
        cut = ahead == 0
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (ahead <= 0), b + (ahead >= 0)
        open_ = a < stops
        if not open_.all():
            a, b, stops = a[open_], b[open_], stops[open_]
    return tuple(np.concatenate(part) if part else np.zeros(0, np.int64) for part in (links_a, links_b, cuts_a, cuts_b))


def _texts_of_groups(
    a_ids: np.ndarray, b_ids: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, starts: np.ndarray, names: list[bytes]
) -> list[bytes]:
    """``a1,a2|b1;a3|b2`` for each document; ``starts`` are places among all tokens.

    ``names`` holds every id followed by a comma, then by a bar, then by a semicolon.
    """
    size = len(names) // 3
    a_cut, b_cut = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_cut[cuts_a] = b_cut[cuts_b] = 1
    # A token follows all tokens of earlier groups, and a B token also its group's A tokens.
    b_before = np.append(0, np.sort(cuts_b) + 1)[np.cumsum(a_cut) - a_cut]
    a_before = np.append(np.sort(cuts_a) + 1, 0)[np.cumsum(b_cut) - b_cut]
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    out[np.arange(len(a_ids)) + b_before] = a_ids + size * a_cut
    out[np.arange(len(b_ids)) + a_before] = b_ids + 2 * size * b_cut
    parts = list(map(names.__getitem__, out.tolist()))
    return [b"".join(parts[start:stop])[:-1] for start, stop in zip(starts[:-1], starts[1:], strict=True)]


class _Aligner:
    """Aligns batches of documents and collects their links into blocks."""

    def __init__(self, encoder: PairEncoder):
        self.encoder = encoder
        self.b_size = len(encoder.pieces)
        ids = range(max(self.b_size, len(encoder.a_lengths)))
        self.names = [b"%d%s" % (code, mark) for mark in (b",", b"|", b";") for code in ids]
        self.clear()

    def clear(self) -> None:
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        coded = self.encoder.encode(texts)
        stretches = [part for parts in coded for part in parts]
        count = len(texts)
        if not stretches:
            self.rows += [(doc, 0, 0, 0, 0, "", 0) for doc in doc_ids]
            return
        a_ids, b_ids = (np.concatenate([part[side] for part in stretches]).astype(np.int64) for side in (0, 1))
        a_stops, b_stops = (np.cumsum([len(part[side]) for part in stretches]) for side in (0, 1))
        links_a, links_b, cuts_a, cuts_b = merge(
            np.cumsum(self.encoder.a_lengths[a_ids]), np.cumsum(self.encoder.b_lengths[b_ids]), a_stops, b_stops
        )
        n_a, n_b = (np.array([sum(len(part[side]) for part in parts) for parts in coded]) for side in (0, 1))
        doc_of = np.repeat(np.arange(count), n_a)
        link_doc = doc_of[links_a]
        n_links = np.bincount(link_doc, minlength=count)
        n_groups = np.bincount(doc_of[cuts_a], minlength=count)
        starts = np.append(0, np.cumsum(n_a + n_b))
        texts_of = _texts_of_groups(a_ids, b_ids, cuts_a, cuts_b, starts, self.names)
        width = len(self.encoder.a_lengths) * self.b_size
        linked, times = np.unique(link_doc * width + a_ids[links_a] * self.b_size + b_ids[links_b], return_counts=True)
        distinct = np.bincount(linked // width, minlength=count)
        self.pairs.append(linked % width)
        self.times.append(times.astype("<i4"))
        self.held += len(linked)
        shas = [hashlib.sha256(text).hexdigest() if text else "" for text in texts_of]
        columns = (column.tolist() for column in (n_a, n_b, n_groups, n_links))
        self.rows += zip(doc_ids, *columns, shas, distinct.tolist(), strict=True)

    def block(self, number: int) -> pa.RecordBatch:
        """All that was added, as one row."""
        pairs = np.concatenate([np.zeros(0, np.int64), *self.pairs])
        distinct, places, documents = np.unique(pairs, return_inverse=True, return_counts=True)
        # Places rise within a document; their steps are small and compress well.
        places = np.diff(places, prepend=0).astype("<i4")
        times = np.concatenate([np.zeros(0, "<i4"), *self.times])
        row = [number, *map(list, zip(*self.rows, strict=True)), places.tobytes(), times.tobytes(), distinct, documents]
        self.clear()
        return pa.RecordBatch.from_arrays([pa.array([value], t) for value, t in zip(row, _TYPES, strict=True)], _NAMES)


_NAMES = [column.split()[0] for column in _BLOCK.split(", ")]
_TYPES = [
    {
        "long": pa.int64(),
        "binary": pa.binary(),
        "array<long>": pa.list_(pa.int64()),
        "array<int>": pa.list_(pa.int32()),
        "array<string>": pa.list_(pa.string()),
    }[column.split()[1]]
    for column in _BLOCK.split(", ")
]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks whose pairs came back with their corpus-wide counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            part = {name: batch.column(name)[row] for name in batch.schema.names}
            length = np.array(part["n_distinct"].as_py(), np.int64)
            answered = part["counted"].values
            count = best = np.zeros(0, np.int64)
            if answered is not None and len(answered):
                order = np.argsort(answered.field("pair").to_numpy())
                count = answered.field("total").to_numpy()[order]
                best = answered.field("best").to_numpy(zero_copy_only=False)[order]
            places = np.cumsum(np.frombuffer(part["places"].as_py(), "<i4"))
            times = np.frombuffer(part["times"].as_py(), "<i4").astype(np.int64)
            at = np.append(0, np.cumsum(length))
            sums = [np.append(0, np.cumsum(times * of[places]))[at] for of in (best, count)]
            n_best, count_sum = (np.diff(total) for total in sums)
            columns = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
            names = [column.split()[0] for column in _RESULT.split(", ")]
            arrays = [columns[name] if name in columns else part[name].values for name in names]
            yield pa.RecordBatch.from_arrays(arrays, names)


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``byte_tokenizer`` is the path of a byte-level BPE file (A), and
    ``piece_tokenizer`` that of a sentencepiece model (B).  Both encode a space
    and the text; names of special tokens in it are plain text.

    One row per document: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``,
    of groups between shared ends ``n_groups`` and of overlapping token pairs
    ``n_links``; ``n_best``, the links whose pair of ids is linked in as many
    documents as any pair of that A id; ``count_sum``, that number of documents
    summed over the links; and ``groups_sha256``, a digest of
    ``a1,a2|b1;a3|b2``, the ids of all groups in order.

    Null and empty texts, and texts that B can't spell, have no tokens: zeros and
    an empty digest.  Repeated and null ids are documents of their own.  Only
    ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(_encoder(*models.value))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                gc.disable()  # millions of short-lived words and no cycles: scanning them takes a fifth of the time
                aligner.add(part.column(0).to_pylist(), part.column(1).to_pylist())
                gc.enable()
                if aligner.held >= BLOCK_LINKS:
                    yield aligner.block(number)
                    number += 1
        if aligner.rows:
            yield aligner.block(number)

    folder = fresh_dir(spark, "alignment")
    docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(blocks, _BLOCK).write.parquet(folder)
    stored = spark.read.parquet(folder)
    listed = stored.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    listed = listed.select("block", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    b_size = _encoder(*models.value).b_lengths.size
    totals = listed.groupBy("pair").agg(F.sum("documents").alias("total"))
    totals = totals.withColumn("a", F.expr(f"pair div {b_size}"))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    judged = totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    counted = (
        listed.select("block", "pair").join(judged, "pair").groupBy("block")
        .agg(F.collect_list(F.struct("pair", "total", "best")).alias("counted"))
    )
    return stored.drop("pairs", "documents").join(counted, "block", "left").mapInArrow(_finish, _RESULT)
