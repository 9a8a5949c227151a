"""Removal of long byte strings that occur more than once in a corpus.

1. Every window of ``length`` bytes has an anchor: the short string in it with
   the least hash.  Equal windows have equal anchors, at the same place.  The
   windows of a document that share an anchor form a segment, about one for every
   85 bytes, and only segments whose anchor occurs again are looked at further.
2. Segments that occur again as a whole are repeated throughout.  One of each kind
   is compared with the others of its anchor.
3. For that, an enhanced suffix array of the segments' bytes is scanned with a
   stack for its tree of common-prefix intervals.  An interval whose suffixes
   follow different bytes can't be extended to the left: it is a maximal repeat,
   with all of its occurrences.

Anchors with more than ``SEGMENTS`` kinds of segments don't go into one suffix
array.  Their windows are named by hash instead and counted by name, which gives
the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import fresh_dir, store

_GRAM = 32
SEGMENTS = 2000
_ARRAY_BYTES = 1_000_000
_SEGMENT = "anchor long, segment long, doc_id long, text_hash long, start int, stop int"
_SPAN = "doc_id long, text_hash long, start int, stop int"
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position."""
    names, width = _BYTES[data], 1
    while width < length:
        step = min(width, length - width)
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * width)
        names = names[:-step] * factor + names[step:]
        width += step
    return names ^ (names >> np.uint64(32))


def _segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window of each segment."""
    hashes = _names(data, _GRAM) * np.uint64(0xD6E8FEB86659FD93)
    # Of equal hashes, the last place is the least.
    low = np.uint64(2**32 - 1)
    least, width, windows = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64)), 1, length - _GRAM + 1
    while width < windows:
        step = min(width, windows - width)
        least = np.minimum(least[step:], least[:-step])
        width += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], len(least)) - 1
    return hashes[(low - (least[first] & low)).astype(np.int64)], first, last


def maximal_repeats(parts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all positions of every maximal repeat of ``length`` bytes or more.

    Positions count the parts' bytes one after another, with one place between two
    parts.  Repeats don't cross parts; a part's start counts as a byte of its own.
    """
    joined = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 0
    left = np.repeat(ends, sizes + 1) - np.arange(len(joined))
    # Ranks of ever longer prefixes, from seven bytes on, until no part is longer.
    padded, keys = np.concatenate((joined, np.zeros(6, np.int64))), np.zeros(len(joined), np.int64)
    for place in range(7):
        keys = keys * 257 + padded[place : place + len(joined)]
    ranks, width = [], 7
    while not ranks or width <= sizes.max():
        ranks.append(np.unique(keys, return_inverse=True)[1])
        keys = ranks[-1] * (len(joined) + 1)
        keys[:-width] += ranks[-1][width:] + 1
        width *= 2
    # No repeat starts where less than ``length`` is left of a part.
    suffixes = np.flatnonzero(left >= length)
    suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
    # Common prefixes of neighbours, by the widths at which they still agree.
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < len(joined)
        same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        for side in (a, b, common):
            side[same] += 7 << level
    for _ in range(6):
        inside = np.maximum(a, b) < len(joined)
        same = inside & (joined[np.where(inside, a, 0)] == joined[np.where(inside, b, 0)])
        for side in (a, b, common):
            side[same] += 1
        a[~same] = len(joined)
    common = np.minimum(common, np.minimum(left[suffixes[:-1]], left[suffixes[1:]]))
    before = joined[suffixes - 1]
    before[suffixes == 0] = 0
    changes = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 0))))

    stack: list[tuple[int, int]] = []  # common length and first suffix of the open intervals
    long = np.flatnonzero(common >= length)
    previous = -2
    for at, size in zip([*long.tolist(), len(joined) + 1], [*common[long].tolist(), 0], strict=True):
        low = at
        if at != previous + 1:
            size_now, stop = 0, previous + 1
        else:
            size_now, stop = size, at
        while stack and stack[-1][0] > size_now:
            shared, low = stack.pop()
            if changes[stop] > changes[low]:
                yield shared, suffixes[low : stop + 1]
        if at != previous + 1:
            low = at
        if size and (not stack or stack[-1][0] < size):
            stack.append((size, low))
        previous = at


def _covered(parts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Part, start and stop of every run of repeated bytes.

    Only the stretch from a part's first to its last window with a name that
    occurs again goes into the suffix array.
    """
    joined, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(part) for part in parts])
    if len(joined) < length:
        return
    # One pass over all parts; windows that reach into the next part don't count.
    windows = np.arange(len(joined) - length + 1)
    owner = np.searchsorted(ends, windows, "right")
    windows = windows[windows + length <= ends[owner]]
    _, at, counts = np.unique(_names(joined, length)[windows], return_inverse=True, return_counts=True)
    again = windows[counts[at] > 1]
    hit, first, times = np.unique(owner[again], return_index=True, return_counts=True)
    start = np.array([ends[part] - len(parts[part]) for part in hit], np.int64)
    low, high = again[first] - start, again[first + times - 1] - start + length
    cut = list(zip(hit.tolist(), low.tolist(), high.tolist(), strict=True))
    for place, low, high in _runs([parts[part][low:high] for part, low, high in cut], length):
        yield cut[place][0], cut[place][1] + low, cut[place][1] + high


def _runs(parts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """As :func:`_covered`, from the maximal repeats of whole parts."""
    if not parts:
        return
    starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
    reach = np.zeros(starts[-1] + 1, np.int64)
    for size, positions in maximal_repeats(parts, length):
        reach[positions] = np.maximum(reach[positions], positions + size)
    found = np.flatnonzero(reach)
    if not len(found):
        return
    until = np.maximum.accumulate(reach[found])
    new = np.flatnonzero(np.concatenate(([True], found[1:] > until[:-1])))
    for low, high in zip(found[new], until[np.append(new[1:], len(found)) - 1], strict=True):
        part = int(np.searchsorted(starts, low, "right")) - 1
        yield part, int(low - starts[part]), int(high - starts[part])


def _rows(columns: list, schema: str) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32()}
    arrays = [pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _text(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _recurring(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Rows whose ``key`` another row has too.

    These keys are stored in ``folder`` first.  Counted in the query that joins them,
    they would tie all rows of a key to one task; so Spark can split a frequent key.
    """
    again = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    return rows.join(store(again, folder), key, "left_semi")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Spans (``doc_id``, ``text_hash``, ``start``, ``stop``) that together cover
    every byte of a ``length``-byte string that starts anywhere else too.

    Spans may overlap.  ``text_hash`` tells rows apart that share an id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data = text.encode()
                if len(data) < length:
                    continue
                anchors, first, last = _segments(np.frombuffer(data, np.uint8), length)
                spans = zip(first.tolist(), (last + length).tolist(), strict=True)
                names = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans]
                found.append((anchors, names, doc_id, text_hash, first, last + length))
            if found:
                anchors, names, ids, hashes, first, stops = zip(*found, strict=True)
                sizes = [len(part) for part in first]
                owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                ids, hashes = (pa.array(values, pa.int64()).take(owner) for values in (ids, hashes))
                segments = np.concatenate([np.array(part, np.uint64) for part in names]).view(np.int64)
                places = [np.concatenate(part).astype("i4") for part in (first, stops)]
                yield _rows([np.concatenate(anchors).view(np.int64), segments, ids, hashes, *places], _SEGMENT)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, anchor = 0, None

        def spans() -> pa.RecordBatch:
            found = [
                (held[part][2], held[part][3], held[part][4] + low, held[part][4] + high)
                for part, low, high in _covered([row[1] for row in held], length)
                if held[part][5] == 1
            ]
            return _rows(list(zip(*found, strict=True)) or [[]] * 4, _SPAN)

        for batch in frames:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[0] != anchor and size > _ARRAY_BYTES:
                    yield spans()
                    held, size = [], 0
                anchor = row[0]
                held.append(row)
                size += len(row[1])
        if held:
            yield spans()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part, doc_id, text_hash, start, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names = _names(np.frombuffer(part, np.uint8), length)
                starts = np.arange(start, start + len(names))
                ids = [pa.array([value] * len(names), pa.int64()) for value in (doc_id, text_hash)]
                yield _rows([names.view(np.int64), *ids, starts, starts + length], f"name long, {_SPAN}")

    folder = fresh_dir(docs.sparkSession, "repeats")
    texts = _text(docs)
    segments = texts.mapInArrow(cut, _SEGMENT)
    shared = store(_recurring(segments, "anchor", f"{folder}/anchors"), f"{folder}/shared")

    one = F.min(F.struct("doc_id", "text_hash", "start", "stop")).alias("one")
    kinds = store(shared.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("n"), one), f"{folder}/kinds")
    whole = shared.join(kinds.where("n > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi")
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    # Nothing is left to find where every kind occurs again as a whole.
    open_kinds = kinds.join(mixed.where("kinds > 1 and least = 1"), "anchor").select("anchor", "one.*", "n", "kinds")
    o, t = open_kinds.alias("o"), texts.alias("t")
    same = F.col("o.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("o.text_hash") == F.col("t.text_hash"))
    content = F.substring(F.encode("t.text", "utf-8"), F.col("start") + 1, F.col("stop") - F.col("start"))
    parts = (
        t.join(o, same)
        .select("anchor", content.alias("part"), "o.doc_id", "o.text_hash", "start", "n", "kinds")
        .dropDuplicates(["anchor", "doc_id", "text_hash", "start"])
    )
    parts = store(parts, f"{folder}/parts")
    few = parts.where(F.col("kinds") <= SEGMENTS).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
    partly = few.mapInArrow(compare, _SPAN)
    named = parts.where(F.col("kinds") > SEGMENTS).drop("kinds").mapInArrow(name, f"name long, {_SPAN}")
    many = _recurring(named, "name", f"{folder}/names")
    columns = ["doc_id", "text_hash", "start", "stop"]
    return store(whole.select(columns).unionByName(partly).unionByName(many.select(columns)), f"{folder}/spans")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document without the bytes that :func:`repeated_spans` covers.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed), ``kept_sha256`` and ``kept``, the remaining bytes.  Null text counts
    as empty.  Copies of a text of ``length`` bytes or more lose all of it, the
    first one too.  Rows that share id and text are copies like any other.  Only
    ``doc_id`` and ``text`` are read.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                doc_id, text, spans = (column[row].as_py() for column in batch.columns)
                data, kept, at, runs, stop = text.encode(), [], 0, 0, -1
                for span in sorted((span["start"], span["stop"]) for span in spans or ()):
                    if span[0] > stop:
                        runs += 1
                        kept.append(data[at : span[0]])
                    stop = at = max(stop, span[1])
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types, strict=True)], names)

    spans = repeated_spans(docs, length).groupBy("doc_id", "text_hash")
    listed = spans.agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    t, s = _text(docs).alias("t"), listed.alias("s")
    same = F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("t.text_hash") == F.col("s.text_hash"))
    return t.join(s, same, "left").select("t.doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
