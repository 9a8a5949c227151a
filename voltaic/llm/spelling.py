"""Group spelling variants: words of a corpus that one edit tells apart.

Each shard of the vocabulary is scanned as a sorted list.  The band of the edit
matrix around its diagonal is filled one row per prefix: words that share a
prefix with the one before, as their longest common prefixes tell, reuse its
rows.  Where no cell of a row is within one edit, the whole range of words with
that prefix is skipped.

An edit lies in one half of a word, so words one edit apart share the other
half.  A shard holds the words with the same characters outside a stretch of
positions.  Stretches of large shards are halved until the shards fit or the
stretch is one character, so no shard grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import fresh_dir

_WORDS = re.compile("[a-zÀ-ÿ]+")
#: Words of a shard beyond which it is divided.
SHARD = 2_000
_HELD_WORDS = 300_000
_SCANNED_WORDS = 10_000


def word_counts(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """How often each ``word`` of the ``text`` column occurs: ``n``.

    Words are runs of Latin letters of at least ``min_length`` code points, with
    A to Z lower-cased.  Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            long = {word: n for word, n in seen.items() if len(word) >= min_length}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), "string"), pa.array(long.values(), "int64")], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes lower-case only A to Z.
                    seen.update(_WORDS.findall(text.as_buffer().to_pybytes().lower().decode()))
                    if len(seen) > _HELD_WORDS:
                        yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _scan(words: list[str], shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of words in one shard that are one edit apart.

    ``words`` are sorted and distinct within each shard; a shard's words stand
    together.  The scan passes over the whole list once for each character.
    """
    count = len(words)
    lengths = np.array([len(word) for word in words])
    width = int(lengths.max())
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    # A column before each word and two after it match no character.
    codes = np.zeros((count, width + 3), np.uint32)
    codes[:, 1 : width + 1][np.arange(width) < lengths[:, None]] = flat
    new_shard = np.append(True, shards[1:] != shards[:-1])
    same = (codes[1:, 1 : width + 2] == codes[:-1, 1 : width + 2]) & (codes[1:, 1 : width + 2] > 0)
    shared = np.append(0, np.logical_and.accumulate(same, axis=1).sum(1))  # with the word before
    shared[new_shard] = -1
    # Each prefix stands for the range of words that share it, at the place of the first.
    first = np.flatnonzero(new_shard)
    sizes = np.diff(np.append(first, count))
    prefix, other = np.repeat(np.arange(len(first)), sizes), np.arange(count)
    # Cells of the edit matrix left of, on and right of the diagonal.
    cells = np.repeat(np.array([[2], [0], [1]], np.int8), count, axis=1)
    left, right = [], []
    for depth in range(width + 1):
        ends = lengths[first[prefix]] == depth
        column = lengths[other] - depth + 1
        hit = np.flatnonzero(ends & (column >= 0) & (column <= 2))
        hit = hit[cells[column[hit], hit] == 1]
        left.append(first[prefix[hit]])
        right.append(other[hit])
        # Longer prefixes take over the cells of the prefix they extend.
        longer = np.flatnonzero((lengths > depth) & (shared <= depth))
        parent = np.searchsorted(first, longer, "right") - 1
        children = np.bincount(parent, minlength=len(first))
        offset = np.append(0, np.cumsum(children))[prefix]
        times = children[prefix]
        pair = np.repeat(np.arange(len(prefix)), times)
        prefix = offset[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        first, other = longer, other[pair]
        low, middle, high = cells[:, pair]
        letter = codes[first[prefix], depth + 1]
        beside = [codes[other, min(depth + step, width + 2)] != letter for step in range(3)]
        low = np.minimum(low + beside[0], middle + 1)
        middle = np.minimum(np.minimum(middle + beside[1], high + 1), low + 1)
        high = np.minimum(high + beside[2], middle + 1)
        cells = np.stack((low, middle, high))
        near = cells.min(0) <= 1
        prefix, other, cells = prefix[near], other[near], cells[:, near]
    return np.concatenate(left), np.concatenate(right)


def _sharded(words: DataFrame) -> DataFrame:
    """Adds ``shard``, what a word has outside its stretch, and ``inside``, the rest.

    ``longer`` is the length of the longer word of a pair, and ``low`` and
    ``high`` bound the stretch of its positions in which the pair may differ.
    """
    after = "length(word) - longer + high"
    shard = F.expr(f"struct(longer, low, high, substr(word, 1, low) as head, substr(word, {after} + 1) as tail)")
    return words.withColumn("shard", shard).withColumn("inside", F.expr(f"substr(word, low + 1, {after} - low)"))


def near_words(words: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """All ordered pairs of distinct words one edit apart: ``word``, ``near`` and
    the near word's ``near_n``.  ``words`` holds each ``word`` once, and its ``n``."""
    spark, folder = words.sparkSession, fresh_dir(words.sparkSession, "spelling")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(rows: pa.Table) -> pa.RecordBatch:
            key = rows["shard"].combine_chunks().dictionary_encode().indices.to_numpy()
            left, right = map(pa.array, _scan(rows["inside"].to_pylist(), key))
            columns = [rows["word"].take(left), rows["word"].take(right), rows["n"].take(right)]
            return pa.table(columns, ["word", "near", "near_n"])

        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) >= _SCANNED_WORDS:
                rows = pa.Table.from_batches(held)
                # The last shard may go on in the next batch.
                open_at = pc.index(rows["shard"], rows["shard"][-1]).as_py()
                if open_at:
                    yield from pairs(rows[:open_at]).to_batches()
                held = rows[open_at:].to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held)).to_batches()

    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    open_ = _sharded(words.select("word", "n", longer, F.lit(0).alias("low")).withColumn("high", F.col("longer")))
    parts = []
    while True:
        # Halve the stretch of every open shard, then see which are still large.
        middle = F.expr("(low + high) div 2")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        open_ = open_.withColumn("half", F.explode(halves)).where("half.low < half.high")
        open_ = _sharded(open_.select("word", "n", "longer", "half.low", "half.high"))
        at = f"{folder}/{len(parts)}"
        open_.write.parquet(at)
        stored = spark.read.parquet(at)
        sizes = stored.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        parts.append(stored.join(sizes.where(f"size <= {shard_size} or shard.high - shard.low = 1"), "shard", "left_semi"))
        large = sizes.where(f"size > {shard_size} and shard.high - shard.low > 1")
        if large.isEmpty():
            break
        open_ = stored.join(large, "shard", "left_semi")
    found = None
    for part in parts:
        rows = part.select(F.to_json("shard").alias("shard"), "inside", "word", "n")
        pairs = rows.repartition("shard").sortWithinPartitions("shard", "inside").mapInArrow(
            scan, "word string, near string, near_n long"
        )
        found = pairs if found is None else found.unionByName(pairs)
    # An edit within a run of one letter is found in both halves that the run lies in.
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Every round follows twice as many steps as the one before.
    """
    current = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = current.join(ahead, "root", "left").checkpoint()
        if moved.where("next is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """What each word of a vocabulary is a spelling variant of.

    ``words`` holds each ``word`` once with its number of occurrences ``n``, as
    :func:`word_counts` gives them; null words and those with fewer than
    ``min_count`` occurrences are left out.  Two words are near if one inserted,
    deleted or replaced code point tells them apart.

    One row per word: ``word``; ``form``, the near word with the most occurrences
    (the first in code-point order of several), if it has at least ``ratio``
    times as many, else null; ``root``, what its forms lead to, the word itself
    if it has none; ``n``; ``n_near``, how many near words it has; and ``form_n``.
    """
    folder = fresh_dir(words.sparkSession, "vocabulary")
    words.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("word", "n").write.parquet(folder)
    words = words.sparkSession.read.parquet(folder)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= F.col("n") * ratio
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where("form is not null"))
    root = F.coalesce("root", "word").alias("root")
    return judged.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
