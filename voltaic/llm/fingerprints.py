"""Bottom-k sketches of documents.

A text's fingerprint is the ``SKETCH`` least hashes of its five-word shingles.
Sketches of parts merge into the sketch of the whole, and two sketches estimate
how much their texts resemble or contain each other and how many distinct
shingles they have.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH = 128


def sketch(text: Column, words: int = 5, size: int = SKETCH) -> Column:
    """Ascending array of the least shingle hashes.

    Words are separated by ASCII white space.  A text with fewer words is one
    shingle; one without words, or null, has an empty sketch.
    """
    parts = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(parts, lambda word: F.xxhash64(word))

    def least(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (words - 1), F.lit(1)))
        rest = lambda at: [F.get(hashes, at + step) for step in range(1, words)]
        shingles = F.transform(starts, lambda word, at: F.xxhash64(word, *rest(at)))
        return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)

    # As a lambda's variable, the word hashes are computed once per text.
    return F.transform(F.array(hashes), least)[0]


def merge(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(sketches: DataFrame, group: str, column: str = "sketch", size: int = SKETCH) -> DataFrame:
    """Sketch of each group's parts together: ``group`` and ``column``.

    Each task passes on no more than ``size`` hashes of a group.  Groups whose
    sketches are all empty have no row.
    """
    hashes = sketches.select(group, F.explode(column).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(group).orderBy("hash"))
    least = hashes.withColumn("place", place).where(F.col("place") <= size)
    return least.groupBy(group).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; two empty sketches give 1."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def containment(a: Column, b: Column, size: int = SKETCH) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has; an empty ``a`` gives 1.

    Compared are the hashes up to the least bound of the full sketches.  The result
    is null if ``a`` has none there, as a short text may against a long one.
    """
    bound = lambda s: F.when(F.size(s) >= size, F.array_max(s)).otherwise(F.lit(2**63 - 1))
    limit = F.least(bound(a), bound(b))
    own = F.size(F.filter(a, lambda h: h <= limit))
    common = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= limit))
    return F.when(F.size(a) == 0, F.lit(1.0)).when(own > 0, common / own)


def distinct_shingles(a: Column, size: int = SKETCH) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.array_max(a) + F.lit(float(2**63))) / F.lit(float(2**64))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
