"""Find all documents whose word shingles overlap, with a token-group matrix.

Similar documents are put into groups, and a matrix holds which shingles occur
in a group at all.  A document can only resemble a member of a group if enough
of its shingles are in the group's union, so just the groups that pass this bound
are opened and compared member by member.

Shingles are ordered from rare to common.  Documents as similar as asked for
share several of their first shingles in this order, so the matrix needs only those.
Groups come about in two steps: every document is compared with the most typical
one of those it shares first shingles with, and what is linked forms groups.  All
members of a group are connected, so one link to it is enough, and a family of
near copies is never compared pair by pair.

Sets are compared by 64-bit hashes of their shingles; two different shingles of
one pair of documents share a hash with a chance of about 1 in 10^11 at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.simhash import components
from voltaic.session import fresh_dir

#: Buckets in which shingles are counted to order them by rarity.
BUCKETS = 1 << 20
_SLICE = 1 << 12
#: First shingles that similar sets share at least, if they have so many.  One
#: more shingle of each set is listed for one more that has to be shared.
SHARED = 8
#: Members of a group, and documents compared with it in one go.
MEMBERS, QUERIES = 128, 512
#: Places of sets in groups that are sent to all tasks at most: about 20 MB.
SENT_ROWS = 200_000
_SEEN_SETS = 400_000
#: Ratio between the classes of set sizes.
_SIZE_STEP = 1.05


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose bits depend on all bits of the given ones."""
    values = (values + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _odd(count: int, seed: int) -> np.ndarray:
    return _mixed(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Shingler:
    """Sets of word shingles as sorted distinct 64-bit hashes."""

    def __init__(self, words: int):
        self._words = words
        self._of_byte, self._of_word = _mixed(np.arange(256, dtype=np.uint64)), _odd(words, 2)
        self._of_place = _odd(1000, 1)

    def shingles(self, text: str | None) -> np.ndarray:
        """Shingles of the text's words, A to Z lower-cased; a text with fewer words is one shingle."""
        data = np.frombuffer((text or "").encode().lower(), np.uint8)
        inside = ~_SPACE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        if not len(lengths):
            return np.zeros(0, np.uint64)
        if lengths.max() > len(self._of_place):
            self._of_place = _odd(int(lengths.max()) * 2, 1)
        starts = np.cumsum(lengths) - lengths
        place = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
        hashes = _mixed(np.add.reduceat(self._of_byte[data[inside]] * self._of_place[place], starts))
        size = min(self._words, len(hashes))
        count = len(hashes) - size + 1
        out = sum(hashes[at : at + count] * self._of_word[at] for at in range(size))
        out = np.sort(_mixed(out + np.uint64(size)))
        return out[np.append(True, out[1:] != out[:-1])]


def _counts(
    frame: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], buckets: int
) -> np.ndarray:
    """How many of the hashes of all rows fall into each of ``buckets`` buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "<i8")
        for values in hashes(batches):
            np.add.at(total, (values % np.uint64(buckets)).astype(np.int64), 1)
        yield slices(total.reshape(-1, _SLICE), range(buckets // _SLICE))

    def slices(rows: np.ndarray, places) -> pa.RecordBatch:
        held = [(place, row.tobytes()) for place, row in zip(places, rows, strict=True) if row.any()]
        places, rows = zip(*held, strict=True) if held else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(places, "int32"), pa.array(rows, "binary")], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total[place] = total.get(place, 0) + np.frombuffer(counts, "<i8")
        if total:
            yield slices(np.stack(list(total.values())), total)

    schema = "slice int, counts binary"
    out = np.zeros((buckets // _SLICE, _SLICE), np.int64)
    for row in frame.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], "<i8")
    return out.ravel()


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares with any set as similar as ``percent``."""
    return -(-size * percent // 100)


def _described(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """``doc_id``, ``size`` and ``digest`` of every shingle set, and its ``first`` shingles.

    A shingle is written with its rarity before its hash, so that sorting puts rare ones first.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        shingler = Shingler(words)
        return (shingler.shingles(text) for batch in batches for text in batch.column(0).to_pylist())

    counts = _counts(docs.select("text"), hashes, buckets)
    rarity = docs.sparkSession.sparkContext.broadcast(np.minimum(4 * np.log2(counts + 1), 127).astype(np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, digests, first = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingler.shingles(text)
                size = len(found)
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if size else None)
                rank = rarity.value[(found % np.uint64(buckets)).astype(np.int64)].astype(np.uint64)
                found = (rank << np.uint64(56)) | (found >> np.uint64(8))
                least = _least_shared(size, percent)
                length = size - least + min(SHARED, least)
                if length < size:
                    found = np.partition(found, length)[:length]
                first.append(np.sort(found).view(np.int64))
            columns = [batch.column("doc_id"), pa.array(sizes, "int64"), pa.array(digests, "binary"), pa.array(first)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "digest", "first"])

    schema = "doc_id long, size long, digest binary, first array<long>"
    return docs.mapInArrow(describe, schema)


def _sets(docs: DataFrame, nodes: DataFrame, words: int, buckets: int) -> DataFrame:
    """``node``, ``size`` and ``shingles`` of the sets of ``nodes``.

    Texts are read again rather than kept; a bucket table of the digests tells
    most that aren't asked for.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)[::2] for batch in batches)

    wanted = docs.sparkSession.sparkContext.broadcast(_counts(nodes.select("digest"), own, buckets) > 0)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(words), set()
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                found = shingler.shingles(text).tobytes()
                digest = xxhash.xxh3_128_digest(found)
                bucket = int.from_bytes(digest[:8], "little") % buckets
                if found and wanted.value[bucket] and digest not in seen:
                    seen.add(digest)
                    rows.append((digest, found))
            if len(seen) > _SEEN_SETS:
                seen.clear()
            columns = [pa.array(column, "binary") for column in zip(*rows, strict=True)] if rows else [pa.array([], "binary")] * 2
            yield pa.RecordBatch.from_arrays(columns, ["digest", "shingles"])

    found = docs.select("text").mapInArrow(build, "digest binary, shingles binary")
    asked = found.join(nodes.select("digest", "node"), "digest")
    # Grouped by digest, too, as the join has dealt sets out by it.
    return asked.groupBy("digest", "node").agg(F.first("shingles").alias("shingles")).drop("digest")


def _opened(members: DataFrame, queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One link (``a``, ``b``) of each query to its group, if it has any.

    ``members`` and ``queries`` hold ``group`` and ``node``; a group's members fit in a task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, union = None, [], None
        for batch in batches:
            links = []
            for key, asks, node, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != group:
                    group, held, union = key, [], None
                shingles = np.frombuffer(data, np.uint64)
                if not asks:
                    held.append((node, shingles))
                    continue
                if union is None:
                    # The shingles of all members, each with the members that have it.
                    sizes = np.array([len(own) for _, own in held])
                    union = np.concatenate([own for _, own in held])
                    order = np.argsort(union, kind="stable")
                    union, owner = union[order], np.repeat(np.arange(len(held)), sizes)[order]
                start, stop = np.searchsorted(union, shingles), np.searchsorted(union, shingles, "right")
                least = np.maximum(_least_shared(np.maximum(sizes, len(shingles)), percent), 1).min()
                if np.count_nonzero(stop > start) < least:
                    continue
                times = stop - start
                places = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
                shared = np.bincount(owner[places], minlength=len(held))
                near = np.flatnonzero(100 * shared >= percent * (sizes + len(shingles) - shared))
                if len(near):
                    links.append((node, held[near[0]][0]))
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, "int64"), pa.array(b, "int64")], ["a", "b"])

    # A group with many queries is opened in several tasks.
    parts = queries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("parts"))
    asked = queries.join(parts, "group").select(
        "group", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), F.lit(True).alias("asks"), "node"
    )
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    held = members.join(parts, "group").select("group", part, F.lit(False).alias("asks"), "node")
    rows = held.unionByName(asked)
    if rows.count() <= SENT_ROWS:  # then the sets, which are much larger, stay in place
        rows = F.broadcast(rows)
    rows = sets.join(rows, "node")
    key = F.concat_ws(":", "group", "part").alias("key")
    rows = rows.select(key, "asks", "node", "shingles").repartition("key").sortWithinPartitions("key", "asks")
    return rows.mapInArrow(compare, "a long, b long")


def _first_shared(size: str, percent: int) -> Column:
    """How many of its first shingles a set shares with any similar one, at least."""
    return F.expr(f"least({SHARED}, ({size} * {percent} + 99) div 100)")


def _size_class(size: Column, step: float) -> Column:
    return F.floor(F.ln(size) / math.log(step)).cast("int")


def _similar_classes(percent: int, step: float) -> Column:
    """Classes of the sizes that a set similar to one of ``size`` shingles may have."""
    return F.sequence(
        _size_class(F.expr(f"(size * {percent} + 99) div 100"), step), _size_class(F.expr(f"size * 100 div {percent}"), step)
    )


def _of_similar_size(common: DataFrame, percent: int) -> DataFrame:
    """Rows of ``common`` whose ``shingle`` another set of a similar ``size`` may have too.

    Long texts hold some shingle of nearly every other text once a corpus is large, so
    shingles that only recur in much shorter or longer texts don't count.
    """
    step = max(100 / percent, _SIZE_STEP)
    expected = common.select("shingle", F.explode(_similar_classes(percent, step)).alias("own"))
    several = expected.groupBy("shingle", "own").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = common.withColumn("own", _size_class(F.col("size"), step))
    return own.join(several, ["shingle", "own"], "left_semi").drop("own")


def _meetings(marked: DataFrame, percent: int) -> DataFrame:
    """``group`` and ``node`` wherever a document may share its first common shingle with another family's group.

    ``marked`` holds the first shingles of all nodes, with their groups.  The nearer
    two sets are in size, the more they have to share and the earlier they meet.  So
    a shingle stands once for every class of sizes in which a similar set may meet it
    there, and only sets that expect each other's class are joined.
    """
    # What stands before the first shared shingle is lost to the overlap, which has to
    # reach percent / (100 + percent) of both sizes together.
    reaches = lambda left, sizes: left * (100 + percent) >= sizes * percent
    least = F.floor(F.pow(F.lit(_SIZE_STEP), F.col("other")))
    placed = marked.withColumn("own", _size_class(F.col("size"), _SIZE_STEP))
    placed = placed.withColumn("other", F.explode(_similar_classes(percent, _SIZE_STEP)))
    placed = placed.where(reaches(F.col("left"), F.col("size") + least))
    matrix = placed.groupBy("shingle", "group", F.col("own").alias("other"), F.col("other").alias("own")).agg(
        F.first("family").alias("of_family"), F.first("members").alias("of_members"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"), F.max("left").alias("max_left"),
    )
    # Of two families, the documents of the smaller one ask.
    smaller = F.expr("struct(members, family) < struct(of_members as members, of_family as family)")
    sizes = (F.col("size") * 100 >= F.col("min_size") * percent) & (F.col("max_size") * 100 >= F.col("size") * percent)
    bound = reaches(F.least("left", "max_left"), F.col("size") + F.col("min_size"))
    met = placed.drop("group").join(matrix, ["shingle", "own", "other"]).where(smaller & sizes & bound)
    return met.select("group", "node")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``percent`` / 100; ``component_id`` is the
    least id reachable over links, the document's own included.  Words are
    separated by ASCII white space.  A text with fewer words is one shingle; one
    without words, or null, has an empty set and is linked with nothing.

    Repeated ids are documents of their own.  Rows with null ids link others but
    give no ``component_id`` unless their group has an id.  Only ``doc_id`` and
    ``text`` are read.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "similar")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    rows = stored(_described(docs, words, percent, buckets), "rows")
    distinct = rows.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.first("size").alias("size"), F.first("first").alias("first")
    )
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")

    # Who shares enough first shingles with sets of similar size at all.
    listed = nodes.select("node", F.posexplode("first").alias("at", "shingle"))
    repeated = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    found = listed.join(repeated, "shingle")
    left = (F.col("size") - F.col("at")).alias("left")
    common = found.join(nodes.select("node", "size", F.col("first")[0].alias("rarest")), "node")
    common = stored(common.select("shingle", "node", "size", left, "rarest"), "common")
    common = stored(_of_similar_size(common, percent), "similar")
    enough = F.col("n") >= _first_shared("size", percent)
    alike = common.groupBy("node", "size").agg(F.count(F.lit(1)).alias("n")).where(enough).select("node")
    shared = stored(common.join(alike, "node"), "shared")
    alike = nodes.select("node", "digest").join(shared.select("node").distinct(), "node")
    sets = stored(_sets(docs, alike, words, buckets), "sets")

    # Groups: what is linked with the most typical document that it shares first
    # shingles with, the one whose rarest shingle is the most common.
    typical = shared.groupBy("shingle").agg(F.max(F.struct("rarest", "node"))["node"].alias("typical"))
    tried = shared.join(typical, "shingle").where("node != typical").groupBy("node", "typical").agg(F.count(F.lit(1)).alias("n"))
    tried = tried.groupBy("node").agg(F.max(F.struct("n", "typical"))["typical"].alias("group"))
    alone = tried.select("group", F.col("group").alias("node")).distinct()
    links = stored(_opened(alone, tried, sets, percent), "links")
    joined = components(links)
    grouped = shared.select("node").distinct().join(joined, "node", "left")
    grouped = grouped.select("node", F.coalesce("least", "node").alias("family"))
    families = grouped.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / MEMBERS)).cast("int")
    placed = stored(grouped.join(families, "family").withColumn("group", F.concat_ws("-", "family", block)), "groups")

    # The matrix of shingles and groups, for shingles that several families share.
    several = F.min("family") != F.max("family")
    marked = shared.drop("rarest").join(placed, "node")
    open_ = marked.groupBy("shingle").agg(several.alias("several")).where("several").select("shingle")
    marked = stored(marked.join(open_, "shingle"), "marked")
    asked = stored(_meetings(marked, percent).distinct(), "asked")
    more = _opened(placed.select("group", "node"), asked, sets, percent)
    joined = components(links.unionByName(stored(more, "more")))

    classes = nodes.select("digest", "least_id", "node").join(joined, "node", "left")
    classes = classes.withColumn("least", F.coalesce("least", "node"))
    first = classes.groupBy("least").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(first, "least").select("digest", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return rows.join(classes, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), component)
