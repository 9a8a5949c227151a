"""Near-duplicate documents by SimHash fingerprints and vantage points.

Fingerprints that differ in few bits are found by their Hamming distances to
vantage points: by the triangle inequality, two fingerprints within a radius
have distances to any point that differ by no more than it.  Over all 64 bits
these bounds prune little, as nearly all distances lie close to 32.  So
fingerprints are partitioned by their distances over slices of the bits: of
``SLICES`` slices, at least one differs in no more than ``bits // SLICES`` bits,
and its radius is that small.  A shard holds the fingerprints with the same
distances to a slice's points; where the radius isn't 0, fingerprints are also
sent to the shards that their bounds overlap.  Within a shard, whole
fingerprints are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.exact import whole_row
from voltaic.session import fresh_dir

SLICES = 5
#: Fingerprints that are compared with each other in one task.
SHARD = 20_000


def _fingerprint(text: str | None, words: int) -> int:
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    whole = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    spans = zip(starts[: len(last)].tolist(), last.tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are separated by ASCII white space and A to Z lower-cased.  Repeated
    shingles count each time; a text with fewer words is one shingle, and one
    without words, or null, gives 0.
    """
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([_fingerprint(text, words) for text in texts], np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")(text)


def _points(width: int) -> np.ndarray:
    """Vantage points of a slice: half of the bits set, in patterns that differ."""
    bits = np.arange(width)
    masks = [(bits >> k) & 1 for k in range(int(width - 1).bit_length())]
    spread = [(bits * 7 % width) < width // 2, (bits * 5 % width) < width // 3, bits < width // 4, bits == width // 2]
    rows = np.array([np.zeros(width, int), *masks, *spread])
    return (rows.astype(np.uint64) << bits.astype(np.uint64)).sum(1, dtype=np.uint64)


def _shards(prints: np.ndarray, bits: int, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and shard number of every shard that a fingerprint is sent to."""
    bounds = np.linspace(0, 64, slices + 1).astype(int)
    radius = bits // slices
    rows, keys = [], []
    for part, (low, high) in enumerate(itertools.pairwise(bounds)):
        width = int(high - low)
        cut = (prints >> np.uint64(low)) & np.uint64(2**width - 1)
        points = _points(width) if radius == 0 else _points(width)[:3]
        far = np.stack([np.bitwise_count(cut ^ point) for point in points]).astype(np.int64)
        for shift in itertools.product(range(radius + 1), repeat=len(points)):
            # Rings overlap upwards: of two distances within the radius, the
            # lesser reaches the greater one's ring.
            key = np.full(len(prints), part, np.int64)
            for ring, step in zip(far, shift, strict=True):
                key = key * 67 + ring + step
            rows.append(np.arange(len(prints)))
            keys.append(key)
    return np.concatenate(rows), np.concatenate(keys)


def _link(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, one that it is connected with inside the shard.

    Everything near a vantage fingerprint joins its group, so a dense group
    gives one link per member and not one per pair.
    """
    root = np.arange(len(prints))
    for at in range(len(prints) - 1):
        near = at + 1 + np.flatnonzero(np.bitwise_count(prints[at + 1 :] ^ prints[at]) <= bits)
        if len(near):
            roots = np.unique(np.append(root[near], root[at]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return root


def near_links(prints: DataFrame, bits: int = 4, slices: int = SLICES) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``fingerprint`` values
    within ``bits`` differing bits, directly or through others of their shard.

    A shard with more than ``SHARD`` fingerprints is dealt out to tasks in
    pairs of blocks, so that every pair still meets once.
    """
    def shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            rows, keys = _shards(values.view(np.uint64), bits, slices)
            yield pd.DataFrame({"shard": keys, "fingerprint": values[rows]})

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, held = None, []

        def links() -> pd.DataFrame:
            values = np.unique(np.concatenate(held))
            root = _link(values.view(np.uint64), bits)
            linked = root != np.arange(len(values))
            return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

        for frame in frames:
            names = list(zip(frame["shard"], frame["tile"], strict=True))
            values = frame["fingerprint"].to_numpy()
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            found = []
            for start, stop in itertools.pairwise(cuts):
                if start == stop:
                    continue
                if names[start] != open_key:
                    if sum(map(len, held)) > 1:
                        found.append(links())
                    open_key, held = names[start], []
                held.append(values[start:stop])
            if found:
                yield pd.concat(found)
        if sum(map(len, held)) > 1:
            yield links()

    sent = prints.select("fingerprint").mapInPandas(shard, "shard long, fingerprint long")
    sizes = sent.groupBy("shard").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") * 2 / SHARD).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (
        sent.join(sizes.select("shard", F.when(blocks > 2, blocks).otherwise(1).alias("blocks")), "shard")
        .withColumn("own", own)
        .withColumn("other", other)
        .select("shard", "fingerprint", (F.least("own", "other") * 65536 + F.greatest("own", "other")).alias("tile"))
    )
    near = tiles.repartition("shard", "tile").sortWithinPartitions("shard", "tile")
    return near.mapInPandas(connect, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components: ``node`` and the least node it is connected with.

    Large-star and small-star steps alternate until no link changes.  Every
    step is one aggregation and one join, and its links are checkpointed.
    """
    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        keep = F.col("b") > F.col("a") if larger else F.lit(True)
        moved = both.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, before = current.checkpoint(), None
    while True:
        current = star(star(current, larger=True), larger=False).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = state


def near_duplicates(docs: DataFrame, bits: int = 4, words: int = 4, slices: int = SLICES) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``bits`` bits or
    fewer; ``component_id`` is the least id reachable over links, the document's
    own included.  Documents without words have fingerprint 0 and are linked
    like any other.  Rows with null ids link others but give no
    ``component_id`` unless a group has an id.  Only ``doc_id`` and ``text``
    are read; an empty table gives an empty result.
    """
    return _grouped(docs, bits, words, slices).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, bits: int, words: int, slices: int = SLICES) -> DataFrame:
    """:func:`near_duplicates` and whether a row is the one of its group that stays;
    rows that share id and fingerprint are alike in this."""
    rows = docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    nodes = components(near_links(prints, bits, slices)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(nodes, "fingerprint", "left").withColumn("least", F.coalesce("least", "fingerprint"))
    # Ids come before null ones.
    first = F.min(F.struct(F.isnull("least_id"), F.col("least_id").alias("id"), F.col("fingerprint").alias("print")))
    groups = placed.groupBy("least").agg(first.alias("first"))
    classes = placed.select("fingerprint", "least").join(groups, "least").select("fingerprint", "first")
    stays = F.col("doc_id").eqNullSafe(F.col("first.id")) & (F.col("fingerprint") == F.col("first.print"))
    return rows.join(classes, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.id").alias("component_id"), stays.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, bits: int = 4, words: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the least id,
    in its own columns.  A row without an id stays only if its group has none."""
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near")
    _grouped(docs, bits, words).groupBy("doc_id", "fingerprint", "kept").count().write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    ids = rows.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.sum("count").alias("n"))
    ids.where("not kept or n > 1").write.parquet(f"{folder}/ids")
    # An id tells its row, unless it repeats; then the fingerprint does, too.
    marked = spark.read.parquet(f"{folder}/ids")
    same = F.col("d.doc_id").eqNullSafe(F.col("x.doc_id"))
    single = docs.alias("d").join(marked.alias("x"), same, "left_anti")
    tied = docs.alias("d").join(marked.where("kept").alias("x"), same, "left_semi").select(whole_row(docs))
    tied = tied.withColumn("fingerprint", simhash(F.col("row.text"), words))
    same = F.col("t.row.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("t.fingerprint") == F.col("k.fingerprint"))
    staying = tied.alias("t").join(rows.where("kept").alias("k"), same, "left_semi")
    one = staying.groupBy("row.doc_id", "fingerprint").agg(F.first("row").alias("row"))
    return single.unionByName(one.select("row.*"))
