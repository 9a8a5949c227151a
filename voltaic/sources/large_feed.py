"""One large feed document, parsed by many tasks.

A registry may serve its whole feed as a single JSON object of any size.  Spark
reads such a file in byte ranges, cut where a ``]`` stands.  What a ``]``, a quote
or a comma means depends on everything before it, so each range is scanned first
for what it does to the state of the parser: whether it ends inside a string, and
how the nesting changes for either start.  These summaries, one per range, are
chained to give every range its start.  The ranges then cut the elements of the
``data`` array into pieces of about ``PIECE`` bytes, and each piece is parsed like
a page of its own.  What is left without the elements has to be one valid object.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.session import fresh_dir
from voltaic.sources.feed import OK_STATUS, envelope_rows, parse_documents

PIECE = 1_000_000
#: Text that one task parses, about.
TASK_BYTES = 8_000_000
_KEY = re.compile(rb'("(?:[^"\\]|\\.)*")\s*:\s*[\[{]$', re.DOTALL)
_OPEN = np.isin(np.arange(256), list(b"[{")).astype(np.int64)
_NESTING = _OPEN - np.isin(np.arange(256), list(b"]}"))
_PIECES = "block long, seq long, key string, deep boolean, new boolean, commas long, text string"


class BadFeedError(ValueError):
    """The document is not one JSON object with a ``data`` array."""


def _in_string(data: np.ndarray) -> np.ndarray:
    """Whether each byte follows an odd number of quotes, escaped ones left out."""
    slash = data == ord("\\")
    quote = data == ord('"')
    if slash.any():
        place = np.arange(len(data))
        before = np.append(-1, np.maximum.accumulate(np.where(slash, -1, place))[:-1])
        quote &= (place - before) % 2 == 1
    return np.cumsum(quote) % 2 == 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Consecutive bytes of the file, each with the start of its range."""
    for batch in batches:
        starts = batch.column(0).to_numpy()
        for start in np.unique(starts):
            texts = batch.column(1).filter(pa.array(starts == start)).cast("binary").to_pylist()
            yield int(start), np.frombuffer(b"]".join([*texts, b""]), np.uint8)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range: its bytes, whether it ends in the other state, and the change of
    nesting if it starts outside and inside a string."""
    found: dict[int, list[int]] = {}
    for block, data in _blocks(batches):
        size, flips, *nesting = found.get(block, [0, 0, 0, 0])
        inside = _in_string(data)
        change = _NESTING[data]
        for start in (0, 1):
            nesting[start] += int(change[inside if start ^ flips else ~inside].sum())
        found[block] = [size + len(data), flips ^ int(inside[-1]), *nesting]
    rows = [[block, *values] for block, values in found.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in columns], ["block", "size", "flips", "outside", "inside"])


def _cut(starts: dict[int, tuple[int, int]], piece: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each range: its parts nested less than twice, and the elements of
    nested arrays, cut at commas between them."""
    block, seq, inside, depth, fresh = None, 0, 0, 0, False
    for at, data in _blocks(batches):
        if at != block:
            block, seq, fresh = at, 0, False
            inside, depth = starts[at]
        in_string = _in_string(data) ^ bool(inside)
        change = np.where(in_string, 0, _NESTING[data])
        depths = np.cumsum(change) + depth
        # An opening bracket still belongs to the level above.
        deep = np.where(change > 0, depths - 1, depths) >= 2
        commas = np.flatnonzero(deep & (depths == 2) & ~in_string & (data == ord(",")))
        edges = np.flatnonzero(np.diff(deep)) + 1
        after = np.searchsorted(commas, np.arange(piece, len(data), piece))
        cuts = commas[np.unique(after[after < len(commas)])]
        bounds = np.unique(np.concatenate(([0], edges, cuts, [len(data)])))
        rows = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            text, is_deep = data[low:high].tobytes(), bool(deep[low])
            comma = is_deep and bool(np.isin(low, cuts)) and low not in edges
            name = None
            if is_deep and low in edges:
                key = _KEY.search(data[max(0, low - 1000) : low].tobytes())
                name = json.loads(key[1]) if key else ""
            inner = np.searchsorted(commas, high) - np.searchsorted(commas, low) - comma
            rows.append((block, seq, name, is_deep, comma, int(inner), text[comma:].decode()))
            seq += 1
        inside, depth = int(in_string[-1]), int(depths[-1])
        types = ["int64", "int64", "string", "bool", "bool", "int64", "string"]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in _PIECES.split(", ")])


def _ordered_text(pieces: DataFrame, *keys: str) -> DataFrame:
    """The texts of each group of pieces, put together in file order."""
    parts = F.array_sort(F.collect_list(F.struct("block", "seq", "text")))
    return pieces.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"))


def _numbered(pieces: DataFrame) -> DataFrame:
    """For every piece, without its text: whether it belongs to the ``data`` array,
    the ``group`` of pieces that hold its elements, and how many come ``before``.

    One row per piece, so about one per megabyte of the file, is put in order.
    """
    order, all_ = Window.orderBy("block", "seq"), Window.partitionBy()
    known = pieces.select(
        "block",
        "seq",
        "deep",
        F.last("key", ignorenulls=True).over(order).alias("key"),
        F.sum(F.when(F.col("deep"), 0).otherwise(1)).over(order).alias("region"),
        (F.col("deep") & (F.col("new") | ~F.lag("deep", 1, False).over(order))).alias("opens"),
        (F.sum(F.col("commas") + F.col("new").cast("int")).over(order) - F.col("commas")).alias("before"),
    )
    of_data = F.when(F.col("deep") & (F.col("key") == "data"), F.col("region"))
    known = known.withColumn("of_data", of_data).withColumn("group", F.sum(F.col("opens").cast("int")).over(order))
    known = known.withColumn("is_data", F.coalesce(F.col("of_data") == F.max("of_data").over(all_), F.lit(False)))
    first = F.min(F.when(F.col("is_data"), F.col("before"))).over(all_)
    return known.select("block", "seq", "group", "opens", "is_data", (F.col("before") - first).alias("before"))


def read_large_document(spark: SparkSession, path: str, piece: int = PIECE) -> DataFrame:
    """Rows of the feed document in the file at ``path``, as ``sources.feed.envelope_rows`` gives them.

    The file holds one JSON object whose ``data`` array may have any size; its
    other keys together, and every single row, must fit in a task.  ``page_id`` is
    0.  Raises :class:`BadFeedError` if the rest of the object isn't valid; a broken
    row fails the job that reads the result.  Of repeated ``data`` keys the last counts.
    """
    lines = spark.read.option("lineSep", "]").text(path)
    ranges = lines.select(F.col("_metadata.file_block_start").alias("block"), "value")
    schema = "block long, size long, flips long, outside long, inside long"
    # One row per range of the file.
    starts, inside, depth, size = {}, 0, 0, 0
    for row in sorted(ranges.mapInArrow(_summaries, schema).collect()):
        starts[row["block"]] = (inside, depth)
        depth += row["inside"] if inside else row["outside"]
        inside ^= row["flips"]
        size += row["size"]
    folder = fresh_dir(spark, "document")
    ranges.mapInArrow(partial(_cut, starts, piece), _PIECES).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    _numbered(pieces).write.parquet(f"{folder}/order")
    placed = pieces.join(spark.read.parquet(f"{folder}/order"), ["block", "seq"])

    def page(frame: DataFrame) -> DataFrame:
        now = F.current_timestamp()
        return frame.select(
            "page_id",
            F.lit(path).alias("source_url"),
            now.alias("fetched_at"),
            now.alias("landed_at"),
            F.lit(OK_STATUS).alias("http_status"),
            "body",
        )

    with_commas = F.concat(F.when(F.col("new"), ",").otherwise(""), "text")
    rest = _ordered_text(placed.where("not is_data").withColumn("text", with_commas)).first()["text"]
    # Every text was read as if a bracket followed, which after the last one may not be so.
    file_size = lines.select("_metadata.file_size").first()
    if file_size and size > file_size[0]:
        rest = rest[:-1]
    reason = parse_documents(page(spark.range(1).select(F.col("id").alias("page_id"), F.lit(rest).alias("body")))).first()["reason"]
    if reason:
        raise BadFeedError(reason)
    firsts = placed.where("is_data and opens").select(F.col("group").alias("first_group"), "before")
    several = firsts.count() > 1
    blank = F.trim(F.translate("text", "\t\r\n", "   ")) == ""
    # Between two commas there has to be an element.
    body = F.when(~(blank & F.lit(several)), F.concat(F.lit('{"data":['), "text", F.lit("]}")))
    # Parsing takes longer than moving texts, so tasks get little of them each.
    dealt = placed.where("is_data").repartition(max(1, size // TASK_BYTES), "group")
    groups = _ordered_text(dealt, "group").select(F.col("group").alias("page_id"), body.alias("body"))
    groups.write.parquet(f"{folder}/pages")
    parsed = parse_documents(page(spark.read.parquet(f"{folder}/pages")))
    broken = F.raise_error(F.lit(f"a row of {path} is not valid JSON")).cast("boolean")
    rows = envelope_rows(parsed.withColumn("loaded", F.when(F.col("loaded"), True).otherwise(broken)))
    return rows.join(firsts, F.col("page_id") == F.col("first_group")).select(
        F.lit(0).cast("long").alias("page_id"),
        (F.col("row_pos") + F.col("before")).cast("int").alias("row_pos"),
        "n_cells",
        "cells",
    )
