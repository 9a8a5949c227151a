"""Landed feed documents: validation and unnesting of the JSON envelope.

A feed page body is one JSON object whose ``data`` key holds an array of
positional rows.  Validity is decided on a VARIANT from ``try_parse_json``
(strict JSON, one object, ``data`` an array).  The rows of a loaded body are
read with the declared envelope schema ``data: array<array<string>>`` by
``from_json``, which streams the text straight into cell strings; only a body
with an element that is not an array falls back to reading each element of
the variant separately.  Parsing runs in the JVM on the executors, one
document per row, so no document passes through the driver.  A single
document must fit in one task; the feed scales by its number of pages.

Bodies are parsed in the tasks that read them and are never shuffled.  Whether
a page was fetched again later is decided on page metadata, and its result is
applied to what was parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Declared envelope schema: the rows of a page as arrays of cell texts.
ENVELOPE_SCHEMA = "data array<array<string>>"
# The same rows kept as variants, to validate the envelope and to read a page
# whose elements are not all arrays.
ENVELOPE_DATA_TYPE = "array<variant>"
ROW_CELLS_TYPE = "array<string>"

OK_STATUS = 200
#: Page ids that are sent to all tasks at most: 8 MB.
SENT_IDS = 1_000_000


def latest_fetches(docs: DataFrame) -> DataFrame:
    """``page_id`` of the latest status-200 fetch of each ``source_url``.

    Later means greater ``fetched_at``, then greater ``page_id``.  Only the
    small metadata columns are read and shuffled; bodies stay in place.
    """
    return (
        docs.where(F.col("http_status") == OK_STATUS)
        .groupBy("source_url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
        .select(F.col("_latest.page_id").alias("page_id"))
    )


def keep_latest(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``parsed``, which has a ``page_id``, from the latest good fetches of ``docs``.

    An inner join, as Spark would move a semi-join below the unnesting of rows
    and so shuffle whole pages.
    """
    return parsed.join(latest_fetches(docs), "page_id").select(parsed.columns)


def only_pages(docs: DataFrame, pages: DataFrame) -> DataFrame | None:
    """``docs`` with a ``page_id`` of ``pages``, so that no other body is parsed.

    None if there are more than ``SENT_IDS`` ids, as they are sent to all tasks.
    """
    if pages.count() > SENT_IDS:
        return None
    return docs.join(F.broadcast(pages.select("page_id").distinct()), "page_id")


def _is_json_object_text(body: Column) -> Column:
    # A valid JSON text whose first non-blank character is '{' is an object.
    return body.rlike(r"^[ \t\n\r]*\{")


def _sealed(body: Column) -> Column:
    """``[[body],seal]``.  JSON readers ignore what follows the first value; the
    seal, a number that a body can't hold, only comes out if the body ends there."""
    return F.concat(F.lit("[["), body, F.lit("],"), F.xxhash64(body), F.lit("]"))


def _read_as_text(body: Column) -> Column:
    """``data`` of a body as element texts, in a struct that is null unless the
    body is one whole value."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(_sealed(body), "array<string>", strict)
    page = F.from_json(F.get(parts, F.lit(0)), "array<struct<data: array<string>>>", strict)
    whole = (F.get(parts, F.lit(1)) == F.xxhash64(body).cast("string")) & (F.size(page) == 1)
    return F.when(whole, F.get(page, F.lit(0)))


def parse_documents(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classify every document and parse the bodies that may load.

    Returns the metadata columns, those named in ``keep``, and ``loaded``, ``reason``, ``n_rows`` and
    ``_rows`` (the envelope rows as ``array<array<string>>``, an element null
    when it is not an array; null unless loaded).
    ``reason`` is the first that applies: ``http_status`` (status not 200),
    ``bad_json`` (body null or not one valid JSON object) or ``no_data`` (no
    ``data`` key, or its value is not an array).  Later fetches of the same URL
    play no part here; see :func:`keep_latest`.
    """
    candidate = F.col("http_status") == OK_STATUS
    sealed = docs.withColumn("_sealed", F.when(candidate, F.try_parse_json(_sealed(F.col("body")))))
    ends = F.try_variant_get("_sealed", "$[1]", "long") == F.xxhash64("body")
    alone = F.try_variant_get("_sealed", "$[0][1]", "variant").isNull()
    with_parsed = sealed.withColumn("_one", F.coalesce(ends & alone, F.lit(False)))
    # A variant has a size limit and no room for repeated keys, so a body that
    # gives none is read once more as text.
    unread = candidate & F.col("_sealed").isNull() & _is_json_object_text(F.col("body"))
    with_parsed = with_parsed.withColumn("_text", F.when(unread, _read_as_text(F.col("body"))))
    whole = F.col("_text").isNotNull()
    is_object = (F.col("_one") | whole) & _is_json_object_text(F.col("body"))
    data = F.when(is_object, F.try_variant_get("_sealed", "$[0][0].data", ENVELOPE_DATA_TYPE))
    with_data = with_parsed.withColumn("_data", data)
    reason = (
        F.when(F.col("http_status") != OK_STATUS, F.lit("http_status"))
        .when(~is_object, F.lit("bad_json"))
        .when(F.col("_data").isNull() & F.col("_text.data").isNull(), F.lit("no_data"))
    )
    text_rows = F.when(whole, F.col("_text.data"))
    classified = with_data.select(
        "page_id",
        "source_url",
        "fetched_at",
        "landed_at",
        "http_status",
        "body",
        *keep,
        reason.isNull().alias("loaded"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.size("_data"), F.size(text_rows))).alias("n_rows"),
        F.when(reason.isNull(), F.col("_data")).alias("_data"),
        F.when(reason.isNull(), text_rows).alias("_text_rows"),
    )
    # Fast path: the whole body read with the declared envelope schema.  It
    # gives null data when any element is not an array; such a page is read
    # element by element from the variant instead.
    fast = F.from_json(F.col("body"), ENVELOPE_SCHEMA)["data"]
    per_element = F.transform("_data", lambda e: F.try_variant_get(e, "$", ROW_CELLS_TYPE))
    from_text = F.transform("_text_rows", lambda e: F.from_json(e, ROW_CELLS_TYPE))
    rows = F.when(F.col("loaded"), F.coalesce(from_text, fast, per_element))
    return classified.select(
        "page_id",
        "source_url",
        "fetched_at",
        "landed_at",
        "http_status",
        *keep,
        "loaded",
        "reason",
        "n_rows",
        rows.alias("_rows"),
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``page_id, source_url, http_status, loaded, reason, n_rows``.

    Besides the reasons of :func:`parse_documents`, a good fetch is ``superseded``
    if a later status-200 fetch of its URL exists, whatever its body.
    """
    latest = latest_fetches(docs).withColumn("_latest", F.lit(True))
    pages = parse_documents(docs).drop("_rows").join(latest, "page_id", "left")
    superseded = (F.col("http_status") == OK_STATUS) & F.col("_latest").isNull()
    return pages.select(
        "page_id",
        "source_url",
        "http_status",
        (F.col("loaded") & ~superseded).alias("loaded"),
        F.when(superseded, F.lit("superseded")).otherwise(F.col("reason")).alias("reason"),
        F.when(~superseded, F.col("n_rows")).alias("n_rows"),
    )


def envelope_rows(parsed: DataFrame, tags: Sequence[str] = (), empty_pages: bool = False) -> DataFrame:
    """One row per element of the ``data`` array of every loaded document.

    Input is :func:`parse_documents` output.  Returns ``page_id``, the page
    columns named in ``tags``, and ``row_pos, n_cells, cells``; with
    ``empty_pages``, a page without elements gives one row of nulls.  A JSON string cell keeps its text unchanged, numbers and
    booleans give their JSON text, nested values their compact JSON, and JSON
    null gives null.  ``cells`` and ``n_cells`` are null when the element is not
    an array.
    """
    explode = F.posexplode_outer if empty_pages else F.posexplode
    rows = parsed.where(F.col("loaded")).select("page_id", *tags, explode("_rows").alias("row_pos", "cells"))
    return rows.select(
        "page_id",
        *tags,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.when(F.col("cells").isNotNull(), F.size("cells")).cast("int").alias("n_cells"),
        "cells",
    )


def read_envelopes(docs: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Rows of the latest good fetch of every URL (see :func:`envelope_rows`)."""
    latest = only_pages(docs, latest_fetches(docs))
    if latest is not None:
        return envelope_rows(parse_documents(latest), tags)
    return keep_latest(envelope_rows(parse_documents(docs), tags), docs)


def repeated_pages(docs: DataFrame) -> DataFrame:
    """Good fetches whose body an earlier fetch of the same URL had byte for byte.

    ``page_id``, ``source_url`` and ``first_page_id``, the earliest such fetch by
    ``fetched_at``, then ``page_id``.  Bodies are compared by length and SHA-256, so
    only digests are shuffled.
    """
    fetches = docs.where((F.col("http_status") == OK_STATUS) & F.col("body").isNotNull()).select(
        "page_id", "source_url", "fetched_at", F.octet_length("body").alias("_size"), F.sha2("body", 256).alias("_sha")
    )
    same = Window.partitionBy("source_url", "_size", "_sha")
    first = F.min(F.struct("fetched_at", "page_id")).over(same)["page_id"]
    return fetches.select("page_id", "source_url", first.alias("first_page_id")).where("page_id != first_page_id")
