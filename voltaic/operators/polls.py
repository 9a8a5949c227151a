"""Pages fetched again and again: can their headers tell that nothing changed?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.ordering import with_earlier_max
from voltaic.sources.feed import OK_STATUS, parse_documents

_ORDER = ["source_url", "fetched_at", "page_id"]


def header_check(polls: DataFrame) -> DataFrame:
    """Per URL, how far the ETag and the stated row count can be trusted.

    Each good fetch is paired with the one before it.  ``n_unchanged`` pairs have the
    same body; in ``n_missed`` the ETags match but the bodies differ, so skipping the
    page would lose an update; in ``n_wasted`` the bodies match but the ETags don't.
    ``n_wrong_count`` fetches state a row count that isn't that of their body.

    Only digests of bodies are sorted, in ranges, so a page that is fetched very
    often is spread over tasks like any other rows.
    """
    good = polls.where(F.col("http_status") == OK_STATUS).withColumn("digest", F.sha2("body", 256))
    pages = parse_documents(good, keep=["etag", "row_count", "digest"])
    wrong = F.col("row_count").isNotNull() & ~F.col("row_count").eqNullSafe(F.col("n_rows"))
    fetches = pages.select(*_ORDER, "etag", "digest", wrong.alias("wrong"))
    # The greatest of all earlier fetches, compared in their order, is the one just before.
    fetches = fetches.withColumn("fetch", F.struct(*_ORDER, "etag", "digest"))
    paired = with_earlier_max(fetches, _ORDER, "fetch", "before")
    is_pair = F.coalesce(F.col("before.source_url") == F.col("source_url"), F.lit(False))
    same_body = F.col("before.digest").eqNullSafe(F.col("digest"))
    same_etag = F.coalesce(F.col("before.etag") == F.col("etag"), F.lit(False))
    return paired.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(is_pair & same_body).alias("n_unchanged"),
        F.count_if(is_pair & same_etag & ~same_body).alias("n_missed"),
        F.count_if(is_pair & same_body & ~same_etag).alias("n_wasted"),
        F.count_if("wrong").alias("n_wrong_count"),
    )
