"""Mix document sources to target weights by weighted sampling.

Every source gets a target number of words.  Whole epochs of the source are
taken first; what is left of the target is filled with a weighted sample
without replacement (Efraimidis and Spirakis): each document draws an
exponential key with its quality weight as rate, and documents are taken in key
order until their words reach the budget.

The order is never materialised as one sorted list per source.  Keys fall into
``BUCKETS`` ranges whose word sums give the one range in which the budget ends;
only the documents of that range are sorted.  The outcome is a threshold per
source, so choosing documents is a filter on the scan and moves no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16384
_SYMBOLS = "#$%&*|!<>{}[]^~=_\\@+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null gives 0."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Sampling weight from 0.05 to 1, falling with the share of symbol characters."""
    kept = F.length(F.translate(text, _SYMBOLS, ""))
    share = 1 - kept / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), F.coalesce(1 - 8 * share, F.lit(1.0)))


def _sampling_key(doc_id: Column, text: Column, weight: Column, seed: int) -> Column:
    """Exponential variate with rate ``weight``, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 11)
    return -F.log((bits + F.lit(1)) / F.lit(float(2**53))) / weight


def _bucket(key: Column) -> Column:
    """Range of a key, on a logarithmic scale from e**-12 to e**7.

    A weight only shifts a key's logarithm, so whatever the weights, no range
    gets more than about 1 in 2000 documents.
    """
    place = F.floor((F.log(key) + 12) / 19 * BUCKETS)
    # The logarithm of 0 is null, which greatest() passes over.
    return F.least(F.greatest(place, F.lit(0)), F.lit(BUCKETS - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], ratio: float, max_epochs: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order, null last, take ``weights`` in turn and share ``ratio``
    times all words.  No target exceeds ``max_epochs`` times its source; the
    excess is shared by weight among the others until none is above.  The
    windows run over one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ceilings = sizes.select(
        "source",
        "source_size",
        turn.alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("ceiling"),
        (F.sum("source_size").over(everything) * F.lit(float(ratio))).alias("total"),
    )
    # Sources reach their ceiling in this order as the common level rises.
    filling = everything.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ceilings.withColumn("level", (F.col("total") - full) / open_weight)
    reached = F.min(
        F.when(
            F.col("level") * F.col("weight") <= F.col("ceiling"),
            F.struct(F.col("ceiling") / F.col("weight"), F.col("level").alias("level")),
        )
    ).over(everything)
    share = F.coalesce(reached["level"] * F.col("weight"), F.col("ceiling"))
    return levels.select("source", "source_size", F.least("ceiling", share).alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    ratio: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Sized documents and the choice per source.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  The first result has one row per document (``doc_id``,
    ``source``, ``size``, ``key``, ``bucket``), the second one per source:
    ``target``, whole ``epochs``, and the last ``bucket`` and ``key`` that the
    sample takes.  A null source is a source of its own.  Null and empty texts
    have size 0.  Rows equal in id and text share their key and are taken or
    left together.  An empty table gives two empty results.
    """
    key = _sampling_key(F.col("doc_id"), F.col("text"), quality_weight(F.col("text")), seed)
    sized = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
        .withColumn("bucket", _bucket(F.col("key")))
        .checkpoint()
    )
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, ratio, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")
    )

    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    b, s = before.alias("b"), budgets.alias("s")
    last = (
        b.join(s, F.col("b.source").eqNullSafe(F.col("s.source")))
        .where((F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") >= F.col("budget")))
        .select("s.source", "bucket", "before", "budget")
    )
    d, e = sized.alias("d"), last.alias("e")
    in_order = Window.partitionBy("e.source").orderBy("d.key", "d.doc_id")
    inside = (
        d.join(e, F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bucket") == F.col("e.bucket")))
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("e.source", "e.bucket")
        # A document is taken if that brings the sum closer to the budget.
        .agg(F.max(F.when(F.col("upto") <= F.col("budget"), F.col("key"))).alias("last_key"))
        .select("source", F.col("bucket").alias("last_bucket"), "last_key")
    )
    i = inside.alias("i")
    chosen = s.join(i, F.col("s.source").eqNullSafe(F.col("i.source")), "left").select(
        "s.source", "source_size", "target", "epochs", "last_bucket", "last_key"
    )
    return sized, chosen.checkpoint()


def _copies(bucket: Column, key: Column) -> Column:
    """How often a document is taken: whole epochs, and once more if sampled."""
    sampled = (bucket < F.col("c.last_bucket")) | ((bucket == F.col("c.last_bucket")) & (key <= F.col("c.last_key")))
    return (F.col("c.epochs") + F.coalesce(sampled, F.lit(False)).cast("long")).cast("long")


def mix_counts(docs: DataFrame, **options) -> DataFrame:
    """One row per document with the words the mix takes of it.

    Columns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``;
    options and odd input as in :func:`plan_mix`.
    """
    sized, chosen = plan_mix(docs, **options)
    d, c = sized.alias("d"), chosen.alias("c")
    return d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies(F.col("bucket"), F.col("key"))).alias("taken"),
    )


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: every taken document as often as the mix takes it.

    Keeps exactly the columns of ``docs``.  Options and odd input as in
    :func:`plan_mix`.
    """
    _, chosen = plan_mix(docs, seed=seed, **options)
    text = F.col("d.text")
    key = _sampling_key(F.col("d.doc_id"), text, quality_weight(text), seed)
    copies = _copies(_bucket(key), key)
    d, c = docs.alias("d"), chosen.alias("c")
    taken = d.join(c, F.col("d.source").eqNullSafe(F.col("c.source"))).where(copies > 0)
    row = F.struct(*[F.col(f"d.`{name}`") for name in docs.columns])
    return taken.select(F.explode(F.array_repeat(row, copies.cast("int"))).alias("row")).select("row.*")
