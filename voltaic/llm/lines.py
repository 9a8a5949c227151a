"""Near-duplicate lines by an exact set-similarity join.

A line is its set of words.  With words ordered by rarity, two lines of Jaccard
similarity ``t`` or more share a word among the first ``n - ceil(t * n) + 1`` of
each, so only lines that share such a prefix word are compared.  Their lengths,
the word's positions and a bitmap of each set's words bound the similarity, and
what passes is verified on the whole sets.  Every line with an earlier match is
removed.

Semi joins ask only whether a line has a match, so a group of many similar lines
gives one row per line and never all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import fresh_dir, store

#: Counters of word frequency; words that share one rank alike.
_COUNTERS = 65536


def _bitmap(words: Column) -> Column:
    """Parity of the words' hashes in 64 bits: sets that differ in d words differ
    in at most d bits."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


#: Columns of a bitmap of 256 bits.
_WIDE = ("bits0", "bits1", "bits2", "bits3")

#: Characters between words.
_SPACE = r"[\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line, with its ``place`` in the order of all lines and a hash of its text."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line", "content"))
    place = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "line", F.xxhash64("content").alias("text"))
    return lines.select("doc_id", "line", "content", place.alias("place"))


def _words(content: Column) -> Column:
    """Hashes of the words of a line; empty ones stand before leading and after trailing white space."""
    return F.transform(F.array_remove(F.split(content, _SPACE), ""), lambda word: F.xxhash64(word))


def _store_ranks(docs: DataFrame, folder: str) -> Column:
    """The rank of each of ``_COUNTERS`` counters by how often its words occur, stored as one array."""
    spark = docs.sparkSession
    words = docs.select(F.explode(F.split("text", _SPACE)).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(_COUNTERS)).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    every = spark.range(_COUNTERS).join(counts, "id", "left")
    rank = F.row_number().over(Window.orderBy(F.coalesce("n", F.lit(0)), "id")) - 1 - _COUNTERS // 2
    pairs = F.sort_array(F.collect_list(F.struct("id", F.col("rank").cast("long").alias("rank"))))
    # Moved to where they replace the counter's number in a word's hash.
    ranks = F.transform(pairs["rank"], lambda rank: F.shiftleft(rank, 48))
    return store(every.withColumn("rank", rank).agg(ranks.alias("ranks")), folder).agg(F.first("ranks")).scalar()


def _store_prefixes(docs: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Each line's place, the hash of its set of words, and hashes of its rarest words in order.

    A word's hash led by its counter's rank keeps words apart and orders them by rarity.
    """

    def ranked(ranks: Column) -> Column:
        rank = lambda word: F.get(ranks, F.pmod(word, F.lit(_COUNTERS)).cast("int"))
        return F.transform("words", lambda word: rank(word).bitwiseOR(F.shiftrightunsigned(word, 16)))

    lines = _lines(docs).select("doc_id", "place", _words(F.col("content")).alias("words"))
    ranks = lines.withColumn("ranks", _store_ranks(docs, f"{folder}/ranks"))
    words = F.sort_array(F.array_distinct(F.transform(F.array("ranks"), ranked)[0]))
    prefix = F.slice("words", 1, (F.size("words") - F.ceil(F.size("words") * similarity - 1e-9) + 1).cast("int"))
    prefixes = ranks.select("doc_id", "place", words.alias("words")).select(
        "doc_id",
        "place",
        _bitmap(F.col("words")).alias("bits"),
        F.size("words").alias("size"),
        F.xxhash64("words").alias("set"),
        # Half a word's hash will do here: more sets meet, none is missed.
        F.transform(prefix, lambda word: F.hash(word)).alias("prefix"),
    )
    return store(prefixes, f"{folder}/prefixes")


def _alike(similarity: float, bitmaps: tuple[str, ...] = ("bits",)) -> Column:
    """Whether lengths and bitmaps let lines ``a`` and ``b`` be similar."""
    apart = sum(F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in bitmaps)
    return (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-9) & (
        apart <= F.col("a.size") + F.col("b.size") - 2 * _needed(similarity)
    )


def _needed(similarity: float) -> Column:
    """Words that lines ``a`` and ``b`` share at least if they are similar."""
    return F.ceil((F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-9)


def _meetings(rows: DataFrame, near: Column, folder: str) -> DataFrame:
    """The sets of ``rows`` that are ``near`` another at a word, with the words at which to compare them.

    Words at which the same sets meet are one, so that a set is rarely compared twice.
    """
    rows = rows.repartition("word")
    a, b = rows.alias("a"), rows.alias("b")
    same = (F.col("a.word") == F.col("b.word")) & (F.col("a.set") != F.col("b.set"))
    met = store(a.join(b, same & near, "left_semi").select("set", "word").distinct(), folder)
    members = met.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("set").alias("x"), F.bit_xor(F.xxhash64("set")).alias("y")
    )
    words = members.groupBy("n", "x", "y").agg(F.min("word").alias("word")).select("word")
    return met.join(words, "word", "left_semi").groupBy("set").agg(F.collect_list("word").alias("meetings"))


def _first_meetings(sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Where sets meet at a rare word; similar ones pass the positional filter at the first they share."""
    rare = sets.select("set", "bits", "size", F.posexplode("prefix").alias("at", "word"))
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    return _meetings(rare, _alike(similarity) & (left >= _needed(similarity)), folder)


def _wide_meetings(suspects: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Where sets still meet when compared by wide bitmaps, which tell long lines apart as well.

    A word sets its bit however often it is read, as repeated documents repeat their sets.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("word", F.lit(64)).cast("int"))
    part = F.pmod(F.shiftright("word", 6), F.lit(len(_WIDE)))
    bitmaps = [F.bit_or(F.when(part == k, bit).otherwise(F.lit(0).cast("long"))).alias(x) for k, x in enumerate(_WIDE)]
    wide = suspects.select("set", "size", F.explode("words").alias("word")).groupBy("set", "size").agg(*bitmaps)
    rows = wide.join(suspects.select("set", F.explode("meetings").alias("word")), "set")
    return _meetings(rows, _alike(similarity, _WIDE), folder)


def repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that an earlier one resembles.

    Lines are ordered by document id and place in it, null ids first.  Similar
    means that the sets of words, separated by ASCII white space, have a Jaccard
    similarity of ``similarity`` or more.  Lines without words are left alone, and
    so are those of fewer than ``min_words`` different words and null texts.  Rows
    that repeat an id count as one document, so equal lines at the same place in
    them stay.  Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "lines")
    lines = _store_prefixes(docs, folder, similarity).where(F.col("size") >= F.greatest(F.lit(min_words), F.lit(1)))

    # Equal sets are one from here on; each task folds its copies before the shuffle.
    sets = lines.groupBy("set", "bits", "size").agg(F.any_value("prefix").alias("prefix"))
    # A smaller set is similar only to its equals.
    joined = sets.where(F.col("size") * (1 - similarity) >= similarity - 1e-9)
    meetings = _first_meetings(joined, similarity, f"{folder}/met")
    firsts = lines.groupBy("set", "bits", "size").agg(F.min("place").alias("place"))
    # Read back, their size is known, and a small table doesn't move the lines.
    met = store(firsts.drop("bits").join(meetings, "set"), f"{folder}/places")
    words = F.array_distinct(_words(F.col("content"))).alias("words")
    whole = _lines(docs).select("place", "content").join(met, "place").select("place", "set", "size", "meetings", words)
    suspects = store(whole, f"{folder}/suspects")

    # Whole sets move only to where their bitmaps are alike.
    meetings = store(_wide_meetings(suspects, similarity, f"{folder}/met_again"), f"{folder}/meetings")
    whole = suspects.drop("meetings").join(meetings, "set")
    whole = whole.select("place", "size", "words", F.explode("meetings").alias("word")).repartition("word")
    a, b = whole.alias("a"), whole.alias("b")
    common = F.size(F.array_intersect("a.words", "b.words"))
    similar = common >= (F.col("a.size") + F.col("b.size") - common) * similarity - 1e-9
    earlier = (F.col("a.word") == F.col("b.word")) & (F.col("b.place") < F.col("a.place"))
    matched = a.join(b, earlier & _alike(similarity, ()) & similar, "left_semi").select("place").distinct()
    matched = store(matched, f"{folder}/matched")

    at = [F.col("place.doc").alias("doc"), F.col("place.line").alias("line")]
    kept = firsts.join(matched, "place", "left_anti").select(*at)
    return lines.select("doc_id", *at).join(kept, ["doc", "line"], "left_anti").select("doc_id", "line")


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without its repeated lines, in its own columns; options and odd
    input as in :func:`repeated_lines`."""
    found = repeated_lines(docs, **options).groupBy("doc_id").agg(F.collect_set("line").alias("_lines"))
    d, r = docs.alias("d"), found.alias("r")
    joined = d.join(r, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left")
    kept = F.filter(
        F.split("d.text", "\n"), lambda content, at: ~F.coalesce(F.array_contains("r._lines", at), F.lit(False))
    )
    columns = [F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return joined.select(*columns)
