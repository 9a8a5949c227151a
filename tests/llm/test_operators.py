"""Corpus operators against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from voltaic.llm import exact, fingerprints, language, lines, mixing, packing, quality, repeats, simhash, warc
from voltaic.session import fresh_dir, options

SCHEMA = "doc_id long, text string, source string, lang string, digest string, size int, _language string"


@pytest.fixture(scope="module")
def texts():
    """Made-up words; exact copies, near copies, a shared passage, nulls and junk."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeiostrn") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    near = [text.replace(" ", " x ", 1) for text in base[:8]]
    long = "\n".join(" ".join(rng.choices(words, k=30)) for _ in range(200))
    odd = ["", None, None, " \n\t ", "!!! ???", "é", long, long + " end", "ab " * 900, f"{passage} {base[9]}", base[10] + passage]
    return [*base, *base[:12], *base[:3], *near, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "own", 1, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert set(map(tuple, exact.duplicate_groups(docs).select(*columns).collect())) == want
    # A digest that says nothing leaves the decision to the bytes.
    weak = exact.duplicate_groups(docs, lambda text: F.substring(text, 1, 1))
    assert set(map(tuple, weak.select(*columns).collect())) == want
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {max(g) for g in groups.values()}


def test_later_arrivals_join_the_groups_seen_before(spark, docs):
    folder = fresh_dir(spark, "test")
    exact.land(docs, f"{folder}/landing")
    first = {r["digest"]: r for r in exact.update_state(spark, f"{folder}/landing", f"{folder}/state").collect()}
    exact.land(docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000), f"{folder}/landing")
    second = {r["digest"]: r for r in exact.update_state(spark, f"{folder}/landing", f"{folder}/state").collect()}
    grown = [d for d in second if second[d]["group_size"] > first[d]["group_size"]]
    assert set(first) == set(second) and len(grown) == 5
    assert all(second[d]["keep_id"] >= 1000 for d in grown)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = list(map(_fingerprint, texts))
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and least[j] < least[i]:
                    least[i], changed = least[j], True
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], least[i]) for i in range(len(texts))}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == set(least)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    """Made-up texts, some of them loaded twice or without an id."""
    a, b, c, d = "red cat sat down", "one big old tree", "we went home late", "rain fell all day"
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (3, d), (3, d), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact_left = [(r["doc_id"], r["text"] or "") for r in exact.drop_duplicates(docs).collect()]
    assert sorted(exact_left, key=repr) == sorted([(2, a), (None, b), (2, c), (3, d), (4, "")], key=repr)
    near_left = [(r["doc_id"], r["text"] or "") for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(near_left, key=repr) == sorted([(1, a), (None, b), (2, c), (3, d), (4, "")], key=repr)


@pytest.mark.parametrize("slices", [2, 3, 5])
@pytest.mark.parametrize("shard", [20_000, 20])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, slices, shard):
    monkeypatch.setattr(simhash, "SHARD", shard)
    rng = random.Random(slices)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres * 6})
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    found = simhash.components(simhash.near_links(frame, 4, slices)).collect()
    group = {v: v for v in values} | {r["node"] % 2**64: r["least"] % 2**64 for r in found}
    for a in values:
        for b in values:
            assert (a ^ b).bit_count() > 4 or group[a] == group[b]


def test_mixing(docs, texts):
    rows = mixing.mix_counts(docs).collect()
    sizes = {i: len((text or "").split()) for i, text in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    by_target = defaultdict(list)
    for row in rows:
        by_target[row["target"]].append(row)
    assert sum(by_target) == pytest.approx(1.5 * sum(sizes.values()))
    for target, group in by_target.items():
        assert target <= 2 * group[0]["source_size"]
        assert abs(sum(r["taken"] for r in group) - target) <= max(r["size"] for r in group)
        assert all(r["taken"] <= 2 * r["size"] for r in group)
    assert sorted(rows) == sorted(mixing.mix_counts(docs.repartition(3)).collect())
    mixed = Counter(r["doc_id"] for r in mixing.mix(docs).collect())
    assert all(mixed[r["doc_id"]] * r["size"] == r["taken"] for r in rows)


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    seen, sequences = Counter(), defaultdict(list)
    for p in pieces:
        part = np.array(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == p["ids_crc32"] and p["doc_tokens"] == len(ids[p["doc_id"]])
        seen.update((p["doc_id"], p["start"] + k) for k in range(p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(seen.values()) == {1} and len(seen) == sum(map(len, ids.values()))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert 2048 * len(sequences) - len(seen) < 2048 * docs.rdd.getNumPartitions()


@pytest.mark.parametrize("weight", [0.05, 0.3, 1.0])
def test_sampling_buckets_are_small_for_any_weight(spark, weight):
    key = mixing._sampling_key(F.col("id"), F.lit("text"), F.lit(weight), 17)
    buckets = spark.range(100_000).select(key.alias("key")).groupBy(mixing._bucket(F.col("key")).alias("bucket"))
    rows = buckets.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
    assert max(r["n"] for r in rows) < 200
    rows.sort(key=lambda r: r["bucket"])
    assert all(a["high"] < b["low"] for a, b in zip(rows, rows[1:], strict=False))


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints(docs, texts):
    own = docs.select("doc_id", fingerprints.sketch(F.col("text")).alias("s")).cache()
    pairs = own.alias("a").join(own.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    a, b = F.col("a.s"), F.col("b.s")
    measures = fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a)
    for i, j, near, inside, size in pairs.select("a.doc_id", "b.doc_id", *measures).collect():
        one, two = _shingles(texts[i]), _shingles(texts[j])
        assert near == pytest.approx(len(one & two) / len(one | two) if one | two else 1, abs=0.2)
        if len(one) >= 100 and len(two) <= 500:
            assert inside == pytest.approx(len(one & two) / len(one), abs=0.25)
        assert size == pytest.approx(len(one), rel=0.4)
    merged = fingerprints.merge_groups(own.select(F.lit(1).alias("g"), F.col("s").alias("sketch")), "g").first()
    assert merged["sketch"] == sorted({h for r in own.collect() for h in r["s"]})[: fingerprints.SKETCH]


def test_repeated_lines(docs, texts):
    sets = [(i, k, set(line.split())) for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n"))]
    sets = [row for row in sets if row[2]]
    want = {
        (i, k) for at, (i, k, a) in enumerate(sets) if any(5 * len(a & b) >= 4 * len(a | b) for _, _, b in sets[:at])
    }
    assert want and set(map(tuple, lines.repeated_lines(docs).collect())) == want
    for row in lines.drop_repeated_lines(docs).select("doc_id", "text").collect():
        kept = [x for k, x in enumerate((texts[row[0]] or "").split("\n")) if (row[0], k) not in want]
        assert (row[1] or "") == "\n".join(kept)


def test_short_lines_are_compared_too(spark):
    """Made-up lines of one to five words, and blank ones, which stay."""
    rows = [(1, "Menu\n\na b c d\nx y"), (2, "a b c d e\n\nMenu\n \nx z"), (3, "y x\nMenu Menu\na b c")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(2, 0), (2, 2), (3, 0), (3, 1)]


def test_long_lines_of_repeated_rows(spark):
    """Made-up lines of 150 words: a row stored twice, its near copy, and one that shares a third of its words."""
    words = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(words[:150]))] * 2 + [(2, " ".join(words[5:155])), (3, " ".join(words[75:225]))]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.collect() == [(2, 0)]


def _left_shuffle_files(spark, find):
    """Shuffle files that are still there 20 s after ``find`` has run."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    find()
    ends = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < ends:
        time.sleep(0.2)
    return left


def test_similar_lines_release_their_shuffle_files(docs, spark):
    assert not _left_shuffle_files(spark, lambda: lines.repeated_lines(docs))


def test_repeats_release_their_shuffle_files(docs, spark):
    assert not _left_shuffle_files(spark, lambda: repeats.repeated_spans(docs))


def test_lines_of_a_table_with_a_clashing_column(spark):
    """Made-up rows: a column that has the name of an internal one, null and repeated ids."""
    rows = [(None, "a b c", 1), (2, "c b a\nx", 2), (2, "c b a\ny", 3)]
    left = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _lines int"))
    assert sorted((r["_lines"], r["text"]) for r in left.collect()) == [(1, "a b c"), (2, "x"), (3, "y")]


@pytest.mark.parametrize("kinds", [2000, 0])
def test_repeats(docs, texts, monkeypatch, kinds):
    monkeypatch.setattr(repeats, "SEGMENTS", kinds)
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for row in repeats.remove_repeats(docs).collect():
        own = data[row["doc_id"]]
        gone = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - 199):
            if counts[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(own, gone, strict=False) if not g)
        assert row["n_removed"] == gone.sum() and row["n_spans"] == (gone[:-1] & ~gone[1:]).sum()


def test_maximal_repeats_have_all_occurrences():
    found = {(size, tuple(sorted(at.tolist()))) for size, at in repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"abc"], 3)}
    assert found == {(4, (1, 8)), (3, (1, 8, 14))}


@pytest.mark.parametrize("length", [2, 7, 9, 14])
def test_repeated_runs_of_parts(length):
    """Made-up parts: empty, shorter than ``length``, equal, or one long run of a letter."""
    rng = random.Random(length)
    for _ in range(100):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) for _ in range(4)]
        parts += [b"", parts[0], b"a" * rng.randint(0, 28)]
        windows = Counter(part[i : i + length] for part in parts for i in range(len(part) - length + 1))
        want = {
            (k, i + step) for k, part in enumerate(parts) for i in range(len(part) - length + 1)
            if windows[part[i : i + length]] > 1 for step in range(length)
        }
        assert {(k, i) for k, low, high in repeats._covered(parts, length) for i in range(low, high)} == want


def test_a_frequent_key_is_dealt_to_several_tasks(spark):
    """Made-up keys, one of which has nine tenths of the rows."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    rows = spark.range(0, 20_000, 1, 8).selectExpr("if(id % 10 = 0, id div 20, -1) key", "xxhash64(id) other")
    rows = rows.unionByName(spark.range(5000, 5003).selectExpr("id key", "id other"))
    with options(spark, small):
        found = repeats._recurring(rows, "key", fresh_dir(spark, "t"))
        assert found.where("key >= 5000").count() == 0 and len(found.collect()) == 20_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_archives(spark):
    """Made-up pages: repeated payloads, empty ones, odd addresses and ids."""
    page, small = "<p>é</p>" * 300, "<p>small</p>"
    rows = [(1, "http://a/ü", page), (2, None, page), (3, "http://a/\r\nX: y", small), (4, "u", small), (5, "u", None)]
    rows += [(None, "u", page), (6, "u", ""), (2, None, page)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_dir(spark, "t"))
    got = sorted(warc.read_records(index).collect(), key=repr)
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got) == sorted(
        (i or 0, "revisit" if html == page and i != 2 else "response", 2 if html == page and i != 2 else None,
         len((html or "").encode())) for i, _, html in rows
    )
    assert {bytes(r["payload"]).decode() for r in got if r["payload"] is not None} == {page, small, ""}
    assert warc.read_records(index.where("page_id = 4")).first()["url"] == "u"


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    words = {"xx": ["the", "thing", "that", "with"], "yy": ["queso", "zapato", "luz", "cruz"]}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k, i % 2) for i in range(200) for k in words]
    rows = [(i, t if good else t.replace(" ", " ### "), k, good) for i, (_, t, k, good) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    known = language.learn_languages(docs.where("doc_id < 200"))
    model = quality.learn_quality(docs.where("doc_id < 200"), docs.where("doc_id < 200"))
    judged = docs.where("doc_id >= 200").select(
        "lang", "label", language.language(F.col("text"), known).alias("l"), quality.quality_score(F.col("text"), model).alias("q")
    )
    assert all(r["l"]["lang_pred"] == r["lang"] and (r["q"] >= 0.5) == bool(r["label"]) for r in judged.collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r[0]["lang_pred"] for r in odd.select(language.language(F.col("text"), known)).collect()} == {"und"}
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(F.col("text"), model)).collect())


def test_quality_tells_texts_of_one_shape_by_their_words(spark):
    """Made-up prose and keyword spam, with words of the same lengths."""
    rng = random.Random(4)
    words = [["cheap", "pills", "bonus", "casino"], ["river", "stone", "cloud", "meadow"]]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=40)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.learn_quality(docs.where("doc_id < 200"), docs.where("doc_id < 200"))
    judged = docs.where("doc_id >= 200").select("label", quality.quality_score(F.col("text"), model).alias("q")).collect()
    assert sum((r["q"] >= 0.5) == bool(r["label"]) for r in judged) >= 98


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert language.learn_languages(empty) == {}
    assert len(quality.learn_quality(empty, empty.selectExpr("doc_id", "size label")).labels) == 0
    results = [
        exact.duplicate_groups(empty), simhash.near_duplicates(empty), mixing.mix_counts(empty), mixing.mix(empty),
        packing.pack(empty, path), lines.repeated_lines(empty), repeats.remove_repeats(empty),
        language.keep_identified(empty, {}), warc.read_records(
            warc.write_archives(empty.selectExpr("doc_id page_id", "lang url", "text html"), fresh_dir(spark, "t"))
        ),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)
