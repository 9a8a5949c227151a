"""Spelling variants, shingle similarity and token alignment against brute force.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voltaic.llm import alignment, similarity, spelling

SCHEMA = "doc_id long, text string, n long, word string, node string, shingle string"


def _docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, text, 1, "own", "own", "own") for i, text in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def _components(count: int, linked) -> list[int]:
    group = list(range(count))
    for a, b in linked:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("shard_size", [3, 2_000])
def test_near_words_are_all_words_one_edit_apart(spark, shard_size):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)} | {"a" * 40, "a" * 41, "a" * 20 + "b" + "a" * 20}
    counted = spark.createDataFrame([(word, len(word)) for word in words], "word string, n long")
    found = spelling.near_words(counted, shard_size).collect()
    want = {(a, b, len(b)) for a, b in itertools.permutations(words, 2) if _one_edit(a, b)}
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_spelling_variants_follow_forms_to_their_root(spark):
    counts = {"colour": 100, "colours": 30, "colourz": 9, "colourzz": 4, "colors": 2, "zebra": 5, "zebre": 5, "zebro": 10}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    got = {row["word"]: tuple(row)[1:] for row in spelling.spelling_variants(words).collect()}
    assert got == {
        "colour": (None, "colour", 100, 2, None),
        "colours": ("colour", "colour", 30, 2, 100),
        "colourz": ("colour", "colour", 9, 3, 100),
        "colourzz": ("colourz", "colour", 4, 1, 9),
        "zebra": ("zebro", "zebro", 5, 2, 10),
        "zebre": ("zebro", "zebro", 5, 2, 10),
        "zebro": (None, "zebro", 10, 2, None),
    }
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_word_counts_lower_only_ascii_capitals(spark):
    texts = ["École ÉCOLE école Word word2word", None, "", "word-WORD " * 3]
    got = dict(map(tuple, spelling.word_counts(_docs(spark, texts), 4).collect()))
    assert got == {"École": 2, "école": 1, "word": 9}


def test_similar_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    base, passage = rng.choices(words, k=120), " ".join(rng.choices(words, k=50))
    for _ in range(150):  # a family of near copies, some too far from all others
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{passage} {text}" for text in texts[:40]] + texts[:9]
    texts += [None, "", " \n ", "One two", "one  TWO", "é b", "É b", "x " * 3000, "x " * 9]
    sets = []
    for text in texts:
        parts = (text or "").encode().lower().split()
        sets.append({tuple(parts[i : i + 4]) for i in range(max(len(parts) - 3, 1))} if parts else set())
    near = (
        (a, b) for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    )
    want = {(i, len(sets[i]), group) for i, group in enumerate(_components(len(sets), near))}
    # Few buckets leave shingles in no useful order, which may not change results.
    for buckets in (similarity.BUCKETS, 4096):
        assert set(map(tuple, similarity.similar_documents(_docs(spark, texts), buckets=buckets).collect())) == want
    assert similarity.similar_documents(_docs(spark, texts).limit(0)).count() == 0
    odd = similarity.similar_documents(_docs(spark, ["a b c d e"] * 3 + [None], [None, 7, 7, None])).collect()
    assert Counter(map(tuple, odd)) == Counter({(7, 2, 7): 2, (None, 2, 7): 1, (None, 0, None): 1})


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_shingles_count_only_among_sets_of_similar_size(spark, percent):
    """Made-up sets: one of each size in a row, two of a size, and a long one that all short ones share with."""
    sizes = {0: range(1, 200), 1: [100, 100], 2: [5, 9, 20, 44, 1000], 3: [7]}
    rows = [(shingle, node, size) for shingle, own in sizes.items() for node, size in enumerate(own)]
    kept = similarity._of_similar_size(spark.createDataFrame(rows, "shingle long, node long, size long"), percent)
    kept = set(map(tuple, kept.collect()))
    for shingle, node, size in rows:
        others = [other for k, other in enumerate(sizes[shingle]) if k != node]
        if any(100 * min(size, other) >= percent * max(size, other) for other in others):
            assert (shingle, node, size) in kept
    assert not any(shingle == 3 or size == 1000 for shingle, _, size in kept)


def test_sets_that_share_only_common_shingles_never_meet(spark):
    """Sets of 100 shingles: ten rare ones of their own or, in the first two, the same; then ten that all share."""
    rows = [
        (shingle if at >= 10 else -10 * max(node, 1) - at, node, 100, 100 - at, f"{node}-0", node, 1)
        for node in range(300) for at, shingle in enumerate(range(20))
    ]
    schema = "shingle long, node long, size long, left long, group string, family long, members long"
    met = similarity._meetings(spark.createDataFrame(rows, schema), 85).collect()
    assert {tuple(row) for row in met} == {("1-0", 0)} and len(met) <= 10


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _aligned_by_bytes(texts, byte_path, piece_path):
    """Alignment from the tokenizers' own ids, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_coder, b_coder = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    a_coder.encode_special_tokens = True
    spelled = {code: token for token, code in alignment._byte_tokens(open(byte_path, encoding="utf-8").read()).items()}
    rows, held = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, spelled[i]) for i in a_coder.encode(f" {text}", add_special_tokens=False).ids] if text else []
        pieces = [(i, b_coder.id_to_piece(i)) for i in b_coder.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if any(b"".join(part for _, part in side) != whole for side in (a, b)):
            a = b = []
        owners = [[at for at, (_, part) in enumerate(side) for _ in part] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners, strict=True)))]
        held.update(set(links))
        ends = [set(itertools.accumulate(len(part) for _, part in side)) for side in (a, b)]
        groups, at = [], 0
        for end in sorted(ends[0] & ends[1]):
            parts = (",".join(str(side[i][0]) for i in sorted(set(own[at:end]))) for side, own in zip((a, b), owners, strict=True))
            groups.append("|".join(parts))
            at = end
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    return [
        (i, n_a, n_b, n_groups, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), sha)
        for i, (n_a, n_b, n_groups, links, sha) in enumerate(rows)
    ]


def test_alignment(spark, tokenizers):
    rng = random.Random(6)
    texts = [None, "", " ", "\n", "a  b\n c\n\n d\t\te <s> x", "<|endoftext|> </s>", "x▁y", "don't I'll", "ﬁ é 漢字 🎉\0", "\r\n a\r\n"]
    texts += ["".join(rng.choices("ab'1 \n\t\r é<s>漢.,", k=rng.randint(1, 60))) for _ in range(600)]
    texts += [" ".join(rng.choices(["the", "tokenizer", "Übung,", "naïve.", "x1"], k=2_000)), "the end. " * 3]
    docs = _docs(spark, texts)
    assert sorted(map(tuple, alignment.align(docs, *tokenizers).collect())) == _aligned_by_bytes(texts, *tokenizers)
    assert alignment.align(docs.where(F.lit(False)), *tokenizers).count() == 0
