"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds
(multiplies) the vectors of its letters, each rotated by its place; a text's
vector bundles (adds) those of its n-grams.  A language's prototype is the
bundle of its texts, and a text gets the language of the prototype with the
greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_ROWS = 4096
_BATCH = 128
_GRAMS = 8192


@cache
def _letters() -> np.ndarray:
    """Row of the letter table for every code point; 0 for other characters."""
    rows = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            rows[code] = low if low < _ROWS // 2 else _ROWS // 2 + low % (_ROWS // 2)
    return rows


@cache
def _vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_ROWS, DIMENSIONS))


def _ngrams(text: str) -> np.ndarray:
    """Letter trigrams as integers; every run of other characters is one boundary."""
    rows = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    if not rows.any():
        return np.empty(0, np.int64)
    rows = np.concatenate(([0], rows, [0]))
    rows = rows[np.concatenate(([True], (rows[1:] != 0) | (rows[:-1] != 0)))]
    return (rows[:-2] * _ROWS + rows[1:-1]) * _ROWS + rows[2:]


def _bundle(texts: list[str], group: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the n-gram vectors of the texts of each group."""
    grams = [_ngrams(text) for text in texts]
    codes, at = np.unique(np.concatenate([np.empty(0, np.int64), *grams]), return_inverse=True)
    if not len(codes):
        return np.zeros((groups, DIMENSIONS), np.float32)
    owner = np.repeat(group, [len(g) for g in grams])
    counts = np.bincount(owner * len(codes) + at, minlength=groups * len(codes)).reshape(groups, -1)
    first, second, third = np.roll(_vectors(), 2, 1), np.roll(_vectors(), 1, 1), _vectors()
    total = np.zeros((groups, DIMENSIONS), np.float32)
    # The vectors of all n-grams at once would take hundreds of megabytes.
    for low in range(0, len(codes), _GRAMS):
        part = codes[low : low + _GRAMS]
        bound = first[part // _ROWS**2] * second[part // _ROWS % _ROWS] * third[part % _ROWS]
        total += counts[:, low : low + _GRAMS].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype per language, from all rows with ``text`` and ``lang``.

    Each task returns one vector per language, so what reaches the driver is
    bounded by tasks and languages, not by documents.
    """
    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for at in range(0, len(frame), 4 * _BATCH):
                part = frame.iloc[at : at + 4 * _BATCH]
                group, names = pd.factorize(part["lang"])
                for name, vector in zip(names, _bundle(list(part["text"]), group, len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "sums": list(sums.values())})

    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    parts = labelled.mapInPandas(bundle, "lang string, sums array<double>")
    indexed = parts.select("lang", F.posexplode("sums").alias("place", "value"))
    summed = indexed.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes = {}
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
    for row in rows.collect():
        vector = np.array([cell["value"] for cell in row["vector"]])
        if vector.any():
            prototypes[row["lang"]] = vector / np.linalg.norm(vector)
    return dict(sorted(prototypes.items()))


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score``, the cosine with its prototype.

    Null text, text without a letter, and any text when no language is known
    give ``und`` with score 0.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    known = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = [np.empty(0, int)], [np.empty(0)]
            for at in range(0, len(texts), _BATCH):
                part = [text or "" for text in texts.iloc[at : at + _BATCH]]
                vectors = _bundle(part, np.arange(len(part)), len(part))
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ known.T / np.maximum(norms, 1e-9)[:, None]
                cosines[:, -1] = -2  # unknown is no candidate ...
                first = cosines.argmax(1)
                first[norms == 0] = len(names) - 1  # ... unless there is nothing to compare
                best.append(first)
                score.append(np.clip(np.where(norms > 0, cosines.max(1), 0), 0, 1))
            yield pd.DataFrame({"lang_pred": names[np.concatenate(best)], "score": np.concatenate(score)})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without the documents that have no identifiable language.

    Where ``lang`` is null, it becomes the predicted language.
    """
    predicted = docs.select(F.struct("*").alias("row"), language(F.col("text"), prototypes).alias("language"))
    kept = predicted.where(F.col("language.lang_pred") != UNKNOWN)
    lang = F.coalesce("row.lang", "language.lang_pred").alias("lang")
    return kept.select(*(lang if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))
