"""Text quality by voting among the nearest labelled documents.

A text is described by its words, counted by hash, and by its shape: runs of
letters, digits and symbols, counted as n-grams of character classes, and how
often its strings repeat.  A singular
value decomposition of the labelled documents' counts gives a latent space.
Every document is compared there with all labelled vectors by exact cosine, in
blocks, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERMS = 2048
_SPECTRUM = 8
_WORDS = 512
_SIZE = _TERMS + _SPECTRUM + _WORDS
_CLASSES = 40
_BATCH = 256


@dataclass(frozen=True)
class Neighbours:
    """Labelled documents in the latent space."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


@cache
def _classes() -> np.ndarray:
    """Character class of every code point of the basic plane: letters, capitals,
    digits, white space, line ends, each ASCII symbol, and all else."""
    classes = np.zeros(0x10000, np.uint8)
    symbols = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    for code in range(0x10000):
        letter = chr(code)
        if letter.isalpha():
            classes[code] = 2 if letter.isupper() else 1
        elif letter.isdigit():
            classes[code] = 3
        elif letter == "\n":
            classes[code] = 4
        elif letter.isspace():
            classes[code] = 5
        elif letter in symbols:
            classes[code] = 6 + symbols.index(letter)
    return classes


def _features(text: str) -> np.ndarray:
    """Log-scaled counts of class n-grams, the spectrum of repeats, and words."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    shape = _classes()[np.minimum(points, 0xFFFF)].astype(np.int64)
    out = np.zeros(_SIZE, np.float32)
    if not len(shape):
        return out
    # Runs of one class count as one, so that a word's length doesn't matter.
    runs = shape[np.concatenate(([True], shape[1:] != shape[:-1]))]
    padded = np.concatenate((runs, np.zeros(3, np.int64)))
    grams = ((padded[:-3] * _CLASSES + padded[1:-2]) * _CLASSES + padded[2:-1]) * _CLASSES + padded[3:]
    counts = np.bincount(grams * 2654435761 % 2**32 * _TERMS >> 32, minlength=_TERMS)
    out[:_TERMS] = np.log1p(counts * (1000 / len(runs)))
    if len(points) >= 8:
        wide = points.astype(np.uint64)
        codes = wide[:-7].copy()
        for step in range(1, 8):
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + wide[step : len(wide) - 7 + step]
        codes.sort()
        edges = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1], [True])))
        repeats = np.diff(edges)
        size = np.minimum(np.log2(repeats).astype(int), _SPECTRUM - 1)
        out[_TERMS : _TERMS + _SPECTRUM] = 10 * np.bincount(size, weights=repeats, minlength=_SPECTRUM) / len(codes)
    if words := Counter(text.lower().split()):
        places = [xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) % _WORDS for word in words]
        counts = np.bincount(places, weights=list(words.values()), minlength=_WORDS)
        # Roots of shares have length 1, however long the text is.
        out[_TERMS + _SPECTRUM :] = 10 * np.sqrt(counts / counts.sum())
    return out


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.stack([_features(text or "") for text in texts])


def _project(features: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    vectors = (features - centre) @ axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, dimensions: int = 48) -> Neighbours:
    """Fit on the ``text`` of ``docs`` and the ``label``, 0 or 1, of ``labels``, by ``doc_id``.

    ``sample`` bounds the labelled documents used: those with the least hash of
    their id, the same in every run.  Rows without a label are left out.  With no
    labelled row at all, every text scores one half.
    """
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([_features(text or "").astype("<f2").tobytes() for text in texts])

    few = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(few.select("doc_id", "label")), "doc_id")
    described = F.pandas_udf(describe, "binary")(F.col("text"))
    rows = chosen.select(F.col("label").cast("double"), described.alias("features")).collect()
    features = np.array([np.frombuffer(row["features"], "<f2") for row in rows], np.float32)
    if not len(rows):
        features = np.zeros((0, _SIZE), np.float32)
    centre = features.mean(0) if len(rows) else np.zeros(features.shape[1], np.float32)
    _, axes = np.linalg.eigh((features - centre).T @ (features - centre))
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32)
    labels = np.array([row["label"] for row in rows], np.float32)
    return Neighbours(centre, axes, _project(features, centre, axes), labels)


def quality_score(text: Column, model: Neighbours, voters: int = 25) -> Column:
    """Score from 0 to 1, higher for texts like those labelled 1.

    The ``voters`` most similar labelled documents vote.  Null text counts as
    empty, which has a shape of its own and is scored like any other.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = min(voters, len(model.labels))
        for texts in batches:
            out = [np.empty(0)]
            for at in range(0, len(texts), _BATCH):
                block = _project(_matrix(texts.iloc[at : at + _BATCH]), model.centre, model.axes)
                if not count:
                    out.append(np.full(len(block), 0.5))
                    continue
                cosines = block @ model.vectors.T
                nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
                weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6)
                votes = (weights * model.labels[nearest]).sum(1) / weights.sum(1)
                out.append(np.clip(votes, 0, 1))
            yield pd.Series(np.concatenate(out).astype(float))

    return F.pandas_udf(score, "double")(text)
