"""Small hand-checked cases for the statistical operators, including nulls,
ties, constant columns and single values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture(scope="module")
def letters(spark):
    return spark.createDataFrame([("b",), (None,), ("a",), ("a",), ("b",), ("c",)], "k string")


@pytest.fixture(scope="module")
def box_input(spark):
    values = [0, 0, 10, 20, 30, 40, 50, 300]
    return spark.createDataFrame([("m", v) for v in values] + [("m", None), (None, 5)], "g string, x int")


def test_number_rows_matches_python_sort_with_hot_copies(spark):
    from voltaic.operators.ordering import number_rows

    data = [(1, "x")] * 500 + [(i % 37, None if i % 5 == 0 else f"v{i % 11}") for i in range(700)] + [(None, "z")] * 3
    df = spark.createDataFrame(data, "a int, b string")
    order = [F.asc_nulls_last("a"), F.asc_nulls_first("b")]
    got = sorted((r["position"], r["a"], r["b"]) for r in number_rows(df, order).collect())

    def key(row):
        a, b = row
        return (a is None, a if a is not None else 0, b is not None, b or "")

    want = [(i + 1, a, b) for i, (a, b) in enumerate(sorted(data, key=key))]
    assert got == want
