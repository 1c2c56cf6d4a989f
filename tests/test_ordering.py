"""Tests for running totals and as-of joins on skewed keys."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultloom.operators.ordering import (
    as_of_join,
    first_rows,
    is_skewed_key,
    running_totals,
    with_row_number,
)


@pytest.mark.parametrize(
    "descending, bounds", [(False, None), (True, None), (False, []), (True, [3.0])]
)
def test_running_totals_are_independent_of_range_bounds(spark, descending, bounds):
    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(
        {
            "key": rng.choice([1, 1, 1, 2, 3], 300),
            "at": np.arange(-150.0, 150),
            "n": rng.integers(9, size=300),
        }
    )
    actual = running_totals(
        spark.createDataFrame(input_pdf), ["key"], "at", ["n"], descending, bounds
    )
    actual = actual.toPandas().sort_values("at", ascending=not descending)
    assert actual["n_so_far"].tolist() == actual.groupby("key")["n"].cumsum().tolist()
    assert (
        actual["n_total"].tolist()
        == actual.groupby("key")["n"].transform("sum").tolist()
    )
    assert len(actual) == len(input_pdf)


def test_row_numbers_distinguish_ids_beyond_double_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 50).repartition(3)
    numbered_rows = with_row_number(ids_df, "id", "position").collect()
    assert {row.id - row.position for row in numbered_rows} == {2**62 - 1}


def test_first_rows_selects_by_value_not_input_order(spark):
    ids_df = spark.range(100, 0, -7)
    assert sorted(row.id for row in first_rows(ids_df, F.col("id"), 3).collect()) == [
        2,
        9,
        16,
    ]
    assert first_rows(ids_df, F.col("id"), 99).count() == 15


def test_as_of_join_forward_fills_state_across_ranges(spark):
    rng = np.random.default_rng(1)
    events = [
        (int(k), int(t))
        for k, t in zip(rng.choice([1, 1, 2, 3], 200), rng.integers(100, size=200))
    ]
    states = [(1, 10, 5), (1, 10, 7), (1, 80, 2), (2, 50, 1), (9, 0, 4)]
    joined_rows = as_of_join(
        spark.createDataFrame(events, "key int, time bigint"),
        spark.createDataFrame(states, "key int, time bigint, state int"),
        "key",
        "time",
        "state",
    ).collect()
    assert len(joined_rows) == len(events)
    for key, time, state in joined_rows:
        candidates = [(t, s) for k, t, s in states if k == key and t <= time]
        assert state == (max(candidates)[1] if candidates else None)


def test_is_skewed_key_flags_hot_and_null_keys_with_few_false_positives(spark):
    df = spark.range(5_000).selectExpr(
        "CASE WHEN id % 5 = 0 THEN -1 WHEN id != 7 THEN id END AS key"
    )
    skewed_keys = {row.key for row in df.where(is_skewed_key(df, "key")).collect()}
    assert {-1, None} <= skewed_keys and len(skewed_keys) < 20


@pytest.mark.parametrize("frequent", [[], [1], [1, 2, 3]])
def test_as_of_join_handles_nulls_and_duplicates_regardless_of_skew(spark, frequent):
    states = [
        (1, None, 3),
        (1, 10, 5),
        (1, 10, 7),
        (1, 10, 7),
        (1, 30, None),
        (2, 20, 1),
        (None, 0, 9),
    ]
    expected = [
        (None, 5, None),
        (1, None, None),
        (1, 9, 3),
        (1, 10, 7),
        (1, 10, 7),
        (1, 31, None),
    ]
    expected += [(2, 19, None), (2, 20, 1), (3, 20, None)]
    joined_df = as_of_join(
        spark.createDataFrame([row[:2] for row in expected], "key int, time bigint"),
        spark.createDataFrame(states, "key int, time bigint, state int"),
        "key",
        "time",
        "state",
        is_skewed_key(
            spark.createDataFrame([(key,) for key in frequent], "key int"), "key"
        ),
    )
    assert joined_df.orderBy("key", "time").collect() == expected
