"""Compute positions in a global ordering with built-in functions, without sorting a whole group in a single task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.runtime import prepare_join_side


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal that is sent to the JVM in a single call, regardless of its length."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<bigint>")


def count_at_most(bounds: Sequence[int], key: Column) -> Column:
    """Count the ``bounds`` that are at most ``key`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_col = long_array(bounds)
    strides = F.array(
        *(F.lit(2**bit) for bit in range(len(bounds).bit_length(), -1, -1))
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.try_element_at(bounds_col, acc + stride) <= key, acc + stride
        ).otherwise(acc),
    )


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add column ``name``: the exclusive prefix sum of ``value`` per group, by ``bucket_col`` then ``order_cols``.

    Windows are partitioned by bucket, and each sum is offset by the totals of earlier buckets. ``df`` is read twice.
    """

    def sum_preceding(
        column: Column, keys: Sequence[str], ordering: Sequence[str]
    ) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(running_window) - column

    bucket_keys = [*group_cols, bucket_col]
    totals_df = df.groupBy(*bucket_keys).agg(F.sum(value).alias(name))
    offsets_df = prepare_join_side(
        totals_df.withColumn(name, sum_preceding(F.col(name), group_cols, [bucket_col]))
    )
    return df.join(offsets_df, bucket_keys).withColumn(
        name, F.col(name) + sum_preceding(value, bucket_keys, order_cols)
    )
