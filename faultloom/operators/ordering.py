"""Skew-tolerant running totals, latest records and as-of joins that avoid sorting a large group in one task.

A plain window sends every row of a key to one task. Here the ordering column is first bucketed into
ranges of roughly equal size. Windows are partitioned by key and range, and a small table with one row
per key and range carries the earlier ranges' results forward. Range bounds are constants in the plan,
so a task that is retried after executor loss produces the same rows.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.functions.arrays import INFINITY
from faultloom.runtime import collect_row, task_count

RANGES_PER_TASK = 4
MAX_RANGES = 8192
RANGE = "_range"


def _range_count(frame: DataFrame) -> int:
    return min(RANGES_PER_TASK * task_count(frame.sparkSession), MAX_RANGES)


def is_skewed_key(frame: DataFrame, key: str) -> Column:
    """Return a predicate matching null keys and all keys with more rows in ``frame`` than one range holds.

    Takes one pass and shuffles no rows. False positives are possible, but there are never more keys than ranges.
    """
    (frequent_keys,) = collect_row(
        frame.freqItems([key], 1 / _range_count(frame))
    ).values()
    return F.col(key).isNull() | F.col(key).isin(
        [value for value in frequent_keys if value is not None]
    )


def range_bounds(frame: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column into ranges of roughly equal row count."""
    num_ranges = _range_count(frame)
    return frame.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )


def with_range(
    frame: DataFrame, column: str, bounds: Sequence[float] | None
) -> DataFrame:
    """Add ``RANGE``, the index of the range that each value of ``column`` falls in."""
    if bounds is None:
        bounds = range_bounds(frame, column)
    splits = sorted({-INFINITY, 0.0, INFINITY, *bounds})
    bucketed_df = Bucketizer(splits=splits, inputCol=column, outputCol=RANGE).transform(
        frame
    )
    # A nullable join key would get a null filter on one side only, preventing shuffle reuse between the sides.
    return bucketed_df.withColumn(RANGE, F.expr(f"coalesce(int({RANGE}), 0)"))


def running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    descending: bool = False,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``<count>_so_far`` (including the current row) and ``<count>_total`` for each count column.

    ``order_col`` must be numeric and unique within a key, and neither it nor the keys may be missing. Pass
    ``bounds`` when a table that is cheaper to scan than ``frame`` can supply them; any bounds give the same result.
    """
    direction = F.desc if descending else F.asc
    bucketed_df = with_range(frame, order_col, bounds)
    partition_cols = [*keys, RANGE]

    across_ranges = Window.partitionBy(*keys).orderBy(direction(RANGE))
    preceding_ranges = across_ranges.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = across_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .select(
            *partition_cols,
            *(
                F.coalesce(F.sum(c).over(preceding_ranges), F.lit(0)).alias(
                    f"{c}_so_far"
                )
                for c in count_cols
            ),
            *(F.sum(c).over(all_ranges).alias(f"{c}_total") for c in count_cols),
        )
    )

    within_range = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
    within_range = within_range.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(within_range)
        for c in count_cols
    }
    # Spark greatly underestimates the size of exploded arrays; without the hint it would broadcast all those rows.
    return (
        bucketed_df.join(offsets_df.hint("shuffle_hash"), partition_cols)
        .withColumns(sums)
        .drop(RANGE)
    )


def with_row_number(frame: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number, ordered by a unique numeric column."""
    numbered_df = running_totals(
        frame.withColumn("_row", F.lit(1)), [], order_col, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )


def first_rows(frame: DataFrame, sort_key: Column, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest values of a unique ``sort_key``.

    Only the sort key is ranked; the rows are then selected by a filter that is pushed down to the scan.
    """
    values_df = frame.select(sort_key.alias("value")).coalesce(
        task_count(frame.sparkSession)
    )
    smallest_df = values_df.orderBy("value").limit(count)
    cutoff = collect_row(smallest_df.agg(F.max("value").alias("last")))["last"]
    return frame.filter(sort_key <= F.lit(cutoff))


def get_latest_records(
    frame: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest ``order_cols`` values for each key.

    With map-side aggregation, even a key with a third of all rows shuffles only one row per task.
    """
    value_cols = [name for name in frame.columns if name not in (*keys, *order_cols)]
    latest_df = frame.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Join each event to its key's latest ``state_col`` at or before its numeric ``time_col``, or null if none.

    Ties on key and time resolve to the greatest state. An event with a null key or time matches nothing.
    Range bucketing takes several shuffles, so it is only used for skewed keys. Pass ``is_skewed`` when
    ``is_skewed_key`` can compute it from a table that is cheaper to scan; any such table gives the same result.
    """
    if is_skewed is None:
        is_skewed = is_skewed_key(events.select(key).union(states.select(key)), key)
    is_regular = ~is_skewed & F.col(time_col).isNotNull()
    skewed_df = _as_of_join_by_range(
        events.filter(~is_regular), states.filter(is_skewed), key, time_col, state_col
    )
    return skewed_df.unionByName(
        _as_of_join_by_key(
            events.filter(is_regular),
            states.filter(~is_skewed),
            key,
            time_col,
            state_col,
        )
    )


def _as_of_join_by_key(
    events: DataFrame, states: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Run ``as_of_join`` with a single shuffle that co-locates each key's events and states."""
    tagged_df = states.select(key, time_col, state_col, F.lit(False).alias("_is_event"))
    combined_df = events.withColumn("_is_event", F.lit(True)).unionByName(
        tagged_df, allowMissingColumns=True
    )
    timestamped_state = F.when(~F.col("_is_event"), F.struct(time_col, state_col))
    latest_state = F.max(timestamped_state).over(
        Window.partitionBy(key).orderBy(time_col)
    )[state_col]
    return (
        combined_df.repartition(key)
        .withColumn(state_col, latest_state)
        .filter("_is_event")
        .drop("_is_event")
    )


def _as_of_join_by_range(
    events: DataFrame, states: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Run ``as_of_join`` per time range, for skewed keys with too many rows for one task."""
    timestamped_df = states.select(
        key, time_col, F.struct(time_col, state_col).alias("_stamped")
    )
    combined_df = timestamped_df.unionByName(
        events.select(key, time_col), allowMissingColumns=True
    )
    bucketed_df = with_range(combined_df, time_col, range_bounds(combined_df, time_col))
    timeline_df = bucketed_df.groupBy(key, RANGE, time_col).agg(
        F.max("_stamped").alias("_stamped")
    )

    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_state_df = (
        bucketed_df.groupBy(key, RANGE)
        .agg(F.max("_stamped").alias("_stamped"))
        .select(key, RANGE, F.max("_stamped").over(preceding_ranges).alias("_carried"))
    )
    within_range = Window.partitionBy(key, RANGE).orderBy(time_col)
    latest_state = F.coalesce(F.max("_stamped").over(within_range), F.col("_carried"))[
        state_col
    ]
    resolved_df = timeline_df.join(prior_state_df, [key, RANGE]).select(
        key, time_col, latest_state.alias(state_col)
    )
    return events.join(resolved_df, [key, time_col], "left")
