"""Pairwise Pearson correlation of sensors, over the rows where both have a finite value.

In one pass, each task reduces its partition to centred moments per sensor pair using matrix products.
The moments are then merged (Chan, Golub and LeVeque, "Updating Formulae and a Pairwise Algorithm for
Computing Sample Variances", 1979).
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import is_finite, string_array, to_matrix
from faultloom.operators.cells import unit_readings
from faultloom.runtime import collect_summary
from faultloom.settings import ID

CORRELATION_THRESHOLD = 0.95
MIN_SHARED_ROWS = 30
# A variance this small relative to the sum of squares it was computed from is rounding noise.
_CONSTANT_TOLERANCE = 1e-11
_ROWS_PER_PRODUCT = 512
# spread_* are sums of products of deviations from the means; squares_* are the sums of squares they derive from.
_MOMENT_COLUMNS = (
    "shared_rows",
    "mean_a",
    "mean_b",
    "spread_a",
    "spread_b",
    "spread_ab",
    "squares_a",
    "squares_b",
)


def find_correlated_pairs(
    units: DataFrame,
    sensors: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    min_rows: int = MIN_SHARED_ROWS,
) -> DataFrame:
    """Return the sensor pairs whose correlation is defined and exceeds ``threshold`` in absolute value.

    ``sensor_a`` precedes ``sensor_b`` in ``sensors``.
    """
    moments_df = (
        unit_readings(units, sensors, [ID])
        .mapInArrow(
            partial(_partition_moments, width=len(sensors)),
            "first int, seconds array<int>, moments binary",
        )
        .groupBy("first")
        .applyInArrow(
            _merge_moments,
            f"first int, second int, {', '.join(f'{name} double' for name in _MOMENT_COLUMNS)}",
        )
        .filter(F.col("shared_rows") >= max(min_rows, 2))
        .withColumn(
            "r", F.expr("try_divide(spread_ab, sqrt(spread_a) * sqrt(spread_b))")
        )
    )
    has_variance = F.expr(
        f"spread_a > {_CONSTANT_TOLERANCE} * squares_a AND spread_b > {_CONSTANT_TOLERANCE} * squares_b"
    )
    sensor_names = string_array(sensors)
    return moments_df.filter(
        has_variance & is_finite(F.col("r")) & (F.abs("r") > threshold)
    ).select(
        F.get(sensor_names, F.col("first")).alias("sensor_a"),
        F.get(sensor_names, F.col("second")).alias("sensor_b"),
        F.col("shared_rows").cast("bigint"),
        F.expr("greatest(-1, least(r, 1))").alias("correlation"),
    )


def find_redundant_sensors(
    pairs_df: DataFrame, sensors: Sequence[str]
) -> dict[str, str | None]:
    """Map each sensor, in order, to the first earlier retained sensor it correlates with, or None if it is retained."""
    grouped_df = pairs_df.groupBy("sensor_b").agg(
        F.collect_list("sensor_a").alias("earlier")
    )
    correlated = {
        row["sensor_b"]: set(row["earlier"])
        for row in collect_summary(grouped_df, len(sensors))
    }
    duplicate_of: dict[str, str | None] = {}
    for sensor in sensors:
        retained = (name for name, original in duplicate_of.items() if original is None)
        duplicate_of[sensor] = next(
            (name for name in retained if name in correlated.get(sensor, ())), None
        )
    return duplicate_of


def _partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """For each sensor, emit the later sensors it shares a row with and each pair's ``_MOMENT_COLUMNS``."""
    totals = np.zeros((4, width, width))
    shift = np.full(width, np.nan)
    for batch in batches if width else ():
        readings = to_matrix(batch["readings"])
        finite = np.isfinite(readings)
        # Shift by each sensor's first finite reading to avoid catastrophic cancellation.
        shift = np.where(
            np.isfinite(shift), shift, readings[finite.argmax(axis=0), np.arange(width)]
        )
        # Group units that took the same route, so each matrix product covers only a few sensors.
        route_order = np.lexsort(np.packbits(finite, axis=1).T)
        for rows in np.array_split(
            route_order, 1 + len(route_order) // _ROWS_PER_PRODUCT
        ):
            observed = np.flatnonzero(finite[rows].any(axis=0))
            mask = finite[np.ix_(rows, observed)].astype(float)
            values = np.where(
                mask, readings[np.ix_(rows, observed)] - shift[observed], 0.0
            )
            operands = (mask, mask), (values, mask), (values**2, mask), (values, values)
            for total, (left, right) in zip(totals, operands, strict=True):
                total[np.ix_(observed, observed)] += left.T @ right
    counts, sums, squares, products = totals
    first, second = (
        indices.astype(np.int32) for indices in np.nonzero(np.triu(counts, 1))
    )
    rows = counts[first, second]
    a = sums[first, second]
    b = sums[second, first]
    aa = squares[first, second]
    bb = squares[second, first]
    ab = products[first, second]
    means = shift[first] + a / rows, shift[second] + b / rows
    moments = np.column_stack(
        [rows, *means, aa - a * a / rows, bb - b * b / rows, ab - a * b / rows, aa, bb]
    )
    unique_first, offsets = np.unique(first, return_index=True)
    if len(unique_first):
        packed = [chunk.tobytes() for chunk in np.split(moments, offsets[1:])]
        yield pa.record_batch(
            {
                "first": unique_first,
                "seconds": np.split(second, offsets[1:]),
                "moments": packed,
            }
        )


def _merge_moments(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = np.zeros((0, len(_MOMENT_COLUMNS)))
    for batch in batches:
        for indices, packed in zip(
            batch["seconds"].to_numpy(False), batch["moments"].to_pylist(), strict=True
        ):
            merged = np.pad(
                merged, [(0, max(indices[-1] + 1 - len(merged), 0)), (0, 0)]
            )
            old = merged[indices]
            new = np.frombuffer(packed).reshape(len(indices), -1)
            combined = old + new
            delta = new[:, 1:3] - old[:, 1:3]
            weight = new[:, :1] / combined[:, :1]
            combined[:, 1:3] = old[:, 1:3] + weight * delta
            combined[:, 3:6] += (
                old[:, :1] * weight * delta[:, [0, 1, 0]] * delta[:, [0, 1, 1]]
            )
            merged[indices] = combined
    second = np.flatnonzero(merged[:, 0]).astype(np.int32)
    first = np.full_like(second, key[0].as_py())
    yield pa.record_batch(
        {
            "first": first,
            "second": second,
            **dict(zip(_MOMENT_COLUMNS, merged[second].T)),
        }
    )
