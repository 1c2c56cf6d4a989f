"""Conversions between wide sensor columns and a single array column.

Row-wise operations run on a packed ``array<double>``, in which null or NaN marks a missing value as in the
table. This keeps query plans and generated code small regardless of table width. Wide expressions are built
as SQL strings, which take one Py4J call instead of thousands.
"""

import json
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAN = float("nan")
INFINITY = float("inf")
NAN_SQL = "double('NaN')"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < INFINITY


def is_missing(value: Column) -> Column:
    """Return whether a value is null or NaN. Infinite values do not count as missing."""
    return value.isNull() | F.isnan(value)


def has_no_missing(values: Column) -> Column:
    """Return whether an array has no missing values. Avoids a lambda, which Spark would evaluate without codegen."""
    return F.array_contains(values, NAN).eqNullSafe(False)


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array of strings."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def integers(values: Iterable[int]) -> Column:
    """Build a constant array of integers."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<int>"
    )


def sensor_array_sql(
    sensors: Sequence[str],
    available_cols: Collection[str] | None = None,
    fill_values: Sequence[float] = (),
) -> str:
    """Build SQL that packs sensor columns into one array, with null for sensors not in ``available_cols``.

    If given, ``fill_values`` holds one value per sensor, used to impute missing readings.
    """
    known_cols = set(sensors if available_cols is None else available_cols)
    exprs = (quote(sensor) if sensor in known_cols else "NULL" for sensor in sensors)
    if fill_values:
        pairs = zip(exprs, fill_values, strict=True)
        exprs = (
            f"if({expr} <= double('inf'), {expr}, double('{float(value)}'))"
            for expr, value in pairs
        )
    return f"cast(array({', '.join(exprs)}) AS array<double>)"


def pack(
    sensors: Sequence[str], available_cols: Collection[str] | None = None
) -> Column:
    """Pack sensor columns into one array column using ``sensor_array_sql``."""
    return F.expr(sensor_array_sql(sensors, available_cols))


def array_to_columns(
    df: DataFrame, values: Column, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Expand ``values`` into one named column per element, retaining ``keep_cols``."""
    exprs = (
        f"get(_values, {index}) AS {quote(name)}" for index, name in enumerate(names)
    )
    return df.select(*keep_cols, values.alias("_values")).selectExpr(
        *map(quote, keep_cols), *exprs
    )


def names_at(names: Sequence[str], indices: Column) -> Column:
    """Map an array of zero-based indices to the corresponding names."""
    names_array = string_array(names)
    return F.transform(indices, lambda index: F.get(names_array, index))


def present_sql(array_expr: str) -> str:
    """Build SQL that filters missing values out of an array. Relies on Spark ordering NaN above infinity."""
    return f"filter({array_expr}, cell -> cell <= double('inf'))"


def present_count(array_expr: str) -> Column:
    """Count the non-missing values in a SQL array expression."""
    return F.expr(f"size({present_sql(array_expr)})")


def any_present(array_expr: str) -> Column:
    """Return whether a SQL array expression has any non-missing value."""
    return F.expr(f"(array_min({array_expr}) <= double('inf')) IS TRUE")


def select_elements_sql(column: str, indices: Sequence[int]) -> str:
    """Build SQL that selects the elements at fixed zero-based ``indices``, using one slice per contiguous run."""
    runs: list[list[int]] = []
    for index in indices:
        if runs and index == sum(runs[-1]):
            runs[-1][1] += 1
        else:
            runs.append([index, 1])
    slices = (
        f"slice({column}, {start + 1}, {length})" for start, length in runs or [(0, 0)]
    )
    return f"concat({', '.join(slices)})"


def gather(values: Column, indices: Column, default: float | None = None) -> Column:
    """Select the elements at each row's zero-based ``indices``, using ``default`` for a null index or element."""
    # Pass the array as an argument so it is evaluated once. Capturing it in the lambda would evaluate it per index.
    repeated = F.array_repeat(values, F.size(indices))
    return F.zip_with(
        repeated,
        indices,
        lambda array, index: F.coalesce(F.get(array, index), F.lit(default)),
    )


def positions_of(target_names: Sequence[str], names: Column) -> Column:
    """Return the zero-based index of each target name's first occurrence in ``names``, or null if absent.

    Uses Arrow's hash lookup because Spark's array and map lookups are linear scans, making the total cost quadratic.
    """

    @F.arrow_udf("array<int>")
    def first_positions(batch: pa.Array) -> pa.Array:
        col_indices = pc.index_in(
            batch.flatten(), pa.array(target_names, pa.string())
        ).fill_null(len(target_names))
        row_indices = pc.list_parent_indices(batch).to_numpy()
        positions = np.arange(len(row_indices)) - np.searchsorted(
            row_indices, row_indices
        )
        min_positions = np.full((len(batch), len(target_names) + 1), len(row_indices))
        np.minimum.at(min_positions, (row_indices, col_indices.to_numpy()), positions)
        return to_list_array(
            np.ma.masked_equal(min_positions[:, :-1], len(row_indices)).astype(np.int32)
        )

    return first_positions(names)


def scatter(indices_col: str, values_col: str, width: int) -> Column:
    """Expand sparse values at ascending zero-based indices into an array of length ``width``, with null elsewhere."""
    lower_bounds = F.array_prepend(indices_col, -1)
    upper_bounds = F.array_append(indices_col, width)
    gaps = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.array_repeat(F.lit(None).cast("double"), high - low - 1),
    )
    runs = F.zip_with(
        gaps, values_col, lambda gap, value: F.concat(gap, F.array(value))
    )
    return F.slice(F.flatten(runs), 1, width)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
