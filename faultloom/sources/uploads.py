"""Parse user-uploaded CSV files, each with its own header, into one row per data line.

Files are split into blocks of lines so that multiple tasks can process a large file in parallel.
Column positions are resolved from the header once per block; each line only looks up cells by index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import NAN_SQL, gather, positions_of, string_array
from faultloom.settings import ID, LABEL

OK = "ok"
LINES_PER_BLOCK = 256

_LINE_END = r"\r?\n"
_CELL = r"(?:NaN|[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)?+"
_NUMERIC_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"


def compare_headers(uploads: DataFrame, required_sensors: Sequence[str]) -> DataFrame:
    """Compare each file's header with ``required_sensors``, reporting matched, missing and extra columns."""
    first_line = F.split("csv_text", _LINE_END, 2)[0]
    column_names = F.when(first_line != "", F.split(first_line, ",")).otherwise(
        string_array([])
    )
    return uploads.select("upload_id", column_names.alias("names")).select(
        "upload_id",
        F.array_contains("names", ID).alias("has_id"),
        F.array_contains("names", LABEL).alias("has_response"),
        F.size(F.array_intersect(string_array(required_sensors), "names")).alias(
            "common_count"
        ),
        F.array_except(string_array(required_sensors), "names").alias("absent_sensors"),
        F.size(
            F.array_except("names", string_array([*required_sensors, ID, LABEL]))
        ).alias("extra_count"),
    )


def parse_sparse_lines(uploads: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Parse each data line into a ``status``, an id and sparse sensor readings.

    ``readings`` holds the non-missing values and ``positions`` their indices in ``sensors``.
    Invalid lines keep their raw ``text`` instead.
    """
    sensor_mapping_sql = (
        "transform(columns, (column, position) -> struct(column, position))"
    )
    blocks = _split_into_blocks(uploads, sensors).withColumns(
        {
            "known": F.expr(
                f"filter({sensor_mapping_sql}, sensor -> sensor.column IS NOT NULL)"
            ),
            "id_column": F.array_position("header", ID).cast("int") - 1,
        }
    )
    readings = gather(F.col("values"), F.col("known.column")).alias("reading")
    non_missing = F.filter(
        F.arrays_zip("known.position", readings), lambda cell: ~F.isnan(cell["reading"])
    )
    id_cell = F.get("cells", F.col("id_column"))
    is_valid = F.col("status") == OK
    return (
        _explode_data_lines(blocks)
        .withColumn("present", F.when(is_valid, non_missing))
        .select(
            "upload_id",
            "line_no",
            "status",
            "text",
            F.when(
                is_valid & id_cell.rlike(r"\A[0-9]+\z"), id_cell.try_cast("bigint")
            ).alias(ID),
            F.col("present.position").alias("positions"),
            F.col("present.reading").alias("readings"),
        )
    )


def parse_dense_lines(uploads: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Parse each data line into a ``status``, the upload's ``threshold`` and two dense arrays.

    ``readings`` holds the values of ``sensors``, with 0 for sensors missing from the header.
    ``measured`` holds the values of all columns in the file except the id and the label.
    """
    feature_indices_sql = (
        f"filter(sequence(0, width - 1), i -> header[i] NOT IN ('{ID}', '{LABEL}'))"
    )
    deduplicated_sql = (
        f"filter({feature_indices_sql}, i -> array_position(header, header[i]) = i + 1)"
    )
    measured = F.expr(
        f"if(size(array_distinct(header)) = width, {feature_indices_sql}, {deduplicated_sql})"
    )
    return _explode_data_lines(
        _split_into_blocks(uploads, sensors).withColumn("measured", measured)
    ).select(
        "upload_id",
        "line_no",
        "status",
        "text",
        "threshold",
        gather(F.col("values"), F.col("columns"), 0.0).alias("readings"),
        gather(F.col("values"), F.col("measured"), 0.0).alias("measured"),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text."""
    return lines.filter(F.col("status") != OK).select(
        "upload_id", "line_no", "status", "text"
    )


def _split_into_blocks(uploads: DataFrame, sensors: Sequence[str]) -> DataFrame:
    files = uploads.filter("csv_text IS NOT NULL").withColumn(
        "file", F.split("csv_text", _LINE_END)
    )
    blocks = files.selectExpr(
        "upload_id",
        "threshold",
        f"""inline(transform(
            sequence(2, greatest(size(file), 2), {LINES_PER_BLOCK}),
            start -> struct(file[0], start, slice(file, start, {LINES_PER_BLOCK}))
        )) AS (header, start, lines)""",
    )
    return (
        blocks.hint("rebalance", "upload_id", "start")
        .withColumn("header", F.split("header", ","))
        .withColumns(
            {
                "width": F.size("header"),
                "columns": positions_of(sensors, F.col("header")),
            }
        )
    )


def _explode_data_lines(blocks: DataFrame) -> DataFrame:
    is_valid = F.col("status") == OK
    values = F.expr(
        f"transform(cells, cell -> if(cell = '', {NAN_SQL}, try_cast(cell AS double)))"
    )
    return (
        blocks.select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .filter("line != ''")
        .withColumns(
            {"line_no": F.expr("start + offset"), "cells": F.split("line", ",")}
        )
        .withColumn("status", _line_status())
        .withColumns(
            {
                "values": F.when(is_valid, values),
                "text": F.when(~is_valid, F.col("line")),
            }
        )
    )


def _line_status() -> Column:
    return (
        F.when(F.size("cells") != F.col("width"), "wrong_cell_count")
        .when(~F.col("line").rlike(_NUMERIC_LINE), "bad_number")
        .otherwise(OK)
    )
