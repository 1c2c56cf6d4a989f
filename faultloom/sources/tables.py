"""Readers for the source tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType

from faultloom.functions.arrays import quote
from faultloom.runtime import collect_row, stage
from faultloom.settings import ID, LABEL
from faultloom.sources import files
from faultloom.sources.schemas import (
    LABELLED_EXPORT,
    TABLE_SCHEMAS,
    UNLABELLED_EXPORT,
    export_schema,
)
from faultloom.sources.store import Table


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path to ``<name>.parquet``, falling back to ``<name>.csv`` for exports."""
    stem = f"{data_dir.rstrip('/')}/{name}"
    suffixes = (".parquet",) if name in TABLE_SCHEMAS else (".parquet", ".csv")
    for suffix in suffixes:
        if files.exists(spark, stem + suffix):
            return stem + suffix
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a fixed-schema table from the data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(spark, data_dir, name)
    )


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export of labelled units."""
    return read_export(spark, table_path(spark, data_dir, LABELLED_EXPORT))


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export of unlabelled units."""
    return read_export(spark, table_path(spark, data_dir, UNLABELLED_EXPORT))


def read_export(spark: SparkSession, path: str, parse_once: bool = True) -> DataFrame:
    """Read a one-row-per-unit export from Parquet or CSV with a header, applying the export schema.

    ``path`` may be a file, a directory or a job's output table. Column names are lower-cased.
    Most jobs scan an export several times for a few columns each time, so CSV is first
    staged as Parquet in the shared directory unless ``parse_once`` is false.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no export at {path}.")
    table = Table(spark, path)
    paths = table.folders() if table.exists() else [path]
    if not is_csv(spark, paths[0]):
        return _cast_to_export_schema(spark.read.parquet(*paths), path)
    df = _read_csv(spark, paths)
    return stage(df) if parse_once else df


def check_export(df: DataFrame, labelled: bool) -> None:
    """Raise ``ValueError`` unless ids are non-null and unique and, if ``labelled``, every label is 0 or 1."""
    if labelled and LABEL not in df.columns:
        raise ValueError(f"The labelled export has no {LABEL} column.")
    checks = {
        "rows without an id": f"count_if({ID} IS NULL)",
        "repeated ids": f"count({ID}) - count(DISTINCT {ID})",
    }
    if labelled:
        checks["labels other than 0 or 1"] = (
            f"count_if(({LABEL} IN (0, 1)) IS NOT TRUE)"
        )
    counts = collect_row(
        df.selectExpr(*(f"{sql} AS `{name}`" for name, sql in checks.items()))
    )
    if violations := [f"{count} {name}" for name, count in counts.items() if count]:
        raise ValueError(f"The export has {' and '.join(violations)}.")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or any entry directly under it, has a CSV extension."""
    names = (
        [path] if files.is_file(spark, path) else [path, *files.list_names(spark, path)]
    )
    return any(name.endswith((".csv", ".csv.gz")) for name in names)


# Validate each file's header against the schema and fail fast on non-numeric values.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def _read_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    columns = [name.lower() for name in spark.read.csv(paths, header=True).columns]
    _require_id(columns, paths[0])
    return spark.read.schema(export_schema(columns)).options(**CSV_OPTIONS).csv(paths)


def _cast_to_export_schema(df: DataFrame, path: str) -> DataFrame:
    expected_schema = export_schema(name.lower() for name in df.columns)
    _require_id(expected_schema.names, path)
    field_pairs = list(zip(df.schema, expected_schema, strict=True))
    if all(
        (actual.name, actual.dataType) == (expected.name, expected.dataType)
        for actual, expected in field_pairs
    ):
        return df
    for actual, expected in field_pairs:
        if not isinstance(
            actual.dataType,
            IntegralType if expected.name in (ID, LABEL) else NumericType,
        ):
            raise ValueError(
                f"Column {actual.name} of {path} is {actual.dataType.simpleString()}, "
                f"not {expected.dataType.simpleString()}."
            )
    return df.selectExpr(
        *(
            f"cast({quote(actual.name)} AS {expected.dataType.simpleString()}) AS {quote(expected.name)}"
            for actual, expected in field_pairs
        )
    )


def _require_id(columns: list[str], path: str) -> None:
    if ID not in columns:
        raise ValueError(f"The export at {path} has no {ID} column.")
