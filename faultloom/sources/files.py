"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def input_bytes(df: DataFrame, max_files: int) -> float:
    """Return the total size of the input files, or infinity if there are none or more than ``max_files``."""
    # Count the array in the JVM: fetching a large table's paths into Python would take minutes.
    uris = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return math.inf
    resolved_paths = (_resolve_path(df.sparkSession, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files in a directory."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def read(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a text file; raise without overwriting if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
