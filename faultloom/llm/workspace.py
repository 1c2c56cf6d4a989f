"""Utilities for staging intermediate tables on shared storage and managing Python worker memory."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultloom.runtime import new_work_dir

# Broadcasting this many narrow rows uses about 25 MB per executor.
MAX_LOOKUP_ROWS = 500_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A temporary staging directory for one operator's intermediate tables, deleted on context exit.

    Tables are written to shared storage as Parquet, so they survive executor loss, support column pruning and give the
    optimizer accurate size statistics. Results must be materialized before the context exits.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_work_dir(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def stage_and_count(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Stage a DataFrame and count its rows, or only those matching ``condition``, in the same pass."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        return (
            self.stage(df.observe(observation, count_expr.alias("rows"))),
            observation.get["rows"],
        )

    def lookup(self, df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
        """Stage the smaller side of a join, and broadcast it if it has at most ``max_rows`` rows.

        A larger table is shuffled. Because it is a plain scan, Spark can then split skewed keys on the other side.
        """
        staged_df, row_count = self.stage_and_count(df)
        return broadcast_if(staged_df, row_count <= max_rows)


def broadcast_if(df: DataFrame, is_small: bool) -> DataFrame:
    """Add a broadcast join hint if ``is_small`` is true."""
    return df.hint("broadcast") if is_small else df


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    An executor holds several off-heap copies of each batch, and the kernels work on small slices anyway.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def release_memory() -> None:
    """Release unused memory. Python workers are reused across tasks and would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a function that tasks call to get ``factory(*args)``, computed lazily once per Python worker.

    ``args`` is broadcast, so its size must not grow with the corpus.
    """
    broadcast_cache = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create
