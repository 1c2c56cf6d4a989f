"""Spark session setup, checkpointing, and size limits for collects and broadcasts."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultloom.sources import files

SPLIT_BYTES = 128 * 2**20
MAX_SUMMARY_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 12
# Roughly 50 MB per executor for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_READ_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Small read batches let a thousand columns fit in the CPU cache.
    _READ_BATCH_SETTING: "500",
    # Query plans over wide tables are expensive to build and compile.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "faultloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs; master, memory and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def small_read_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Parquet reader batch size from ``build_session``, unless one is already configured."""
    configured_batch_size = spark.conf.get(_READ_BATCH_SETTING, None)
    spark.conf.set(
        _READ_BATCH_SETTING,
        configured_batch_size or SESSION_SETTINGS[_READ_BATCH_SETTING],
    )
    try:
        yield
    finally:
        if configured_batch_size is None:
            spark.conf.unset(_READ_BATCH_SETTING)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="faultloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/faultloom/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so it is computed once and survives executor loss."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, so later scans of a wide table benefit from column pruning."""
    staging_dir = new_work_dir(frame.sparkSession, "staged")
    frame.write.parquet(staging_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def is_small(frame: DataFrame) -> bool:
    """Return whether the input files are too few to use all cores and total at most ``SPLIT_BYTES``."""
    return (
        files.input_bytes(
            frame, frame.sparkSession.sparkContext.defaultParallelism // 2
        )
        <= SPLIT_BYTES
    )


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work; return larger inputs unchanged."""
    num_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(num_partitions, *keys) if is_small(frame) else frame


def prepare_join_side(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the other side. Larger inputs use a shuffle hash join. The hint is explicit
    because Spark estimates an array of a thousand readings as one number and would broadcast the other side.
    """
    materialized_df = materialize(frame)
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_rows else "shuffle_hash"
    )


def collect_summary(frame: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> list[dict]:
    """Collect a small result to the driver as dicts; raise rather than truncate if it exceeds ``max_rows``."""
    return collect_arrow(frame, max_rows).to_pylist()


def collect_row(frame: DataFrame) -> dict:
    """Collect a single-row result as a dict, or return an empty dict if there are no rows."""
    return next(iter(collect_summary(frame, 1)), {})


def collect_arrow(frame: DataFrame, max_rows: int) -> pa.Table:
    """Collect a small result to the driver as an Arrow table; raise if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Expected a summary of at most {max_rows} rows of {frame.columns}."
        )
    return table


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or schema metadata, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), frames)
