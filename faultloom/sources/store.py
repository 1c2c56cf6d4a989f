"""Crash-safe output tables with atomic overwrites, exactly-once appends and upserts.

Every write goes to a new directory under the table path and is committed by creating an empty marker
of the same name in ``_commits``. Readers load only committed directories, so they never see partial
writes, and existing files are never modified or deleted. A table supports one writer at a time.

When appends accumulate, the newest directories are compacted into one. An older directory is included
only once the newer ones total half its size, which keeps write amplification logarithmic.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultloom.runtime import (
    collect_row,
    collect_summary,
    run_concurrently,
    prepare_join_side,
    materialize,
    new_work_dir,
    union_all,
)
from faultloom.sources import files

log = logging.getLogger(__name__)

_DELIVERY_NAME = re.compile(r"[A-Za-z0-9_.-]*")
# Commit kinds: overwrite, append and compaction. A compaction's suffix is how many recent directories it replaces.
_FULL, _PART, _FOLD = "full", "part", "fold"


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    delivery: str

    @property
    def name(self) -> str:
        return "-".join(part for part in self if part)

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        return cls(*[*name.split("-", 3), ""][:4])


def _next_commit(commits: Sequence[_Commit], kind: str, batch_id: str) -> _Commit:
    if not _DELIVERY_NAME.fullmatch(batch_id):
        raise ValueError(
            f"A delivery name may hold letters, digits and _.- only: {batch_id!r}"
        )
    version = max((int(commit.number) for commit in commits), default=0) + 1
    return _Commit(f"{version:08d}", kind, uuid.uuid4().hex[:8], batch_id)


class Table:
    """A Parquet or CSV table with atomic overwrites and appends.

    A write may pass a ``batch_id``, such as a micro-batch name, as an idempotency key. A second write
    with the same id is a no-op, which makes replays after a restart safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        max_folders: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.max_folders = max_folders
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return bool(batch_id) and any(c.delivery == batch_id for c in self._commits())

    def folders(self) -> list[str]:
        """Return the data directories in the current snapshot, oldest first."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        active_paths = []
        for commit in commits:
            if commit.kind == _FULL:
                active_paths.clear()
            elif commit.kind != _PART:
                del active_paths[-int(commit.kind.removeprefix(_FOLD)) :]
            active_paths.append(f"{self.path}/{commit.name}")
        return active_paths

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions, which a retention job may delete once no reader needs them."""
        active_paths = set(self.folders())
        return [
            path
            for commit in self._commits()
            if (path := f"{self.path}/{commit.name}") not in active_paths
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._load(self.folders())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` if there are no commits."""
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def replace(
        self, df: DataFrame, batch_id: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _FULL, batch_id, partition_by)

    def append(self, df: DataFrame, batch_id: str = "") -> None:
        """Append ``df``, then compact the table if it has more than ``max_folders`` directories."""
        self._write(df, _PART, batch_id, ())
        if len(paths := self.folders()) > self.max_folders:
            sizes = [files.folder_bytes(self.spark, path) for path in paths]
            num_to_compact = 2
            while num_to_compact < len(sizes) and sizes[-num_to_compact - 1] <= 2 * sum(
                sizes[-num_to_compact:]
            ):
                num_to_compact += 1
            self._write(
                self._folded(paths[-num_to_compact:]),
                f"{_FOLD}{num_to_compact}",
                "",
                (),
            )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only the rows whose numeric ``key`` is not already in the table."""
        if self.exists():
            df = materialize(df)
            existing_df = (
                self.read()
                .filter(_build_range_predicate(df, key))
                .select(F.col(key).alias("_held"))
                .distinct()
            )
            df = df.join(existing_df, F.col(key) == F.col("_held"), "anti")
        self.append(df)

    def replace_text(self, file_name: str, text: str) -> None:
        """Overwrite the table with a single small text file."""
        commit = _next_commit(self._commits(), _FULL, "")
        files.create(self.spark, f"{self.path}/{commit.name}/{file_name}", text)
        self._publish(commit)

    def _write(
        self, df: DataFrame, kind: str, batch_id: str, partition_by: Sequence[str]
    ) -> None:
        commits = self._commits()
        if batch_id and any(commit.delivery == batch_id for commit in commits):
            return
        commit = _next_commit(commits, kind, batch_id)
        writer = df.write.format(self.file_format).option("header", True)
        writer.partitionBy(*partition_by).save(f"{self.path}/{commit.name}")
        self._publish(commit)
        self._schema = df.schema

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).option("header", True)
        df = reader.load(paths, schema=self._schema)
        self._schema = df.schema
        return df

    def _commits(self) -> list[_Commit]:
        return [
            _Commit.parse(n)
            for n in files.list_names(self.spark, f"{self.path}/_commits")
        ]

    def _folded(self, paths: list[str]) -> DataFrame:
        return self._load(paths)

    def _publish(self, commit: _Commit) -> None:
        files.create(self.spark, f"{self.path}/_commits/{commit.name}")


class KeyedTable(Table):
    """A merge-on-read Parquet table with one row per key, where an upsert writes only the changed rows.

    Reads merge later upserts into the oldest directory's rows. Compacted directories are sorted by key.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_folders: int = 16
    ):
        super().__init__(spark, path, max_folders=max_folders)
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""
        self.append(df)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._overlay(*(self._load([path]) for path in self.folders()))

    def lookup(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the latest stored rows matching ``df`` on the numeric ``keys`` (default: the first key column).

        The key ranges are pushed down to the scan. A batch mostly references recent units, so
        Parquet min/max statistics let the scan skip most of a sorted directory.
        """
        keys = list(keys) or self.keys[:1]
        keys_df = prepare_join_side(df.select(*keys).dropna().distinct())
        predicate = " AND ".join(
            f"({_build_range_predicate(keys_df, key)})" for key in keys
        )
        return self._overlay(
            *(
                self._load([p]).filter(predicate).join(keys_df, keys, "semi")
                for p in self.folders()
            )
        )

    def _folded(self, paths: list[str]) -> DataFrame:
        return self._overlay(*(self._load([path]) for path in paths)).orderBy(
            *self.keys
        )

    def _overlay(self, base_df: DataFrame, *updates: DataFrame) -> DataFrame:
        if not updates:
            return base_df
        # A key appears at most once per directory, so each window partition has at most max_folders rows.
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        updates_df = union_all(
            df.withColumn("_version", F.lit(i)) for i, df in enumerate(updates)
        )
        latest_df = (
            updates_df.withColumn("_age", F.row_number().over(version_window))
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        return latest_df.unionByName(
            base_df.join(updates_df.select(*self.keys), self.keys, "left_anti")
        )


def _build_range_predicate(df: DataFrame, key: str, num_buckets: int = 32) -> str:
    """Build a SQL range predicate that covers every ``key`` value in ``df`` and excludes large gaps between them."""
    min_max_exprs = F.min(key).alias("low"), F.max(key).alias("high")
    low, high = collect_row(df.agg(*min_max_exprs)).values()
    if low is None:
        return "false"
    ranges_df = df.groupBy(F.expr(f"{key} div {(high - low) // num_buckets + 1}")).agg(
        *min_max_exprs
    )
    return " OR ".join(
        f"{key} BETWEEN {bounds['low']} AND {bounds['high']}"
        for bounds in collect_summary(ranges_df)
    )


class OutputFolder:
    """Output directory for a job's tables and reports; defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_work_dir(spark, "output")).rstrip("/")

    def child(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.path}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> Table:
        """Return the named table."""
        return Table(self.spark, self.child(name), file_format)

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return the named table, using ``keys`` as its primary key for upserts."""
        return KeyedTable(self.spark, self.child(name), keys)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several Parquet tables concurrently."""
        writes = (partial(self.table(name).replace, df) for name, df in tables.items())
        run_concurrently(self.spark, *writes)

    def report(self, name: str, content: dict) -> None:
        """Write a small report as single-line JSON, replacing any previous report with the same name."""
        self.table(name).replace_text(
            f"{name}.json", json.dumps(content, default=str) + "\n"
        )
        log.info("Wrote report %s", self.child(name))

    def read_report(self, name: str) -> dict:
        """Read the latest version of the named report."""
        return json.loads(
            files.read(self.spark, f"{self.table(name).folders()[-1]}/{name}.json")
        )
