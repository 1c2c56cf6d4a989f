"""Shards of nearly equal bytes by histogram sort, in built-in functions only.

Each round counts the exact bytes and rows between probe keys, over all partitions of a narrow table. Only the ranges
that a boundary falls into are probed further. When all boundaries are close enough, the documents are exchanged once
(Kalé and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993).
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.llm.corpus import boxed, text_key, unpack_rows, text_or_empty
from faultloom.llm.ranges import count_at_most, long_array
from faultloom.runtime import collect_summary, materialize, task_count

_PROBES_PER_BOUNDARY = 32
_ID_BITS = 24


class RangeBoundary(NamedTuple):
    """The first key of a range, and what lies below it."""

    key: int
    bytes_below: int
    rows_below: int


class _HistogramBin(NamedTuple):
    """The rows between two neighbouring probes."""

    start: RangeBoundary
    last_key: int
    size: int


def stored_size() -> Column:
    """The bytes that a document takes: its text in UTF-8 and one separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def random_sort_key(seed: int = 42) -> Column:
    """A random order in which equal texts are neighbours, so that they part only where a boundary needs it."""
    of_text = F.shiftleft(F.xxhash64(text_key(), F.lit(seed)), _ID_BITS)
    return of_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS))


def shard_by_bytes(
    docs: DataFrame, shards: int, tolerance: float = 0.002, key: Column | None = None
) -> DataFrame:
    """The documents with ``shard`` and ``slot`` (gapless from 0 in each shard), which replace columns of those names.

    Shards are ranges of the integer ``key``, by default ``shuffled_key()``; a null key counts as 0. Each boundary is
    within ``tolerance`` times a shard's bytes of its ideal place, or else at the nearest place between two keys: rows
    of one key, such as repeats of one id and text, stay together, and no long text is cut. A null text has no bytes.
    With too few documents some shards are empty.

    A shard is sorted as several ranges if the cluster has more tasks than there are shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.coalesce(
        (random_sort_key() if key is None else key).cast("bigint"), F.lit(0)
    )
    ranges_per_shard = math.ceil(task_count(docs.sparkSession) / shards)
    ranges = shards * ranges_per_shard
    slack = [
        0.25 / ranges if index % ranges_per_shard else tolerance / shards
        for index in range(1, ranges)
    ]
    splitters = find_range_boundaries(
        materialize(docs.select(key.alias("key"), stored_size().alias("size"))), slack
    )

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = (
        rows - rows_below[index - index % ranges_per_shard]
        for index, rows in enumerate(rows_below)
    )
    in_range = Window.partitionBy("range").orderBy("key", "boxed.doc_id", "text_key")
    placed = (
        boxed(docs, key=key, text_key=text_key())
        .withColumn(
            "range",
            count_at_most([splitter.key for splitter in splitters], F.col("key")),
        )
        .repartitionById(ranges, "range")
        .withColumn(
            "slot",
            long_array(first_slots)[F.col("range")] + F.row_number().over(in_range) - 1,
        )
        .withColumn("shard", F.floor(F.col("range") / ranges_per_shard).cast("int"))
    )
    return unpack_rows(placed, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new Parquet folder per shard, whose files in the order of their names hold the slots in order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_range_boundaries(
    sized: DataFrame, slack: Sequence[float]
) -> list[RangeBoundary]:
    """Keys that cut rows (``key``, ``size``) into ``len(slack) + 1`` ranges of equal bytes.

    ``slack`` says by what share of all bytes each may be off. Splitters beyond the last row are left out.
    """
    probes = []
    while cells := _histogram(sized, probes):
        starts = [cell.start.bytes_below for cell in cells]
        total = starts[-1] + cells[-1].size
        nearest, unsettled, holding = [], Counter(), set()
        for number, allowed in enumerate(slack, 1):
            target = total * number / (len(slack) + 1)
            index = bisect_right(starts, target) - 1
            cell = cells[index]
            short = target - starts[index]
            over = starts[index] + cell.size - target
            nearest.append(index + (over < short))
            holding.update((index, index + 1))
            if min(short, over) > allowed * total and cell.start.key < cell.last_key:
                unsettled[cell] += 1
        if not unsettled:
            return [cells[index].start for index in nearest if index < len(cells)]
        edges = {cells[index].start.key for index in holding if index < len(cells)}
        probes = sorted(
            edges.union(
                *(_probe_keys(cell, targets) for cell, targets in unsettled.items())
            )
        )
    return []


def _probe_keys(cell: _HistogramBin, targets: int) -> set[int]:
    count = targets * _PROBES_PER_BOUNDARY
    return {
        cell.start.key + (cell.last_key - cell.start.key) * step // count
        for step in range(1, count + 1)
    }


def _histogram(sized: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    counted = sized.groupBy(count_at_most(probes, F.col("key")).alias("cell")).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    cells, bytes_below, rows_below = [], 0, 0
    for row in sorted(
        collect_summary(counted, len(probes) + 1), key=lambda row: row["cell"]
    ):
        cells.append(
            _HistogramBin(
                RangeBoundary(row["first"], bytes_below, rows_below),
                row["last"],
                row["size"],
            )
        )
        bytes_below += row["size"]
        rows_below += row["rows"]
    return cells
