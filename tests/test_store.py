"""Tests for output tables under reruns, replays and failures, and for runtime safeguards."""

from types import SimpleNamespace

import pytest

from faultloom.runtime import (
    collect_summary,
    prepare_join_side,
    materialize,
    shared_dir,
    small_read_batches,
)
from faultloom.sources.store import KeyedTable, Table


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_preserves_existing_data(spark, output):
    table = output.table("units")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped halfway"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 90, id, raise_error('stopped halfway')) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]
    table.replace(spark.range(7, 9))
    assert ids(output.table("units")) == [7, 8]
    assert [spark.read.parquet(folder).count() for folder in table.superseded()] == [3]


def test_append_is_idempotent_for_replayed_batch(spark, output):
    for start_id, batch_id in ((0, "batch-1"), (0, "batch-1"), (5, "batch-10")):
        output.table("units").append(spark.range(start_id, start_id + 2), batch_id)
    assert ids(output.table("units")) == [0, 1, 5, 6]


def test_upserts_keep_the_latest_row_through_compaction(spark, output):
    table = KeyedTable(spark, output.child("units"), ["id"], max_folders=3)
    for version in range(6):
        table.upsert(
            spark.range(version, version + 3).selectExpr("id", f"{version} AS version")
        )
    assert len(table.folders()) <= 3
    assert sorted(table.read().collect()) == [
        (unit_id, min(unit_id, 5)) for unit_id in range(8)
    ]
    assert sorted(table.lookup(spark.range(3, 99, 3)).collect()) == [(3, 3), (6, 5)]


def test_compaction_does_not_rewrite_large_base_folder(spark, output):
    table = KeyedTable(spark, output.child("units"), ["id"], max_folders=3)
    table.upsert(spark.range(100_000).selectExpr("id", "0 AS version"))
    (base_folder,) = table.folders()
    for version in range(1, 6):
        table.upsert(
            spark.range(99_998, 100_000 + version).selectExpr(
                "id", f"{version} AS version"
            )
        )
    assert len(table.folders()) <= 3 and table.folders()[0] == base_folder
    assert sorted(table.read().groupBy("version").count().collect()) == [
        (0, 99_998),
        (5, 7),
    ]


def test_appends_are_compacted_and_remain_idempotent(spark, output):
    table = Table(spark, output.child("units"), max_folders=2)
    for batch_index in (0, 1, 2, 3, 0):
        table.append(spark.range(batch_index, batch_index + 2), f"batch-{batch_index}")
    assert len(table.folders()) <= 2 and ids(table) == [0, 1, 1, 2, 2, 3, 3, 4]


def test_collect_summary_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_summary(spark.range(6), 5)


@pytest.mark.parametrize("rows, hinted", [(5, True), (6, False)])
def test_join_side_is_broadcast_only_within_row_limit(spark, capsys, rows, hinted):
    prepare_join_side(spark.range(rows), max_rows=5).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == hinted


@pytest.mark.parametrize("chosen, used", [(None, "500"), ("64", "64")])
def test_small_read_batches_respects_and_restores_session_config(spark, chosen, used):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    if chosen:
        session.conf.set(config_key, chosen)
    with small_read_batches(session):
        assert session.conf.get(config_key) == used
    assert session.conf.get(config_key, None) == chosen


def test_materialize_checkpoints_to_shared_dir(spark):
    assert materialize(spark.range(4)).count() == 4
    assert (
        shared_dir(spark).removeprefix("file:") in spark.sparkContext.getCheckpointDir()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
