"""Tests for streaming jobs with file-by-file input, out-of-order events and mid-batch interruptions."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from faultloom.operators import ordering
from faultloom.sources.store import KeyedTable, Table
from faultloom.streaming import monitoring, monitoring_sql
from tests import plant
from tests.comparing import assert_tables_equal, connect


def write_tables_except(data_dir, *excluded_names):
    return plant.write(
        data_dir,
        {
            name: table
            for name, table in plant.tables().items()
            if name not in excluded_names
        },
    )


def write_micro_batch(data_dir, table_names, batch_index):
    for name in table_names:
        table = plant.tables()[name]
        plant.write_input_file(
            data_dir, name, table.take(list(range(batch_index, len(table), 3)))
        )


def test_late_scores_update_outcomes_without_rereading_full_hot_key_history(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "data"
    original_lookup = KeyedTable.lookup
    rows_read = []
    data_dir = write_tables_except(input_dir, "score_log", "inspections")

    def lookup_spy(table, *args):
        matched_df = original_lookup(table, *args)
        if table.path.endswith("unit_history"):
            rows_read.append(matched_df.count())
        return matched_df

    def make_events(minutes: range, key_col: str, time_col: str, **values) -> pa.Table:
        rows = [
            {
                key_col: minute,
                "id": 12,
                time_col: plant.START + timedelta(minutes=minute),
                **values,
            }
            for minute in minutes
        ]
        return pa.Table.from_pylist(rows)

    def run_micro_batch(score_minutes: range, inspection_minutes: range):
        plant.write_input_file(
            input_dir,
            "score_log",
            make_events(
                score_minutes, "score_id", "scored_at", model_id=1, probability=0.9
            ),
        )
        plant.write_input_file(
            input_dir,
            "inspections",
            make_events(
                inspection_minutes,
                "inspection_id",
                "inspected_at",
                response=np.int32(1),
            ),
        )
        return monitoring.stream_inspection_outcomes(spark, data_dir, output.path)

    monkeypatch.setattr(KeyedTable, "lookup", lookup_spy)
    for start in (0, 1_440, 2_880):
        run_micro_batch(range(start, start + 100), range(start + 600, start + 610))
    outcomes_df = run_micro_batch(range(200, 201), range(2_880, 2_881))
    # The last batch reads the late score's hourly bucket, the two buckets it propagates to, and the inspection's bucket.
    assert rows_read == [110, 110, 110, 1 + 10 + 60 + 61]
    assert outcomes_df.filter("score_id = 200").count() == 10
    assert_tables_equal(
        outcomes_df,
        connect(data_dir)
        .sql(monitoring_sql.STREAM_INSPECTION_OUTCOMES)
        .to_arrow_table(),
    )


def test_only_skewed_keys_use_range_partitioned_join(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_with_range = ordering.with_range
    monkeypatch.setattr(
        ordering,
        "with_range",
        lambda df, *args: captured_dfs.append(df) or original_with_range(df, *args),
    )
    num_events = 3_000
    unit_ids = np.where(np.arange(num_events) % 5, np.arange(num_events), 0)
    event_ids = np.arange(num_events)
    timestamps = [
        plant.START + timedelta(minutes=minute) for minute in range(num_events + 120)
    ]
    scores = {
        "score_id": event_ids,
        "id": unit_ids,
        "model_id": [1] * num_events,
        "probability": [0.9] * num_events,
    }
    inspections = {
        "inspection_id": event_ids,
        "id": unit_ids,
        "response": np.ones(num_events, np.int32),
    }
    logs = {
        "score_log": pa.table(scores | {"scored_at": timestamps[:num_events]}),
        "inspections": pa.table(
            inspections | {"inspected_at": timestamps[-num_events:]}
        ),
    }
    data_dir = plant.write(tmp_path, plant.tables() | logs)
    outcomes_df = monitoring.stream_inspection_outcomes(spark, data_dir)
    (skewed_events_df,) = captured_dfs
    # Unit 0 has 20% of both the scores and the inspections; each of these events is passed to with_range once.
    assert skewed_events_df.filter("id = 0").count() == 2 * num_events / 5
    assert skewed_events_df.filter("id != 0").count() < 50
    assert_tables_equal(
        outcomes_df,
        connect(data_dir)
        .sql(monitoring_sql.STREAM_INSPECTION_OUTCOMES)
        .to_arrow_table(),
    )


def test_score_with_null_timestamp_is_treated_as_earliest(spark, tmp_path):
    # Deliberately invalid synthetic logs: a score and an inspection have null timestamps,
    # and another inspection has a null unit ID.
    next_day = plant.START + timedelta(days=1)
    scores = {
        "score_id": [1, 2],
        "id": [7, 7],
        "model_id": [1, 1],
        "probability": [0.9, 0.1],
    }
    inspections = {
        "inspection_id": [1, 2, 2, 3, 4],
        "id": [7, 7, 7, 7, None],
        "response": np.ones(5, np.int32),
    }
    logs = {
        "score_log": pa.table(scores | {"scored_at": [None, next_day]}),
        "inspections": pa.table(
            inspections
            | {"inspected_at": [plant.START, next_day, next_day, None, next_day]}
        ),
    }
    outcomes_df = monitoring.stream_inspection_outcomes(
        spark, plant.write(tmp_path, plant.tables() | logs)
    )
    assert sorted(outcomes_df.collect()) == [(1, 7, 1, "tp", 0), (2, 7, 2, "fn", 500)]
