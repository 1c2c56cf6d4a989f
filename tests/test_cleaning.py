"""Tests for reading, validating and cleaning exports."""

import pyarrow as pa
import pytest

from faultloom.operators.recipes import FeatureRecipe
from faultloom.plans.cleaning import (
    chunk_completeness_report,
    clean_test_extract,
    clean_train_extract,
    median_fill,
)
from faultloom.sources.tables import check_export, read_export, read_unlabelled
from tests import plant
from tests.comparing import assert_tables_equal


def export(num_complete: int, num_incomplete: int) -> pa.Table:
    num_rows = num_complete + num_incomplete
    sparse_readings = pa.array(
        [1.0] * num_complete + [None] * num_incomplete, pa.float64()
    )
    return pa.table(
        {"id": range(num_rows), plant.A: [0.5] * num_rows, plant.B: sparse_readings}
    )


def with_labels(units: pa.Table) -> pa.Table:
    return units.append_column("response", pa.array([0] * len(units), pa.int32()))


@pytest.mark.parametrize(
    "complete, expected",
    [(100, ("all_sensors", 2, 100)), (99, ("low_missing", 1, 299))],
)
def test_keeping_all_sensors_requires_100_complete_rows(
    spark, tmp_path, complete, expected
):
    clean_df = clean_test_extract(
        spark, plant.write(tmp_path, {"test_numeric": export(complete, 200)})
    )
    assert [
        tuple(row)
        for row in clean_df.groupBy("strategy", "sensor_count").count().collect()
    ] == [expected]


def test_keeps_all_units_when_all_sensors_are_dropped(spark, tmp_path):
    sparse_table = export(1, 3).drop_columns(plant.A)
    data_dir = plant.write(
        tmp_path,
        {"test_numeric": sparse_table, "train_numeric": with_labels(sparse_table)},
    )
    for job in (clean_test_extract, clean_train_extract):
        assert [row.readings for row in job(spark, data_dir).collect()] == [[]] * 4


def test_warns_when_no_labelled_unit_is_complete(spark, tmp_path, caplog):
    tables = {
        "test_numeric": export(5, 0),
        "train_numeric": with_labels(export(0, 5).drop_columns(plant.A)),
    }
    assert clean_train_extract(spark, plant.write(tmp_path, tables)).count() == 0
    assert "None of the 5 labelled units" in caplog.text


def test_csv_result_matches_parquet_and_rerun_overwrites_output(
    spark, plant_dir, tmp_path, output
):
    for name in ("train_numeric", "test_numeric"):
        plant.tables()[name].to_pandas().rename(columns=str.upper).to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    clean_df = clean_train_extract(spark, plant_dir, output.path)
    assert_tables_equal(
        clean_train_extract(spark, str(tmp_path), output.path), clean_df
    )

    written_df = read_export(spark, output.child("clean_labelled"))
    assert_tables_equal(
        written_df.selectExpr(
            "id",
            "response",
            f"array({', '.join(written_df.columns[1:-1])}) AS readings",
        ),
        clean_df,
    )
    report = output.read_report("clean_labelled_report")
    assert (report["rows_read"], report["rows_kept"]) == (2_000, clean_df.count())


def test_chunks_are_assigned_by_row_number_in_id_order(spark, plant_dir):
    chunks = (
        chunk_completeness_report(spark, plant_dir, chunk_rows=900)
        .orderBy("chunk_no")
        .collect()
    )
    assert [row[:4] for row in chunks] == [
        (1, 0, 2_697, 900),
        (2, 2_700, 5_397, 900),
        (3, 5_400, 5_997, 200),
    ]


def test_saved_medians_impute_another_table(spark, plant_dir, output):
    median_fill(spark, plant_dir, output.path)
    medians = output.read_report("medians")
    units_df = read_unlabelled(spark, plant_dir)
    all_null_id = plant.tables()["test_numeric"]["id"][0].as_py()
    imputed_row = (
        FeatureRecipe.median_filled(medians)
        .apply(units_df)
        .where(f"id = {all_null_id}")
        .first()
    )
    assert imputed_row.features == list(medians.values())


def test_read_export_enforces_schema(spark, tmp_path):
    tables = {
        "text": pa.table({"id": [1], plant.A: ["high"]}),
        "anonymous": pa.table({plant.A: [0.1]}),
    }
    data_dir = plant.write(
        tmp_path,
        tables | {"narrow": pa.table({"Id": pa.array([1], pa.int32()), plant.A: [2]})},
    )
    assert read_export(spark, f"{data_dir}/narrow.parquet").dtypes == [
        ("id", "bigint"),
        (plant.A, "double"),
    ]
    for name, expected_error in (("text", "is string"), ("anonymous", "no id column")):
        with pytest.raises(ValueError, match=expected_error):
            read_export(spark, f"{data_dir}/{name}.parquet")
    with pytest.raises(FileNotFoundError):
        read_export(spark, f"{data_dir}/absent.parquet")


def test_check_export_reports_all_id_and_label_errors(spark):
    units_df = spark.createDataFrame(
        [(1, 0), (1, 2), (None, None)], "id bigint, response int"
    )
    with pytest.raises(
        ValueError, match="1 rows without an id and 1 repeated ids and 2 labels"
    ):
        check_export(units_df, labelled=True)
