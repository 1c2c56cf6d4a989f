"""Tests for ingesting requests, uploads, feed batches and inspections. All malformed input is synthetic."""

import pyarrow as pa

from faultloom.plans import intake
from faultloom.plans.monitoring import merge_inspection_labels
from faultloom.sources.tables import read_labelled, read_table, read_unlabelled
from faultloom.sources.uploads import parse_sparse_lines
from tests import plant
from tests.comparing import assert_tables_equal
from tests.plant import A, B

REJECTION_REASONS = {
    '{"features": {"a": 1}} trailing': "malformed_json",
    '{"features": {"a": 1,}}': "malformed_json",
    "{'features': {}}": "malformed_json",
    '{"features": {"a": NaN}}': "malformed_json",
    '{"features": {"a": 01}}': "malformed_json",
    "[" * 100_000: "malformed_json",
    "": "malformed_json",
    '{"features": {}}, "forged"] ': "malformed_json",
    '{"features": {}}, {"features": {}}': "malformed_json",
    '{"features": {"a": null}}': "not_a_number",
    "null": "no_features",
    '[{"features": {}}]': "no_features",
    '{"Features": {}}': "no_features",
    '{"features": [{}]}': "wrong_shape",
    '{"features": {}, "features": null}': "wrong_shape",
    '{"features": {"a": true}}': "not_a_number",
    '{"features": {"a": "1"}}': "not_a_number",
    '{"features": {"a": {"b": 1}}}': "not_a_number",
    '{"features": {"a": "first", "a": 1}}': None,
    '{"features": {"a": 1' + "0" * 5_000 + "}}": None,
    None: "no_payload",
}


def test_each_batch_request_gets_one_response_in_record_order(spark, plant_dir, output):
    intake.score_batch_requests(spark, plant_dir, output.path)
    responses = output.table("responses").read().orderBy("request_id").collect()
    actual = [
        (row.status, [record.sample_no for record in row.predictions])
        for row in responses
    ]
    assert actual == [
        ("success", [1, 2, 3]),
        ("success", []),
        ("invalid", []),
        ("invalid", []),
    ]
    rejected = output.table("refused_requests").read().orderBy("request_id").collect()
    assert [row.reason for row in rejected] == ["not_a_number", "wrong_shape"]


def test_request_records_are_written_with_a_column_per_sensor(spark, plant_dir, output):
    intake.request_records_to_table(spark, plant_dir, output.path)
    record = (
        output.table("request_records").read().where("request_id = 0").first().asDict()
    )
    assert record == {
        "request_id": 0,
        "sample_no": 1,
        **dict.fromkeys(plant.SENSORS),
        A: 0.3,
        B: 0.1,
    }


def test_parses_very_wide_csv_line(spark):
    column_names = [f"s{i}" for i in range(20_000)]
    csv_text = ",".join(column_names) + "\n" + ",".join(map(str, range(20_000)))
    uploads_df = spark.createDataFrame(
        [(1, None, csv_text)], "upload_id bigint, threshold double, csv_text string"
    )
    assert parse_sparse_lines(
        uploads_df, ["s19999", "absent", "s5"]
    ).first().readings == [19_999, 5]


def test_upload_results_are_partitioned_by_upload_id(spark, plant_dir, output):
    scored_df = intake.score_uploaded_files(spark, plant_dir, output.path)
    large_upload_df = scored_df.where("upload_id = 4").drop("upload_id")
    partition_dir = f"{output.table('upload_results').folders()[0]}/upload_id=4"
    assert_tables_equal(
        spark.read.csv(partition_dir, large_upload_df.schema, header=True),
        large_upload_df,
    )

    summary = (
        output.table("upload_summary")
        .read()
        .toPandas()
        .set_index("upload_id")
        .sort_index()
    )
    assert summary.total.tolist() == [2, 4, 2, 1, 600, 0, 1, 0, 0]
    assert (summary.faulty + summary.sound == summary.total).all()
    rejected = (
        output.table("rejected_lines")
        .read()
        .where("upload_id = 0")
        .orderBy("line_no")
        .collect()
    )
    assert [row[1:] for row in rejected] == [
        (5, "wrong_cell_count", "9,1e-1,+2."),
        (6, "bad_number", "9,x,1,0"),
    ]


def test_reingesting_appends_only_new_uploads(spark, plant_dir, tmp_path, output):
    initial_tables = plant.tables() | {"csv_uploads": plant.tables()["csv_uploads"][:2]}
    intake.ingest_uploaded_files(
        spark, plant.write(tmp_path / "data", initial_tables), output.path
    )
    lines_df = intake.ingest_uploaded_files(spark, plant_dir, output.path)

    units_df = output.table("uploaded_units").read()
    rejected_df = output.table("rejected_lines").read()
    keys = ["upload_id", "line_no"]
    assert_tables_equal(
        units_df.select(keys).union(rejected_df.select(keys)), lines_df.select(keys)
    )
    assert units_df.drop(*keys).dtypes == read_unlabelled(spark, plant_dir).dtypes
    assert tuple(
        units_df.where("upload_id = 0 AND id = 7").select(A, B, plant.C).first()
    ) == (0.3, None, 0.1)


def test_incremental_feed_merge_matches_full_load(spark, plant_dir, output):
    feed_df = read_table(spark, plant_dir, "sensor_readings")
    for batch_filter in ("reading_id >= 500", "reading_id < 600", "reading_id >= 500"):
        merged_df = intake.merge_feed(
            feed_df.where(batch_filter), plant.SENSORS, output
        )
    assert_tables_equal(merged_df, intake.readings_to_unit_table(spark, plant_dir))

    rows = [
        {"id": unit.id, **dict(zip(unit.sensors, unit.readings, strict=True))}
        for unit in merged_df.collect()
    ]
    expected_units = pa.Table.from_pylist(rows, plant.tables()["test_numeric"].schema)
    assert_tables_equal(output.keyed_table("units", "id").read(), expected_units)
    unusable_pdf = output.table("unusable_readings").read().toPandas()
    assert unusable_pdf.reading_id.is_unique
    assert set(unusable_pdf.reason) == {
        "no_unit",
        "no_time",
        "no_reading",
        "unknown_sensor",
    }


def test_inspection_label_merge_is_order_independent(
    spark, plant_dir, tmp_path, output
):
    inspections = plant.tables()["inspections"]
    for batch_index, batch in enumerate(
        (inspections[120:], inspections[:120], inspections[120:])
    ):
        data_dir = plant.write(
            tmp_path / str(batch_index), plant.tables() | {"inspections": batch}
        )
        merged_df = merge_inspection_labels(spark, data_dir, output.path)
    assert_tables_equal(merged_df, merge_inspection_labels(spark, plant_dir))

    table = output.keyed_table("labelled_units", "id")
    export_df = read_labelled(spark, plant_dir).drop("response")
    assert_tables_equal(
        table.read().where("exported_response IS NOT NULL").select(export_df.columns),
        export_df,
    )
    assert spark.read.parquet(table.folders()[-1]).count() == 0
