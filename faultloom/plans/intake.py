"""Ingestion and scoring jobs for prediction requests, uploaded files and the live sensor feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import names_at, scatter, array_to_columns
from faultloom.functions.layout import sensor_columns
from faultloom.models.registry import ModelRegistry
from faultloom.models.serving import (
    answer_requests,
    record_responses,
    request_responses,
    score_lines,
    summarise_uploads,
)
from faultloom.runtime import run_concurrently, materialize, task_count
from faultloom.settings import ID
from faultloom.sources import feed, requests, uploads
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_table, read_unlabelled

# Results for large uploads are written in chunks of this many lines.
LINES_PER_FILE = 100_000


def _export_sensors(spark: SparkSession, data_dir: str) -> list[str]:
    return sensor_columns(read_unlabelled(spark, data_dir))


def _sparse_to_wide(
    sparse_df: DataFrame, sensors: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Expand the sparse ``positions`` and ``readings`` arrays into one column per sensor, keeping the keys."""
    return array_to_columns(
        sparse_df, scatter("positions", "readings", len(sensors)), sensors, key_cols
    )


def _score_requests(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    output_dir: str | None,
    model_dir: str | None,
) -> DataFrame:
    model = ModelRegistry(spark, model_dir or data_dir).live()
    requests_df = read_table(spark, data_dir, "predict_requests").filter(
        F.col("endpoint") == endpoint
    )
    responses_df = materialize(answer_requests(model, requests_df))
    OutputFolder(spark, output_dir).replace_all(
        {
            "responses": request_responses(responses_df),
            "refused_requests": requests.refused(responses_df),
        }
    )
    return record_responses(responses_df).drop("model_id")


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the logged single-record requests and write ``responses`` and ``refused_requests``."""
    return _score_requests(
        spark, data_dir, requests.SINGLE, output_dir, model_dir
    ).drop("sample_no")


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the logged batch requests and write ``responses`` and ``refused_requests``."""
    return _score_requests(spark, data_dir, requests.BATCH, output_dir, model_dir)


def request_records_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the records from all valid requests and write ``request_records`` with one column per sensor."""
    sensors = _export_sensors(spark, data_dir)
    parsed_df = materialize(
        requests.parse_requests(
            read_table(spark, data_dir, "predict_requests"), sensors
        )
    )
    records_df = parsed_df.filter("sample_no > 0")
    key_cols = ["request_id", "sample_no"]
    OutputFolder(spark, output_dir).replace_all(
        {
            "request_records": _sparse_to_wide(records_df, sensors, key_cols),
            "refused_requests": requests.refused(parsed_df),
        }
    )
    sensor_names = names_at(sensors, F.col("positions")).alias("sensors")
    return records_df.select(*key_cols, sensor_names, "readings", "unknown_names")


def upload_schema_check(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each uploaded file's header with the sensors that the live model requires."""
    required_sensors = ModelRegistry(spark, model_dir or data_dir).live_recipe().sensors
    return uploads.compare_headers(
        read_table(spark, data_dir, "csv_uploads"), required_sensors
    )


def score_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every valid line of the uploaded files using the threshold supplied with each upload.

    Writes ``upload_results`` as CSV partitioned by upload, plus ``upload_summary`` and
    ``rejected_lines``.
    """
    output = OutputFolder(spark, output_dir)
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    lines_df = materialize(
        score_lines(ModelRegistry(spark, model_dir or data_dir).live(), uploads_df)
    )
    scored_df = lines_df.filter(F.col("status") == uploads.OK).drop("status", "text")

    chunk_id = F.expr(f"line_no div {LINES_PER_FILE}")
    results_df = scored_df.repartition(task_count(spark), "upload_id", chunk_id)
    results_df = results_df.sortWithinPartitions("upload_id", "line_no")
    summary_df = summarise_uploads(uploads_df, lines_df)
    run_concurrently(
        spark,
        lambda: output.table("upload_results", "csv").replace(
            results_df, partition_by=["upload_id"]
        ),
        lambda: output.replace_all(
            {
                "upload_summary": summary_df,
                "rejected_lines": uploads.get_rejected_lines(lines_df),
            }
        ),
    )
    return scored_df


def upload_verdict_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the faulty, non-faulty and rejected lines per upload without writing the predictions."""
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    return summarise_uploads(
        uploads_df,
        score_lines(ModelRegistry(spark, model_dir or data_dir).live(), uploads_df),
    )


def ingest_uploaded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded files and return each data line's status and readings for known sensors.

    Lines are appended to ``uploaded_units``, which has the export's columns, or to ``rejected_lines``.
    Each table skips uploads it already contains, so reruns are idempotent, even after an interrupted load.
    """
    output = OutputFolder(spark, output_dir)
    sensors = _export_sensors(spark, data_dir)
    lines_df = materialize(
        uploads.parse_sparse_lines(read_table(spark, data_dir, "csv_uploads"), sensors)
    )
    units_df = _sparse_to_wide(
        lines_df.filter(F.col("status") == uploads.OK),
        sensors,
        ["upload_id", "line_no", ID],
    )
    run_concurrently(
        spark,
        lambda: output.table("uploaded_units").append_new(units_df, "upload_id"),
        lambda: output.table("rejected_lines").append_new(
            uploads.get_rejected_lines(lines_df), "upload_id"
        ),
    )
    sensor_names = names_at(sensors, F.col("positions")).alias("sensors")
    return lines_df.select(
        "upload_id", "line_no", "status", ID, sensor_names, "readings"
    )


def merge_feed(
    batch_df: DataFrame, sensors: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Upsert a batch of readings into the stored units and return all units. Batches may arrive out of order.

    ``units`` has the export's columns. ``latest_readings`` tracks each value's measurement timestamp,
    and ``unusable_readings`` stores invalid readings with the rejection reason.
    """
    state_table = output.keyed_table("latest_readings", ID)
    updates_df = materialize(feed.merge_latest_readings(state_table, batch_df, sensors))
    invalid_df = feed.get_invalid_readings(batch_df, sensors).distinct()
    run_concurrently(
        output.spark,
        lambda: state_table.upsert(updates_df.drop("positions")),
        lambda: output.keyed_table("units", ID).upsert(
            _sparse_to_wide(updates_df, sensors, [ID])
        ),
        lambda: output.table("unusable_readings").append_new(invalid_df, "reading_id"),
    )
    last_measured_at = F.array_max("measuring_times").alias("last_measured_at")
    return state_table.read().select(ID, last_measured_at, "sensors", "readings")


def readings_to_unit_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the live feed into one row per unit with the latest reading for each sensor."""
    batch_df = read_table(spark, data_dir, "sensor_readings")
    return merge_feed(
        batch_df, _export_sensors(spark, data_dir), OutputFolder(spark, output_dir)
    )
