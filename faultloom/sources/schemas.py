"""Schema definitions for the source tables."""

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from faultloom.settings import ID, LABEL

LABELLED_EXPORT = "train_numeric"
UNLABELLED_EXPORT = "test_numeric"

TABLE_SCHEMAS = {
    "sensor_readings": """reading_id bigint, id bigint, sensor string, reading double,
        measured_at timestamp_ntz, received_at timestamp_ntz""",
    "predict_requests": "request_id bigint, endpoint string, payload string, sent_at timestamp_ntz",
    "csv_uploads": """upload_id bigint, file_name string, uploaded_at timestamp_ntz,
        threshold double, csv_text string""",
    "holdout_scores": "id bigint, model_id bigint, probability double, response int",
    "score_log": """score_id bigint, id bigint, model_id bigint, probability double,
        scored_at timestamp_ntz, received_at timestamp_ntz""",
    "inspections": "inspection_id bigint, id bigint, response int, inspected_at timestamp_ntz",
    # The last four columns are optional; the default is a boosted tree model on serving features.
    "model_configs": """model_id bigint, model_name string, saved_at timestamp_ntz,
        threshold double, base_margin double, feature_names array<string>,
        model_type string, input_sensors array<string>, fill_values array<double>,
        fill_infinite boolean""",
    "model_trees": """tree_id bigint, model_id bigint, tree_no int,
        nodes array<struct<feature: string, split_value: double, yes_node: int, no_node: int,
        missing_node: int, leaf_value: double, cover: double, gain: double>>""",
}


def export_schema(columns: Iterable[str]) -> StructType:
    """Build an export schema from its column names: the id, an optional label and the sensors."""
    types = {ID: LongType(), LABEL: IntegerType()}
    return StructType(
        [StructField(name, types.get(name, DoubleType())) for name in columns]
    )
