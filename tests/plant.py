"""Test data for a small plant with twelve sensors. All data, including the malformed rows, is synthetic."""

from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from faultloom.operators.features import ROW_FEATURES

NAN, INF = float("nan"), float("inf")
SENSORS = [
    "l0_s0_f0",
    "l0_s0_f2",
    "l0_s1_f4",
    "l0_s10_f5",
    "l1_s1_f6",
    "l1_s24_f8",
    "l2_s26_f9",
    "l3_s30_f10",
    "l3_s30_f11",
    "l3_s33_f12",
    "l3_s33_f13",
    "l0_s0_f14",
]
A, B, C = SENSORS[:3]
LIVE_MODEL = 3
LIVE_FEATURES = ["row_std", B, A, "l3_s9_f99", C, SENSORS[4], "row_nonzero", "row_max"]

# The generated timestamps span New York's daylight saving time gap on this date.
START = datetime(2024, 3, 10)


def units(count: int, seed: int, first_id: int = 0) -> pa.Table:
    """Generate labelled units. Defective units tend to have a high first reading and a low second reading."""
    rng = np.random.default_rng(seed)
    values = rng.uniform(0, 0.4, (count, len(SENSORS))).round(2)
    is_defective = values[:, 0] - values[:, 1] + rng.normal(0, 0.05, count) > 0.18
    values[:, 10] = 0.1
    for special_value in (NAN, INF, -INF, 0.0):
        values[rng.random(values.shape) < 0.01] = special_value
    values[:, 8] = (1 - 2 * values[:, 7] + rng.normal(0, 0.01, count)).round(3)
    null_mask = rng.random(values.shape) < 0.02
    null_mask[:, 9] = True
    for column, non_null_count in ((4, count // 2), (5, count // 10)):
        values[:, column] = np.nan_to_num(values[:, column], posinf=INF, neginf=-INF)
        null_mask[:, column] = np.arange(count) < count - non_null_count
    null_mask[0], null_mask[1, 1:] = True, True
    columns = {
        name: pa.array(values[:, i], mask=null_mask[:, i])
        for i, name in enumerate(SENSORS)
    }
    ids = first_id + 3 * rng.permutation(count)
    return pa.table({"id": ids, **columns, "response": is_defective.astype(np.int32)})


def make_random_tree(
    rng: np.random.Generator, features: list[str], depth: int
) -> list[dict]:
    """Generate a random tree with shuffled non-root nodes. Features may repeat along a path."""
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> int:
        index, node = len(nodes), {}
        nodes.append(node)
        if not remaining_depth or (index and rng.random() < 0.2):
            node |= {
                "leaf_value": rng.normal(0, 0.4),
                "cover": float(rng.integers(1, 50)),
            }
            return index
        feature = str(rng.choice(features))
        yes_node = build_subtree(remaining_depth - 1)
        no_node = build_subtree(remaining_depth - 1)
        node |= {
            "feature": feature,
            "split_value": (
                rng.uniform(3, 6) if feature == "row_nonzero" else rng.uniform(0, 0.4)
            ),
            "yes_node": yes_node,
            "no_node": no_node,
            "missing_node": int(rng.choice([yes_node, no_node])),
            "cover": nodes[yes_node]["cover"] + nodes[no_node]["cover"],
            "gain": rng.uniform(0, 9),
        }
        return index

    build_subtree(depth)
    new_indices = [0, *(1 + rng.permutation(len(nodes) - 1))]
    renumbered = [
        {k: new_indices[v] if k.endswith("_node") else v for k, v in n.items()}
        for n in nodes
    ]
    return [renumbered[index] for index in np.argsort(new_indices)]


def _make_model_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    features = {
        1: SENSORS[:4],
        2: [*SENSORS[2:8], *ROW_FEATURES],
        LIVE_MODEL: LIVE_FEATURES,
        4: [A],
    }
    depths_by_model = {
        1: [2] * 3,
        2: [3] * 5,
        LIVE_MODEL: [0, *[4] * 44],
        4: [0],
        77: [1],
    }
    trees = [
        (
            model_id,
            index // 2,
            make_random_tree(rng, features.get(model_id, [A]), depth),
        )
        for model_id, depths in depths_by_model.items()
        for index, depth in enumerate(depths)
    ]
    node_type = pa.struct(
        {"feature": pa.string(), "split_value": pa.float64()}
        | dict.fromkeys(("yes_node", "no_node", "missing_node"), pa.int32())
        | dict.fromkeys(("leaf_value", "cover", "gain"), pa.float64())
    )
    model_ids, tree_numbers, nodes = zip(*trees)
    config_columns = {
        "model_id": list(features),
        "model_name": ["first", None, "live", "constant"],
        "saved_at": [START + timedelta(days) for days in (0, 5, 5, 1)],
        "threshold": [0.5, None, 0.3, NAN],
        "base_margin": [0.1, -0.2, 0.05, 0.0],
        "feature_names": list(features.values()),
    }
    tree_columns = {
        "tree_id": rng.permutation(len(trees)),
        "model_id": model_ids,
        "tree_no": pa.array(tree_numbers, pa.int32()),
        "nodes": pa.array(nodes, pa.list_(node_type)),
    }
    return {
        "model_configs": pa.table(config_columns),
        "model_trees": pa.table(tree_columns),
    }


def _make_log_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    def sample(choices: list, count: int, dtype: pa.DataType | None = None) -> pa.Array:
        return pa.array(
            [choices[i] for i in rng.integers(len(choices), size=count)], dtype
        )

    def with_duplicates(columns: dict) -> pa.Table:
        table = pa.table(columns)
        row_indices = np.concatenate(
            [np.arange(len(table)), rng.integers(len(table), size=40)]
        )
        return table.take(rng.permutation(row_indices))

    ids = [*range(0, 120, 3), *range(5_991, 6_060, 3), 1, None, *[12] * 30]
    timestamps = [
        START + timedelta(minutes=50 * step)
        for step in (*range(8), *range(200, 800, 40))
    ]
    probabilities = [
        *rng.random(60),
        0.0,
        -0.0,
        1.0,
        0.3,
        0.35,
        0.5,
        0.7,
        -1.0,
        NAN,
        None,
    ]
    responses = [0, 0, 0, 0, 1, 1, 9, None]
    model_ids = sample([1, 2, 3, 3, 3, 4, 8], 600).to_numpy()
    return {
        "holdout_scores": with_duplicates(
            {
                "id": np.arange(600),
                "model_id": model_ids,
                "probability": np.where(
                    model_ids == 4, 0.5, sample(probabilities, 600).to_pylist()
                ).tolist(),
                "response": pa.array(
                    np.where(model_ids == 8, 0, sample(responses, 600).to_pylist()),
                    pa.int32(),
                ),
            }
        ),
        "score_log": with_duplicates(
            {
                "score_id": np.arange(300),
                "id": sample(ids, 300),
                "model_id": sample([1, 2, 3, 4, 8], 300),
                "probability": sample(probabilities, 300),
                "scored_at": sample(timestamps, 300),
                "received_at": sample(timestamps, 300),
            }
        ),
        "inspections": with_duplicates(
            {
                "inspection_id": np.arange(200),
                "id": sample(ids, 200),
                "response": sample(responses, 200, pa.int32()),
                "inspected_at": sample(timestamps, 200),
            }
        ),
        "sensor_readings": with_duplicates(
            {
                "reading_id": np.arange(900),
                "id": sample(ids, 900),
                "sensor": sample(
                    [
                        *SENSORS,
                        "l3_s9_f99",
                        A.upper(),
                        f" {A}",
                        f"{A}\n",
                        "",
                        "ısı",
                        None,
                    ],
                    900,
                ),
                "reading": sample(
                    [*rng.uniform(0, 0.4, 20).round(2), 0.0, INF, NAN, None], 900
                ),
                "measured_at": sample([*timestamps, None], 900),
                "received_at": sample(timestamps, 900),
            }
        ),
    }


def make_request_log(calls: list[tuple[str | None, str | None]]) -> pa.Table:
    """Build a request log from (endpoint, payload) pairs, with request IDs starting at 0."""
    endpoints, payloads = zip(*calls)
    columns = {
        "request_id": range(len(calls)),
        "endpoint": endpoints,
        "payload": payloads,
    }
    return pa.table(columns | {"sent_at": [START] * len(calls)})


def _make_sample_requests() -> pa.Table:
    request_log = make_request_log(
        [
            (
                "/predict",
                f'{{"features": {{"{B}": 0.1, "{A}": 3e-1, "{A.upper()}": 1, "id": 7}}}}',
            ),
            (
                "/predict",
                f' {{"note": [1], "features": {{"{A}": 0.1, "{C}": 0, "{A}": 0.35}}}}\n',
            ),
            ("/predict", '{"features": {"row_std": 9, "l3_s9_f99": 0.2}}'),
            ("/predict", '{"features": {}}'),
            ("/predict", f'{{"features": {{"{A}": "0.1"}}}}'),
            ("/predict", f'{{"features": {{"{A}": 0.'),
            ("/predict", '{"samples": [{}]}'),
            ("/predict", None),
            (
                "/predict/batch",
                f'{{"samples": [{{"{C}": 0.2}}, {{}}, {{"{A}": -1, "{B}": 0.25}}]}}',
            ),
            ("/predict/batch", '{"samples": []}'),
            ("/predict/batch", f'{{"samples": [{{"{A}": 0.2}}, {{"x": null}}]}}'),
            ("/predict/batch", '{"samples": {}}'),
            ("/health", '{"features": {}}'),
            (None, '{"features": {}}'),
        ]
    )
    return pa.concat_tables([request_log, request_log.take([0, 4, 8])])


def _make_uploads() -> pa.Table:
    large_csv = "\n".join(
        [f"{B},id,{A}", *(f"{n % 40 / 100},{n},{n % 7 / 20}" for n in range(600))]
    )
    uploads = [
        (
            0.6,
            f"id,{C},{A},response\r\n7,0.1,.3,1\r\n\r\n+8,,NaN,0\r\n9,1e-1,+2.\r\n9,x,1,0\r\n",
        ),
        (
            None,
            f"{A},{A},extra,{B.upper()}\n0.1,0.39,5,0\n0.1,0.39,5,0\n1,2,3,4,5\n, 1,2,3\n,,,\n1e999,0,0,0",
        ),
        (NAN, f"id,{B},id\n99999999999999999999,0.2,1\n007,-0,2\n1.5,nan,3\n4,0.2,4\r"),
        (0.1, "id,response\n1,0\n"),
        (0.9, large_csv),
        (0.5, f"id,{A}\n"),
        (0.5, "\n0.2\n1,2"),
        (0.5, ""),
        (0.5, None),
    ]
    thresholds, texts = zip(*uploads)
    columns = {
        "upload_id": range(len(uploads)),
        "file_name": ["units.csv"] * len(uploads),
    }
    return pa.table(
        columns
        | {
            "uploaded_at": [START] * len(uploads),
            "threshold": thresholds,
            "csv_text": texts,
        }
    )


@cache
def tables() -> dict[str, pa.Table]:
    """Return all plant tables by name. A few unit IDs appear in both the labelled and unlabelled exports."""
    rng = np.random.default_rng(7)
    return {
        "train_numeric": units(2_000, seed=1),
        "test_numeric": units(200, seed=2, first_id=5_991).drop_columns("response"),
        "predict_requests": _make_sample_requests(),
        "csv_uploads": _make_uploads(),
        **_make_model_tables(rng),
        **_make_log_tables(rng),
    }


def write(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write one Parquet file per table and return the data directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables_by_name.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_input_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Atomically add a Parquet part file to a table's directory, so readers never see a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)
