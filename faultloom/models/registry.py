"""A model registry backed by the ``model_configs`` and ``model_trees`` tables in a folder."""

from collections.abc import Sequence
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.trees import LEAF, Tree
from faultloom.functions.verdicts import threshold_or_default
from faultloom.models.model import BOOSTED_TREES, TreeModel
from faultloom.operators.recipes import FeatureRecipe
from faultloom.runtime import (
    collect_arrow,
    collect_row,
    collect_summary,
    create_small_table,
)
from faultloom.sources import files
from faultloom.sources.schemas import TABLE_SCHEMAS

# The model is shipped to every task; this many nodes take about 100 MB.
MAX_MODEL_NODES = 2_000_000


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not in the registry."""


class ModelRegistry:
    """Versioned models stored in ``folder``, combined with those inherited from ``read_only_folders``.

    Saving is append-only and never modifies an earlier version. The latest version is the live model.
    """

    def __init__(self, spark: SparkSession, folder: str, *read_only_folders: str):
        self.spark = spark
        self.folders = [path.rstrip("/") for path in (folder, *read_only_folders)]

    def configs(self) -> DataFrame:
        """Read ``model_configs``, which has one row per model."""
        return self._read("model_configs")

    def trees(self) -> DataFrame:
        """Read ``model_trees``, which has one row per tree."""
        return self._read("model_trees")

    def live(self) -> TreeModel:
        """Load the most recently saved model."""
        return self.newest(1)[0]

    def live_id(self) -> int:
        """Return the live model's id without loading its trees."""
        return self._newest_configs(self.configs(), 1)[0]["model_id"]

    def live_recipe(self) -> FeatureRecipe:
        """Return the live model's feature recipe without loading its trees."""
        return _recipe_from_config(self._newest_configs(self.configs(), 1)[0])

    def newest(self, limit: int) -> list[TreeModel]:
        """Load up to ``limit`` of the latest models, newest first."""
        return [
            self._load(config) for config in self._newest_configs(self.configs(), limit)
        ]

    def load(self, model_id: int) -> TreeModel:
        """Load a model by id."""
        matching_df = self.configs().filter(F.col("model_id") == model_id)
        return self._load(self._newest_configs(matching_df, 1)[0])

    def save(self, model: TreeModel, name: str) -> int:
        """Save a model as the latest version and return its id.

        The trees are written before the config row, so an interrupted save never exposes a partial model.
        """
        if files.is_file(self.spark, f"{self.folders[0]}/model_configs.parquet"):
            raise ValueError(
                f"The models of {self.folders[0]} are single files, which cannot be added to."
            )
        existing_df = self.configs().unionByName(self.trees(), allowMissingColumns=True)
        max_values = collect_row(
            existing_df.agg(
                *(F.max(c).alias(c) for c in ("model_id", "tree_id", "saved_at"))
            )
        )
        model_id = (max_values["model_id"] or 0) + 1
        now = datetime.now(UTC).replace(tzinfo=None)
        recipe = model.recipe
        tree_rows = [
            (
                (max_values["tree_id"] or 0) + 1 + tree_no,
                model_id,
                tree_no,
                _serialise_tree(tree, recipe.features),
            )
            for tree_no, tree in enumerate(model.trees)
        ]
        config_row = (
            model_id,
            name,
            max(now, max_values["saved_at"] or now),
            model.threshold,
            model.base_margin,
            recipe.features,
            model.model_type,
            recipe.sensors,
            recipe.fill,
            recipe.fill_infinite,
        )
        for table, rows in (
            ("model_trees", tree_rows),
            ("model_configs", [config_row]),
        ):
            writer = (
                create_small_table(self.spark, rows, TABLE_SCHEMAS[table])
                .coalesce(1)
                .write
            )
            writer.parquet(f"{self.folders[0]}/{table}.parquet", mode="append")
        return model_id

    def _read(self, table: str) -> DataFrame:
        paths = [f"{folder}/{table}.parquet" for folder in self.folders]
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*existing_paths)
        return create_small_table(self.spark, [], TABLE_SCHEMAS[table])

    def _newest_configs(self, configs: DataFrame, limit: int) -> list[dict]:
        configs = configs.withColumn(
            "threshold", threshold_or_default(F.col("threshold"))
        )
        rows = collect_summary(
            configs.orderBy(F.desc("saved_at"), F.desc("model_id")).limit(limit)
        )
        if not rows:
            raise ModelNotFoundError(
                f"Found no such saved model in {' or '.join(self.folders)}."
            )
        return rows

    def _load(self, config: dict) -> TreeModel:
        trees = self.trees().filter(F.col("model_id") == config["model_id"])
        nodes = trees.select(
            "tree_no", "tree_id", F.posexplode("nodes").alias("node_no", "node")
        )
        return TreeModel(
            _recipe_from_config(config),
            collect_trees(
                nodes.select("*", "node.*").drop("node"), config["feature_names"]
            ),
            config["base_margin"],
            config["model_type"] or BOOSTED_TREES,
            config["threshold"],
            config["model_id"],
        )


def collect_trees(nodes: DataFrame, feature_names: Sequence[str]) -> list[Tree]:
    """Collect one model's node rows, keyed by ``tree_no``, ``tree_id`` and ``node_no``, and rebuild its trees."""
    sort_keys = [(name, "ascending") for name in ("tree_no", "tree_id", "node_no")]
    table = collect_arrow(nodes, MAX_MODEL_NODES).sort_by(sort_keys)

    def get_column(name: str) -> np.ndarray:
        return table[name].fill_null(0).to_numpy()

    feature_indices = pc.index_in(
        table["feature"], pa.array(feature_names, pa.string())
    )
    children = np.column_stack(
        [get_column(f"{branch}_node") for branch in ("yes", "no", "missing")]
    )
    arrays = (
        feature_indices.fill_null(LEAF).to_numpy(),
        get_column("split_value"),
        children,
    )
    arrays += (get_column("leaf_value"), get_column("cover"), get_column("gain"))
    root_indices = np.flatnonzero(get_column("node_no") == 0)
    return [
        Tree(*tree_arrays).compacted()
        for tree_arrays in zip(*(np.split(a, root_indices)[1:] for a in arrays))
    ]


def _recipe_from_config(config: dict) -> FeatureRecipe:
    if config["input_sensors"] is None:
        return FeatureRecipe.serving(config["feature_names"])
    recipe_args = (
        tuple(config[name])
        for name in ("input_sensors", "feature_names", "fill_values")
    )
    return FeatureRecipe(*recipe_args, config["fill_infinite"])


def _serialise_tree(tree: Tree, feature_names: Sequence[str]) -> list[dict]:
    nodes = []
    for feature_index, split_value, (yes, no, missing), leaf_value, cover, gain in zip(
        *(a.tolist() for a in tree)
    ):
        if feature_index == LEAF:
            nodes.append({"leaf_value": leaf_value, "cover": cover})
        else:
            branches = {"yes_node": yes, "no_node": no, "missing_node": missing}
            split = {
                "feature": feature_names[feature_index],
                "split_value": split_value,
            }
            nodes.append({**split, **branches, "cover": cover, "gain": gain})
    return nodes
