"""Model explainability: gain importance per feature and station, and Shapley contributions per unit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.functions.arrays import is_finite, select_elements_sql, string_array
from faultloom.functions.layout import with_station
from faultloom.functions.metrics import ratio
from faultloom.functions.shapley import contributions
from faultloom.models.model import TreeModel
from faultloom.models.registry import ModelRegistry
from faultloom.operators.distributions import exact_medians
from faultloom.runtime import collect_summary, materialize, create_small_table

# Differences between contributions below this tolerance are floating-point rounding error.
_CONSTANT_TOLERANCE = 1e-13


def gain_importance(registry: ModelRegistry, model_id: int | None = None) -> DataFrame:
    """Rank features by mean split gain, for one model or for all models.

    ``importance`` sums to 1 per model. ``position`` is the feature's index in the model's feature list.
    """
    configs, trees = registry.configs(), registry.trees()
    if model_id is not None:
        configs, trees = (
            df.filter(F.col("model_id") == model_id) for df in (configs, trees)
        )
    features_df = configs.select(
        "model_id", F.posexplode("feature_names").alias("position", "feature")
    )
    split_stats_df = (
        trees.select("model_id", F.inline("nodes"))
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("splits"), F.avg("gain").alias("gain"))
    )
    model_window = Window.partitionBy("model_id")
    return (
        features_df.join(split_stats_df, ["model_id", "feature"], "left")
        .fillna(0, ["splits", "gain"])
        .withColumn(
            "importance", ratio(F.col("gain"), F.sum("gain").over(model_window))
        )
        .withColumn(
            "rank",
            F.row_number().over(model_window.orderBy(F.desc("importance"), "position")),
        )
        .drop("gain")
    )


def top_features(registry: ModelRegistry, model_id: int, top_n: int) -> list[dict]:
    """Collect a model's ``top_n`` most important features for reporting."""
    ranked_df = gain_importance(registry, model_id).orderBy("rank").limit(top_n)
    return collect_summary(ranked_df.select("rank", "feature", "importance"))


def station_importance(importance_df: DataFrame) -> DataFrame:
    """Aggregate one model's ``gain_importance`` by station and rank the stations as ``priority``."""
    by_station = with_station(importance_df, "feature").groupBy(
        "model_id", "line", "station"
    )
    priority_window = Window.partitionBy("model_id").orderBy(
        F.desc("importance"), "line", "station"
    )
    return (
        by_station.agg(
            F.count("*").cast("int").alias("sensor_count"),
            F.sum("importance").alias("importance"),
            F.min_by("feature", "rank").alias("top_sensor"),
        )
        .withColumn("priority", F.row_number().over(priority_window))
        .drop("model_id")
    )


def with_contributions(model: TreeModel, examples: DataFrame) -> DataFrame:
    """Add ``contributions``: each feature's exact Shapley value for the margin."""
    return examples.withColumn(
        "contributions", contributions(model.trees, F.col("features"))
    )


def top_features_per_unit(
    model: TreeModel, examples: DataFrame, top_n: int
) -> DataFrame:
    """Return up to ``top_n`` features per unit with the largest positive contributions, along with their values."""
    top_n_sql = f"""slice(sort_array(filter(
        transform(contributions, (effect, position) -> struct(-effect AS fall, position)),
        reason -> reason.fall < 0)), 1, {int(top_n)})"""
    passthrough_cols = [name for name in examples.columns if name != "features"]
    reasons_df = with_contributions(model, examples).selectExpr(
        "*", f"posexplode({top_n_sql}) AS (place, reason)"
    )
    position = F.col("reason.position")
    return reasons_df.select(
        *passthrough_cols,
        (F.col("place") + 1).alias("rank"),
        F.get(string_array(model.recipe.features), position).alias("feature"),
        F.get("features", position).alias("value"),
        (-F.col("reason.fall")).alias("contribution"),
    )


def top_features_by_contribution(
    model: TreeModel, examples: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` features by mean absolute contribution, with summary statistics of their contributions."""
    contributions_df = materialize(
        with_contributions(model, examples.select("features"))
    )
    summary = collect_summary(
        _summarise_contributions(contributions_df), len(model.recipe.features)
    )
    top_rows = sorted(summary, key=lambda row: (-row["mean_abs"], row["position"]))[
        :top_n
    ]

    ranked_df = create_small_table(
        examples.sparkSession,
        (
            (rank, model.recipe.features[r["position"]], *r.values())
            for rank, r in enumerate(top_rows, 1)
        ),
        """rank int, feature string, position int, mean_abs double, min_contribution double,
        max_contribution double, value_correlation double""",
    )
    top_contributions = F.expr(
        select_elements_sql("contributions", [row["position"] for row in top_rows])
    )
    values_df = contributions_df.select(F.posexplode(top_contributions)).selectExpr(
        "pos + 1 AS rank", "col AS value"
    )
    medians_df = exact_medians(values_df, "rank", "value").toDF(
        "rank", "median_contribution"
    )
    return ranked_df.join(medians_df, "rank").select(
        "rank",
        "feature",
        "mean_abs",
        "min_contribution",
        "median_contribution",
        "max_contribution",
        "value_correlation",
    )


def _summarise_contributions(contributions_df: DataFrame) -> DataFrame:
    exploded_df = contributions_df.select(
        "features", F.posexplode("contributions").alias("position", "effect")
    )
    exploded_df = exploded_df.select(
        "position", "effect", F.get("features", F.col("position")).alias("value")
    )
    value, effect = (
        F.when(is_finite(F.col("value")), F.col(name)) for name in ("value", "effect")
    )

    def value_range(column: Column) -> Column:
        return F.max(column) - F.min(column)

    correlation = F.try_divide(
        F.covar_pop(value, effect), F.stddev_pop(value) * F.stddev_pop(effect)
    )
    return exploded_df.groupBy("position").agg(
        F.avg(F.abs("effect")).alias("mean_abs"),
        F.min("effect"),
        F.max("effect"),
        F.when(
            (value_range(value) > 0) & (value_range(effect) > _CONSTANT_TOLERANCE),
            correlation,
        ).alias("correlation"),
    )
