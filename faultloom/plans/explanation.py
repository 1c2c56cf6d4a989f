"""Jobs that explain saved models through global feature importance and per-unit contributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.shapley import expected_margin
from faultloom.models.explain import (
    gain_importance,
    top_features_per_unit,
    station_importance,
    top_features_by_contribution,
    with_contributions,
)
from faultloom.models.registry import ModelRegistry
from faultloom.settings import ID
from faultloom.sources.tables import read_unlabelled


def gain_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank each saved model's features by mean split gain."""
    return gain_importance(ModelRegistry(spark, model_dir or data_dir)).drop("position")


def station_maintenance_priority(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank stations by the total feature importance of their sensors in the live model."""
    registry = ModelRegistry(spark, model_dir or data_dir)
    return station_importance(gain_importance(registry, registry.live_id()))


def shapley_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each unlabelled unit's margin into a base value and one Shapley value per feature."""
    model = ModelRegistry(spark, model_dir or data_dir).live()
    return with_contributions(
        model, model.recipe.apply(read_unlabelled(spark, data_dir))
    ).select(
        ID,
        F.lit(expected_margin(model.trees, model.base_margin)).alias("base_value"),
        "contributions",
        model.margin().alias("margin"),
    )


def shapley_top_features(
    spark: SparkSession, data_dir: str, count: int = 20, model_dir: str | None = None
) -> DataFrame:
    """Return the features that contribute most to the unlabelled units' scores, with the direction of their effect."""
    model = ModelRegistry(spark, model_dir or data_dir).live()
    return top_features_by_contribution(
        model, model.recipe.apply(read_unlabelled(spark, data_dir)), count
    )


def flagged_unit_reasons(
    spark: SparkSession, data_dir: str, count: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Return the top contributing features for each flagged unlabelled unit to guide inspection."""
    model = ModelRegistry(spark, model_dir or data_dir).live()
    scored_df = model.recipe.apply(read_unlabelled(spark, data_dir)).withColumn(
        "probability", model.probability()
    )
    return top_features_per_unit(
        model, scored_df.filter(F.col("probability") >= model.threshold), count
    )
