"""Jobs that split the labelled dataset and handle class imbalance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.functions.arrays import array_to_columns
from faultloom.operators.neighbours import NEIGHBOURS, nearest_neighbours
from faultloom.operators.oversampling import (
    balanced_counts,
    synthetic_defects,
    with_synthetic,
)
from faultloom.operators.recipes import sentinel_filled_recipe
from faultloom.operators.sampling import (
    ClassCounts,
    class_weight,
    fold_by_class,
    split_by_class,
)
from faultloom.runtime import run_concurrently, materialize, create_small_table
from faultloom.settings import ID, LABEL, SEED
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_labelled


def class_balance_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weighting: str | float = "ratio",
) -> DataFrame:
    """Return the count of each class and the weights that balance the two classes.

    Writes ``unit_weights`` according to ``weighting``: 'ratio', 'balanced' or a fixed defect weight.
    """
    units = read_labelled(spark, data_dir)
    counts = ClassCounts.of(units)
    weights_df = units.select(
        ID, LABEL, class_weight(counts, weighting).alias("weight")
    )
    OutputFolder(spark, output_dir).table("unit_weights").replace(weights_df)
    class_stats = enumerate(
        zip(counts, counts.weights("ratio"), counts.weights("balanced"), strict=True)
    )
    return create_small_table(
        spark,
        (
            (label, n, 100 * n / sum(counts), *weights)
            for label, (n, *weights) in class_stats
            if n
        ),
        "response int, units bigint, share_pct double, ratio_weight double, balanced_weight double",
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Create a reproducible, exactly stratified 80/20 split and write the ``train`` and ``test`` tables."""
    output = OutputFolder(spark, output_dir)
    splits = split_by_class(read_labelled(spark, data_dir), seed=seed)
    output.replace_all({name: splits.only(name) for name in splits.counts})
    output.report("split_report", splits.summary())
    return splits.units.select(ID, LABEL, "split")


def split_balance_report(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Count units and defects in the train, validation and test splits, to check that each has enough."""
    splits = split_by_class(
        read_labelled(spark, data_dir), ("test", "validation"), seed=seed
    )
    return splits.units.groupBy("split").agg(
        F.count("*").alias("units"),
        F.sum(LABEL).alias("defects"),
        F.avg(LABEL).alias("defect_rate"),
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign units to reproducible, stratified cross-validation folds of equal size."""
    return fold_by_class(
        read_labelled(spark, data_dir).select(ID, LABEL), folds, seed
    ).units


def _build_defect_vectors(units: DataFrame) -> DataFrame:
    recipe = sentinel_filled_recipe(units)
    return materialize(recipe.apply(units.filter(f"{LABEL} = 1")).drop(LABEL))


def defect_nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = NEIGHBOURS
) -> DataFrame:
    """Find each defect's exact nearest neighbours among the other defects."""
    return nearest_neighbours(
        _build_defect_vectors(read_labelled(spark, data_dir)), count
    )


def approx_defect_neighbours(
    spark: SparkSession, data_dir: str, count: int = NEIGHBOURS, probes: int = 6
) -> DataFrame:
    """Find each defect's approximate nearest neighbours by searching the ``probes`` closest defect clusters."""
    return nearest_neighbours(
        _build_defect_vectors(read_labelled(spark, data_dir)), count, probes
    )


def oversample_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic defects up to 0.3 per good unit and write them with the real units to ``balanced_units``."""
    units = read_labelled(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    recipe, counts = run_concurrently(
        spark, lambda: sentinel_filled_recipe(units), lambda: ClassCounts.of(units)
    )
    features_df = recipe.apply(units)
    synthetic_df = materialize(synthetic_defects(features_df, counts, seed=seed))
    balanced_df = with_synthetic(features_df, synthetic_df)
    wide_df = array_to_columns(
        balanced_df, balanced_df["features"], recipe.features, [ID, "sample_no", LABEL]
    )
    output.table("balanced_units").replace(wide_df)
    output.report(
        "class_counts",
        {"before": counts.summary(), "after": balanced_counts(counts).summary()},
    )
    return synthetic_df
