"""Tests for stratified splits and folds, sampling and class weights."""

import pytest
from pyspark.sql import functions as F

from faultloom.operators.sampling import (
    ClassCounts,
    approximate_sample,
    exact_sample,
    fold_by_class,
    split_by_class,
)
from faultloom.plans.sampling import (
    class_balance_weights,
    stratified_folds,
    stratified_split,
)
from faultloom.sources.tables import read_labelled
from tests.comparing import assert_tables_equal


def make_labelled_units(spark, num_good, num_defects):
    return spark.range(num_good + num_defects).selectExpr(
        "id * 7 - 50 AS id", f"int(id < {num_defects}) AS response"
    )


@pytest.mark.parametrize("good, defects", [(200_003, 5_002), (13, 2), (3, 0)])
def test_holdout_splits_contain_20_percent_of_each_class(spark, good, defects):
    split = split_by_class(
        make_labelled_units(spark, good, defects), ("test", "validation")
    )
    holdout_counts = ClassCounts(round(good / 5), round(defects / 5))
    train_counts = ClassCounts(
        good - 2 * holdout_counts.good, defects - 2 * holdout_counts.defects
    )
    assert split.counts == {
        "test": holdout_counts,
        "validation": holdout_counts,
        "train": train_counts,
    }
    assert {
        name: ClassCounts.of(split.only(name)) for name in split.counts
    } == split.counts


def test_split_depends_on_seed_not_id_order(spark):
    units_df = make_labelled_units(spark, 10_000, 200)
    split = split_by_class(units_df)
    assert_tables_equal(
        split.units,
        split_by_class(
            units_df.repartition(5).sortWithinPartitions(F.desc("id"))
        ).units,
    )
    assert (
        split.only("test")
        .intersect(split_by_class(units_df, seed=1).only("test"))
        .count()
        < 600
    )
    assert 0.45 < split.only("test").where("id < 35650").count() / 2_040 < 0.55


@pytest.mark.parametrize(
    "good, defects", [(3_001, 61), (3_002, 62), (3_002, 61), (1, 1)]
)
def test_fold_sizes_are_balanced_per_class_and_overall(spark, good, defects):
    folds_pdf = fold_by_class(
        make_labelled_units(spark, good, defects)
    ).units.toPandas()
    for subset in (
        folds_pdf,
        folds_pdf[folds_pdf.response == 0],
        folds_pdf[folds_pdf.response == 1],
    ):
        sizes = [(subset.fold == fold).sum() for fold in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_fold_assignment_is_randomized(spark, plant_dir):
    folds = stratified_folds(spark, plant_dir).toPandas().sort_values("id").fold
    assert 0.28 < (folds.diff() == 0).mean() < 0.39


def test_split_job_writes_complete_train_and_test_tables(spark, plant_dir, output):
    split_df = stratified_split(spark, plant_dir, output.path)
    train_df = output.table("train").read()
    test_df = output.table("test").read()
    assert_tables_equal(train_df.union(test_df), read_labelled(spark, plant_dir))
    assert_tables_equal(
        test_df.select("id"), split_df.where("split = 'test'").select("id")
    )
    assert output.read_report("split_report")["test"]["units"] == test_df.count()


def test_samples_are_uniform_and_have_requested_size(spark):
    units_df = spark.range(400_000)
    sampled_ids = exact_sample(units_df, 1_000).toPandas().id
    assert (
        sampled_ids.nunique() == 1_000 and 0.45 < (sampled_ids < 200_000).mean() < 0.55
    )
    assert 98_000 < approximate_sample(units_df, 100_000).count() < 102_000
    assert approximate_sample(units_df, 400_000).count() == 400_000


@pytest.mark.parametrize("weighting", ["ratio", "balanced"])
def test_classes_have_equal_total_weight(spark, plant_dir, output, weighting):
    class_balance_weights(spark, plant_dir, output.path, weighting)
    good_total, defect_total = (
        output.table("unit_weights").read().toPandas().groupby("response").weight.sum()
    )
    assert good_total == pytest.approx(defect_total)


def test_weighting_accepts_number_and_rejects_unknown_name():
    assert ClassCounts(90, 10).weights(200) == (1.0, 200.0)
    with pytest.raises(ValueError, match="Unknown weighting"):
        ClassCounts(90, 10).weights("heavy")
