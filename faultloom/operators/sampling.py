"""Deterministic sampling, exact stratified splits and class weights.

Random values come from a seeded hash of the id, so they are independent of row order and
partitioning. Splitting finds the hash cutoffs for each class and assigns rows by comparing against
them, so the table itself is never sorted or shuffled.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.operators.ordering import first_rows
from faultloom.runtime import collect_row, collect_summary
from faultloom.settings import ID, LABEL, SEED

HELD_OUT_SHARE = Fraction(1, 5)
# Each pass of the cutoff search resolves up to ten more bits of the hash.
_BUCKET_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


class MissingClassError(ValueError):
    """Raised when the training data is missing one or both classes."""

    def __init__(self, good: int, defects: int):
        super().__init__(
            f"Training needs both classes, but found {good} good units and {defects} defects."
        )


class ClassCounts(NamedTuple):
    """Counts of good and defective units, indexed by label."""

    good: int
    defects: int

    @classmethod
    def of(cls, units: DataFrame) -> "ClassCounts":
        """Count the units in each class of a labelled DataFrame."""
        return cls(**collect_row(units.agg(*cls.aggregates())))

    @classmethod
    def aggregates(cls) -> list[Column]:
        """Return an aliased count expression for each class."""
        return [
            F.count_if(F.col(LABEL) == label).alias(name)
            for label, name in enumerate(cls._fields)
        ]

    def require_both(self) -> None:
        """Raise ``MissingClassError`` if either class is empty."""
        if not all(self):
            raise MissingClassError(*self)

    def weights(self, weighting: str | float) -> tuple[float, float]:
        """Return the class weights as (good, defect).

        'ratio' and 'balanced' give both classes the same total weight; a number sets a fixed defect weight.
        """
        good = max(self.good, 1)
        defects = max(self.defects, 1)
        if weighting == "ratio":
            return 1.0, self.good / defects
        if weighting == "balanced":
            return sum(self) / (2 * good), sum(self) / (2 * defects)
        if isinstance(weighting, str):
            raise ValueError(
                f"Unknown weighting {weighting!r}: use 'ratio', 'balanced' or a number."
            )
        return 1.0, float(weighting)

    def summary(self) -> dict:
        """Return the counts, defect rate and class imbalance ratio for reporting."""
        return {
            "units": sum(self),
            **self._asdict(),
            "defect_rate": self.defects / sum(self) if any(self) else None,
            "good_per_defect": self.good / self.defects if self.defects else None,
        }


def class_weight(counts: ClassCounts, weighting: str | float) -> Column:
    """Return each unit's training weight based on its label."""
    good_weight, defect_weight = counts.weights(weighting)
    return F.when(F.col(LABEL) == 1, defect_weight).otherwise(good_weight)


def draw(seed: int, salt: str, key: str = ID) -> Column:
    """Return a seeded 64-bit hash of the key. Distinct 64-bit keys never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform(seed: int, salt: str, key: str = ID) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) for each key."""
    return F.shiftrightunsigned(draw(seed, salt, key), 11) / float(2**53)


def exact_sample(units: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` units uniformly, or return all units if there are fewer."""
    return first_rows(units, draw(seed, "sample"), size)


def approximate_sample(units: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample about ``size`` units uniformly, or return all units if there are at most ``size``."""
    total = units.count()
    return (
        units if total <= size else units.filter(uniform(seed, "sample") < size / total)
    )


class Splits(NamedTuple):
    """Units with a split assignment column, and the class counts for each split."""

    units: DataFrame
    column: str
    counts: dict[str | int, ClassCounts]

    def only(self, split: str | int) -> DataFrame:
        """Return the units in the given split, without the assignment column."""
        return self.units.filter(F.col(self.column) == split).drop(self.column)

    def summary(self) -> dict:
        """Return the class count summary of each split for reporting."""
        return {split: counts.summary() for split, counts in self.counts.items()}


def split_by_class(
    units: DataFrame,
    held_out: Sequence[str] = ("test",),
    fraction: Fraction = HELD_OUT_SHARE,
    seed: int = SEED,
) -> Splits:
    """Add a stratified ``split`` column.

    Each held-out split gets ``fraction`` of every class, rounded. The remainder is assigned to 'train'.
    """
    if not 0 <= fraction * len(held_out) <= 1:
        raise ValueError(f"Cannot hold out {len(held_out)} parts of {fraction} each.")

    def compute_sizes(total: ClassCounts) -> dict[str, ClassCounts]:
        sizes, remaining = {}, total
        for name in held_out:
            sizes[name] = ClassCounts(
                *(
                    min(round(n * fraction), available)
                    for n, available in zip(total, remaining)
                )
            )
            remaining = ClassCounts(
                *(
                    available - assigned
                    for available, assigned in zip(remaining, sizes[name])
                )
            )
        return sizes | {"train": remaining}

    return _assign_splits(units, "split", compute_sizes, seed)


def fold_by_class(units: DataFrame, num_folds: int = 3, seed: int = SEED) -> Splits:
    """Add a zero-based, stratified ``fold`` column. Fold sizes differ by at most one, per class and overall."""

    def compute_sizes(total: ClassCounts) -> dict[int, ClassCounts]:
        # Assign leftover good units to the first folds and leftover defects to the last to balance fold sizes.
        return {
            fold: ClassCounts(
                (total.good + num_folds - 1 - fold) // num_folds,
                (total.defects + fold) // num_folds,
            )
            for fold in range(num_folds)
        }

    return _assign_splits(units, "fold", compute_sizes, seed)


def stratified_sample(
    units: DataFrame, size: int, seed: int = SEED
) -> tuple[DataFrame, ClassCounts]:
    """Return a stratified sample of exactly ``size`` units (all if there are fewer) and its class counts.

    Class proportions are preserved, with at least one unit from each class present in the input.
    """
    if size < 2:
        raise ValueError("A sample needs room for both classes.")

    def compute_sizes(total: ClassCounts) -> dict[bool, ClassCounts]:
        fraction = min(size / max(sum(total), 1), 1)
        defects = min(
            max(round(total.defects * fraction), 1),
            total.defects,
            size - bool(total.good),
        )
        sampled = ClassCounts(min(size - defects, total.good), defects)
        return {
            True: sampled,
            False: ClassCounts(total.good - sampled.good, total.defects - defects),
        }

    splits = _assign_splits(units, "sampled", compute_sizes, seed)
    return splits.only(True), splits.counts[True]


class _Bucket(NamedTuple):
    label: int
    low: int
    high: int
    units: int


def _assign_splits(
    units: DataFrame,
    column: str,
    compute_sizes: Callable[[ClassCounts], dict],
    seed: int,
) -> Splits:
    id_hash = draw(seed, column)
    draws = units.select(F.col(LABEL).alias("label"), id_hash.alias("draw"))
    buckets = _count_draws_by_bucket(draws, _BUCKET_SHIFTS[0])
    counts = compute_sizes(
        ClassCounts(*(sum(b.units for b in buckets if b.label == i) for i in (0, 1)))
    )

    boundaries = [
        (split, label, rank)
        for label in (0, 1)
        for split, rank in zip(
            counts, accumulate(size[label] for size in counts.values())
        )
        if rank
    ]
    cutoffs = _find_draws_at_ranks(
        draws, buckets, {(label, rank) for _, label, rank in boundaries}
    )
    split_expr = F.lit(list(counts)[-1])
    for split, label, rank in reversed(boundaries):
        split_expr = F.when(
            (F.col(LABEL) == label) & (id_hash <= cutoffs[label, rank]), split
        ).otherwise(split_expr)
    return Splits(units.withColumn(column, split_expr), column, counts)


def _count_draws_by_bucket(draws: DataFrame, shift: int) -> list[_Bucket]:
    buckets = draws.groupBy("label", F.shiftright("draw", shift)).agg(
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
        F.count("*").alias("units"),
    )
    return sorted(
        _Bucket(**row) for row in collect_summary(buckets.select(*_Bucket._fields))
    )


def _find_draws_at_ranks(
    draws: DataFrame, buckets: list[_Bucket], targets: set[tuple[int, int]]
) -> dict:
    """Find the hash value at each target (label, rank) by iteratively refining a histogram."""
    found = {}
    pending = {
        (label, rank): (_Bucket(label, -(2**63), 2**63, 0), rank)
        for label, rank in targets
    }
    shifts = iter(_BUCKET_SHIFTS[1:])
    while True:
        for target, (bounds, rank) in pending.items():
            for bucket in (
                b for b in buckets if b.label == bounds.label and b.low >= bounds.low
            ):
                if rank <= bucket.units:
                    break
                rank -= bucket.units
            pending[target] = bucket, rank
            if rank in (1, bucket.units):
                found[target] = bucket.low if rank == 1 else bucket.high
        pending = {
            target: state for target, state in pending.items() if target not in found
        }
        if not pending:
            return found
        predicates = (
            f"draw BETWEEN {bounds.low} AND {bounds.high}"
            for bounds, _ in pending.values()
        )
        buckets = _count_draws_by_bucket(
            draws.filter(" OR ".join(predicates)), next(shifts)
        )
