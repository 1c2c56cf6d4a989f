"""Missing-value profiles of an export, and rules for selecting sensors by missing rate."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.operators.cells import (
    UNIT_COUNT_POSITION,
    SLICE_WIDTH,
    cells,
    explode_non_missing,
)
from faultloom.runtime import collect_summary, create_small_table

GAP_TABLE = "sensor string, units bigint, missing_count bigint, missing_ratio double"


@dataclass(frozen=True)
class MissingRateRule:
    """Keep a sensor whose missing rate is below ``limit``, or equal to it if ``inclusive``."""

    limit: Fraction
    inclusive: bool = False

    def keeps(self, missing: int | Column, units: int | Column) -> bool | Column:
        """Evaluate the rule in integer arithmetic, so a rate exactly at the limit compares correctly."""
        scaled_missing = missing * self.limit.denominator
        scaled_limit = units * self.limit.numerator
        return (
            scaled_missing <= scaled_limit
            if self.inclusive
            else scaled_missing < scaled_limit
        )


FOR_CLEANING = MissingRateRule(Fraction(1, 2))
FOR_TRAINING = MissingRateRule(Fraction(9, 10))
FOR_TUNING = MissingRateRule(Fraction(9, 10), inclusive=True)


@dataclass(frozen=True)
class GapProfile:
    """A table's unit count and the missing-value count of each of its columns."""

    units: int
    missing: dict[str, int]

    @classmethod
    def of(
        cls, units: DataFrame, sensors: Sequence[str], slice_width: int = SLICE_WIDTH
    ) -> "GapProfile":
        """Profile the sensors in one pass, with each task scanning at most ``slice_width`` of them."""
        return cls.from_counts(count_non_missing(units, sensors, slice_width), sensors)

    @classmethod
    def of_vectors(
        cls, df: DataFrame, column: str, names: Sequence[str]
    ) -> "GapProfile":
        """Profile the named elements of a packed array column in one pass."""
        values_df = explode_non_missing(
            df, f"concat(array(0D), {column})", str(UNIT_COUNT_POSITION)
        )
        return cls.from_counts(values_df.groupBy("position").count(), names)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, sensors: Sequence[str]) -> "GapProfile":
        """Build a profile by collecting the result of ``count_non_missing``, which has at most one row per column."""
        non_missing = {
            row["position"]: row["count"]
            for row in collect_summary(counts_df, len(sensors) + 1)
        }
        unit_count = non_missing.get(UNIT_COUNT_POSITION, 0)
        return cls(
            unit_count,
            {
                sensor: unit_count - non_missing.get(i, 0)
                for i, sensor in enumerate(sensors)
            },
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``units``, ``missing_count`` and ``missing_ratio`` per ``sensor``; empty if there are no units."""
        rows = [
            (s, self.units, n, n / self.units)
            for s, n in self.missing.items()
            if self.units
        ]
        return create_small_table(spark, rows, GAP_TABLE)

    def kept(self, rule: MissingRateRule) -> list[str]:
        """Return the columns that pass ``rule``, in column order."""
        return [
            name
            for name, missing_count in self.missing.items()
            if rule.keeps(missing_count, self.units)
        ]

    def never_missing(self) -> list[str]:
        """Return the columns with no missing values."""
        return [
            name for name, missing_count in self.missing.items() if missing_count == 0
        ]

    def most_complete_rows(self) -> int:
        """Return an upper bound on the number of complete rows, based on the sparsest column."""
        return self.units - max(self.missing.values(), default=0)


def count_non_missing(
    units: DataFrame, sensors: Sequence[str], slice_width: int = SLICE_WIDTH
) -> DataFrame:
    """Count the non-missing values per ``position``, and the units, in a batch or streaming DataFrame."""
    return (
        cells(units, sensors, tally=True, slice_width=slice_width)
        .groupBy("position")
        .count()
    )


def passes_rule(rule: MissingRateRule) -> Column:
    """Return a predicate matching the rows of a profile table that pass ``rule``."""
    return rule.keeps(F.col("missing_count"), F.col("units"))


def summarise_missing(counts_df: DataFrame) -> DataFrame:
    """Summarise a table's sparsity in one row, from its per-column ``units`` and ``missing_count``."""
    column_pct = F.try_divide(100.0 * F.col("missing_count"), F.col("units"))
    overall_pct = F.try_divide(100.0 * F.sum("missing_count"), F.sum("units"))
    return counts_df.agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("total_cells"),
        F.coalesce(F.sum("missing_count"), F.lit(0)).alias("missing_cells"),
        overall_pct.alias("missing_pct"),
        F.min(column_pct).alias("min_column_pct"),
        F.max(column_pct).alias("max_column_pct"),
        overall_pct.alias("mean_column_pct"),
        F.count_if(F.col("missing_count") == 0).cast("int").alias("complete_columns"),
        F.count_if(~passes_rule(FOR_TUNING)).cast("int").alias("columns_over_90"),
    )


def missing_rate_histogram(counts_df: DataFrame, num_bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of the per-column missing percentages in a profile table.

    Each bin includes its lower edge; the last includes both edges. Bins are assigned by integer arithmetic.
    If all columns have the same percentage, the bins span one percentage point centred on it.
    """
    # One array entry per column of the profiled table.
    span_df = counts_df.groupBy("units").agg(
        F.collect_list("missing_count").alias("gaps"),
        F.min("missing_count").alias("least"),
        (F.max("missing_count") - F.min("missing_count")).alias("width"),
    )
    binned_df = span_df.withColumn(
        "bins",
        F.expr(f"""transform(gaps, gap -> if(width = 0, {num_bins // 2},
                least((gap - least) * {num_bins} div width, {num_bins - 1})))"""),
    ).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))

    def compute_bin_edge(bin_index: Column) -> Column:
        min_missing = F.col("least")
        width = F.col("width")
        unit_count = F.col("units")
        return F.when(
            width == 0, 100.0 * min_missing / unit_count - 0.5 + bin_index / num_bins
        ).otherwise(
            100.0
            * (min_missing * num_bins + width * bin_index)
            / (unit_count * num_bins)
        )

    return binned_df.select(
        "bin",
        compute_bin_edge(F.col("bin")).alias("lower_pct"),
        compute_bin_edge(F.col("bin") + 1).alias("upper_pct"),
        F.size(F.filter("bins", lambda bin_index: bin_index == F.col("bin"))).alias(
            "column_count"
        ),
    )
