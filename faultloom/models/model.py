"""A fitted tree ensemble and the feature recipe that builds its inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultloom.functions.arrays import pack
from faultloom.functions.trees import Tree, staged_margins_column
from faultloom.operators.recipes import FeatureRecipe
from faultloom.settings import DEFAULT_THRESHOLD

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble whose leaf values sum to a margin: log-odds for boosting, a probability for a random forest."""

    recipe: FeatureRecipe
    trees: Sequence[Tree]
    base_margin: float = 0.0
    model_type: str = BOOSTED_TREES
    threshold: float = DEFAULT_THRESHOLD
    model_id: int | None = None

    def score(self, units: DataFrame) -> DataFrame:
        """Score an export's units, returning the id, the label if present, ``margin`` and ``probability``."""
        return self.predict(self.recipe.apply(units))

    def score_beside(
        self, other: "TreeModel", units: DataFrame, output_col: str
    ) -> DataFrame:
        """Score like ``score``, and add another model's probability as ``output_col`` in the same scan."""
        other_readings = pack(other.recipe.sensors, units.columns)
        features_df = self.recipe.apply(
            units.withColumn("theirs", other_readings), ["theirs"]
        )
        features_df = features_df.withColumnsRenamed(
            {"features": "ours", "theirs": "readings"}
        )
        other_scored_df = other.recipe.from_readings(features_df).withColumn(
            output_col, other.probability()
        )
        return self.predict(
            other_scored_df.drop("features").withColumnRenamed("ours", "features")
        )

    def score_readings(self, readings_df: DataFrame) -> DataFrame:
        """Replace ``readings`` with the scores. The array must follow the recipe's sensor order."""
        return self.predict(self.recipe.from_readings(readings_df))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with ``margin`` and ``probability``."""
        scored_df = examples.withColumn("margin", self.margin()).drop("features")
        return scored_df.withColumn("probability", self._link(F.col("margin")))

    def margin(self, features_col: str = "features") -> Column:
        """Return the margin for the feature vector in ``features_col``."""
        return staged_margins_column(
            self.trees, self.base_margin, [len(self.trees)], F.col(features_col)
        )[0]

    def probability(self, features_col: str = "features") -> Column:
        """Return the defect probability for the feature vector in ``features_col``."""
        return self._link(self.margin(features_col))

    def _link(self, margin: Column) -> Column:
        if self.model_type == RANDOM_FOREST:
            return F.least(margin, F.lit(1.0))
        return 1 / (1 + F.exp(-margin))
