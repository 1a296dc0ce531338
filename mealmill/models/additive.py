"""Additive models over high-cardinality categorical features.

A prediction is an intercept plus one effect per feature, such as restaurant and customer. Spark ML
keeps all coefficients in one vector on one machine, which does not scale to a coefficient per
customer. Here each feature's effects are stored in a table, fitted with an aggregation and applied
with a join.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.operators.skew import Lookup


@dataclass(frozen=True)
class LinkFunction:
    """A link function, its inverse, and the row weight (Hessian) for a given prediction."""

    score_of: Callable[[float], float]
    prediction_of: Callable[[Column], Column]
    weight_of: Callable[[Column], Column]


LINEAR = LinkFunction(float, lambda score: score, lambda prediction: F.lit(1.0))
LOGISTIC = LinkFunction(
    lambda probability: math.log(probability / (1 - probability)),
    lambda score: 1 / (1 + F.exp(-score)),
    lambda probability: probability * (1 - probability),
)


@dataclass
class AdditiveModel:
    """A base prediction and a table of effects per feature. Unseen categories have zero effect."""

    link: LinkFunction
    base: float
    effects: dict[str, Lookup] = field(default_factory=dict)

    def fit(
        self, df: DataFrame, label: str, shrinkage: Mapping[str, float]
    ) -> "AdditiveModel":
        """Fit the features in ``shrinkage`` in order, each on the residuals of the previous ones.

        Each effect is one Newton step on its rows, as in gradient boosting. A feature's shrinkage
        is the total row weight at which a category gets half its unregularised effect. List the
        highest-cardinality feature last to avoid joining its effects table during training.
        """
        residual = F.col(label) - F.col("_so_far")
        weight = self.link.weight_of(F.col("_so_far"))
        for column, prior_weight in shrinkage.items():
            effects = (
                self.predict(df.select(label, *shrinkage), "_so_far")
                .groupBy(_level_key(column))
                .agg(
                    (F.sum(residual) / (F.sum(weight) + prior_weight)).alias("_effect")
                )
            )
            self.effects[column] = Lookup(effects, ["_level"])
        return self

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as ``output_col``."""
        scored = df.withColumn(output_col, F.lit(self.link.score_of(self.base)))
        for column, effects in self.effects.items():
            scored = (
                effects.attach(scored.select("*", _level_key(column)), "left")
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
                )
                .drop("_level", "_effect")
            )
        return scored.withColumn(output_col, self.link.prediction_of(F.col(output_col)))


def _level_key(column: str) -> Column:
    """Hash a column of any type into a compact, null-safe join key."""
    return F.xxhash64(column).alias("_level")
