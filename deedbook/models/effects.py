"""Additive models with one effect per level of each factor, regardless of cardinality.

Effects are stored as lookup tables and joined to the input. They are fitted by backfitting: each factor in turn
takes a Newton step for all its levels in a single aggregation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.operators.sizing import materialize_lookup

# Clip the Newton step to avoid overshooting where the sigmoid saturates.
_MAX_LOGISTIC_STEP = 2.0


class Term(NamedTuple):
    """A model term: one effect per combination of ``keys`` (nulls included), times the SQL expression ``value``.

    The ridge ``penalty`` shrinks the effects of rare levels towards 0. Unseen levels have an effect of 0.
    """

    keys: tuple[str, ...]
    penalty: float
    value: str = "1"

    def level(self) -> Column:
        return F.concat_ws("=", F.lit("level"), *self.keys)


class AdditiveModel:
    """A linear or logistic additive model. Input needs an ``offset`` column, to which the effects are added."""

    def __init__(self, terms: Sequence[Term], logistic: bool = False) -> None:
        self._terms, self._logistic = terms, logistic
        self._effects: dict[int, DataFrame] = {}

    def fit(self, aggregated_df: DataFrame, num_sweeps: int) -> "AdditiveModel":
        """Fit on a materialized, pre-aggregated DataFrame, weighting each group's mean ``label`` by its ``units``."""
        prediction = F.col("prediction")
        units = F.col("units")
        derivative = prediction * (1 - prediction) if self._logistic else F.lit(1.0)
        for term_idx, term in list(enumerate(self._terms)) * num_sweeps:
            value = F.expr(term.value)
            effect = F.max(f"effect_{term_idx}")
            neg_gradient = (
                F.sum(units * value * (F.col("label") - prediction))
                - term.penalty * effect
            )
            newton_step = neg_gradient / (
                F.sum(units * value * value * derivative) + term.penalty
            )
            if self._logistic:
                newton_step = F.greatest(
                    F.least(newton_step, F.lit(_MAX_LOGISTIC_STEP)),
                    F.lit(-_MAX_LOGISTIC_STEP),
                )
            updated_effects_df = (
                self.predict(aggregated_df)
                .groupBy(term.level())
                .agg(effect + newton_step)
            )
            self._effects[term_idx] = materialize_lookup(
                updated_effects_df.toDF("level", "effect"), "effects"
            )
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an effect column for each term and a ``prediction`` column."""
        margin = F.col("offset")
        for term_idx, term in enumerate(self._terms):
            if term_idx in self._effects:
                df = df.join(
                    self._effects[term_idx], term.level() == F.col("level"), "left"
                )
                df = df.withColumn(f"effect_{term_idx}", F.zeroifnull("effect")).drop(
                    "level", "effect"
                )
            else:
                df = df.withColumn(f"effect_{term_idx}", F.lit(0.0))
            margin += F.col(f"effect_{term_idx}") * F.expr(term.value)
        return df.withColumn(
            "prediction", 1 / (1 + F.exp(-margin)) if self._logistic else margin
        )
