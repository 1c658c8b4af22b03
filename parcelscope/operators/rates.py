"""A multiplicative rate model whose parameters are tables, so a factor can have any cardinality.

The prediction for a row is its exposure times a base rate times one multiplier per factor. A
multiplier is the ratio of observed to expected outcome for that factor level, shrunk towards 1
where data is sparse: the posterior mean under a gamma prior.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.aggregates import sum_by
from parcelscope.operators.joins import lookup
from parcelscope.workspace import materialize, scratch


@dataclass(frozen=True)
class Factor:
    """A set of non-null columns with one multiplier per level (combination of values).

    `prior` is the expected outcome at which a level's own data and the prior have equal weight.
    """

    columns: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class RateModel:
    """A base rate and, for each factor, a table with one `multiplier` per level."""

    base_rate: float
    multipliers: Mapping[Factor, DataFrame]

    def predict(
        self, df: DataFrame, exposure: Column, output_col: str, row_id: str
    ) -> DataFrame:
        """Add the expected outcome as `output_col`. Unseen levels get a multiplier of 1."""
        predicted = df.withColumn(output_col, exposure * self.base_rate)
        for factor, table in self.multipliers.items():
            predicted = lookup(
                predicted, table, factor.columns, row_id, "left", like=df
            )
            scaled = F.col(output_col) * F.coalesce("multiplier", F.lit(1.0))
            predicted = predicted.withColumn(output_col, scaled).drop("multiplier")
        return predicted


def fit_rates(
    history: DataFrame, factors: Sequence[Factor], default_rate: float
) -> RateModel:
    """Fit each factor in turn, holding the other factors fixed (backfitting).

    Args:
        history: Training data with the factor columns, an `outcome` and a positive `exposure`.
        factors: The factors in fitting order. A repeated factor is refitted.
        default_rate: The base rate to use if `history` is empty.
    """
    columns = list(dict.fromkeys(name for factor in factors for name in factor.columns))
    cells = sum_by(history, columns, ["outcome", "exposure"])
    with scratch(history.sparkSession) as materialize_temp:
        cells = materialize_temp(cells.withColumn("cell", F.xxhash64(*columns)))
        base_rate = cells.agg(
            F.try_divide(F.sum("outcome"), F.sum("exposure"))
        ).first()[0]
        if base_rate is None:
            return RateModel(default_rate, {})

        fitted: dict[Factor, DataFrame] = {}
        for index, factor in enumerate(factors):
            fitted.pop(factor, None)
            partial_model = RateModel(base_rate, fitted)
            expected = partial_model.predict(
                cells, F.col("exposure"), "expected", "cell"
            )
            multiplier = (F.sum("outcome") + factor.prior) / (
                F.sum("expected") + factor.prior
            )
            multipliers = expected.groupBy(*factor.columns).agg(
                multiplier.alias("multiplier")
            )
            fitted[factor] = (
                materialize_temp(multipliers)
                if factor in factors[index + 1 :]
                else materialize(multipliers)
            )
    return RateModel(base_rate, fitted)
