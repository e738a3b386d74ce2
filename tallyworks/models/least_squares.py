"""Ordinary least squares from a table's second moments.

Spark reduces the examples to a small covariance matrix in two scans. Any subset of the features can then be fitted
from that matrix, so recursive feature elimination needs no further scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.quoting import sql_literal

# Singular values of the correlation matrix below this fraction of the largest are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12
# Standardised coefficients are rounded to this many decimals so that floating-point noise does not break ties.
_STRENGTH_DECIMALS = 12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. A feature's ``strength`` is the absolute value of its standardised coefficient."""

    intercept: float
    coefficients: dict[str, float]
    strength: dict[str, float]
    r2: float | None

    def prediction(self) -> Column:
        """Return the model's prediction as an expression over the feature columns."""
        terms = (
            f"{sql_literal(weight)} * {name}"
            for name, weight in self.coefficients.items()
        )
        return F.expr(" + ".join([sql_literal(self.intercept), *terms]))


class Moments:
    """Row count, means and covariance matrix of the features and target, none of which may be null."""

    def __init__(
        self, examples: DataFrame, features: Sequence[str], target: str
    ) -> None:
        self.names = [*features, target]
        # Centre a constant column on its own value so that its variance is exactly 0.
        mean_exprs = ", ".join(
            f"coalesce(if(min({x}) = max({x}), min({x}), avg({x})), 0)"
            for x in self.names
        )
        self.n, means = aggregate(
            examples, [], n="count(*)", means=f"array({mean_exprs})"
        ).first()
        self.means = np.array(means)

        centred_df = examples.selectExpr(
            *(f"{x} - {sql_literal(mean)} AS {x}" for x, mean in zip(self.names, means))
        )
        upper_indices = np.triu_indices(len(self.names))
        product_exprs = ", ".join(
            f"coalesce(sum({self.names[i]} * {self.names[j]}), 0)"
            for i, j in zip(*upper_indices)
        )
        sums = aggregate(centred_df, [], sums=f"array({product_exprs})").first().sums
        self.covariance = np.zeros((len(self.names), len(self.names)))
        self.covariance[upper_indices] = self.covariance[upper_indices[::-1]] = (
            np.array(sums) / max(self.n, 1)
        )

    def fit(self, features: Sequence[str]) -> LinearFit:
        """Regress the target on a subset of the features, with an intercept. Collinear features share their weight."""
        indices = [self.names.index(name) for name in features]
        stddevs = np.sqrt(np.diag(self.covariance))
        scale = np.where(stddevs > 0, stddevs, 1.0)
        correlation = self.covariance / np.outer(scale, scale)
        target_corr = correlation[indices, -1]
        solution = np.linalg.lstsq(
            correlation[np.ix_(indices, indices)],
            target_corr,
            rcond=_COLLINEARITY_TOLERANCE,
        )[0]
        standardised_weights = np.where(stddevs[indices] > 0, solution, 0.0)
        weights = standardised_weights * stddevs[-1] / scale[indices]
        r2 = float(standardised_weights @ target_corr) if stddevs[-1] > 0 else 1.0
        return LinearFit(
            intercept=float(self.means[-1] - weights @ self.means[indices]),
            coefficients=dict(zip(features, weights.tolist())),
            strength=dict(
                zip(
                    features,
                    np.abs(standardised_weights).round(_STRENGTH_DECIMALS).tolist(),
                )
            ),
            r2=min(r2, 1.0) if self.n else None,
        )


def recursive_feature_elimination(
    examples: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by repeatedly refitting and dropping the weakest one (the earliest on ties) until none remain.

    A feature's ``rank`` is the number of features in the model it was dropped from, and ``r2`` is that model's
    R-squared.
    """
    moments = Moments(examples, features, target)
    remaining, ranking = list(features), []
    while remaining:
        fit = moments.fit(remaining)
        weakest = min(remaining, key=fit.strength.get)
        ranking.append(
            {"feature": weakest, "rank": len(remaining), "r2": fit.r2, "n": moments.n}
        )
        remaining.remove(weakest)
    return create_literal_df(
        examples.sparkSession, ranking, "feature string, rank int, r2 double, n bigint"
    )
