"""Linear models that are fitted with MLlib and applied as one SQL expression.

These models need no vectors or UDFs at scoring time. Each is stored as a small, human-readable
table with one row per feature, holding its SQL expression and weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.models.convergence import warn_if_not_converged


class Term(NamedTuple):
    """A feature's name, the SQL expression that computes it, and its weight."""

    feature: str
    expression: str
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of features."""

    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, features: Mapping[str, str]
    ) -> Self:
        """Fit the weights on rows with a ``label`` and the features' input columns."""
        vector = array_to_vector(F.array(*map(F.expr, features.values())))
        model = estimator.fit(train_df.select("label", vector.alias("features")))
        iterations = model.summary.totalIterations
        warn_if_not_converged(
            type(estimator).__name__, iterations, estimator.getMaxIter()
        )
        terms = map(
            Term, features, features.values(), model.coefficients.toArray().tolist()
        )
        return cls(tuple(sorted([Term("intercept", "1D", model.intercept), *terms])))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from a table produced by ``to_table``."""
        return cls(
            tuple(sorted(Term(*row) for row in table.select(*Term._fields).collect()))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term."""
        rows = (
            F.struct(
                *(F.lit(value).alias(name) for name, value in term._asdict().items())
            )
            for term in self.terms
        )
        return spark.tvf.inline(F.array(*rows))

    def output(self) -> Column:
        """Return the weighted sum of features as a column expression."""
        return F.expr(
            " + ".join(f"{term.weight!r}D * ({term.expression})" for term in self.terms)
        )
