"""Single-scan imputation by chained linear regressions (van Buuren and Groothuis-Oudshoorn, JSS 2011).

Missing values are initialised to the column mean. Each incomplete column is then regressed on all others in turn and
re-imputed, for several iterations. A naive implementation needs one scan per column and iteration. However, an imputed
value is always a linear function of its row's observed values, and rows with the same missingness pattern share that
function. One scan therefore sums the cross products per pattern, and all regressions are fitted from these small
matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from dayloom.functions.values import sum_columns
from dayloom.workspace import collect_at_most, create_small_dataframe

MAX_SWEEPS = 10
# There are up to 2**MAX_INCOMPLETE missingness patterns, each with its own matrix and expression.
MAX_INCOMPLETE = 6
MAX_STORED_STEPS = 10_000
# L2 penalty on the coefficients of standardised columns.
RIDGE = 0.01

_CONSTANT_THRESHOLD = 1e-12
_STEP_SCHEMA = "step_no int, target string, weights array<double>, incomplete array<string>, complete array<string>"


@dataclass(frozen=True)
class RegressionImputer:
    """A fitted imputer that holds its regression steps in the order they are applied.

    Each step is a target column and its coefficients: one per incomplete and complete column, then the intercept.
    The first steps perform mean imputation. An all-null column has no step and stays null.
    """

    incomplete: tuple[str, ...]
    complete: tuple[str, ...]
    steps: tuple[tuple[str, tuple[float, ...]], ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        incomplete: Sequence[str],
        complete: Sequence[str],
        n_iterations: int = MAX_SWEEPS,
    ) -> "RegressionImputer":
        """Fit on ``df``. Columns with fewer nulls are imputed first; nulls in ``complete`` columns are treated as 0."""
        if len(incomplete) > MAX_INCOMPLETE:
            raise ValueError(f"at most {MAX_INCOMPLETE} columns can be incomplete")
        products = _cross_products(df, incomplete, complete)
        size = len(incomplete) + len(complete) + 1
        transforms = {mask: np.eye(size) for mask in products}

        def sum_observed_products(target: int) -> np.ndarray:
            observed = (
                transforms[mask] @ products[mask] @ transforms[mask].T
                for mask in products
                if not mask >> target & 1
            )
            return sum(observed, np.zeros((size, size)))

        n_observed = {
            target: sum_observed_products(target)[-1, -1]
            for target in range(len(incomplete))
        }
        targets = sorted(
            (target for target, n in n_observed.items() if n),
            key=lambda target: -n_observed[target],
        )
        steps = []
        for iteration in range(n_iterations + 1):
            for target in targets:
                coefficients = _fit_ridge_regression(
                    sum_observed_products(target), target, mean_only=iteration == 0
                )
                steps.append((incomplete[target], tuple(coefficients.tolist())))
                _apply_step(transforms, target, coefficients)
        return cls(tuple(incomplete), tuple(complete), tuple(steps))

    def filled(self, column: str) -> Column:
        """Return ``column`` with its nulls imputed, using one linear expression per missingness pattern."""
        if column not in dict(self.steps):
            return col(column)
        columns = (*self.incomplete, *self.complete)
        transforms = {
            mask: np.eye(len(columns) + 1) for mask in range(2 ** len(self.incomplete))
        }
        for name, coefficients in self.steps:
            _apply_step(transforms, columns.index(name), np.array(coefficients))

        inputs = [*(f"coalesce(`{name}`, 0D)" for name in columns), "1D"]
        target = columns.index(column)
        row_mask = _missing_pattern(self.incomplete)
        imputed = when(col(column).isNotNull(), col(column))
        for mask in (mask for mask in transforms if mask >> target & 1):
            terms = (
                f"{weight!r}D * {value}"
                for weight, value in zip(transforms[mask][target].tolist(), inputs)
            )
            imputed = imputed.when(row_mask == mask, expr(" + ".join(terms)))
        return imputed

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in ``df``, which need not be the training data. Observed values are unchanged."""
        return df.withColumns(
            {column: self.filled(column) for column in self.incomplete}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the regression steps to a DataFrame for storage."""
        rows = [
            (i, *step, self.incomplete, self.complete)
            for i, step in enumerate(self.steps)
        ]
        return create_small_dataframe(spark, rows, _STEP_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "RegressionImputer":
        """Restore an imputer from its stored regression steps."""
        rows = sorted(
            collect_at_most(df, MAX_STORED_STEPS, "regressions"),
            key=lambda row: row.step_no,
        )
        if not rows:
            return cls((), (), ())
        steps = tuple((row.target, tuple(row.weights)) for row in rows)
        return cls(tuple(rows[0].incomplete), tuple(rows[0].complete), steps)


def _missing_pattern(incomplete: Sequence[str]) -> Column:
    """Encode a row's missingness pattern as a bitmask with one bit per incomplete column."""
    return sum_columns(
        (isnull(column).cast("int") * 2**bit for bit, column in enumerate(incomplete)),
        zero=0,
    )


def _cross_products(
    df: DataFrame, incomplete: Sequence[str], complete: Sequence[str]
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of all columns and a constant 1 for each missingness pattern, treating nulls as 0."""
    values = [
        *(coalesce(column, lit(0.0)) for column in (*incomplete, *complete)),
        lit(1.0),
    ]
    vectors = df.select(
        _missing_pattern(incomplete).alias("gaps"), array(*values).alias("values")
    )
    matrix_rows = (
        vectors.select("*", posexplode("values").alias("line", "factor"))
        .groupBy("gaps", "line")
        .agg(
            array(
                *(F.sum(col("factor") * col("values")[i]) for i in range(len(values)))
            )
        )
    )
    products = {}
    for mask, row_idx, sums in collect_at_most(
        matrix_rows, 2 ** len(incomplete) * len(values), "matrix lines"
    ):
        products.setdefault(mask, np.zeros((len(values), len(values))))[row_idx] = sums
    return dict(sorted(products.items()))


def _fit_ridge_regression(
    products: np.ndarray, target: int, mean_only: bool
) -> np.ndarray:
    """Fit least squares on standardised columns, with a small ridge penalty to handle collinearity."""
    n = products[-1, -1]
    means = products[-1] / n
    covariance = products / n - np.outer(means, means)
    has_variance = np.diag(covariance) > _CONSTANT_THRESHOLD * means**2
    predictors = (
        [] if mean_only else [i for i in np.flatnonzero(has_variance) if i != target]
    )
    stddevs = np.sqrt(np.diag(covariance)[predictors])
    correlation = covariance[np.ix_(predictors, predictors)] / np.outer(
        stddevs, stddevs
    )
    ridge = max(RIDGE / n, 1e-9) * np.eye(len(predictors))
    coefficients = np.zeros(len(products))
    coefficients[predictors] = (
        np.linalg.solve(correlation + ridge, covariance[predictors, target] / stddevs)
        / stddevs
    )
    coefficients[-1] = means[target] - coefficients @ means
    return coefficients


def _apply_step(
    transforms: dict[int, np.ndarray], target: int, coefficients: np.ndarray
) -> None:
    """Apply one regression step in place to each pattern's linear transform from observed to imputed values."""
    for mask, transform in transforms.items():
        if mask >> target & 1:
            transform[target] = coefficients @ transform
