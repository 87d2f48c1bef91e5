"""Linear and logistic regression on a small number of features."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_DEPENDENCE_TOLERANCE = 1e-10


def least_squares(
    df: DataFrame, target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit OLS and return one row: ``n_rows``, ``intercept``, a coefficient named after each feature, and ``r_squared``.

    Values must be finite and non-null. Covariances are aggregated in one pass, and Gauss-Jordan elimination on
    that single row solves the normal equations. For a singular system, where MLlib would return one of many
    equally good fits, everything but ``n_rows`` is null. ``r_squared`` is also null for a constant target.
    """
    system = _compute_moments(
        df, [variable.cast("double") for variable in [*features.values(), target]]
    )
    target_idx = len(features)
    for pivot in range(target_idx):
        system = system.withColumns(_eliminate_variable(pivot, target_idx))

    means = F.col("means")
    coefficients = [
        F.col(_cell_column_name(row, target_idx)) for row in range(target_idx)
    ]
    return system.select(
        "n_rows",
        (
            means[target_idx]
            - sum(means[row] * coefficients[row] for row in range(target_idx))
        ).alias("intercept"),
        *[coefficient.alias(name) for coefficient, name in zip(coefficients, features)],
        (
            1
            - F.try_divide(
                F.col(_cell_column_name(target_idx, target_idx)),
                F.col("variances")[target_idx],
            )
        ).alias("r_squared"),
    )


def _cell_column_name(row: int, column: int) -> str:
    return f"cell_{row}_{column}"


def _compute_moments(df: DataFrame, variables: list[Column]) -> DataFrame:
    """Aggregate to one row of ``means``, ``variances`` (null for a constant) and covariance matrix cells."""
    variances = [
        F.when(F.min(variable) < F.max(variable), F.var_pop(variable))
        for variable in variables
    ]
    covariances = [
        F.covar_pop(variables[min(indices)], variables[max(indices)]).alias(
            _cell_column_name(*indices)
        )
        for indices in product(range(len(variables)), repeat=2)
    ]
    means = F.array(*map(F.avg, variables))
    return df.agg(
        F.count("*").alias("n_rows"),
        means.alias("means"),
        F.array(*variances).alias("variances"),
        *covariances,
    )


def _eliminate_variable(pivot: int, target_idx: int) -> dict[str, Column]:
    """Return the cells to the right of ``pivot`` after eliminating that variable; null if it is constant or collinear."""
    residual_variance = F.col(_cell_column_name(pivot, pivot))
    divisor = F.when(
        residual_variance > F.col("variances")[pivot] * _DEPENDENCE_TOLERANCE,
        residual_variance,
    )
    cells = {}
    for row, column in product(range(target_idx + 1), range(pivot + 1, target_idx + 1)):
        scaled = F.col(_cell_column_name(pivot, column)) / divisor
        reduced = (
            F.col(_cell_column_name(row, column))
            - F.col(_cell_column_name(row, pivot)) * scaled
        )
        cells[_cell_column_name(row, column)] = scaled if row == pivot else reduced
    return cells


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column], *, penalty: float = 1e-3
) -> Column:
    """Fit a logistic regression on the 0/1 ``label`` and return the positive-class probability as a column expression.

    The expression works on any DataFrame with the columns that ``features`` references. If the training data has
    fewer than two classes, it is a constant: the positive rate with Laplace (add-one) smoothing.
    """
    features = [feature.cast("double") for feature in features]
    training = df.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    n_rows, n_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))

    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(training)
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
