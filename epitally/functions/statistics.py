"""Statistical expressions that handle degenerate input safely."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike


def has_multiple_values(column: ColumnLike) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation, or null instead of an error if either column is constant."""
    stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def gamma_quantile(shape: Column, rate: Column, probability: float) -> Column:
    """Estimate a gamma distribution quantile using the Wilson-Hilferty (1931) approximation.

    The bounds of a 95% interval are off by under 3% of the mean at shape 1, and by less for
    larger shapes.
    """
    variance = 1 / (9 * shape)
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * F.sqrt(variance)
    return F.pow(F.greatest(cube_root, F.lit(0.0)), 3) * shape / rate
