"""The normal distribution and exact sums as JVM expressions (commons-math3 ships with Spark)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964

def normal_cdf(col: Column) -> Column:
    """Phi(x) = erfc(-x / sqrt 2) / 2, accurate to double precision in both tails."""
    erfc = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           (-col / F.lit(math.sqrt(2.0))).cast("double"))
    return F.when(col.isNotNull(), erfc.cast("double") / 2.0)


def two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)), computed as erfc(|z| / sqrt 2) to keep small p-values exact."""
    return F.lit(2.0) * normal_cdf(-F.abs(z))


def steady_sum(col: Column) -> Column:
    """The sum of a float column, the same to the last bit however its rows are ordered or dealt out.

    Values are added as decimals with 20 places, which loses nothing that a double of 0.0001 or more holds. A group
    with infinities, NaN or values from 1e16 on gets the plain sum.
    """
    col = col.cast("double")
    fits = F.abs(col) < 1e16
    exact = F.sum(F.when(fits, col).cast("decimal(38, 20)")).cast("double")
    return F.when(F.count_if(col.isNotNull() & ~fits) == 0, exact).otherwise(F.sum(col))
