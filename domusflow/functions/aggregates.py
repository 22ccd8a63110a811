"""Aggregates whose results do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domusflow.functions.text import col

# Decimal places kept when summing measures exactly (prices, surfaces and
# ratios carry at most two), and the size up to which a value is summed so: a
# decimal total has room for a million million values of that size.
MEAN_SCALE = 6
EXACT_BELOW = 1e20


def exact_mean(c: Column | str, scale: int = MEAN_SCALE) -> Column:
    """Mean of the non-NULL values from an exact decimal sum, rounded once
    to double.  A floating-point sum depends on the order rows are added,
    so the same data partitioned differently could give a different last
    digit; this mean is the same under any partitioning.  Values too large for
    the decimal sum, and NaN, are added as doubles.  NULL when there are no
    values."""
    x = col(c).cast("double")
    fits = F.abs(x) < EXACT_BELOW  # NaN counts as larger than any number
    exact = F.sum(F.when(fits, x).cast(f"decimal(38,{scale})")).cast("double")
    total = F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~fits, x)), F.lit(0.0))
    return F.try_divide(total, F.count(x).cast("double"))
