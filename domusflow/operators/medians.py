"""Exact medians that stay distributed when one group is huge.

Spark's exact ``median`` keeps a map of every distinct value of a group in
one aggregation buffer, which is fine for room counts or floors but not for
a continuous measure such as price per m² in a group holding a third of all
rows.  ``exact_median`` reads the data twice and ranks only a thin slice:

1. per group, the count of values and an approximate bracket around the
   median from ``percentile_approx`` (a bounded sketch, aggregated
   partially); the small result is stored and broadcast after a size check;
2. one aggregation tallies every row as below, inside or above its group's
   bracket, keeping the inside values as their own (value, count) rows -
   a small fraction of each group; the tally is stored;
3. a running count over the inside values, offset by the below count,
   finds the middle ranks exactly.

Groups whose bracket missed the middle (the sketch's error bound makes this
rare) are recomputed over all their values, so the answer is always exact:
the middle value for an odd count, the mean of the two middle values for an
even count.  The recomputation is planned only when such a group exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.operators.joins import bounded, materialize

DEFAULT_ACCURACY = 10_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (NULL keys are groups)."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _middle_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From per-(group, value) counts ``_c`` plus each group's ``_below``
    (values smaller than the first counted one) and ``_n`` (all values), the
    two middle values of the group, or NULL where they are not counted."""
    order = Window.partitionBy(*keys).orderBy("_v") if keys else Window.orderBy("_v")
    running = F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*keys, "_v", "_c", "_below", "_n", running.alias("_cum"))
    first = F.col("_below") + F.col("_cum") - F.col("_c") + 1
    last = F.col("_below") + F.col("_cum")
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.min(F.when((k1 >= first) & (k1 <= last), F.col("_v"))).alias("_v1"),
        F.min(F.when((k2 >= first) & (k2 <= last), F.col("_v"))).alias("_v2"),
    ).where(F.col("_n").isNotNull())  # a global aggregate of no rows yields one empty row


def exact_median(df: DataFrame, keys: Sequence[str], value: Column | str,
                 median_name: str = "median", count_name: str = "n",
                 accuracy: int = DEFAULT_ACCURACY,
                 include_empty_groups: bool = False,
                 bracket: float | None = None) -> DataFrame:
    """Per group: the count of non-NULL values and their exact median.
    NULL keys form their own groups.  Groups without a value are left out,
    or kept with count 0 and a NULL median when ``include_empty_groups``.
    ``bracket`` is the half-width, in quantiles, of the slice ranked exactly
    (twice the sketch's error bound by default); a narrower one only sends
    more groups to the exact fallback."""
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    data = df.select(*keys, v.cast("double").alias("_v"))

    spread = 2.0 / accuracy if bracket is None else bracket
    sketch = data.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - spread), min(1.0, 0.5 + spread)],
                            accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    sketch, _ = bounded(sketch)
    groups = sketch.select(*keys, "_n")

    located = join_on_keys(data.where(F.col("_v").isNotNull()),
                           sketch.where(F.col("_n") > 0), keys)
    zone = (F.when(F.col("_v") < F.col("_lo"), F.lit("below"))
            .when(F.col("_v") > F.col("_hi"), F.lit("above")).otherwise(F.lit("inside")))
    tally = materialize(located.groupBy(
        *keys, zone.alias("_zone"),
        F.when(zone == "inside", F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))

    below = tally.groupBy(*keys).agg(
        F.sum(F.when(F.col("_zone") == "below", F.col("_c")).otherwise(0)).alias("_below"))
    below = join_on_keys(below, groups, keys)
    inside = tally.where(F.col("_zone") == "inside").select(*keys, "_v", "_c")
    found = _middle_values(join_on_keys(inside, below, keys), keys)
    good = found.where(F.col("_v1").isNotNull() & F.col("_v2").isNotNull())

    missed = join_on_keys(below, good.select(*keys), keys, "left_anti")
    result = good
    if missed.limit(1).count() > 0:
        # Exact pass over every value of the groups the bracket missed.
        missed_rows = join_on_keys(data.where(F.col("_v").isNotNull()),
                                   missed.select(*keys, "_n"), keys)
        all_counts = (missed_rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"),
                                                            F.first("_n").alias("_n"))
                      .withColumn("_below", F.lit(0).cast("long")))
        result = good.unionByName(_middle_values(all_counts, keys))

    medians = result.select(*keys, ((F.col("_v1") + F.col("_v2")) / 2).alias(median_name))
    if include_empty_groups:
        out = join_on_keys(groups, medians, keys, "left")
    else:
        out = join_on_keys(groups.where(F.col("_n") > 0), medians, keys)
    return out.select(*keys, F.col("_n").alias(count_name), median_name)
