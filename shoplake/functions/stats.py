"""Exact percentiles per group without gathering a group in one buffer.

The result is the linearly interpolated percentile at position p × (n - 1),
counting from 0, the definition used by Spark's ``percentile`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A sketch of this accuracy is off by at most one rank in so many; the search covers ten times as much on either side.
ACCURACY = 10_000
MARGIN = 10 / ACCURACY


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with non-NULL values: group columns plus one column per name in ``probs``.

    A sketch of each group, built where the rows are, gives two values between
    which a percentile must lie. What is smaller is only counted; the few values
    in between are put in order and counted through to the exact rank. So even a
    group that holds most of a large table sends little to one task.
    """
    g = list(group_cols)
    value = F.col(value_col).cast("double")
    values = df.select(*g, value.alias("_v")).filter(F.col("_v").isNotNull())
    edges = [F.count("*").alias("_n")]
    for name, p in probs.items():
        if p > MARGIN:
            edges.append(F.percentile_approx("_v", p - MARGIN, ACCURACY).alias(f"_from_{name}"))
        if p < 1 - MARGIN:
            edges.append(F.percentile_approx("_v", p + MARGIN, ACCURACY).alias(f"_to_{name}"))
    ranges = values.groupBy(*g).agg(*edges)
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in g]
    counts = values.groupBy(*g, "_v").agg(F.count("*").alias("_c")).alias("v").join(ranges.alias("r"), same).select("v.*", *[F.col(f"r.{c}") for c in ranges.columns if c not in g])

    def below(name: str) -> Column:
        return F.col("_v") < F.col(f"_from_{name}") if f"_from_{name}" in ranges.columns else F.lit(False)

    def above(name: str) -> Column:
        return F.col("_v") > F.col(f"_to_{name}") if f"_to_{name}" in ranges.columns else F.lit(False)

    # values outside every range become one row for each side of each range
    sides = F.array(*[F.when(below(x), -1).when(above(x), 1).otherwise(0) for x in probs])
    inside = F.exists(sides, lambda s: s == 0)
    few = counts.groupBy(*g, sides.alias("_sides"), F.when(inside, F.col("_v")).alias("_in")).agg(F.max("_v").alias("_v"), F.sum("_c").alias("_c"), F.max("_n").alias("_n"))
    upto = few.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*g).orderBy("_v")))
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        low = F.min(F.when(F.col("_upto") > F.floor(pos), F.col("_v")))
        high = F.min(F.when(F.col("_upto") > F.ceil(pos), F.col("_v")))
        out.append((low + F.max(pos - F.floor(pos)) * (high - low)).alias(name))
    return upto.groupBy(*g).agg(*out)
