"""The numbers behind the traffic charts: hour histogram, density curve, score bins.

Each first reduces the rows to counts per distinct value with a partial
aggregate, then works on those few rows; the density curve fans each
distinct value out to the grid points and sums per point, so there is no
join of rows against rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.plans.workspace import stored

HISTOGRAM_SCHEMA = "bin int, lo double, hi double, n bigint"
DENSITY_SCHEMA = "point int, x double, density double, scaled double"


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c")))


def hour_histogram(features: DataFrame, col: str = "hour", bins: int = 24) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the observed range, empty bins included.

    Bin b spans ``lo0 + b (hi0 - lo0) / bins`` to the next edge and the last
    bin is closed; a single observed value widens the range by 0.5 each side.
    """
    spark = features.sparkSession
    counts = stored(_value_counts(features, col), "value-counts")
    stats = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.sum("c").alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo0, hi0 = stats["lo"], stats["hi"]
    if lo0 < hi0:
        if isinstance(lo0, int) and isinstance(hi0, int):
            raw_bin = F.floor((F.col("v") - F.lit(lo0)) * F.lit(bins) / F.lit(hi0 - lo0))
        else:
            raw_bin = F.floor((F.col("v") - F.lit(float(lo0))) / F.lit(float(hi0 - lo0)) * F.lit(bins))
        bin_col = F.least(raw_bin.cast("int"), F.lit(bins - 1))
        start, width = float(lo0), float(hi0 - lo0)
    else:
        bin_col = F.lit(bins // 2)
        start, width = float(lo0) - 0.5, 1.0
    per_bin = counts.groupBy(bin_col.alias("bin")).agg(F.sum("c").alias("n"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(start) + F.col("id") * F.lit(width) / F.lit(bins)).alias("lo"),
        (F.lit(start) + (F.col("id") + 1) * F.lit(width) / F.lit(bins)).alias("hi"),
    )
    # Both sides hold at most ``bins`` rows.
    return (edges.join(F.broadcast(per_bin), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def hour_density(features: DataFrame, col: str = "hour", points: int = 200,
                 bins: int = 24) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) at ``points`` evenly spaced x.

    ``scaled`` is the curve drawn over a ``bins``-bin histogram of the same
    rows.  No rows when fewer than two rows or zero deviation.
    """
    spark = features.sparkSession
    counts = stored(_value_counts(features, col), "value-counts")
    stats = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("c").alias("n"),
                       (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean")).first()
    n = stats["n"] or 0
    if n < 2:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    mean = float(stats["mean"])
    ss = counts.agg(F.sum(F.col("c") * F.pow(F.col("v") - F.lit(mean), 2)).alias("ss")).first()["ss"]
    s = math.sqrt(ss / (n - 1)) if ss and ss > 0 else 0.0
    if s == 0.0:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    lo0, hi0 = float(stats["lo"]), float(stats["hi"])
    bw = s * n ** (-1.0 / 5.0)
    step = (hi0 - lo0) / (points - 1)
    x = F.lit(lo0) + F.col("point") * F.lit(step)
    kernel = F.exp(F.lit(-0.5) * F.pow((x - F.col("v")) / F.lit(bw), 2)) / F.lit(math.sqrt(2 * math.pi))
    curve = (counts.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
             .groupBy("point").agg(F.sum(F.col("c") * kernel).alias("k")))
    density = F.col("k") / F.lit(n * bw)
    return curve.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo0) + F.col("point") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi0 - lo0) / bins)).alias("scaled"),
    )


def score_distribution(labelled: DataFrame, bins: int = 20) -> DataFrame:
    """Rows and flagged rows per equal score bin over [0, 1], empty bins included."""
    spark = labelled.sparkSession
    b = F.least(F.floor(F.col("score") * F.lit(bins)).cast("int"), F.lit(bins - 1))
    per_bin = (labelled.where(F.col("score").isNotNull()).groupBy(b.alias("bin"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(F.col("anomaly") == -1, 1).otherwise(0)).cast("long").alias("flagged")))
    if per_bin.isEmpty():
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint, flagged bigint")
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.col("id") / F.lit(float(bins))).alias("lo"),
        ((F.col("id") + 1) / F.lit(float(bins))).alias("hi"))
    return (edges.join(F.broadcast(per_bin), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged")))
