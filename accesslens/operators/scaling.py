"""Centring and scaling of model features.

``z = (x - mean) / scale`` with the population standard deviation as scale
and 1 in its place for a constant feature, so a constant column becomes 0 and
no division by zero can occur under ANSI mode.  (``ml.feature.StandardScaler``
uses the sample deviation and does not centre by default, so it is not used.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.features import FEATURES


@dataclass(frozen=True)
class ScalerStats:
    """Mean and scale per feature, plus the number of rows they describe."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n: int

    def z_column(self, feature: str, source: Column | None = None) -> Column:
        i = self.features.index(feature)
        src = F.col(feature) if source is None else source
        return (src.cast("double") - F.lit(self.means[i])) / F.lit(self.scales[i])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, self.means, self.scales))
        return spark.createDataFrame(rows, "feature string, mean double, scale double")


def scaler_stats(df: DataFrame, cols: tuple[str, ...] = FEATURES) -> ScalerStats:
    """One aggregate pass (partial per task) giving n, means and population deviations."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        return ScalerStats(tuple(cols), tuple(), tuple(), 0)
    means = tuple(float(row[f"m_{c}"]) for c in cols)
    scales = tuple(1.0 if not row[f"s_{c}"] else float(row[f"s_{c}"]) for c in cols)
    return ScalerStats(tuple(cols), means, scales, n)


def fit_scaler(df: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per feature: ``feature, mean, scale``; no rows for an empty input."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("scale"))
        for c in cols
    ])).alias("s")
    return (wide.select(stacked).select("s.*")
            .where(F.col("mean").isNotNull())
            .withColumn("scale", F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale"))))


def standardize(df: DataFrame, stats: ScalerStats, suffix: str = "_z") -> DataFrame:
    """Add ``<feature><suffix>`` for every feature of ``stats``."""
    return df.withColumns({f"{c}{suffix}": stats.z_column(c) for c in stats.features})
