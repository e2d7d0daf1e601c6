"""Distance between the feature distributions of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.features import FEATURES


def feature_drift(history: DataFrame, live: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per feature and value that occurs on either side.

    ``history_n`` and ``live_n`` count the rows with the value, ``history_share`` and
    ``live_share`` divide them by all rows of the side.  ``distance`` is the total
    variation distance of the feature, half the summed differences of the shares:
    0 for equal distributions, 1 when no value is shared.  A side without rows has null
    shares, and the distances are then null.
    """
    def counted(df: DataFrame, mine: str, other: str) -> DataFrame:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(mine)).withColumn(other, F.lit(0).cast("long"))

    both = counted(history, "history_n", "live_n").unionByName(counted(live, "live_n", "history_n"))
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value")) for c in cols))
    counts = (both.select(F.inline(values), "history_n", "live_n").groupBy("feature", "value")
              .agg(F.sum("history_n").alias("history_n"), F.sum("live_n").alias("live_n")))
    # One row per value of a feature: few, whatever the traffic.
    feature = Window.partitionBy("feature")
    shares = counts.withColumns({f"{side}_share": F.try_divide(f"{side}_n", F.sum(f"{side}_n").over(feature)) for side in ("history", "live")})
    return shares.withColumn("distance", F.sum(F.abs(F.col("history_share") - F.col("live_share"))).over(feature) / 2)
