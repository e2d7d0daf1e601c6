"""Hours in which a host gets far more or far fewer requests than usual at that hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168
#: Hours from the epoch (a Thursday) back to the Monday before it.
_FIRST_MONDAY = 72
MIN_SCORE = 5.0


def traffic_bursts(parsed: DataFrame, host_col: str = "source_id", min_score: float = MIN_SCORE) -> DataFrame:
    """``host_col, hour_start, n, baseline, score, kind`` of every burst and outage.

    ``baseline`` is the median number of rows of the host's hours at the same hour of the
    week, from its first to its last hour with rows, silent ones included; weeks without
    any row of the host are left out.  A deviation is measured in square roots of the
    baseline and divided by the host's usual one (1.4826 times the median, at least 1).
    Above ``min_score`` it is a burst, below its negative an outage.  Rows without host are left out.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    counts = parsed.where(F.col(host_col).isNotNull()).groupBy(host_col, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # From here on a row per host and hour of the calendar.
    week = F.floor((F.col("hour") + _FIRST_MONDAY) / HOURS_PER_WEEK)
    weeks = counts.groupBy(host_col, week.alias("week")).agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    host = Window.partitionBy(host_col)
    monday = F.col("week") * HOURS_PER_WEEK - _FIRST_MONDAY
    spans = weeks.select(host_col, F.greatest(monday, F.min("first").over(host)).alias("begin"),
                         F.least(monday + HOURS_PER_WEEK - 1, F.max("last").over(host)).alias("end"))
    hours = spans.select(host_col, F.explode(F.sequence("begin", "end")).alias("hour"))
    filled = hours.join(counts, [host_col, "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    same_hour = Window.partitionBy(host_col, F.pmod(F.col("hour"), F.lit(HOURS_PER_WEEK)))
    scored = (filled.withColumn("baseline", F.median("n").over(same_hour))
              .withColumn("deviation", (F.col("n") - F.col("baseline")) / F.sqrt(F.greatest("baseline", F.lit(1.0))))
              .withColumn("spread", F.greatest(F.lit(1.0), 1.4826 * F.median(F.abs("deviation")).over(host)))
              .withColumn("score", F.col("deviation") / F.col("spread")))
    return scored.where(F.abs("score") > min_score).select(
        host_col, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n", "baseline", "score",
        F.when(F.col("score") > 0, "burst").otherwise("outage").alias("kind"))
