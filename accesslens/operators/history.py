"""Detection by models of the past: each day is judged by what was stored before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.features import FEATURES
from accesslens.operators.forest import DEFAULT_SEED, label_counted_groups


def utc_date(instant: str) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def counts_before(daily: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """For every date but the first, its own feature rows and those of all earlier dates.

    ``daily(run_date, *cols, _n)`` counts each date's feature rows.  In the result ``_n``
    counts the rows of earlier dates, 0 for feature rows that are new on the date.
    Counts are added up from date to date, so no date reads its history again.
    """
    dates = sorted(r[0] for r in daily.select("run_date").distinct().collect())  # one per day of the calendar
    if len(dates) < 2:
        return daily.limit(0)
    by_date = Window.partitionBy(*cols).orderBy("run_date")
    known = F.array(*(F.lit(d) for d in dates))
    # A sum holds from the day after a feature row occurs until the day it occurs again.
    upto = F.coalesce(F.lead("run_date").over(by_date), F.lit(dates[-1]))
    sums = (daily.withColumn("_sum", F.sum("_n").over(by_date)).withColumn("_upto", upto)
            .select(F.explode(F.filter(known, lambda d: (d > F.col("run_date")) & (d <= F.col("_upto")))).alias("run_date"), *cols, F.col("_sum").alias("_n")))
    own = daily.where(F.col("run_date") > F.lit(dates[0])).select("run_date", *cols, F.lit(0).cast("long").alias("_n"))
    return sums.unionByName(own).groupBy("run_date", *cols).agg(F.sum("_n").alias("_n"))


def label_by_history(daily: DataFrame, cols: tuple[str, ...] = FEATURES, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(run_date, *cols, score, anomaly)`` by a model fitted on all earlier dates.

    Every model is the one that :func:`accesslens.operators.forest.run_detector` fits on the
    earlier dates' rows.  Later dates change nothing.  The first date has no model and no rows.
    """
    return label_counted_groups(counts_before(daily, cols), "run_date", cols, seed=seed, own_seeds=False)
