"""Traffic summaries of parsed lines.

Each is a grouped count with map-side partial aggregation, so a hot key (one
probe address can send a tenth of all lines) is combined inside every task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_counts(features: DataFrame) -> DataFrame:
    """Rows per observed weekday (Monday 0)."""
    return features.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("n"))


def hour_weekday_counts(features: DataFrame) -> DataFrame:
    """Rows per observed (hour, weekday) pair: the traffic matrix."""
    return features.groupBy("hour", "day_of_week").agg(F.count(F.lit(1)).alias("n"))


def status_counts(features: DataFrame) -> DataFrame:
    """Rows per numeric status value."""
    return features.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def feature_row_counts(features: DataFrame,
                       cols: tuple[str, ...] = ("hour", "day_of_week", "status")) -> DataFrame:
    """Rows per distinct feature row: the compact form of a training set."""
    return features.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def requests_per_ip(parsed: DataFrame) -> DataFrame:
    """Rows per client address text with its earliest and latest instant."""
    return parsed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hour_start(ts_col: str = "ts"):
    """The instant truncated to its whole UTC hour, independent of the session zone."""
    secs = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def hourly_request_series(parsed: DataFrame) -> DataFrame:
    """Rows per real-time UTC hour that holds at least one row."""
    return parsed.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
