"""Model inputs derived from the typed access log.

Hour and weekday are read from ``ts_local``, the clock the line wrote, so a
line written at 23:30 -0700 is hour 23 whatever the session time zone.
Weekdays run Monday 0 to Sunday 6 (``weekday``, not ``dayofweek``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The three model inputs, in model order.  Status is a plain number.
FEATURES = ("hour", "day_of_week", "status")
FEATURE_COLUMNS = ["line_id", "ip", "hour", "day_of_week", "status"]


def hour_of_day(parsed: DataFrame, clock_col: str = "ts_local") -> DataFrame:
    """Add ``hour`` (0-23) of the written clock."""
    return parsed.withColumn("hour", F.hour(clock_col))


def day_of_week(parsed: DataFrame, clock_col: str = "ts_local") -> DataFrame:
    """Add ``day_of_week`` (Monday 0 .. Sunday 6) of the written clock."""
    return parsed.withColumn("day_of_week", F.weekday(clock_col))


def log_features(parsed: DataFrame, key_col: str | None = "line_id",
                 keep: list[str] | None = None) -> DataFrame:
    """Project to ``key, ip, hour, day_of_week, status`` (plus ``keep`` columns)."""
    keys = [key_col] if key_col else []
    return (
        parsed.transform(hour_of_day).transform(day_of_week)
        .select(*keys, "ip", "hour", "day_of_week", "status", *(keep or []))
    )
