"""Time-text parsing as staged Spark column projections.

The parser never depends on the session time zone: the written clock becomes
a ``TIMESTAMP_NTZ`` and the instant is computed by subtracting the written
UTC offset from the clock read as UTC.  Invalid dates (30 Feb), second 60 and
unknown months give nulls instead of errors, also under ANSI mode.

Each stage references the previous stage's columns by name, so every regular
expression runs once per row and the generated code stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.patterns import MONTH_ABBREVIATIONS, TIME_TEXT_PATTERN


def month_number(name: Column) -> Column:
    """1-12 for an English month abbreviation in any case, else null."""
    pairs = []
    for number, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(abbreviation), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def with_time_columns(df: DataFrame, text_col: str, ts_local: str = "ts_local",
                      ts: str = "ts", prefix: str = "_t_") -> DataFrame:
    """Add ``ts_local`` (clock as written) and ``ts`` (instant) parsed from ``text_col``.

    The text must follow ``TIME_TEXT_PATTERN``; a missing offset means UTC,
    offsets beyond 18 hours or 59 minutes are not real.  Both results are null
    when the text does not read so or names no real moment.  Once the pattern
    has vouched for the layout, the parts are cut out with plain string
    functions, which keeps the generated code small.
    """
    text = F.col(text_col)

    def c(name: str) -> Column:
        return F.col(prefix + name)

    ok = F.coalesce(text.rlike(TIME_TEXT_PATTERN), F.lit(False))
    parts = df.withColumn(prefix + "ok", ok)
    clock = F.split_part(text, F.lit("/"), F.lit(3))  # yyyy:HH:mm:ss[ ][offset]
    parts = parts.withColumns({
        prefix + "d": F.when(c("ok"), F.split_part(text, F.lit("/"), F.lit(1)).try_cast("int")),
        prefix + "mon": F.when(c("ok"), month_number(F.split_part(text, F.lit("/"), F.lit(2)))),
        prefix + "clock": F.when(c("ok"), clock),
    })
    k = c("clock")
    off = F.ltrim(F.substring(k, 14, 8))
    parts = parts.withColumns({
        prefix + "y": F.substring(k, 1, 4).try_cast("int"),
        prefix + "h": F.substring(k, 6, 2).try_cast("int"),
        prefix + "mi": F.substring(k, 9, 2).try_cast("int"),
        prefix + "s": F.substring(k, 12, 2).try_cast("int"),
        prefix + "off": off,
    })
    o = c("off")
    oh = F.substring(o, 2, 2).try_cast("int")
    om = F.substring(o, -2, 2).try_cast("int")
    magnitude = oh * 3600 + om * 60
    off_s = (F.when((o == "") | (o == "Z"), F.lit(0))
             .when((oh <= 18) & (om <= 59),
                   F.when(F.startswith(o, F.lit("-")), -magnitude).otherwise(magnitude)))
    parts = parts.withColumn(prefix + "off_s", off_s)
    valid = (c("ok") & c("mon").isNotNull() & (c("h") <= 23) & (c("mi") <= 59)
             & (c("s") <= 59) & c("off_s").isNotNull())
    parts = parts.withColumn(prefix + "valid", F.coalesce(valid, F.lit(False)))
    parts = parts.withColumn(ts_local, F.when(c("valid"), F.try_make_timestamp_ntz(
        years=c("y"), months=c("mon"), days=c("d"), hours=c("h"), mins=c("mi"), secs=c("s"))))
    # The clock read as UTC, minus the written offset, is the instant.
    parts = parts.withColumn(ts, F.when(F.col(ts_local).isNotNull(), F.timestamp_seconds(
        F.unix_seconds(F.try_make_timestamp(
            years=c("y"), months=c("mon"), days=c("d"), hours=c("h"), mins=c("mi"), secs=c("s"),
            timezone=F.lit("UTC"))) - c("off_s"))))
    return parts.drop(*[col for col in parts.columns if col.startswith(prefix)])
