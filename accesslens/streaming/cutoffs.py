"""A cut-off per day that keeps pace with live traffic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.forest import DEFAULT_CONTAMINATION
from accesslens.operators.history import utc_date

#: Size of a sketch; positions read from it are wrong by about 0.04 % of the rows.
SKETCH_SIZE = 16_384
#: Equal steps at which a sketch is read; with fewer rows than steps every row can be told apart.
STEPS = 2500


def daily_sketches(scored: DataFrame) -> DataFrame:
    """``received_date, n, sketch``: a mergeable quantile sketch of the path lengths received on each UTC date.

    As a streaming aggregate it keeps one sketch of bounded size per date, whatever the traffic.
    """
    return scored.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("path_len", F.lit(SKETCH_SIZE)).alias("sketch"))


def cutoffs_from_sketches(sketches: DataFrame, contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """``received_date, n, cutoff, flagged``: the path length at position
    ``ceil(contamination * (n - 1))`` and how many rows lie below it."""
    share = Fraction(str(contamination))
    rank = F.expr(f"((n - 1) * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
    values = F.kll_sketch_get_quantile_double("sketch", F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1))))
    read = sketches.withColumn("values", values).withColumn(
        "cutoff", F.element_at("values", (F.round((rank + 0.5) / F.col("n") * STEPS) + 1).cast("int")))
    steps_below = F.greatest(F.size(F.filter("values", lambda v: v < F.col("cutoff"))) - 1, F.lit(0))
    return read.select("received_date", "n", "cutoff", F.ceil(steps_below * F.col("n") / STEPS).alias("flagged"))
