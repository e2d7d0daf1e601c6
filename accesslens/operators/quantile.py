"""Exact order statistics of a (weighted) column without sorting all rows.

Values are first reduced to distinct ``(value, weight)`` pairs with partial
aggregation.  When few distinct values remain, a running sum over them picks
the value; otherwise equal-width bucket counts narrow the search to the one
bucket holding the wanted position, repeatedly, until that bucket is small.
Each step is a Spark aggregate whose result is bounded by ``exact_limit`` or
``buckets`` rows, so no task ever holds more than that.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_rank(n: int, share: float) -> int:
    """ceil(share * (n - 1)) computed exactly with the decimal value of ``share``."""
    q = Fraction(str(share))
    return -((-(n - 1) * q.numerator) // q.denominator)


def value_at_rank(df: DataFrame, value_col: str, rank: int, weight_col: str | None = None,
                  exact_limit: int = 200_000, buckets: int = 4096,
                  known_distinct: int | None = None,
                  known_total: int | None = None) -> tuple[float, int] | None:
    """Value at 0-based ascending position ``rank`` (repeats kept) and the
    total weight strictly below it; None when there are not enough rows.

    ``known_distinct`` (an upper bound on distinct values) and ``known_total``
    let a caller that already counted skip the first statistics pass.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    cur = (df.where(F.col(value_col).isNotNull())
           .groupBy(F.col(value_col).alias("v")).agg(F.sum(w).cast("long").alias("w")))
    below = 0
    if (known_distinct is not None and known_total is not None
            and known_distinct <= exact_limit and rank < known_total):
        return _running_sum_pick(cur, rank, below)
    while True:
        stats = cur.agg(F.count(F.lit(1)).alias("d"), F.min("v").alias("lo"),
                        F.max("v").alias("hi"), F.sum("w").alias("total")).first()
        if not stats["d"] or below + stats["total"] <= rank:
            return None
        if stats["d"] <= exact_limit or stats["lo"] == stats["hi"]:
            return _running_sum_pick(cur, rank, below)
        lo, hi = float(stats["lo"]), float(stats["hi"])
        bucket = F.least(
            F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)).cast("int"),
            F.lit(buckets - 1))
        cur = cur.withColumn("b", bucket)
        run = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hit = (cur.groupBy("b").agg(F.sum("w").alias("bw"))
               .withColumn("cum", F.sum("bw").over(run))
               .where((F.col("cum") - F.col("bw") + below <= rank) & (F.col("cum") + below > rank))
               .first())
        below += int(hit["cum"] - hit["bw"])
        cur = cur.where(F.col("b") == hit["b"]).drop("b")


def _running_sum_pick(cur: DataFrame, rank: int, below: int) -> tuple[float, int]:
    """Pick the value whose running weight range holds ``rank`` (few distinct values)."""
    run = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (cur.withColumn("cum", F.sum("w").over(run))
           .where((F.col("cum") - F.col("w") + below <= rank) & (F.col("cum") + below > rank))
           .first())
    return float(hit["v"]), int(below + hit["cum"] - hit["w"])
