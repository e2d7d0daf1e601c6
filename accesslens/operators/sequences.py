"""Client sessions whose requests follow each other in an order that few clients use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.quantile import exact_rank, value_at_rank
from accesslens.plans.workspace import stored

LONGEST_PAUSE_S = 30 * 60
_DAY_S = 86_400


def with_previous(rows: DataFrame) -> DataFrame:
    """``rows(ip, ts, line_id, template)`` with ``day`` and ``before``, the client's previous row.

    A client's rows are ordered day by day, so that a busy client never meets in one
    task.  The last 30 minutes of a day also go to the next one; an earlier row is too
    old to go on with, so ``before`` is null there.
    """
    day = F.floor(F.unix_seconds("ts") / _DAY_S)
    late = F.unix_seconds("ts") >= (day + 1) * _DAY_S - LONGEST_PAUSE_S
    dated = rows.select("*", F.posexplode(F.when(late, F.array(day, day + 1)).otherwise(F.array(day))).alias("later", "day"))
    order = Window.partitionBy("ip", "day").orderBy("ts", "line_id")
    return dated.withColumn("before", F.lag(F.struct("ts", "template")).over(order)).where("later = 0").drop("later")


def session_scores(rows: DataFrame) -> DataFrame:
    """``ip, first_ts, last_ts, requests, score`` of every session of two requests or more.

    ``rows`` has ``ip, ts, line_id, template``.  A session ends where more than 30 minutes pass.
    Each step between two templates adds the logarithm of how much rarer it is than
    their frequencies suggest, counting the clients that ever make it.
    """
    pause = F.unix_micros("ts") - F.unix_micros("before.ts") > LONGEST_PAUSE_S * 1_000_000
    # Parts of sessions day by day; part 0 goes on from the day before.
    part = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("ip", "day").orderBy("ts", "line_id"))
    steps = stored(with_previous(rows).withColumn("starts", F.coalesce(pause, F.lit(True))).withColumn("part", part)
                   .select("ip", "ts", "day", "part", F.when(~F.col("starts"), F.col("before.template")).alias("a"), F.col("template").alias("b")), "request-steps")
    made = steps.where("a is not null").select("ip", "a", "b").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("c"))
    made = stored(made, "step-clients")  # at most one row per pair of templates
    total = made.agg(F.sum("c")).first()[0] or 1
    out, into = made.groupBy("a").agg(F.sum("c").alias("out")), made.groupBy("b").agg(F.sum("c").alias("into"))
    rarity = (made.join(out, "a").join(into, "b")
              .select("a", "b", F.log(F.col("out") * F.col("into") / (F.lit(float(total)) * F.col("c"))).alias("rarity")))
    # Written, so that Spark knows how small it is and the steps that everybody makes stay spread over all tasks.
    rarity = stored(rarity, "step-rarity")
    parts = (steps.join(rarity, ["a", "b"], "left").groupBy("ip", "day", "part")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("requests"), F.sum("rarity").alias("score")))
    session = F.sum((F.col("part") > 0).cast("int")).over(Window.partitionBy("ip").orderBy("day", "part"))
    return (parts.withColumn("session", session).groupBy("ip", "session")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("requests").alias("requests"), F.round(F.sum("score"), 6).alias("score"))
            .where("requests > 1").drop("session"))


def label_sessions(sessions: DataFrame, contamination: float = 0.01) -> DataFrame:
    """``sessions`` with ``anomaly``: -1 above the score at position ``ceil(contamination * (n - 1))`` from the top."""
    sessions = stored(sessions, "sessions")
    n = sessions.count()
    hit = value_at_rank(sessions.select((-F.col("score")).alias("v")), "v", exact_rank(n, contamination)) if n else None
    return sessions.withColumn("anomaly", F.when(F.col("score") > (-hit[0] if hit else None), -1).otherwise(1))
