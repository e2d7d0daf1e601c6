"""Behaviour of whole client addresses, for clients whose single requests look ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLIENT_FEATURES = ("requests", "distinct_share", "error_share")


def client_features(parsed: DataFrame) -> DataFrame:
    """``ip`` and, over all its rows, ``requests`` (their number), ``distinct_share``
    (different request texts per row) and ``error_share`` (rows with status 400 or above).

    Rows are first counted per client and request text, so the requests of a busy
    client are spread over all tasks and its distinct count stays exact.
    """
    per_request = parsed.groupBy("ip", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("status") >= 400).cast("long")).alias("errors"))
    totals = per_request.groupBy("ip").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("texts"), F.sum("errors").alias("errors"))
    return totals.select("ip", "requests", (F.col("texts") / F.col("requests")).alias("distinct_share"),
                         (F.col("errors") / F.col("requests")).alias("error_share"))
