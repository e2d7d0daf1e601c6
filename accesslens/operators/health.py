"""Requests, clients and errors per day, site and service, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def service_health(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """``day, level, site, service, requests, clients, client_errors, server_errors``.

    ``parsed`` has a ``source_id``; its ``day`` is the date of the clock the line wrote.  Rows of
    unknown hosts have neither site nor service and form a group of their own; ``level``
    (``service``, ``site`` or ``day``) tells it from a subtotal.  Rows are first counted per client, so
    a busy one is combined where it is read.
    """
    hosts = sources.select("source_id", "site", "service")
    status = F.col("status")
    per_host = parsed.groupBy(F.to_date("ts_local").alias("day"), "source_id", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(status.between(400, 499).cast("long")).alias("client_errors"),
        F.sum(status.between(500, 599).cast("long")).alias("server_errors"))
    sums = [F.sum(c).alias(c) for c in ("requests", "client_errors", "server_errors")]
    per_client = per_host.join(hosts, "source_id", "left").groupBy("day", "site", "service", "ip").agg(*sums)
    # The number of the subtotal: a bit for each column that is summed over.
    levels = per_client.groupingSets([["day", "site", "service", "ip"], ["day", "site", "ip"], ["day", "ip"]], "day", "site", "service", "ip").agg(F.grouping_id().alias("gid"), *sums)
    level = F.when(F.col("gid") == 0, "service").when(F.col("gid") == 2, "site").otherwise("day")
    return (levels.groupBy("day", level.alias("level"), "site", "service")
            .agg(F.count(F.lit(1)).alias("clients"), *sums)
            .select("day", "level", "site", "service", "requests", "clients", "client_errors", "server_errors"))
