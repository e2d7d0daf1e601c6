"""Client addresses that probe for the same missing or forbidden things."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.components import connected_groups
from accesslens.plans.workspace import stored

LEAST_TARGETS = 5


def request_target(request: str) -> Column:
    """What stands between the first and the last space, or the whole request if it has fewer than two."""
    inner = F.regexp_extract(request, r"(?s)\A[^ ]* (.*) [^ ]*\z", 1)
    return F.when(F.length(F.regexp_replace(request, "[^ ]", "")) >= 2, inner).otherwise(F.col(request))


def coordinated_scanners(parsed: DataFrame, least_targets: int = LEAST_TARGETS) -> DataFrame:
    """``ip, group_id, group_size, targets`` for every client linked with another one.

    Only targets answered with 403 or 404 count, and only clients with at least
    ``least_targets`` different ones.  Two clients are linked when half of all targets of
    the two are common to both; ``group_id`` is the least address of a connected group.

    Clients with equal targets are compared once.  Of the others, two can only be linked
    if they share one of their rarer targets: with n targets, one of the n / 2 + 1 that the
    fewest clients ask for.  So targets that everybody asks for seldom bring clients together.
    """
    probes = parsed.where(F.col("status").isin(403, 404)).select("ip", request_target("request").alias("target")).distinct()
    probes = stored(probes, "probes")
    hashes = [F.expr(f"bit_xor(xxhash64(target, {k}))").alias(f"h{k}") for k in (0, 1)]
    clients = stored(probes.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), *hashes).where(F.col("n") >= least_targets), "probing-clients")
    kinds = clients.groupBy("n", "h0", "h1").agg(F.min("ip").alias("kind"))
    # From here on one client stands for all with the same targets.
    sets = probes.join(kinds.select(F.col("kind").alias("ip"), "n"), "ip")
    wanted = sets.groupBy("target").agg(F.count(F.lit(1)).alias("clients"))
    rarest = Window.partitionBy("ip").orderBy("clients", "target")
    rare = (sets.join(wanted.where("clients > 1"), "target", "left").withColumn("clients", F.coalesce("clients", F.lit(1)))
            .withColumn("place", F.row_number().over(rarest)).where("place <= n div 2 + 1 and clients > 1").select("ip", "n", "target"))
    a, b = (rare.select(F.col("ip").alias(x), F.col("n").alias(f"n_{x}"), "target") for x in "ab")
    pairs = a.join(b, "target").where("a < b and 2 * n_a >= n_b and 2 * n_b >= n_a").select("a", "b", "n_a", "n_b").distinct()
    targets = probes.select("ip", "target")
    common = (pairs.join(targets.withColumnRenamed("ip", "a"), "a").join(targets.withColumnRenamed("ip", "b"), ["b", "target"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("common")))
    linked = common.where("2 * common >= n_a + n_b - common").select("a", "b")
    same = clients.join(kinds, ["n", "h0", "h1"]).where("ip <> kind").selectExpr("ip a", "kind b")
    groups = stored(connected_groups(linked.union(same)), "scanner-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component").join(clients, F.col("node") == F.col("ip"))
            .select("ip", F.col("component").alias("group_id"), "group_size", F.col("n").alias("targets")))
