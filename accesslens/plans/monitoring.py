"""Jobs that watch clients, days and sources rather than single lines.

Each function takes a ``SparkSession`` and the folder holding the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import bursts, forest, scanners, templates
from accesslens.operators.clients import CLIENT_FEATURES, client_features
from accesslens.operators.csv_records import type_csv_records
from accesslens.operators.drift import feature_drift
from accesslens.operators.explain import explain_flagged
from accesslens.operators.features import FEATURES, log_features
from accesslens.operators.health import service_health
from accesslens.operators.history import label_by_history, utc_date
from accesslens.operators.reconcile import REQUEST_COLUMNS, merge_sources
from accesslens.operators.sequences import label_sessions, session_scores
from accesslens.plans.jobs import csv_records, line_features, parsed_lines, stored_features, stored_once
from accesslens.plans.live import run_alerts
from accesslens.plans.workspace import new_folder
from accesslens.sources.tables import read_table, table_path
from accesslens.streaming import live


def label_clients(parsed: DataFrame) -> DataFrame:
    detection = forest.run_detector(stored_once(client_features(parsed)), CLIENT_FEATURES)
    return detection.labelled.select("ip", *CLIENT_FEATURES, "score", "anomaly")


def detect_anomalous_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every client address with its behaviour, labelled -1 where that is unusual."""
    return label_clients(parsed_lines(spark, base_dir))


def explain_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged lines with what their hour, weekday and status each contributed."""
    lines = stored_features(spark, base_dir)
    return explain_flagged(forest.run_detector(lines), lines).select(
        "line_id", "ip", *FEATURES, "path_len", "baseline", *(f"{f}_credit" for f in FEATURES), "top_feature")


def request_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests grouped by the template that their varying parts leave."""
    return templates.request_templates(parsed_lines(spark, base_dir))


def traffic_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a log-writing host was unusually busy or quiet."""
    return bursts.traffic_bursts(parsed_lines(spark, base_dir, keep=["source_id"]))


def coordinated_scanners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients that probe for the same missing or forbidden things, in groups."""
    return scanners.coordinated_scanners(parsed_lines(spark, base_dir))


def service_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, clients and errors per day, site and service, with subtotals."""
    return service_health(parsed_lines(spark, base_dir, keep=["source_id"]), read_table(spark, base_dir, "log_sources"))


def label_request_sequences(parsed: DataFrame) -> DataFrame:
    """Sessions of ``parsed`` with a score of how unusual the order of their requests is.

    Rows alike in client, time and request count once.
    """
    requests = stored_once(parsed.groupBy("ip", "ts", "request").agg(F.min("line_id").alias("line_id")))
    named = templates.with_templates(requests).select("ip", "ts", "line_id", "template")
    return label_sessions(session_scores(named)).select("ip", "first_ts", "last_ts", "requests", "score", "anomaly")


def unusual_request_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client sessions, labelled -1 where requests follow each other in an order that few clients use."""
    return label_request_sequences(parsed_lines(spark, base_dir))


def client_threat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What all detectors found about each client address that at least one of them reports."""
    parsed = stored_once(parsed_lines(spark, base_dir))
    detection = forest.run_detector(log_features(parsed))
    alerts = run_alerts(spark, table_path(base_dir, "live_datagrams"), detection.model, new_folder(spark, "threat-alerts"))
    findings = {
        "flagged_lines": detection.labelled.where("anomaly = -1"),
        "unusual_clients": label_clients(parsed).where("anomaly = -1"),
        "unusual_sessions": label_request_sequences(parsed).where("anomaly = -1"),
        "scan_groups": scanners.coordinated_scanners(parsed),
        "live_alerts": alerts,
    }
    found = reduce(DataFrame.unionByName, (
        df.select("ip", F.lit(name).alias("finding"), F.col("group_id") if name == "scan_groups" else F.lit(None).cast("string").alias("group_id"))
        for name, df in findings.items()))
    counts = found.groupBy("ip").agg(*(F.count(F.when(F.col("finding") == name, 1)).alias(name) for name in findings), F.max("group_id").alias("scan_group"))
    signals = sum((F.col(name) > 0).cast("int") for name in findings)
    return counts.select("ip", "flagged_lines", (F.col("unusual_clients") > 0).alias("unusual_client"), "unusual_sessions",
                         "scan_group", "live_alerts", signals.alias("signals"))


def nightly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged lines of every day, judged by a model of the lines stored before that day."""
    parsed = parsed_lines(spark, base_dir, keep=["ingested_at"])
    lines = stored_once(log_features(parsed, keep=["ingested_at"]).withColumn("run_date", utc_date("ingested_at")).drop("ingested_at"))
    daily = stored_once(lines.groupBy("run_date", *FEATURES).agg(F.count(F.lit(1)).alias("_n")))
    flagged = label_by_history(daily).where(F.col("anomaly") == -1)
    return (lines.join(flagged, ["run_date", *FEATURES])
            .select("run_date", "line_id", "ip", *FEATURES, "score", "anomaly"))


def traffic_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the live feed's hours, weekdays and statuses are from those of the stored history."""
    return feature_drift(line_features(spark, base_dir), live.stream_log_features(read_table(spark, base_dir, "live_datagrams")))


def unified_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request once, with the number of records that stored lines, CSV exports and the live feed hold of it."""
    received = live.parsed_datagrams(read_table(spark, base_dir, "live_datagrams"), list(REQUEST_COLUMNS))
    return merge_sources({"stored": parsed_lines(spark, base_dir), "exported": type_csv_records(csv_records(spark, base_dir)), "received": received})
