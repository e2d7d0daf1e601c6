"""Live-feed jobs over a log warehouse folder.

Each job streams the stored live records (``live_datagrams``) to the end of
what is available (``availableNow``), keeping offsets in its checkpoint, and
returns what its sink holds.  Running the same job again on the same
checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from accesslens.functions.patterns import SYSLOG_PRI_PATTERN
from accesslens.functions.rows import keep_rows
from accesslens.operators.forest import IsolationForestModel, score_rows
from accesslens.operators.parsing import with_parsed_fields
from accesslens.plans.jobs import fit_and_store_model
from accesslens.plans.workspace import new_folder
from accesslens.sources.tables import read_table, table_path
from accesslens.streaming import live
from accesslens.streaming.cutoffs import cutoffs_from_sketches, daily_sketches
from accesslens.streaming.incidents import client_incidents, incident_rows

ALERT_COLUMNS = ["recv_id", "received_at", "sender", "ip", "hour", "day_of_week", "status",
                 "score", "anomaly"]


def feed(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return live.read_datagram_stream(spark, table_path(base_dir, "live_datagrams"),
                                     max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Rows a sink holds, or none with the full schema when nothing was written."""
    if not live.path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def _append_job(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    out = new_folder(spark, name)
    run_to_end(live.start_append(df, f"{out}/sink", f"{out}/checkpoint"))
    return read_sink(spark, f"{out}/sink", df.schema)


def read_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid UTF-8 records of the live feed as text, each decoded unchanged."""
    decoded = live.decode_payloads(feed(spark, base_dir))
    return _append_job(spark, "read_log_stream",
                       decoded.where(F.col("valid_utf8")).select("recv_id", "received_at", "line"))


def stream_log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = live.stream_log_features(feed(spark, base_dir))
    return _append_job(spark, "stream_log_features",
                       feats.select("recv_id", "received_at", "ip", "hour", "day_of_week", "status"))


def stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append_job(spark, "stream_rejects", live.stream_rejects(feed(spark, base_dir)))


def frozen_model(spark: SparkSession, base_dir: str) -> IsolationForestModel:
    """Fit on the stored history once, store it, and load the stored copy."""
    model_dir, _ = fit_and_store_model(spark, base_dir)
    return IsolationForestModel.load(spark, model_dir)


def stream_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    model = frozen_model(spark, base_dir)
    detected = live.stream_detect(live.stream_log_features(feed(spark, base_dir)), model)
    return _append_job(spark, "stream_detect", detected.select(
        "recv_id", "ip", "hour", "day_of_week", "status", "score", "anomaly"))


def run_alerts(spark: SparkSession, feed_path: str, model: IsolationForestModel, out: str,
               max_files_per_trigger: int | None = None, callback=None) -> DataFrame:
    """Stream the feed at ``feed_path``, score and alert into ``<out>/alerts``
    with checkpoint ``<out>/checkpoint``; running it again resumes."""
    stream = live.read_datagram_stream(spark, feed_path, max_files_per_trigger)
    detected = live.stream_detect(live.stream_log_features(stream), model).select(*ALERT_COLUMNS)
    run_to_end(live.start_alerts(detected, f"{out}/alerts", f"{out}/checkpoint", callback))
    return read_sink(spark, f"{out}/alerts", detected.schema)


def stream_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged live records in an exactly-once sink, written only when something is flagged."""
    return run_alerts(spark, table_path(base_dir, "live_datagrams"), frozen_model(spark, base_dir),
                      new_folder(spark, "stream_alerts"))


def live_log_monitoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live entry point: history-fitted model, live feed, alerts."""
    alerts = run_alerts(spark, table_path(base_dir, "live_datagrams"), frozen_model(spark, base_dir),
                        new_folder(spark, "live_log_monitoring"))
    return alerts.select("recv_id", "received_at", "ip", "hour", "day_of_week", "status",
                         "score", "anomaly")


def run_incidents(spark: SparkSession, feed_path: str, model: IsolationForestModel, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``feed_path`` and join its alerts into incidents per client.

    Incidents are kept in ``<out>/checkpoint`` and written to ``<out>/clients``;
    running it again resumes.
    """
    stream = live.read_datagram_stream(spark, feed_path, max_files_per_trigger)
    parsed = live.parsed_datagrams(stream, ["ip", "ts", "hour", "day_of_week", "status"])
    clients = client_incidents(live.stream_detect(parsed, model).where(F.col("anomaly") == -1))
    run_to_end(live.start_running_counts(clients, f"{out}/clients", f"{out}/checkpoint", keys=["ip"]))
    return incident_rows(live.latest_counts(spark, f"{out}/clients", clients.schema, ["ip"]))


def stream_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged live records joined into one incident per client and burst."""
    return run_incidents(spark, table_path(base_dir, "live_datagrams"), frozen_model(spark, base_dir),
                         new_folder(spark, "stream_incidents"))


def run_daily_cutoffs(spark: SparkSession, feed_path: str, model: IsolationForestModel, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``feed_path`` and keep a cut-off for every date of arrival.

    The sketches behind them are kept in ``<out>/checkpoint``; running it again resumes.
    """
    stream = live.read_datagram_stream(spark, feed_path, max_files_per_trigger)
    sketches = daily_sketches(score_rows(live.stream_log_features(stream), model))
    run_to_end(live.start_running_counts(sketches, f"{out}/days", f"{out}/checkpoint", keys=["received_date"]))
    return cutoffs_from_sketches(live.latest_counts(spark, f"{out}/days", sketches.schema, ["received_date"]))


def live_contamination_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outlier cut-off of each day of the live feed, so that about 1 % stays flagged."""
    return run_daily_cutoffs(spark, table_path(base_dir, "live_datagrams"), frozen_model(spark, base_dir),
                             new_folder(spark, "live_contamination_cutoff"))


def _counts_job(spark: SparkSession, name: str, counts: DataFrame, *keys: str) -> DataFrame:
    out = new_folder(spark, name)
    run_to_end(live.start_running_counts(counts, f"{out}/sink", f"{out}/checkpoint", keys=list(keys)))
    return live.latest_counts(spark, f"{out}/sink", counts.schema, list(keys))


def stream_weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts_job(spark, "stream_weekday_counts",
                       live.weekday_counts(live.stream_log_features(feed(spark, base_dir))), "day_of_week")


def stream_hour_weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts_job(spark, "stream_hour_weekday_counts",
                       live.hour_weekday_counts(live.stream_log_features(feed(spark, base_dir))),
                       "hour", "day_of_week")


def stream_parse_rate_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counts_job(spark, "stream_parse_rate_by_sender",
                       live.parse_rate_by_sender(feed(spark, base_dir)), "sender")


def stream_flagged_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of flagged live records per sending host, next to the
    records scored from it, with a model fitted once on the stored history."""
    model = frozen_model(spark, base_dir)
    detected = live.stream_detect(live.stream_log_features(feed(spark, base_dir)), model)
    return _counts_job(spark, "stream_flagged_by_sender", live.flagged_by_sender(detected), "sender")


def parse_syslog_wrapped(datagrams: DataFrame) -> DataFrame:
    """Parse records that may carry a syslog header ('<PRI>host tag: line').

    Without a header the record is parsed as is.  With one, the text after
    the header is parsed if it is an access line, otherwise the text after its
    first ': '.  Invalid UTF-8 is skipped.
    """
    decoded = live.decode_payloads(datagrams).where(F.col("valid_utf8"))
    has_header = F.col("line").rlike(SYSLOG_PRI_PATTERN)
    staged = decoded.select(
        "recv_id",
        F.when(has_header, F.regexp_extract("line", SYSLOG_PRI_PATTERN, 1).cast("int")).alias("pri"),
        has_header.alias("has_header"),
        F.when(has_header, F.regexp_extract("line", SYSLOG_PRI_PATTERN, 2))
        .otherwise(F.col("line")).alias("rest"))
    staged = staged.withColumn(
        "after_tag", F.when(F.col("has_header") & (F.instr("rest", ": ") > 0),
                            F.expr("substring(rest, instr(rest, ': ') + 2)")))
    both = with_parsed_fields(with_parsed_fields(staged, "rest", prefix="a_"),
                              "after_tag", prefix="b_")
    use_a = F.col("a_reject_reason").isNull()
    use_b = F.col("has_header") & F.col("after_tag").isNotNull() & F.col("b_reject_reason").isNull()
    fields = ["ip", "ts", "ts_local", "request", "status"]
    chosen = both.select(
        "recv_id", "pri", (use_a | use_b).alias("_kept"),
        *[F.when(use_a, F.col(f"a_{f}")).otherwise(F.col(f"b_{f}")).alias(f) for f in fields])
    return keep_rows(chosen, "_kept", ["recv_id", "pri", *fields])


def parse_syslog_wrapped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_syslog_wrapped(read_table(spark, base_dir, "live_datagrams"))


def refit_on_newer_history(spark: SparkSession, base_dir: str, feed_path: str,
                           model_dir: str) -> IsolationForestModel:
    """Refit on the stored history plus the live records received so far, store
    the new model and return the stored copy."""
    from accesslens.operators.forest import run_detector
    from accesslens.plans.jobs import line_features
    history = line_features(spark, base_dir).select("ip", "hour", "day_of_week", "status",
                                                    F.col("line_id").alias("key"))
    received = live.stream_log_features(spark.read.schema(
        live.LIVE_DATAGRAMS_SCHEMA).parquet(feed_path))
    # Live keys are offset so they never collide with stored line keys.
    newer = received.select("ip", "hour", "day_of_week", "status",
                            (-F.col("recv_id") - 1).alias("key"))
    combined = history.unionByName(newer).persist()
    det = run_detector(combined)
    det.model.save(spark, model_dir)
    combined.unpersist()
    return IsolationForestModel.load(spark, model_dir)
