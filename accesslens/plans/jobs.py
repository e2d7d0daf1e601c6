"""Batch jobs over a log warehouse folder.

Each function takes a ``SparkSession`` and the folder holding the stored
tables (``access_lines``, ``csv_exports``, ``live_datagrams``,
``log_sources``) and returns a DataFrame.  Jobs that must leave tables behind
(typed logs, quarantines, flagged rows, reports, models) write them to a fresh
folder under the session's checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.patterns import ACCESS_LINE_WITH_SIZE_PATTERN
from accesslens.functions.rows import keep_rows
from accesslens.operators import aggregates, distributions, forest
from accesslens.operators.csv_records import CSV_COLUMNS, classify_csv_records, type_csv_records
from accesslens.operators.csv_records import (
    rejected_csv_records as csv_rejects,
)
from accesslens.operators.features import FEATURES, log_features
from accesslens.operators.parsing import (
    cast_status as cast_status_op,
)
from accesslens.operators.parsing import (
    classify_lines,
    extract_log_fields as extract_fields_op,
    filter_log_lines as filter_lines_op,
    parse_access_log as parse_op,
    parse_log_time as parse_time_op,
    rejected_log_lines as rejected_op,
)
from accesslens.operators.quantile import exact_rank
from accesslens.operators.scaling import fit_scaler as fit_scaler_op
from accesslens.operators.scaling import scaler_stats
from accesslens.operators.scaling import standardize as standardize_op
from accesslens.plans.workspace import new_folder, stored
from accesslens.sources.logs import read_log_csv, read_plain_log
from accesslens.sources.logs import read_log_lines as read_lines
from accesslens.sources.tables import read_table, table_path

INGESTED_LINES_SCHEMA = ("line_id bigint, line string, reject_reason string, ip string, ts timestamp, "
                         "ts_local timestamp_ntz, request string, status bigint, outcome string")
INGESTED_RECORDS_SCHEMA = ("raw_ip string, raw_datetime string, raw_request string, raw_status string, ts timestamp, "
                           "ts_local timestamp_ntz, typed_status bigint, outcome string")

CONTAMINATION_SHARES = (0.001, 0.005, 0.01, 0.02, 0.05, 0.1)


# ---- inputs -------------------------------------------------------------------
def access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_lines")


def parsed_lines(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return parse_op(access_lines(spark, base_dir), keep=keep)


def line_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_features(parsed_lines(spark, base_dir))


def stored_once(features: DataFrame) -> DataFrame:
    """A narrow feature table written to the work folder for the several passes of a
    fit, so that the regular expressions run once, even if executors are lost."""
    return stored(features, "features")


def stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_once(line_features(spark, base_dir))


def csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_exports")


def csv_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_features(type_csv_records(csv_records(spark, base_dir)), key_col=None)


# ---- reading and parsing ------------------------------------------------------
def read_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored raw lines with their keys, unchanged."""
    return read_lines(spark, table_path(base_dir, "access_lines"))


def filter_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_lines_op(access_lines(spark, base_dir)).select("line_id", "line")


def extract_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_fields_op(access_lines(spark, base_dir))


def parse_log_time(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = extract_fields_op(access_lines(spark, base_dir))
    return parse_time_op(fields).select("line_id", "time_text", "ts", "ts_local")


def cast_status(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = extract_fields_op(access_lines(spark, base_dir))
    return cast_status_op(fields).select("line_id", "status_text", "status")


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_lines(spark, base_dir)


def rejected_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_op(access_lines(spark, base_dir))


def parse_access_log_with_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access lines whose byte count field may be '-' or a count (Common Log Format)."""
    return parse_op(access_lines(spark, base_dir), pattern=ACCESS_LINE_WITH_SIZE_PATTERN,
                    size_group=5)


def ingest_access_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed access-log table plus a quarantine of rejected lines, in one pass.

    One scan classifies every line and one write splits the rows by outcome
    into ``<out>/lines/outcome=accepted`` (typed columns) and
    ``outcome=rejected`` (line_id and the stored line).
    """
    out = out_dir or new_folder(spark, "ingest_access_logs")
    classified = classify_lines(access_lines(spark, base_dir))
    accepted = F.col("reject_reason").isNull()
    (classified.select(
        "line_id",
        F.when(accepted, "accepted").otherwise("rejected").alias("outcome"),
        F.when(~accepted, F.col("line")).alias("line"),
        "reject_reason", "ip", "ts", "ts_local", "request", "status")
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/lines"))
    return typed_access_log(spark, out)


def typed_access_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(INGESTED_LINES_SCHEMA).parquet(f"{out_dir}/lines").where(F.col("outcome") == "accepted")
            .select("line_id", "ip", "ts", "ts_local", "request", "status"))


def quarantined_access_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(INGESTED_LINES_SCHEMA).parquet(f"{out_dir}/lines").where(F.col("outcome") == "rejected")
            .select("line_id", "line", "reject_reason"))


def parse_rate_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored, parsed and rejected lines per log-writing host."""
    classified = classify_lines(access_lines(spark, base_dir))
    per_source = classified.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("reject_reason").isNull(), 1).otherwise(0)).cast("long").alias("parsed"))
    # Both sides hold one row per host; Spark broadcasts the host table only
    # while its measured size stays under the broadcast threshold.
    hosts = read_table(spark, base_dir, "log_sources").select("source_id", "host")
    return (per_source.join(hosts, "source_id", "left")
            .select("source_id", "host", "lines", "parsed",
                    (F.col("lines") - F.col("parsed")).alias("rejected")))


# ---- features and summaries ---------------------------------------------------
def hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_features(spark, base_dir).select("line_id", "hour")


def day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_features(spark, base_dir).select("line_id", "day_of_week")


def log_features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_features(spark, base_dir)


def weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.weekday_counts(line_features(spark, base_dir))


def hour_weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.hour_weekday_counts(line_features(spark, base_dir))


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.status_counts(line_features(spark, base_dir))


def requests_per_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.requests_per_ip(parsed_lines(spark, base_dir))


def hourly_request_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.hourly_request_series(parsed_lines(spark, base_dir))


def feature_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.feature_row_counts(line_features(spark, base_dir))


def hour_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.hour_histogram(line_features(spark, base_dir))


def hour_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.hour_density(line_features(spark, base_dir))


REPORT_SCHEMA = ("chart string, idx int, lo double, hi double, n bigint, density double, "
                 "scaled double")


def distribution_report(features: DataFrame) -> dict[str, DataFrame]:
    """The three chart tables over the given rows."""
    return {
        "hour_histogram": distributions.hour_histogram(features),
        "hour_density": distributions.hour_density(features),
        "weekday_counts": aggregates.weekday_counts(features),
    }


def combine_report(parts: dict[str, DataFrame]) -> DataFrame:
    """One long table with a ``chart`` column telling the three kinds apart."""
    null_d = F.lit(None).cast("double")
    null_n = F.lit(None).cast("long")
    hist = parts["hour_histogram"].select(
        F.lit("hour_histogram").alias("chart"), F.col("bin").alias("idx"), "lo", "hi", "n",
        null_d.alias("density"), null_d.alias("scaled"))
    dens = parts["hour_density"].select(
        F.lit("hour_density").alias("chart"), F.col("point").alias("idx"),
        F.col("x").alias("lo"), F.col("x").alias("hi"), null_n.alias("n"), "density", "scaled")
    week = parts["weekday_counts"].select(
        F.lit("weekday_counts").alias("chart"), F.col("day_of_week").cast("int").alias("idx"),
        F.col("day_of_week").cast("double").alias("lo"),
        F.col("day_of_week").cast("double").alias("hi"), "n",
        null_d.alias("density"), null_d.alias("scaled"))
    return hist.unionByName(dens).unionByName(week)


def write_report(parts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each chart table on its own and return the combined report read back."""
    spark = next(iter(parts.values())).sparkSession
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    read = {name: spark.read.parquet(f"{out_dir}/{name}") for name in parts}
    return combine_report(read)


def traffic_distribution_report(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Hour histogram, density curve and weekday counts over all parsed lines."""
    out = out_dir or new_folder(spark, "traffic_distribution_report")
    feats = stored_features(spark, base_dir)
    return write_report(distribution_report(feats), out)


# ---- scaling and the forest ---------------------------------------------------
def fit_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_scaler_op(line_features(spark, base_dir))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = stored_features(spark, base_dir)
    stats = scaler_stats(feats)
    if stats.n == 0:
        return feats.select("line_id", *[F.lit(None).cast("double").alias(f"{c}_z") for c in FEATURES]).limit(0)
    return standardize_op(feats, stats).select("line_id", *[f"{c}_z" for c in FEATURES])


def sample_for_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = stored_features(spark, base_dir)
    return forest.sample_for_trees(feats).select(F.col("tree_id").cast("int"), "line_id")


def fit_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    model = forest.fit_forest(line_features(spark, base_dir))
    return model.nodes_frame(spark)


def detection(spark: SparkSession, base_dir: str, **params) -> forest.Detection:
    return forest.run_detector(stored_features(spark, base_dir), **params)


def score_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    det = detection(spark, base_dir)
    return det.scored.rows.select("line_id", "path_len", "score")


def contamination_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.cutoff_frame(spark, detection(spark, base_dir).cut)


def label_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return detection(spark, base_dir).labelled.select(*forest.LABEL_COLUMNS)


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_anomalies(spark, base_dir).where(F.col("anomaly") == -1)


def write_anomalies(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Write the flagged rows and return them read back."""
    from accesslens.sources.sinks import write_anomalies as write_flagged
    out = out_dir or new_folder(spark, "write_anomalies")
    return write_flagged(detect_anomalies(spark, base_dir), out, fmt)


def batch_anomaly_detection(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The main batch job: parse, featurize, flag outliers, write them and the report."""
    from accesslens.sources.sinks import write_rows
    out = out_dir or new_folder(spark, "batch_anomaly_detection")
    feats = stored_features(spark, base_dir)
    det = forest.run_detector(feats)
    flagged = det.labelled.where(F.col("anomaly") == -1).select(*forest.LABEL_COLUMNS)
    write_rows(flagged, f"{out}/anomalies", "parquet")
    write_report(distribution_report(feats), f"{out}/report")
    det.model.save(spark, f"{out}/model")
    return spark.read.parquet(f"{out}/anomalies")


def anomalous_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged lines with their stored text, host and times, for review."""
    det = detection(spark, base_dir)
    wide = log_features(
        parsed_lines(spark, base_dir, keep=["source_id", "ingested_at", "line"]),
        keep=["ts", "ts_local", "request", "source_id", "ingested_at", "line"],
    )
    return (det.flag(wide)
            .select("line_id", "source_id", "ingested_at", "line", "ts", "ts_local", "request",
                    "status", "hour", "day_of_week", "score"))


def anomalies_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = label_anomalies(spark, base_dir)
    return (lab.groupBy("ip").agg(
        F.sum(F.when(F.col("anomaly") == -1, 1).otherwise(0)).cast("long").alias("flagged"),
        F.count(F.lit(1)).alias("total"))
        .where(F.col("flagged") > 0))


def anomalies_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged lines per real-time UTC hour next to all parsed lines of that hour.

    Every hour holding at least one parsed line appears, with ``flagged`` 0
    when none was flagged, so bursts such as night-time scanner runs stand
    out against the hour's traffic.  The lines are parsed once for the report
    and labelled with the scores of their distinct feature rows.
    """
    det = detection(spark, base_dir)
    timed = log_features(parsed_lines(spark, base_dir), keep=["ts"])
    return (det.label_rows(timed)
            .groupBy(aggregates.hour_start("ts").alias("hour_start"))
            .agg(F.sum((F.col("anomaly") == -1).cast("long")).alias("flagged"),
                 F.count(F.lit(1)).alias("total")))


def flagged_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flagged feature rows with how many lines share each and their score."""
    det = detection(spark, base_dir)
    if det.model.cutoff is None:
        return spark.createDataFrame([], "hour int, day_of_week int, status bigint, n bigint, score double")
    if det.scored.weight_col is None:
        return aggregates.feature_row_counts(det.labelled.where(F.col("anomaly") == -1)).join(
            det.labelled.groupBy(*FEATURES).agg(F.first("score").alias("score")), list(FEATURES))
    return (det.scored.weighted.where(F.col("path_len") < F.lit(det.model.cutoff))
            .select("hour", "day_of_week", "status", F.col("_n").alias("n"), "score"))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.score_distribution(label_anomalies(spark, base_dir))


def contamination_sweep(spark: SparkSession, base_dir: str,
                        shares: tuple[float, ...] = CONTAMINATION_SHARES) -> DataFrame:
    """Cut-off and flagged count of one fitted model at several contamination shares."""
    det = detection(spark, base_dir)
    rows = []
    for share in shares:
        cut = forest.contamination_cutoff(det.scored, det.model.n, share)
        if cut.n:
            rows.append((float(share), cut.rank, cut.cutoff, cut.flagged))
    return spark.createDataFrame(rows, "contamination double, rank bigint, cutoff double, flagged bigint")


def approx_contamination_cutoff(spark: SparkSession, base_dir: str,
                                contamination: float = forest.DEFAULT_CONTAMINATION,
                                accuracy: int = 100_000) -> DataFrame:
    """Cut-off from a mergeable quantile sketch (``percentile_approx``) in one pass over the scored rows."""
    feats = stored_features(spark, base_dir)
    counted = forest.feature_counts(feats, FEATURES)
    model = forest.fit_forest(feats, compact=counted[0])
    if model.n == 0:
        return spark.createDataFrame([], "n bigint, cutoff double, flagged bigint")
    scored = forest.score_anomalies(feats, model, counted)
    share = min(1.0, (exact_rank(model.n, contamination) + 0.5) / model.n)
    cutoff = scored.rows.agg(F.percentile_approx("path_len", F.lit(share), F.lit(accuracy))).first()[0]
    return scored.weighted.agg(
        F.lit(model.n).cast("long").alias("n"), F.lit(cutoff).alias("cutoff"),
        F.coalesce(F.sum(F.when(F.col("path_len") < cutoff, F.col("_n"))), F.lit(0)).alias("flagged"))


def fit_anomaly_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit scaler, forest and cut-off on history once, store them, return the metadata row."""
    out = model_dir or new_folder(spark, "anomaly_model")
    det = detection(spark, base_dir)
    det.model.save(spark, out)
    return spark.read.parquet(f"{out}/metadata").select(
        "n", "psi", "trees", "features", "means", "scales", "seed", "cutoff")


def fit_and_store_model(spark: SparkSession, base_dir: str) -> tuple[str, forest.IsolationForestModel]:
    out = new_folder(spark, "anomaly_model")
    det = detection(spark, base_dir)
    det.model.save(spark, out)
    return out, det.model


# ---- CSV exports ----------------------------------------------------------------
def rejected_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_rejects(csv_records(spark, base_dir))


def csv_log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_features(spark, base_dir)


def csv_anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier detection over typed CSV export records (repeated records count each time)."""
    det = forest.run_detector(stored_once(csv_features(spark, base_dir)))
    return (det.labelled.where(F.col("anomaly") == -1)
            .select("ip", "hour", "day_of_week", "status", "score", "anomaly"))


def detect_in_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Flagged lines of ordinary access-log text files: one request per line, no key."""
    rows = log_features(parse_op(read_plain_log(spark, path), key_col="line"), key_col="line")
    return (forest.run_detector(rows).flag(rows)
            .select("line", "ip", "hour", "day_of_week", "status", "score", F.lit(-1).alias("anomaly")))


def detect_in_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Flagged records of headed CSV log files, with their fields as exported."""
    records = classify_csv_records(read_log_csv(spark, path)).withColumn("status", F.col("status_value"))
    typed = keep_rows(records, "accepted", ["ip", "datetime", "request", "ts", "ts_local", "status"])
    rows = log_features(typed, key_col=None, keep=["datetime", "request"])
    return (forest.run_detector(rows).flag(rows)
            .select("ip", "datetime", "request", "hour", "day_of_week", "status", "score", F.lit(-1).alias("anomaly")))


def score_with_saved_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label typed CSV records with a model stored earlier, without refitting."""
    from accesslens.sources.sinks import write_rows
    model_dir, _ = fit_and_store_model(spark, base_dir)
    model = forest.IsolationForestModel.load(spark, model_dir)
    out = out_dir or new_folder(spark, "score_with_saved_model")
    labelled = forest.score_with_model(csv_features(spark, base_dir), model).select(
        "ip", "hour", "day_of_week", "status", "score", "anomaly")
    write_rows(labelled, out, "parquet")
    return spark.read.parquet(out)


def ingest_csv_export_files(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Type headed CSV export files into the access-log table, quarantining the rest.

    One read of the files with a fixed four-text-field schema; one write split
    by outcome into ``<out>/records/outcome=accepted`` (typed) and
    ``outcome=rejected`` (the four original fields).
    """
    out = out_dir or new_folder(spark, "ingest_csv_exports")
    classified = classify_csv_records(read_log_csv(spark, csv_path))
    ok = F.col("accepted")
    (classified.select(
        F.when(ok, "accepted").otherwise("rejected").alias("outcome"),
        *[F.col(c).alias(f"raw_{c}") for c in CSV_COLUMNS],
        "ts", "ts_local", F.col("status_value").alias("typed_status"))
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/records"))
    return typed_csv_exports(spark, out)


def typed_csv_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(INGESTED_RECORDS_SCHEMA).parquet(f"{out_dir}/records").where(F.col("outcome") == "accepted")
            .select(F.col("raw_ip").alias("ip"), "ts", "ts_local",
                    F.col("raw_request").alias("request"), F.col("typed_status").alias("status")))


def quarantined_csv_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.schema(INGESTED_RECORDS_SCHEMA).parquet(f"{out_dir}/records").where(F.col("outcome") == "rejected")
            .select(*[F.col(f"raw_{c}").alias(c) for c in ("ip", "datetime", "request", "status")]))


def detect_anomalies_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """A separate scaler, forest and cut-off per log-writing host; flagged rows only."""
    feats = stored_once(log_features(parsed_lines(spark, base_dir, keep=["source_id"]), keep=["source_id"]))
    labelled = forest.run_grouped_detector(feats, "source_id")
    return (labelled.where(F.col("anomaly") == -1)
            .select("source_id", "line_id", "ip", "hour", "day_of_week", "status", "score", "anomaly"))
