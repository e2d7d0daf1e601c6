"""Live feed operators: decode, parse, score and alert as records arrive.

The feed is any streaming DataFrame of ``(recv_id, received_at, sender,
payload binary)``; here it is read from Parquet files with the file source, so
offsets live in the query checkpoint and a restart resumes where it stopped.
All per-record steps are the batch expressions applied to a stream: records
are handled alone, so results do not depend on how the feed is cut into
micro-batches.  Only the running counts keep state (one row per key).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from accesslens.functions.patterns import ACCESS_LINE_PATTERN
from accesslens.functions.rows import keep_rows
from accesslens.operators.forest import IsolationForestModel, score_with_model
from accesslens.operators.parsing import with_parsed_fields
from accesslens.sources.tables import LIVE_DATAGRAMS_SCHEMA

REJECT_INVALID_UTF8 = "invalid_utf8"
#: Batches after which the running counts are written as a whole.
COMPACT_EVERY = 50
FEATURE_COLUMNS = ["recv_id", "received_at", "sender", "ip", "hour", "day_of_week", "status"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def single_path_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source accepts a
    single stored table file only through a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_datagram_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the live records stored under ``path`` (Parquet files) with a fixed schema."""
    reader = spark.readStream.schema(LIVE_DATAGRAMS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(single_path_glob(path))


def read_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream log records dropped as text files, one record per '\n'-terminated line.

    Returns ``line`` (text as stored, a trailing '\r' kept) and
    ``valid_utf8``; the bytes are not re-encoded, so records that are not
    valid UTF-8 can be told apart and skipped like invalid datagrams.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path)
    return lines.select(
        F.col("value").alias("line"),
        F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False)).alias("valid_utf8"))


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of valid UTF-8 text records (``line``) from text-file drops."""
    return (read_line_stream(spark, path, max_files_per_trigger)
            .where(F.col("valid_utf8")).select("line"))


def decode_payloads(datagrams: DataFrame) -> DataFrame:
    """Add ``valid_utf8`` and ``line`` (the payload decoded unchanged; null when invalid)."""
    text = F.col("payload").cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return datagrams.withColumns({"valid_utf8": valid, "line": F.when(valid, text)})


def classify_datagrams(datagrams: DataFrame, pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Decode and parse every record; ``reason`` is null for records that parse."""
    parsed = with_parsed_fields(decode_payloads(datagrams), "line", pattern)
    reason = F.when(~F.col("valid_utf8"), F.lit(REJECT_INVALID_UTF8)).otherwise(F.col("reject_reason"))
    return parsed.withColumn("reason", reason).drop("reject_reason")


def parsed_datagrams(datagrams: DataFrame, cols: list[str], pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Records that decode and parse, projected to ``cols``: their own columns, the typed
    fields, and hour / weekday of the written clock."""
    classified = classify_datagrams(datagrams, pattern).withColumns({
        "hour": F.hour("ts_local"), "day_of_week": F.weekday("ts_local"),
        "_kept": F.col("reason").isNull()})
    return keep_rows(classified, "_kept", cols)


def stream_log_features(datagrams: DataFrame, pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Records that decode and parse, with hour / weekday of the written clock and status."""
    return parsed_datagrams(datagrams, FEATURE_COLUMNS, pattern)


def stream_rejects(datagrams: DataFrame, pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Records that cannot be decoded or parsed, with the first reason that applies."""
    classified = classify_datagrams(datagrams, pattern).withColumn("_kept", F.col("reason").isNull())
    return keep_rows(classified, "_kept", ["recv_id", "received_at", "sender", "payload", "reason"],
                     keep=False)


def stream_detect(features: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Score each record with a frozen model and label it -1 or 1."""
    return score_with_model(features, model).drop("path_len")


def start_append(df: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder sink (exactly once through the sink's log)."""
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def start_alerts(detected: DataFrame, sink: str, checkpoint: str,
                 callback: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Write flagged records to ``<sink>/batch_id=<id>`` and call ``callback``.

    Batches without a flagged record write nothing and make no call.  A retried
    batch overwrites its own folder, also when a newer model no longer flags
    anything in it, so the sink holds the alerts of each batch's last attempt
    once; the callback may see a retried batch again and can drop repeats by
    batch id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("anomaly") == -1).persist()
        folder = f"{sink}/batch_id={batch_id}"
        try:
            quiet = alerts.isEmpty()
            if quiet and not path_exists(batch.sparkSession, folder):
                return
            alerts.write.mode("overwrite").parquet(folder)
            if callback is not None and not quiet:
                callback(alerts, batch_id)
        finally:
            alerts.unpersist()

    writer = detected.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_running_counts(counts: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True, keys: list[str] | None = None,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Write the changed rows of a streaming aggregate or state to ``<sink>/changes/batch_id=<id>``.

    The values live in the checkpoint's state store (one row per key, no
    watermark, so late records still count).  A batch writes only the keys it
    changed, and a retried batch overwrites its own folder.  With ``keys`` given, every
    ``compact_every``-th batch also writes the whole current table to
    ``<sink>/tables/upto=<id>``, so that :func:`latest_counts` never reads more than
    one table and the batches since.  Older folders are no longer read and may be deleted.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/changes/batch_id={batch_id}")
        if keys and (batch_id + 1) % compact_every == 0:
            table = latest_counts(batch.sparkSession, sink, batch.schema, keys, before=batch_id)
            table.write.mode("overwrite").parquet(f"{sink}/tables/upto={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Completely written folders ``<path>/<prefix>=<number>`` by their number."""
    if not path_exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in
             hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)]
    found = {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{prefix}=")}
    return {k: p for k, p in found.items() if path_exists(spark, f"{p}/_SUCCESS")}


def latest_counts(spark: SparkSession, sink: str, schema: StructType, keys: list[str],
                  before: int | None = None) -> DataFrame:
    """The newest row of every key that :func:`start_running_counts` wrote to ``sink``.

    ``before`` leaves out tables that end with that batch or a later one.
    """
    tables = {k: p for k, p in numbered_folders(spark, f"{sink}/tables", "upto").items() if before is None or k < before}
    start = max(tables, default=-1)
    changes = [p for k, p in numbered_folders(spark, f"{sink}/changes", "batch_id").items() if k > start]
    rows = spark.createDataFrame([], StructType([*schema, StructField("batch_id", LongType())]))
    if tables:
        rows = rows.unionByName(spark.read.schema(schema).parquet(tables[start]).withColumn("batch_id", F.lit(start).cast("long")))
    if changes:
        rows = rows.unionByName(spark.read.schema(rows.schema).option("basePath", f"{sink}/changes").parquet(*changes))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*").select(*schema.fieldNames())


def weekday_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("n"))


def hour_weekday_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("hour", "day_of_week").agg(F.count(F.lit(1)).alias("n"))


def parse_rate_by_sender(datagrams: DataFrame, pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Received, decoded and parsed records per sending host."""
    classified = classify_datagrams(datagrams, pattern)
    return classified.groupBy("sender").agg(
        F.count(F.lit(1)).alias("received"),
        F.sum(F.col("valid_utf8").cast("long")).alias("decoded"),
        F.sum(F.col("reason").isNull().cast("long")).alias("parsed"),
    )


def flagged_by_sender(detected: DataFrame) -> DataFrame:
    """Scored and flagged live records per sending host."""
    return detected.groupBy("sender").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum((F.col("anomaly") == -1).cast("long")).alias("flagged"),
    )
