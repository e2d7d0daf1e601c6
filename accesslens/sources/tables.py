"""Stored Parquet tables of the log warehouse, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = "line_id bigint, source_id bigint, ingested_at timestamp, line string"
CSV_FIELDS_SCHEMA = "ip string, datetime string, request string, status string"
LIVE_DATAGRAMS_SCHEMA = "recv_id bigint, received_at timestamp, sender string, payload binary"
LOG_SOURCES_SCHEMA = (
    "source_id bigint, host string, address string, service string, site string, "
    "utc_offset string, log_format string, active boolean, registered_at timestamp"
)

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "csv_exports": CSV_FIELDS_SCHEMA,
    "live_datagrams": LIVE_DATAGRAMS_SCHEMA,
    "log_sources": LOG_SOURCES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; known tables get their fixed schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
