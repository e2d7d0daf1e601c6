"""Writing result rows to a folder in a chosen format and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUPPORTED_FORMATS = ("parquet", "orc", "json", "csv")


def write_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what was there.

    Parquet and ORC keep the schema even when there are no rows; JSON and CSV
    outputs are read back with the schema passed to :func:`read_written`.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; choose one of {SUPPORTED_FORMATS}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)


def read_written(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read back rows written by :func:`write_rows` with their original types."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(path).select(*schema.fieldNames())


def write_anomalies(flagged: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write flagged rows to ``path`` (replacing earlier output) and return them read back.

    An empty result still leaves a readable output with the full schema.
    """
    write_rows(flagged, path, fmt)
    return read_written(flagged.sparkSession, path, fmt, flagged.schema)
