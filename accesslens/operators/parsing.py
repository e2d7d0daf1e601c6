"""Turn raw access lines into a typed access-log table.

Every step is a narrow projection or filter made of built-in expressions, so
parsing runs in one whole-stage-codegen stage right above the scan, with no
shuffle and no Python.  Accepted and rejected lines come from the same
classification, so every input row lands in exactly one of the two outputs
without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.patterns import ACCESS_LINE_PATTERN
from accesslens.functions.rows import keep_rows
from accesslens.functions.timeparse import with_time_columns

PARSED_COLUMNS = ["line_id", "ip", "ts", "ts_local", "request", "status"]

# Reasons a record is not kept, in the order they are tested.
REJECT_NO_MATCH = "no_match"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_STATUS = "bad_status"


def filter_log_lines(raw: DataFrame, pattern: str = ACCESS_LINE_PATTERN,
                     line_col: str = "line") -> DataFrame:
    """Keep rows whose line matches ``pattern`` from its first character.

    Null lines never match.  The pattern must start with ``^``: Spark's
    ``rlike`` searches anywhere in the string.
    """
    return raw.where(F.col(line_col).rlike(pattern))


def field_columns(line: Column, pattern: str = ACCESS_LINE_PATTERN) -> dict[str, Column]:
    """Capture expressions for address, time text, request and status text."""
    return {
        "ip": F.regexp_extract(line, pattern, 1),
        "time_text": F.regexp_extract(line, pattern, 2),
        "request": F.regexp_extract(line, pattern, 3),
        "status_text": F.regexp_extract(line, pattern, 4),
    }


def extract_log_fields(raw: DataFrame, pattern: str = ACCESS_LINE_PATTERN,
                       key_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per matching line: key, ip, time_text, request, status_text (untyped)."""
    names = ["ip", "time_text", "request", "status_text"]
    captured = with_captures(raw.select(F.col(key_col).alias("_key"), F.col(line_col).alias("_line")), "_line", pattern, "")
    return keep_rows(captured, "matched", ["_key", *names]).withColumnRenamed("_key", key_col)


def parse_log_time(fields: DataFrame, time_col: str = "time_text") -> DataFrame:
    """Add ``ts_local`` (clock as written) and ``ts`` (instant) from the time text."""
    return with_time_columns(fields, time_col)


def status_value(status_text: Column) -> Column:
    """Decimal value of a digit run; null beyond the largest bigint."""
    return status_text.try_cast("long")


def cast_status(fields: DataFrame, status_col: str = "status_text") -> DataFrame:
    """Add ``status`` (bigint) from the captured status digits."""
    return fields.withColumn("status", status_value(F.col(status_col)))


# Separator for packing all captures into one string with a single regex run.
_SEP = "\u0001"


def with_captures(df: DataFrame, line_col: str, pattern: str, prefix: str,
                  size_group: int | None = None) -> DataFrame:
    """Add ``<prefix>matched`` and the text of each pattern group: ``ip``, ``time_text``,
    ``status_text``, ``request`` and, with ``size_group``, ``size`` (null without a match).

    The line pattern runs once per line: one ``regexp_replace`` rewrites a
    matching line into its captures joined by a control character, which a
    ``split`` then takes apart.  Lines that themselves contain that character
    (rare junk) take the exact slow path of one ``regexp_extract`` per field.
    The steps are separate projections so each expression runs once per row.
    """
    line = F.col(line_col)
    groups = ["$1", "$2", "$4"] + ([f"${size_group}"] if size_group is not None else []) + ["$3"]
    whole_line = f"{pattern}(?s:.*)"
    steps = [f"{prefix}_{c}" for c in ("packed", "plain", "parts")]
    packed, plain, parts = map(F.col, steps)
    m = F.col(prefix + "matched")
    staged = df.withColumns({
        steps[0]: F.regexp_replace(line, whole_line, _SEP + _SEP.join(groups)),
        steps[1]: F.coalesce(F.instr(line, _SEP) == 0, F.lit(False)),
    })
    fast_match = F.startswith(packed, F.lit(_SEP)) & plain
    staged = staged.withColumn(
        prefix + "matched", F.coalesce(fast_match, F.lit(False))
        | (~F.coalesce(plain, F.lit(True)) & F.coalesce(line.rlike(pattern), F.lit(False))))
    staged = staged.withColumn(steps[2], F.when(m & plain, F.split(packed, _SEP, len(groups) + 1)))
    slow = field_columns(line, pattern)
    names = ["ip", "time_text", "status_text"] + (["size"] if size_group is not None else []) + ["request"]
    fields = {}
    for i, name in enumerate(names, start=1):
        exact = (F.regexp_extract(line, pattern, size_group) if name == "size"
                 else slow[name])
        fields[prefix + name] = F.when(m & plain, F.element_at(parts, i + 1)).when(m, exact)
    return staged.withColumns(fields).drop(*steps)


def with_parsed_fields(df: DataFrame, line_col: str = "line", pattern: str = ACCESS_LINE_PATTERN,
                       prefix: str = "", size_group: int | None = None) -> DataFrame:
    """Add the typed fields of ``line_col`` and ``<prefix>reject_reason`` (null when kept).

    Added columns: ``ip, ts, ts_local, request, status`` (each with
    ``prefix``), and ``bytes`` when ``size_group`` names the pattern group
    holding '-' or a byte count.  The pattern's groups must be 1 address,
    2 time text, 3 request, 4 status.
    """
    tmp = f"_{prefix}pf_"
    staged = with_captures(df, line_col, pattern, tmp, size_group)
    m = F.col(tmp + "matched")
    staged = with_time_columns(staged, tmp + "time_text", prefix + "ts_local", prefix + "ts",
                               prefix=f"_{prefix}tt_")
    out = {
        prefix + "ip": F.col(tmp + "ip"),
        prefix + "request": F.col(tmp + "request"),
        prefix + "status": status_value(F.col(tmp + "status_text")),
    }
    if size_group is not None:
        out[prefix + "bytes"] = F.col(tmp + "size").try_cast("long")
    staged = staged.withColumns(out)
    staged = staged.withColumn(
        prefix + "reject_reason",
        F.when(~m, F.lit(REJECT_NO_MATCH))
        .when(F.col(prefix + "ts").isNull(), F.lit(REJECT_BAD_TIME))
        .when(F.col(prefix + "status").isNull(), F.lit(REJECT_BAD_STATUS)))
    return staged.drop(*[c for c in staged.columns if c.startswith(tmp)])


def classify_lines(raw: DataFrame, pattern: str = ACCESS_LINE_PATTERN,
                   line_col: str = "line", size_group: int | None = None) -> DataFrame:
    """Append the typed fields and a ``reject_reason`` (null when kept) to every row."""
    return with_parsed_fields(raw, line_col, pattern, size_group=size_group)


def parse_access_log(raw: DataFrame, pattern: str = ACCESS_LINE_PATTERN,
                     key_col: str = "line_id", line_col: str = "line",
                     keep: list[str] | None = None,
                     size_group: int | None = None) -> DataFrame:
    """Typed access-log table: ``key, ip, ts, ts_local, request, status``.

    A row is kept when its line matches, its time names a real moment and its
    status fits a bigint.  ``keep`` lists extra input columns to carry along;
    ``size_group`` adds ``bytes`` (see :func:`with_parsed_fields`).
    """
    out = [key_col, "ip", "ts", "ts_local", "request", "status"]
    if size_group is not None:
        out.append("bytes")
    classified = classify_lines(raw, pattern, line_col, size_group).withColumn(
        "_kept", F.col("reject_reason").isNull())
    return keep_rows(classified, "_kept", [*out, *(keep or [])])


def rejected_log_lines(raw: DataFrame, pattern: str = ACCESS_LINE_PATTERN,
                       key_col: str = "line_id", line_col: str = "line",
                       with_reason: bool = False) -> DataFrame:
    """Rows that :func:`parse_access_log` does not keep, line as stored (maybe null)."""
    cols = [key_col, line_col] + (["reject_reason"] if with_reason else [])
    classified = classify_lines(raw, pattern, line_col).withColumn(
        "_kept", F.col("reject_reason").isNull())
    return keep_rows(classified, "_kept", cols, keep=False)
