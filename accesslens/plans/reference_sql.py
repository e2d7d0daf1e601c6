"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over views named like the stored tables
(``access_lines``, ``csv_exports``, ``live_datagrams``, ``log_sources``).  They are independent
re-statements of the parsing and counting rules, used by the tests to check
the Spark jobs; they are not used by the jobs themselves.  The isolation
forest jobs have no entry here: they are checked against a NumPy
re-implementation instead.
"""

from __future__ import annotations

from accesslens.functions.patterns import (
    ACCESS_LINE_PATTERN,
    ACCESS_LINE_WITH_SIZE_PATTERN,
    TIME_TEXT_PATTERN,
)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_LINE = _lit(ACCESS_LINE_PATTERN)
_LINE_SIZE = _lit(ACCESS_LINE_WITH_SIZE_PATTERN)
_TIME = _lit(TIME_TEXT_PATTERN)
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _time_columns(text: str) -> str:
    """SELECT-list fragment giving ts_local and ts for a time text expression."""
    return f"""
      CASE WHEN regexp_matches({text}, {_TIME})
                AND coalesce(list_position({_MONTHS}, lower(regexp_extract({text}, {_TIME}, 2))), 0) > 0
                AND TRY_CAST(regexp_extract({text}, {_TIME}, 4) AS INTEGER) <= 23
                AND TRY_CAST(regexp_extract({text}, {_TIME}, 5) AS INTEGER) <= 59
                AND TRY_CAST(regexp_extract({text}, {_TIME}, 6) AS INTEGER) <= 59
                AND (regexp_extract({text}, {_TIME}, 7) IN ('', 'Z')
                     OR (TRY_CAST(substr(regexp_extract({text}, {_TIME}, 7), 2, 2) AS INTEGER) <= 18
                         AND TRY_CAST(right(regexp_extract({text}, {_TIME}, 7), 2) AS INTEGER) <= 59))
           THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
                    TRY_CAST(regexp_extract({text}, {_TIME}, 3) AS INTEGER),
                    list_position({_MONTHS}, lower(regexp_extract({text}, {_TIME}, 2))),
                    TRY_CAST(regexp_extract({text}, {_TIME}, 1) AS INTEGER),
                    TRY_CAST(regexp_extract({text}, {_TIME}, 4) AS INTEGER),
                    TRY_CAST(regexp_extract({text}, {_TIME}, 5) AS INTEGER),
                    TRY_CAST(regexp_extract({text}, {_TIME}, 6) AS INTEGER)),
                  '%Y-%m-%d %H:%M:%S')
      END AS ts_local,
      CASE WHEN regexp_extract({text}, {_TIME}, 7) IN ('', 'Z') THEN 0
           ELSE (CASE WHEN substr(regexp_extract({text}, {_TIME}, 7), 1, 1) = '-' THEN -1 ELSE 1 END)
                * (TRY_CAST(substr(regexp_extract({text}, {_TIME}, 7), 2, 2) AS INTEGER) * 3600
                   + TRY_CAST(right(regexp_extract({text}, {_TIME}, 7), 2) AS INTEGER) * 60)
      END AS offset_s"""


# Lines that match the access-line grammar, with their captured fields.
_FIELDS = f"""
  SELECT line_id, line,
         regexp_extract(line, {_LINE}, 1) AS ip,
         regexp_extract(line, {_LINE}, 2) AS time_text,
         regexp_extract(line, {_LINE}, 3) AS request,
         regexp_extract(line, {_LINE}, 4) AS status_text
  FROM access_lines WHERE line IS NOT NULL AND regexp_matches(line, {_LINE})
"""

_TIMED = f"""
  SELECT *, {_time_columns('time_text')} FROM ({_FIELDS})
"""

# The typed access-log table.
_PARSED = f"""
  SELECT line_id, ip, ts_local - to_seconds(offset_s) AS ts, ts_local, request,
         TRY_CAST(status_text AS BIGINT) AS status
  FROM ({_TIMED})
  WHERE ts_local IS NOT NULL AND TRY_CAST(status_text AS BIGINT) IS NOT NULL
"""

_FEATURES = f"""
  SELECT line_id, ip, CAST(hour(ts_local) AS INTEGER) AS hour,
         CAST(isodow(ts_local) - 1 AS INTEGER) AS day_of_week, status, ts
  FROM ({_PARSED})
"""

READ_LOG_LINES_SQL = "SELECT line_id, line FROM access_lines WHERE line IS NOT NULL"

FILTER_LOG_LINES_SQL = f"SELECT line_id, line FROM ({_FIELDS})"

EXTRACT_LOG_FIELDS_SQL = f"SELECT line_id, ip, time_text, request, status_text FROM ({_FIELDS})"

PARSE_LOG_TIME_SQL = f"""
SELECT line_id, time_text, CASE WHEN ts_local IS NOT NULL THEN ts_local - to_seconds(offset_s) END AS ts,
       ts_local
FROM ({_TIMED})
"""

CAST_STATUS_SQL = f"SELECT line_id, status_text, TRY_CAST(status_text AS BIGINT) AS status FROM ({_FIELDS})"

PARSE_ACCESS_LOG_SQL = f"SELECT line_id, ip, ts, ts_local, request, status FROM ({_PARSED})"

REJECTED_LOG_LINES_SQL = f"""
SELECT a.line_id, a.line FROM access_lines a
WHERE a.line_id NOT IN (SELECT line_id FROM ({_PARSED}))
"""

PARSE_ACCESS_LOG_WITH_SIZE_SQL = f"""
SELECT line_id, ip, ts_local - to_seconds(offset_s) AS ts, ts_local, request,
       TRY_CAST(status_text AS BIGINT) AS status, TRY_CAST(size_text AS BIGINT) AS bytes
FROM (
  SELECT *, {_time_columns('time_text')} FROM (
    SELECT line_id,
           regexp_extract(line, {_LINE_SIZE}, 1) AS ip,
           regexp_extract(line, {_LINE_SIZE}, 2) AS time_text,
           regexp_extract(line, {_LINE_SIZE}, 3) AS request,
           regexp_extract(line, {_LINE_SIZE}, 4) AS status_text,
           regexp_extract(line, {_LINE_SIZE}, 5) AS size_text
    FROM access_lines WHERE line IS NOT NULL AND regexp_matches(line, {_LINE_SIZE})))
WHERE ts_local IS NOT NULL AND TRY_CAST(status_text AS BIGINT) IS NOT NULL
"""

HOUR_OF_DAY_SQL = f"SELECT line_id, hour FROM ({_FEATURES})"

DAY_OF_WEEK_SQL = f"SELECT line_id, day_of_week FROM ({_FEATURES})"

LOG_FEATURES_SQL = f"SELECT line_id, ip, hour, day_of_week, status FROM ({_FEATURES})"

WEEKDAY_COUNTS_SQL = f"SELECT day_of_week, count(*) AS n FROM ({_FEATURES}) GROUP BY 1"

HOUR_WEEKDAY_COUNTS_SQL = f"SELECT hour, day_of_week, count(*) AS n FROM ({_FEATURES}) GROUP BY 1, 2"

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({_FEATURES}) GROUP BY 1"

FEATURE_ROW_COUNTS_SQL = (
    f"SELECT hour, day_of_week, status, count(*) AS n FROM ({_FEATURES}) GROUP BY 1, 2, 3"
)

REQUESTS_PER_IP_SQL = (
    f"SELECT ip, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM ({_PARSED}) GROUP BY 1"
)

HOURLY_REQUEST_SERIES_SQL = (
    f"SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n FROM ({_PARSED}) GROUP BY 1"
)

PARSE_RATE_BY_SOURCE_SQL = f"""
SELECT a.source_id, s.host, count(*) AS lines, count(p.line_id) AS parsed,
       count(*) - count(p.line_id) AS rejected
FROM access_lines a
LEFT JOIN ({_PARSED}) p ON p.line_id = a.line_id
LEFT JOIN log_sources s ON s.source_id = a.source_id
GROUP BY a.source_id, s.host
"""

FIT_SCALER_SQL = f"""
WITH f AS ({_FEATURES})
SELECT 'hour' AS feature, avg(hour) AS mean,
       CASE WHEN stddev_pop(hour) = 0 THEN 1 ELSE stddev_pop(hour) END AS scale FROM f HAVING count(*) > 0
UNION ALL
SELECT 'day_of_week', avg(day_of_week),
       CASE WHEN stddev_pop(day_of_week) = 0 THEN 1 ELSE stddev_pop(day_of_week) END FROM f HAVING count(*) > 0
UNION ALL
SELECT 'status', avg(status),
       CASE WHEN stddev_pop(status) = 0 THEN 1 ELSE stddev_pop(status) END FROM f HAVING count(*) > 0
"""

STANDARDIZE_SQL = f"""
WITH f AS ({_FEATURES}),
s AS (SELECT avg(hour) AS mh, avg(day_of_week) AS md, avg(status) AS ms,
             CASE WHEN stddev_pop(hour) = 0 THEN 1 ELSE stddev_pop(hour) END AS sh,
             CASE WHEN stddev_pop(day_of_week) = 0 THEN 1 ELSE stddev_pop(day_of_week) END AS sd,
             CASE WHEN stddev_pop(status) = 0 THEN 1 ELSE stddev_pop(status) END AS ss FROM f)
SELECT line_id, (hour - mh) / sh AS hour_z, (day_of_week - md) / sd AS day_of_week_z,
       (status - ms) / ss AS status_z
FROM f, s
"""

HOUR_HISTOGRAM_SQL = f"""
WITH f AS ({_FEATURES}),
r AS (SELECT min(hour) AS lo0, max(hour) AS hi0 FROM f HAVING count(*) > 0),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(24)),
c AS (SELECT CASE WHEN r.lo0 = r.hi0 THEN 12
                  ELSE least(CAST(floor((f.hour - r.lo0) * 24.0 / (r.hi0 - r.lo0)) AS INTEGER), 23) END AS bin,
             count(*) AS n
      FROM f, r GROUP BY 1)
SELECT b.bin,
       CASE WHEN r.lo0 = r.hi0 THEN r.lo0 - 0.5 + b.bin / 24.0 ELSE r.lo0 + b.bin * (r.hi0 - r.lo0) / 24.0 END AS lo,
       CASE WHEN r.lo0 = r.hi0 THEN r.lo0 - 0.5 + (b.bin + 1) / 24.0
            ELSE r.lo0 + (b.bin + 1) * (r.hi0 - r.lo0) / 24.0 END AS hi,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin
"""

HOUR_DENSITY_SQL = f"""
WITH f AS ({_FEATURES}),
s AS (SELECT count(*) AS n, min(hour) AS lo0, max(hour) AS hi0, stddev_samp(hour) AS sd FROM f),
k AS (SELECT n, lo0, hi0, sd * pow(n, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS point, k.lo0 + range * (k.hi0 - k.lo0) / 199.0 AS x FROM range(200), k),
h AS (SELECT hour AS v, count(*) AS c FROM f GROUP BY 1)
SELECT g.point, g.x,
       sum(h.c * exp(-0.5 * pow((g.x - h.v) / k.bw, 2)) / sqrt(2 * pi())) / (k.n * k.bw) AS density,
       sum(h.c * exp(-0.5 * pow((g.x - h.v) / k.bw, 2)) / sqrt(2 * pi())) / (k.n * k.bw)
         * k.n * (k.hi0 - k.lo0) / 24.0 AS scaled
FROM g, h, k GROUP BY g.point, g.x, k.n, k.bw, k.lo0, k.hi0
"""

_CSV_TYPED = f"""
  SELECT ip, datetime, request, status, {_time_columns('trim(datetime)')},
         CASE WHEN regexp_matches(trim(status), '^[0-9]+$') THEN TRY_CAST(trim(status) AS BIGINT) END AS status_value
  FROM csv_exports
"""

REJECTED_CSV_RECORDS_SQL = f"""
SELECT ip, datetime, request, status FROM ({_CSV_TYPED})
WHERE datetime IS NULL OR ts_local IS NULL OR status_value IS NULL
"""

CSV_LOG_FEATURES_SQL = f"""
SELECT ip, CAST(hour(ts_local) AS INTEGER) AS hour, CAST(isodow(ts_local) - 1 AS INTEGER) AS day_of_week,
       status_value AS status
FROM ({_CSV_TYPED}) WHERE ts_local IS NOT NULL AND status_value IS NOT NULL
"""

# ---- live feed: the whole stream's result equals one statement over the table ----

# Payloads decoded as UTF-8 text; null when they are not valid UTF-8.
_LIVE_TEXT = (
    "SELECT recv_id, received_at, sender, payload, try(decode(payload)) AS line FROM live_datagrams"
)

_LIVE_CLASSIFIED = f"""
  SELECT *, {_time_columns('time_text')} FROM (
    SELECT recv_id, received_at, sender, payload, line,
           coalesce(regexp_matches(line, {_LINE}), false) AS matched,
           CASE WHEN regexp_matches(line, {_LINE}) THEN regexp_extract(line, {_LINE}, 1) END AS ip,
           CASE WHEN regexp_matches(line, {_LINE}) THEN regexp_extract(line, {_LINE}, 2) END AS time_text,
           CASE WHEN regexp_matches(line, {_LINE}) THEN regexp_extract(line, {_LINE}, 3) END AS request,
           CASE WHEN regexp_matches(line, {_LINE}) THEN regexp_extract(line, {_LINE}, 4) END AS status_text
    FROM ({_LIVE_TEXT}))
"""

_LIVE_REASONED = f"""
  SELECT *,
         CASE WHEN line IS NULL THEN 'invalid_utf8'
              WHEN NOT matched THEN 'no_match'
              WHEN ts_local IS NULL THEN 'bad_time'
              WHEN TRY_CAST(status_text AS BIGINT) IS NULL THEN 'bad_status' END AS reason
  FROM ({_LIVE_CLASSIFIED})
"""

_LIVE_FEATURES = f"""
  SELECT recv_id, received_at, sender, ip, CAST(hour(ts_local) AS INTEGER) AS hour,
         CAST(isodow(ts_local) - 1 AS INTEGER) AS day_of_week,
         TRY_CAST(status_text AS BIGINT) AS status
  FROM ({_LIVE_REASONED}) WHERE reason IS NULL
"""

READ_LOG_STREAM_SQL = f"SELECT recv_id, received_at, line FROM ({_LIVE_TEXT}) WHERE line IS NOT NULL"

STREAM_LOG_FEATURES_SQL = (
    f"SELECT recv_id, received_at, ip, hour, day_of_week, status FROM ({_LIVE_FEATURES})"
)

STREAM_REJECTS_SQL = (
    f"SELECT recv_id, received_at, sender, payload, reason FROM ({_LIVE_REASONED}) "
    "WHERE reason IS NOT NULL"
)

STREAM_WEEKDAY_COUNTS_SQL = f"SELECT day_of_week, count(*) AS n FROM ({_LIVE_FEATURES}) GROUP BY 1"

STREAM_HOUR_WEEKDAY_COUNTS_SQL = (
    f"SELECT hour, day_of_week, count(*) AS n FROM ({_LIVE_FEATURES}) GROUP BY 1, 2"
)

STREAM_PARSE_RATE_BY_SENDER_SQL = f"""
SELECT sender, count(*) AS received, count(line) AS decoded,
       count(*) FILTER (WHERE reason IS NULL) AS parsed
FROM ({_LIVE_REASONED}) GROUP BY sender
"""

TRAFFIC_DISTRIBUTION_REPORT_SQL = f"""
SELECT 'hour_histogram' AS chart, bin AS idx, lo, hi, n,
       CAST(NULL AS DOUBLE) AS density, CAST(NULL AS DOUBLE) AS scaled
FROM ({HOUR_HISTOGRAM_SQL})
UNION ALL
SELECT 'hour_density', point, x, x, CAST(NULL AS BIGINT), density, scaled FROM ({HOUR_DENSITY_SQL})
UNION ALL
SELECT 'weekday_counts', day_of_week, CAST(day_of_week AS DOUBLE), CAST(day_of_week AS DOUBLE), n,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM ({WEEKDAY_COUNTS_SQL})
"""


def _typed_text(text: str, tag: str) -> str:
    """SELECT-list fragment typing one candidate text; ``<tag>_ok`` tells whether it parses."""
    t = f"{tag}_time"
    return f"""
      CASE WHEN regexp_matches({text}, {_LINE}) THEN regexp_extract({text}, {_LINE}, 1) END AS {tag}_ip,
      CASE WHEN regexp_matches({text}, {_LINE}) THEN regexp_extract({text}, {_LINE}, 2) END AS {t},
      CASE WHEN regexp_matches({text}, {_LINE}) THEN regexp_extract({text}, {_LINE}, 3) END AS {tag}_request,
      CASE WHEN regexp_matches({text}, {_LINE})
           THEN TRY_CAST(regexp_extract({text}, {_LINE}, 4) AS BIGINT) END AS {tag}_status"""


_SYSLOG_PRI = _lit(r'^<([0-9]{1,3})>([\s\S]*)$')

_WRAPPED = f"""
  SELECT recv_id,
         CASE WHEN regexp_matches(line, {_SYSLOG_PRI})
              THEN CAST(regexp_extract(line, {_SYSLOG_PRI}, 1) AS INTEGER) END AS pri,
         regexp_matches(line, {_SYSLOG_PRI}) AS has_header,
         CASE WHEN regexp_matches(line, {_SYSLOG_PRI}) THEN regexp_extract(line, {_SYSLOG_PRI}, 2)
              ELSE line END AS rest
  FROM ({_LIVE_TEXT}) WHERE line IS NOT NULL
"""

_WRAPPED_CANDIDATES = f"""
  SELECT *, CASE WHEN has_header AND strpos(rest, ': ') > 0
                 THEN substr(rest, strpos(rest, ': ') + 2) END AS after_tag
  FROM ({_WRAPPED})
"""

_WRAPPED_TYPED = f"""
  SELECT recv_id, pri, has_header, after_tag, {_typed_text('rest', 'a')}, {_typed_text('after_tag', 'b')}
  FROM ({_WRAPPED_CANDIDATES})
"""


def _timed(tag: str) -> str:
    return _time_columns(f"{tag}_time").replace(" AS ts_local", f" AS {tag}_ts_local").replace(
        " AS offset_s", f" AS {tag}_offset_s")


_WRAPPED_TIMED = f"""
  SELECT *, {_timed('a')}, {_timed('b')} FROM ({_WRAPPED_TYPED})
"""

PARSE_SYSLOG_WRAPPED_LINES_SQL = f"""
SELECT recv_id, pri,
       CASE WHEN a_ok THEN a_ip ELSE b_ip END AS ip,
       CASE WHEN a_ok THEN a_ts_local - to_seconds(a_offset_s)
            ELSE b_ts_local - to_seconds(b_offset_s) END AS ts,
       CASE WHEN a_ok THEN a_ts_local ELSE b_ts_local END AS ts_local,
       CASE WHEN a_ok THEN a_request ELSE b_request END AS request,
       CASE WHEN a_ok THEN a_status ELSE b_status END AS status
FROM (
  SELECT *,
         coalesce(a_ts_local IS NOT NULL AND a_status IS NOT NULL, false) AS a_ok,
         coalesce(has_header AND after_tag IS NOT NULL AND b_ts_local IS NOT NULL
                  AND b_status IS NOT NULL, false) AS b_ok
  FROM ({_WRAPPED_TIMED}))
WHERE a_ok OR b_ok
"""

# ---- several sources ----

UNIFIED_ACCESS_LOG_SQL = f"""
SELECT ip, ts, ts_local, request, status, CAST(sum(stored) AS BIGINT) AS stored,
       CAST(sum(exported) AS BIGINT) AS exported, CAST(sum(received) AS BIGINT) AS received
FROM (
  SELECT ip, ts, ts_local, request, status, 1 AS stored, 0 AS exported, 0 AS received FROM ({_PARSED})
  UNION ALL
  SELECT ip, ts_local - to_seconds(offset_s), ts_local, request, status_value, 0, 1, 0 FROM ({_CSV_TYPED})
  WHERE ts_local IS NOT NULL AND status_value IS NOT NULL
  UNION ALL
  SELECT ip, ts_local - to_seconds(offset_s), ts_local, request, TRY_CAST(status_text AS BIGINT), 0, 0, 1
  FROM ({_LIVE_REASONED}) WHERE reason IS NULL)
GROUP BY ip, ts, ts_local, request, status
"""

TRAFFIC_DRIFT_SQL = f"""
WITH f AS (
  SELECT hour, day_of_week, status, 1 AS h, 0 AS l FROM ({_FEATURES})
  UNION ALL SELECT hour, day_of_week, status, 0, 1 FROM ({_LIVE_FEATURES})),
v AS (
  SELECT 'hour' AS feature, hour AS value, h, l FROM f
  UNION ALL SELECT 'day_of_week', day_of_week, h, l FROM f
  UNION ALL SELECT 'status', status, h, l FROM f),
c AS (SELECT feature, value, sum(h) AS h, sum(l) AS l FROM v GROUP BY 1, 2),
t AS (SELECT feature, nullif(sum(h), 0) AS all_h, nullif(sum(l), 0) AS all_l FROM c GROUP BY 1)
SELECT feature, value, CAST(h AS BIGINT) AS history_n, CAST(l AS BIGINT) AS live_n, h / all_h AS history_share, l / all_l AS live_share,
       sum(abs(h / all_h - l / all_l)) OVER (PARTITION BY feature) / 2 AS distance
FROM c JOIN t USING (feature)
"""

CLIENT_FEATURES_SQL = f"""
SELECT ip, count(*) AS requests, count(DISTINCT request) / count(*) AS distinct_share,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_share
FROM ({_PARSED}) GROUP BY ip
"""
