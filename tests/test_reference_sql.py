"""Spark jobs against their DuckDB reference SQL on the stored test tables."""

import pytest

from accesslens.operators.clients import client_features
from accesslens.plans import jobs, live, monitoring, reference_sql
from tests.conftest import duck
from tests.helpers import rows_of, spark_rows

CHECKED = {
    "read_log_lines": (jobs.read_log_lines, reference_sql.READ_LOG_LINES_SQL),
    "filter_log_lines": (jobs.filter_log_lines, reference_sql.FILTER_LOG_LINES_SQL),
    "extract_log_fields": (jobs.extract_log_fields, reference_sql.EXTRACT_LOG_FIELDS_SQL),
    "parse_log_time": (jobs.parse_log_time, reference_sql.PARSE_LOG_TIME_SQL),
    "cast_status": (jobs.cast_status, reference_sql.CAST_STATUS_SQL),
    "parse_access_log": (jobs.parse_access_log, reference_sql.PARSE_ACCESS_LOG_SQL),
    "ingest_access_logs": (jobs.ingest_access_logs, reference_sql.PARSE_ACCESS_LOG_SQL),
    "rejected_log_lines": (jobs.rejected_log_lines, reference_sql.REJECTED_LOG_LINES_SQL),
    "parse_access_log_with_size": (jobs.parse_access_log_with_size,
                                   reference_sql.PARSE_ACCESS_LOG_WITH_SIZE_SQL),
    "hour_of_day": (jobs.hour_of_day, reference_sql.HOUR_OF_DAY_SQL),
    "day_of_week": (jobs.day_of_week, reference_sql.DAY_OF_WEEK_SQL),
    "log_features": (jobs.log_features_table, reference_sql.LOG_FEATURES_SQL),
    "weekday_counts": (jobs.weekday_counts, reference_sql.WEEKDAY_COUNTS_SQL),
    "hour_weekday_counts": (jobs.hour_weekday_counts, reference_sql.HOUR_WEEKDAY_COUNTS_SQL),
    "status_counts": (jobs.status_counts, reference_sql.STATUS_COUNTS_SQL),
    "feature_row_counts": (jobs.feature_row_counts, reference_sql.FEATURE_ROW_COUNTS_SQL),
    "requests_per_ip": (jobs.requests_per_ip, reference_sql.REQUESTS_PER_IP_SQL),
    "hourly_request_series": (jobs.hourly_request_series, reference_sql.HOURLY_REQUEST_SERIES_SQL),
    "parse_rate_by_source": (jobs.parse_rate_by_source, reference_sql.PARSE_RATE_BY_SOURCE_SQL),
    "fit_scaler": (jobs.fit_scaler, reference_sql.FIT_SCALER_SQL),
    "standardize": (jobs.standardize, reference_sql.STANDARDIZE_SQL),
    "hour_histogram": (jobs.hour_histogram, reference_sql.HOUR_HISTOGRAM_SQL),
    "hour_density": (jobs.hour_density, reference_sql.HOUR_DENSITY_SQL),
    "rejected_csv_records": (jobs.rejected_csv_records, reference_sql.REJECTED_CSV_RECORDS_SQL),
    "csv_log_features": (jobs.csv_log_features, reference_sql.CSV_LOG_FEATURES_SQL),
    "read_log_stream": (live.read_log_stream, reference_sql.READ_LOG_STREAM_SQL),
    "traffic_distribution_report": (jobs.traffic_distribution_report,
                                    reference_sql.TRAFFIC_DISTRIBUTION_REPORT_SQL),
    "parse_syslog_wrapped_lines": (live.parse_syslog_wrapped_lines,
                                   reference_sql.PARSE_SYSLOG_WRAPPED_LINES_SQL),
    "stream_log_features": (live.stream_log_features, reference_sql.STREAM_LOG_FEATURES_SQL),
    "stream_rejects": (live.stream_rejects, reference_sql.STREAM_REJECTS_SQL),
    "stream_weekday_counts": (live.stream_weekday_counts, reference_sql.STREAM_WEEKDAY_COUNTS_SQL),
    "stream_hour_weekday_counts": (live.stream_hour_weekday_counts,
                                   reference_sql.STREAM_HOUR_WEEKDAY_COUNTS_SQL),
    "unified_access_log": (monitoring.unified_access_log, reference_sql.UNIFIED_ACCESS_LOG_SQL),
    "traffic_drift": (monitoring.traffic_drift, reference_sql.TRAFFIC_DRIFT_SQL),
    "client_features": (lambda spark, base: client_features(jobs.parsed_lines(spark, base)), reference_sql.CLIENT_FEATURES_SQL),
    "stream_parse_rate_by_sender": (live.stream_parse_rate_by_sender,
                                    reference_sql.STREAM_PARSE_RATE_BY_SENDER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    job, sql = CHECKED[name]
    got = spark_rows(job(spark, base))
    want = rows_of(duck(base).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
