"""Parser edge cases: one part of a well-formed line changed at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.operators.features import log_features
from accesslens.operators.parsing import (
    classify_lines,
    parse_access_log,
    rejected_log_lines,
)
from accesslens.functions.patterns import ACCESS_LINE_WITH_SIZE_PATTERN
from tests.helpers import utc_wall_clock

BASE = '192.0.2.1 - - [01/Jan/2024:23:30:00 +0000] "GET /a HTTP/1.1" 200 -'


def line_with(old: str, new: str) -> str:
    assert old in BASE
    return BASE.replace(old, new, 1)


# Each row: (line, expected) with expected None for a rejected line or
# (hour, day_of_week, status, ts as UTC wall clock, request).
CASES = [
    (BASE, (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("+0000", "-0700"), (23, 0, 200, dt.datetime(2024, 1, 2, 6, 30), "GET /a HTTP/1.1")),
    (line_with("+0000", "+05:30"), (23, 0, 200, dt.datetime(2024, 1, 1, 18, 0), "GET /a HTTP/1.1")),
    (line_with(" +0000", " Z"), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with(" +0000", ""), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("01/Jan", "1/Jan"), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("Jan", "jan"), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("01/Jan/2024", "31/Feb/2024"), None),
    (line_with(":30:00", ":30:60"), None),
    (line_with("01/Jan/2024:23:30:00", "2024-01-01T23:30:00"), None),
    (line_with("192.0.2.1", "999.1.1.1"), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("192.0.2.1", "2001:db8::1"), None),
    (line_with("- - [", "- bob ["), None),
    (line_with("200 -", "200 2326"), None),
    (BASE + ' "https://ref.example/" "agent/1.0"', (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    ("<34>" + BASE, None),
    (" " + BASE, None),
    (line_with('"GET /a HTTP/1.1"', '""'), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "")),
    (line_with("GET /a", 'GET /"x"'), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), 'GET /"x" HTTP/1.1')),
    (line_with("200 -", "007 -"), (23, 0, 7, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    (line_with("200 -", "99999999999999999999 -"), None),
    (line_with("200 -", "٢٠٠ -"), None),
    ("", None),
    (BASE + "\r", (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /a HTTP/1.1")),
    # Made-up junk: a control character inside the request and the time text.
    (line_with("GET /a", "GET /\u0001a"), (23, 0, 200, dt.datetime(2024, 1, 1, 23, 30), "GET /\u0001a HTTP/1.1")),
    (line_with(":30:00", ":30:00\u0001"), None),
    (None, None),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_edge_cases(spark, edge_lines):
    parsed = parse_access_log(edge_lines)
    feats = log_features(parsed, keep=["ts", "request"]).withColumn("ts_us", F.unix_micros("ts"))
    got = {r["line_id"]: (r["hour"], r["day_of_week"], r["status"], utc_wall_clock(r["ts_us"]),
                          r["request"])
           for r in feats.collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got.get(i) == expected, (line, got.get(i), expected)


def test_every_line_lands_in_exactly_one_output(edge_lines):
    kept = {r[0] for r in parse_access_log(edge_lines).select("line_id").collect()}
    rejected = {r[0] for r in rejected_log_lines(edge_lines).select("line_id").collect()}
    assert kept.isdisjoint(rejected)
    assert kept | rejected == set(range(len(CASES)))


def test_reject_reasons(spark):
    lines = [(1, "junk"), (2, line_with("01/Jan", "30/Feb")),
             (3, line_with("200 -", "99999999999999999999 -")), (4, BASE)]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    reasons = dict(classify_lines(df).select("line_id", "reject_reason").collect())
    assert reasons == {1: "no_match", 2: "bad_time", 3: "bad_status", 4: None}


def test_daylight_saving_gap_keeps_written_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1, line_with("01/Jan/2024:23:30:00", "10/Mar/2024:02:30:00"))],
                                   "line_id bigint, line string")
        row = log_features(parse_access_log(df)).first()
        assert (row["hour"], row["day_of_week"]) == (2, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")


def test_size_pattern_adds_byte_counts(spark):
    lines = [(1, BASE), (2, line_with("200 -", "200 2326")),
             (3, line_with("200 -", "200 99999999999999999999")), (4, line_with("- - [", "- bob ["))]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = dict(parse_access_log(df, pattern=ACCESS_LINE_WITH_SIZE_PATTERN, size_group=5)
               .select("line_id", "bytes").collect())
    assert got == {1: None, 2: 2326, 3: None}


def test_parsing_plan_has_no_shuffle_or_python(spark, edge_lines):
    plan = log_features(parse_access_log(edge_lines))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
