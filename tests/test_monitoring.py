"""Clients, days and sources: brute-force versions and planted cases on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from accesslens.operators import forest
from accesslens.operators.clients import CLIENT_FEATURES, client_features
from accesslens.operators.drift import feature_drift
from accesslens.operators.features import FEATURES
from accesslens.operators.history import label_by_history, utc_date
from accesslens.operators.reconcile import merge_sources

FEATURE_SCHEMA = "hour int, day_of_week int, status bigint"


def test_scanner_with_ordinary_requests_is_flagged(spark):
    # Made-up clients; the scanner asks for a new missing page every time.
    rng = random.Random(4)
    rows = [(f"10.0.0.{c}", f"GET /products/{rng.randrange(12)}", 404 if rng.random() < 0.05 else 200)
            for c in range(200) for _ in range(rng.randrange(20, 60))]
    rows += [("10.9.9.9", f"GET /admin/{k}", 404) for k in range(400)]
    clients = client_features(spark.createDataFrame(rows, "ip string, request string, status bigint"))
    labelled = {r.ip: r for r in forest.run_detector(clients, CLIENT_FEATURES).labelled.collect()}
    scanner = labelled["10.9.9.9"]
    assert (scanner.requests, scanner.distinct_share, scanner.error_share, scanner.anomaly) == (400, 1.0, 1.0, -1)
    assert len(labelled) == 201 and sum(r.anomaly == -1 for r in labelled.values()) <= 2


def daily_rows(spark, days):
    rng = random.Random(11)
    rows = [(dt.date(2026, 3, 1 + d), rng.randrange(8, 20), rng.randrange(7), rng.choice((200, 200, 200, 304, 404)))
            for d in range(days) for _ in range(150)]
    return spark.createDataFrame(rows, f"run_date date, {FEATURE_SCHEMA}")


def counted(rows):
    return rows.groupBy("run_date", *FEATURES).agg(F.count("*").alias("_n"))


def test_each_day_is_judged_by_the_model_of_earlier_days(spark):
    rows = daily_rows(spark, 4)
    found = {tuple(r)[:4]: (round(r.score, 9), r.anomaly) for r in label_by_history(counted(rows)).collect()}
    assert {k[0].day for k in found} == {2, 3, 4}
    for day in (2, 3, 4):
        model = forest.run_detector(rows.where(F.col("run_date") < dt.date(2026, 3, day)).drop("run_date")).model
        today = forest.score_with_model(rows.where(F.col("run_date") == dt.date(2026, 3, day)).distinct(), model)
        expected = {(r.run_date, r.hour, r.day_of_week, r.status): (round(r.score, 9), r.anomaly) for r in today.collect()}
        assert expected and all(found[k] == v for k, v in expected.items())
        scores = {a: [s for k, (s, b) in found.items() if k[0].day == day and a == b] for a in (-1, 1)}
        assert not scores[-1] or min(scores[-1]) > max(scores[1])


def test_later_days_change_nothing(spark):
    few, many = (label_by_history(counted(daily_rows(spark, 5).where(F.col("run_date") <= dt.date(2026, 3, last)))) for last in (3, 5))
    keep = F.col("run_date") <= dt.date(2026, 3, 3)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.where(keep).collect()))
    assert label_by_history(counted(daily_rows(spark, 1))).count() == 0


def test_utc_date_ignores_the_session_zone(spark):
    row = spark.sql("select timestamp'2026-03-01 23:59:59 UTC' a, timestamp'1969-12-31 23:00:00 UTC' b").select(utc_date("a"), utc_date("b")).first()
    assert tuple(row) == (dt.date(2026, 3, 1), dt.date(1969, 12, 31))


@pytest.mark.parametrize("live, distance", [([(1, 0, 200)] * 3, 0.0), ([(2, 0, 200)], 1.0), ([(1, 0, 200), (2, 0, 200)], 0.5)])
def test_drift_distance(spark, live, distance):
    history = spark.createDataFrame([(1, 0, 200)] * 2, FEATURE_SCHEMA)
    drift = feature_drift(history, spark.createDataFrame(live, FEATURE_SCHEMA)).collect()
    assert {r.distance for r in drift if r.feature == "hour"} == {distance}
    assert {r.distance for r in drift if r.feature != "hour"} == {0.0}


def test_drift_against_an_empty_side_is_unknown(spark):
    history = spark.createDataFrame([(1, 0, 200), (2, 0, 200)], FEATURE_SCHEMA)
    rows = feature_drift(history, history.limit(0)).collect()
    assert len(rows) == 4 and all((r.live_n, r.live_share, r.distance) == (0, None, None) for r in rows)
    assert sorted(r.history_share for r in rows) == [0.5, 0.5, 1.0, 1.0]
    assert feature_drift(history.limit(0), history.limit(0)).count() == 0


def test_merged_sources_keep_nulls_and_exact_texts_apart(spark):
    schema = "ip string, request string"
    a = spark.createDataFrame([("1.1.1.1", ""), ("1.1.1.1", None), ("1.1.1.1", None), ("1.1.1.1", "GET /A")], schema)
    b = spark.createDataFrame([("1.1.1.1", None), (None, None), ("1.1.1.1", "GET /a")], schema)
    merged = {(r.ip, r.request): (r.a, r.b) for r in merge_sources({"a": a, "b": b}, ("ip", "request")).collect()}
    assert merged == {("1.1.1.1", ""): (1, 0), ("1.1.1.1", None): (2, 1), ("1.1.1.1", "GET /A"): (1, 0),
                      (None, None): (0, 1), ("1.1.1.1", "GET /a"): (0, 1)}
