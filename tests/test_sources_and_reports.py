"""Readers and writers round trips; histogram, density and scaler rules."""

import math

import numpy as np
from pyspark.sql import functions as F

from accesslens.operators import distributions
from accesslens.operators.scaling import fit_scaler
from accesslens.plans import jobs
from accesslens.sources.sinks import read_written, write_rows


def blank_nulls(rows):
    """An empty CSV field may read back as null: compare both as ''."""
    return sorted(tuple("" if v is None else v for v in r) for r in rows)


def hours_frame(spark, hours):
    return spark.createDataFrame([(h,) for h in hours], "hour int")


def test_empty_output_keeps_schema(spark, scratch):
    empty = spark.createDataFrame([], "line_id bigint, ip string, score double, anomaly int")
    for fmt in ("parquet", "json", "csv"):
        write_rows(empty, f"{scratch}/{fmt}", fmt)
        back = read_written(spark, f"{scratch}/{fmt}", fmt, empty.schema)
        assert back.count() == 0 and back.schema == empty.schema


def test_histogram_rules(spark):
    all_hours = distributions.hour_histogram(hours_frame(spark, list(range(24)))).collect()
    assert len(all_hours) == 24 and all(r["n"] == 1 for r in all_hours)
    two = {r["bin"]: r["n"] for r in distributions.hour_histogram(hours_frame(spark, [9, 17, 17])).collect()}
    assert two[0] == 1 and two[23] == 2 and sum(two.values()) == 3 and len(two) == 24
    const = distributions.hour_histogram(hours_frame(spark, [5] * 4)).collect()
    assert [r["bin"] for r in const if r["n"]] == [12]
    assert math.isclose(const[0]["lo"], 4.5) and math.isclose(const[-1]["hi"], 5.5)
    assert distributions.hour_histogram(hours_frame(spark, []).limit(0)).count() == 0


def test_density_against_numpy(spark):
    hours = [1, 2, 2, 3, 7, 7, 7, 12, 23]
    got = sorted(distributions.hour_density(hours_frame(spark, hours)).collect())
    x = np.asarray(hours, dtype=float)
    bw = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
    assert len(got) == 200
    for r in got:
        assert math.isclose(r["x"], grid[r["point"]], abs_tol=1e-9)
        assert math.isclose(r["density"], dens[r["point"]], rel_tol=1e-9)
    assert distributions.hour_density(hours_frame(spark, [4, 4, 4])).count() == 0
    assert distributions.hour_density(hours_frame(spark, [4])).count() == 0


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1, 5, 200), (2, 5, 200), (3, 5, 200)], "hour int, day_of_week int, status bigint")
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in fit_scaler(df).collect()}
    assert stats["hour"][0] == 2 and math.isclose(stats["hour"][1], 0.816497, rel_tol=1e-6)
    assert stats["day_of_week"] == (5, 1.0)


def test_report_tables(spark, data_root):
    report = jobs.traffic_distribution_report(spark, f"{data_root}/sf0.001").toPandas()
    parsed = jobs.parse_access_log(spark, f"{data_root}/sf0.001").count()
    assert report[report.chart == "hour_histogram"].n.sum() == parsed
    assert report[report.chart == "weekday_counts"].n.sum() == parsed
    assert (report.chart == "hour_density").sum() == 200


def test_write_anomalies_round_trip(spark, data_root):
    base = f"{data_root}/sf0.001"
    written = jobs.write_anomalies(spark, base)
    direct = jobs.detect_anomalies(spark, base)
    assert written.dtypes == direct.dtypes
    assert sorted(written.collect()) == sorted(direct.collect())
    assert written.where(F.col("anomaly") != -1).count() == 0


def test_write_anomalies_formats_and_replace(spark, scratch):
    from accesslens.sources.sinks import write_anomalies
    rows = spark.createDataFrame([(1, "10.0.0.1", 3, 6, 500, 0.71, -1)],
                                 "line_id bigint, ip string, hour int, day_of_week int, status bigint, "
                                 "score double, anomaly int")
    for fmt in ("parquet", "orc", "json", "csv"):
        path = f"{scratch}/{fmt}"
        assert write_anomalies(rows, path, fmt).collect() == rows.collect()
        again = write_anomalies(rows.limit(0), path, fmt)
        assert again.count() == 0 and again.dtypes == rows.dtypes


def test_detection_in_plain_log_files_does_not_depend_on_their_number(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet").where("line is not null").select("line")
    found = []
    for files in (1, 7):
        lines.repartition(files).write.option("lineSep", "\n").text(f"{scratch}/logs{files}")
        found.append(sorted(map(str, jobs.detect_in_log_files(spark, f"{scratch}/logs{files}").collect())))
    assert found[0] == found[1]


def test_ingest_of_empty_tables(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet").limit(0).write.parquet(f"{scratch}/access_lines.parquet")
    assert jobs.ingest_access_logs(spark, scratch).count() == 0
