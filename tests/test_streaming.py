"""Live feed: stream results equal the batch job, however the feed is split,
and a restart from the checkpoint neither loses nor repeats records."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from accesslens.operators import forest
from accesslens.plans import jobs
from accesslens.plans import live as live_jobs
from accesslens.sources.tables import read_table
from accesslens.streaming import live
from tests.helpers import rows_of

PROBE_PAYLOADS = [
    # Made-up records for the test: a valid line, a syslog-wrapped line, a cut
    # multi-byte character, an empty payload and an impossible date.
    b'10.1.2.3 - - [03/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 -',
    b'<34>web01 httpd[1]: 10.1.2.3 - - [03/Mar/2026:10:00:01 +0000] "GET / HTTP/1.1" 200 -',
    b'10.1.2.3 - - [03/Mar/2026:10:00:02 +0000] "GET /caf\xc3',
    b'',
    b'10.1.2.3 - - [30/Feb/2026:10:00:02 +0000] "GET / HTTP/1.1" 200 -',
    b'10.1.2.3 - - [03/Mar/2026:10:00:02 +0000] "GET / HTTP/1.1" 99999999999999999999 -',
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return forest.run_detector(jobs.stored_features(spark, f"{data_root}/sf0.001")).model


def write_feed(spark, datagrams, folder, parts):
    """Write the datagrams as ``parts`` files in recv_id order."""
    bounds = datagrams.agg(F.min("recv_id"), F.max("recv_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for k in range(parts):
        chunk = datagrams.where((F.col("recv_id") >= lo + k * step) & (F.col("recv_id") < lo + (k + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_reasons_for_rejected_payloads(spark, scratch):
    rows = [(i, None, "10.250.0.1:514", bytearray(p)) for i, p in enumerate(PROBE_PAYLOADS)]
    df = spark.createDataFrame(rows, "recv_id bigint, received_at timestamp, sender string, payload binary")
    reasons = dict(live.classify_datagrams(df).select("recv_id", "reason").collect())
    assert reasons == {0: None, 1: "no_match", 2: "invalid_utf8", 3: "no_match", 4: "bad_time",
                       5: "bad_status"}
    wrapped = dict(live_jobs.parse_syslog_wrapped(df).select("recv_id", "pri").collect())
    assert wrapped == {0: None, 1: 34}


def test_stream_equals_batch_for_any_split(spark, data_root, scratch, model):
    datagrams = read_table(spark, f"{data_root}/sf0.01", "live_datagrams")
    batch = rows_of(live.stream_detect(live.stream_log_features(datagrams), model)
                    .select("recv_id", "hour", "day_of_week", "status", "score", "anomaly").collect())
    for parts in (1, 5):
        feed = f"{scratch}/feed{parts}"
        write_feed(spark, datagrams, feed, parts)
        stream = live.read_datagram_stream(spark, feed, max_files_per_trigger=1)
        detected = live.stream_detect(live.stream_log_features(stream), model).select(
            "recv_id", "hour", "day_of_week", "status", "score", "anomaly")
        out = f"{scratch}/out{parts}"
        live_jobs.run_to_end(live.start_append(detected, f"{out}/sink", f"{out}/cp"))
        assert rows_of(spark.read.parquet(f"{out}/sink").collect()) == batch


def test_alerts_exactly_once_across_restart(spark, data_root, scratch, model):
    datagrams = read_table(spark, f"{data_root}/sf0.01", "live_datagrams")
    expected = sorted(r[0] for r in live.stream_detect(live.stream_log_features(datagrams), model)
                      .where("anomaly = -1").select("recv_id").collect())
    feed = f"{scratch}/feed"
    half = datagrams.agg(F.percentile_approx("recv_id", 0.5)).first()[0]
    datagrams.where(F.col("recv_id") <= half).write.parquet(feed)
    seen = []
    live_jobs.run_alerts(spark, feed, model, f"{scratch}/run", callback=lambda df, b: seen.append(b))
    datagrams.where(F.col("recv_id") > half).write.mode("append").parquet(feed)
    alerts = live_jobs.run_alerts(spark, feed, model, f"{scratch}/run",
                                  callback=lambda df, b: seen.append(b))
    got = sorted(r[0] for r in alerts.select("recv_id").collect())
    assert got == expected
    assert len(seen) == len(set(seen))


def test_running_counts_survive_restart(spark, data_root, scratch):
    datagrams = read_table(spark, f"{data_root}/sf0.01", "live_datagrams")
    batch = rows_of(live.weekday_counts(live.stream_log_features(datagrams)).collect())
    feed = f"{scratch}/feed"
    write_feed(spark, datagrams, feed, 2)
    stream = live.read_datagram_stream(spark, feed, max_files_per_trigger=1)
    counts = live.weekday_counts(live.stream_log_features(stream))
    live_jobs.run_to_end(live.start_running_counts(counts, f"{scratch}/sink", f"{scratch}/cp"))
    # A second run on the same checkpoint finds nothing new and changes nothing.
    stream = live.read_datagram_stream(spark, feed, max_files_per_trigger=1)
    counts = live.weekday_counts(live.stream_log_features(stream))
    live_jobs.run_to_end(live.start_running_counts(counts, f"{scratch}/sink", f"{scratch}/cp"))
    assert rows_of(live.latest_counts(spark, f"{scratch}/sink", counts.schema, ["day_of_week"]).collect()) == batch


def test_every_record_is_feature_or_reject(spark, data_root):
    base = f"{data_root}/odd"
    feats = {r[0] for r in live_jobs.stream_log_features(spark, base).select("recv_id").collect()}
    rejects = {r[0] for r in live_jobs.stream_rejects(spark, base).select("recv_id").collect()}
    all_ids = {r[0] for r in read_table(spark, base, "live_datagrams").select("recv_id").collect()}
    assert feats.isdisjoint(rejects) and feats | rejects == all_ids


def test_text_line_stream_matches_batch_parse(spark, scratch, model):
    from accesslens.operators.features import log_features
    from accesslens.operators.parsing import parse_access_log
    # Made-up log lines for the test, one with invalid UTF-8 bytes.
    lines = [b'10.1.2.3 - - [03/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 -',
             b'10.1.2.4 - - [04/Mar/2026:23:10:00 -0500] "GET /x HTTP/1.1" 404 -\r',
             b'10.1.2.5 - - [05/Mar/2026:10:00:00 +0000] "GET /\xff HTTP/1.1" 200 -',
             b'junk']
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    with open(f"{folder}/part-0.log", "wb") as handle:
        handle.write(b"\n".join(lines) + b"\n")
    stream = live.read_line_stream(spark, folder).where("valid_utf8")
    feats = log_features(parse_access_log(stream.withColumn("line_id", F.lit(0).cast("long"))),
                         key_col=None)
    out = f"{scratch}/out"
    live_jobs.run_to_end(live.start_append(feats, f"{out}/sink", f"{out}/cp"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/sink").collect())
    assert got == [("10.1.2.3", 10, 1, 200), ("10.1.2.4", 23, 2, 404)]


def test_flagged_by_sender_streamed_in_parts_equals_batch(spark, data_root, scratch, model):
    datagrams = read_table(spark, f"{data_root}/sf0.01", "live_datagrams")
    scored = live.stream_detect(live.stream_log_features(datagrams), model)
    batch = rows_of(live.flagged_by_sender(scored).collect())
    assert sum(r[2] for r in batch) > 0
    feed = f"{scratch}/feed"
    write_feed(spark, datagrams, feed, 3)
    stream = live.read_datagram_stream(spark, feed, max_files_per_trigger=1)
    counts = live.flagged_by_sender(live.stream_detect(live.stream_log_features(stream), model))
    live_jobs.run_to_end(live.start_running_counts(counts, f"{scratch}/sink", f"{scratch}/cp"))
    assert rows_of(live.latest_counts(spark, f"{scratch}/sink", counts.schema, ["sender"]).collect()) == batch


def test_retried_batch_replaces_alerts_of_an_older_model(spark, data_root, scratch, model):
    feed = f"{scratch}/feed"
    write_feed(spark, read_table(spark, f"{data_root}/sf0.01", "live_datagrams"), feed, 1)
    out = f"{scratch}/run"
    assert live_jobs.run_alerts(spark, feed, model, out).count() > 0
    # Without its commit entry the batch counts as interrupted and is run again.
    for name in ("0", ".0.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    calls = []
    flags_nothing = replace(model, cutoff=0.0)
    again = live_jobs.run_alerts(spark, feed, flags_nothing, out, callback=lambda df, b: calls.append(b))
    assert again.count() == 0 and calls == []
