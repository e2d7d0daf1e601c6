"""Alerts joined into incidents while they stream in, and the tables that keep them."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from accesslens.plans.live import run_to_end
from accesslens.streaming import live
from accesslens.streaming.incidents import client_incidents, incident_rows, merge_spans

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
ALERTS = "ip string, ts timestamp, score double"


def stream_in(spark, folder, out, parts, compact_every=50):
    """Add ``parts`` to the feed one file each and run the query to the end."""
    for rows in parts:
        spark.createDataFrame([(ip, START + dt.timedelta(seconds=s), x) for ip, s, x in rows], ALERTS).coalesce(1).write.mode("append").parquet(folder)
    alerts = spark.readStream.schema(ALERTS).option("maxFilesPerTrigger", 1).parquet(folder)
    clients = client_incidents(alerts)
    run_to_end(live.start_running_counts(clients, f"{out}/clients", f"{out}/checkpoint", keys=["ip"], compact_every=compact_every))
    found = incident_rows(live.latest_counts(spark, f"{out}/clients", clients.schema, ["ip"]))
    seconds = [(F.unix_seconds(c) - int(START.timestamp())).alias(c) for c in ("first_ts", "last_ts")]
    return sorted(map(tuple, found.select("ip", *seconds, "alerts", "max_score").collect()))


def expected(rows, pause=1800):
    out = []
    for ip, at, score in sorted(rows):
        if out and out[-1][0] == ip and at - out[-1][2] <= pause:
            last = out.pop()
            out.append((ip, last[1], at, last[3] + 1, max(last[4], score)))
        else:
            out.append((ip, at, at, 1, score))
    return out


def test_thirty_minutes_hold_together_and_a_late_alert_joins_two_incidents(spark, scratch):
    parts = [[("a", 0, 0.6), ("a", 1800, 0.7), ("a", 3601, 0.9), ("b", 0, 0.5)]]
    assert stream_in(spark, f"{scratch}/feed", scratch, parts) == [("a", 0, 1800, 2, 0.7), ("a", 3601, 3601, 1, 0.9), ("b", 0, 0, 1, 0.5)]
    # After a restart one late alert lies within 30 minutes of both.
    assert stream_in(spark, f"{scratch}/feed", scratch, [[("a", 2700, 0.8)]]) == [("a", 0, 3601, 4, 0.9), ("b", 0, 0, 1, 0.5)]


def test_any_split_and_restart_give_the_same_incidents(spark, scratch):
    rng = random.Random(8)
    rows = [(rng.choice("aaaab"), rng.randrange(200_000), rng.randrange(100) / 100) for _ in range(300)]
    want = expected(rows)
    assert stream_in(spark, f"{scratch}/whole", f"{scratch}/1", [rows]) == want
    stream_in(spark, f"{scratch}/parts", f"{scratch}/2", [rows[k::5] for k in range(3)], compact_every=2)
    assert stream_in(spark, f"{scratch}/parts", f"{scratch}/2", [rows[k::5] for k in (3, 4)], compact_every=2) == want
    assert len(live.numbered_folders(spark, f"{scratch}/2/clients/tables", "upto")) == 2


def test_a_stop_in_the_middle_of_writing_a_table_loses_nothing(spark, scratch):
    rows = [("a", 10_000 * k, 0.5) for k in range(4)]
    stream_in(spark, f"{scratch}/feed", scratch, [[r] for r in rows], compact_every=2)
    # As if the run had stopped while it wrote the second table: no end mark, no committed batch.
    for name in (f"clients/tables/upto=3/_SUCCESS", "checkpoint/commits/3", "checkpoint/commits/.3.crc"):
        os.remove(f"{scratch}/{name}")
    schema = spark.read.parquet(f"{scratch}/clients/changes/batch_id=0").schema
    assert incident_rows(live.latest_counts(spark, f"{scratch}/clients", schema, ["ip"])).count() == 4
    assert stream_in(spark, f"{scratch}/feed", scratch, [[("a", 50_000, 0.5)]], compact_every=2) == expected([*rows, ("a", 50_000, 0.5)])


def test_merging_spans_does_not_depend_on_their_order():
    spans = [(0, 5, 2, 0.1), (4, 9, 1, 0.4), (20, 21, 3, 0.2), (12, 12, 1, 0.3)]
    assert merge_spans(spans, 3) == merge_spans(spans[::-1], 3) == [(0, 12, 4, 0.4), (20, 21, 3, 0.2)]
