"""Explanations, templates, bursts, scanners, sequences, health and daily cut-offs against plain versions.

All requests, addresses and traffic are made up for the tests.
"""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.functions.isolation import mean_path_length
from accesslens.operators import forest, templates
from accesslens.operators.bursts import traffic_bursts
from accesslens.operators.components import connected_groups
from accesslens.operators.explain import explain_flagged
from accesslens.operators.health import service_health
from accesslens.operators.scanners import coordinated_scanners
from accesslens.operators.sequences import label_sessions, session_scores
from accesslens.operators.templates import request_templates, template_of_requests
from accesslens.plans import monitoring
from accesslens.plans.live import run_to_end
from accesslens.plans.workspace import stored
from accesslens.streaming import live
from accesslens.streaming.cutoffs import cutoffs_from_sketches, daily_sketches

MONDAY = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def test_credits_name_the_planted_cause_and_sum_up(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(9, 18), rng.randrange(5), 200) for i in range(500)] + [(500, 12, 2, 503), (501, 3, 2, 200), (502, 12, 2, 503)]
    lines = spark.createDataFrame(rows, "line_id long, hour int, day_of_week int, status long")
    detection = forest.run_detector(lines)
    found = {r.line_id: r for r in explain_flagged(detection, lines).collect()}
    assert found[500].top_feature == "status" and found[501].top_feature == "hour"
    assert found[500].status_credit == found[502].status_credit
    assert len(found) == detection.labelled.where("anomaly = -1").count()
    for r in found.values():
        credits = {"hour": r.hour_credit, "day_of_week": r.day_of_week_credit, "status": r.status_credit}
        assert math.isclose(sum(credits.values()), r.baseline - r.path_len, abs_tol=1e-9)
        assert r.top_feature == max(credits, key=credits.get)
    assert explain_flagged(forest.run_detector(lines.limit(0)), lines.limit(0)).count() == 0


def plain_templates(requests, most):
    cut = {r: re.findall(r"[^ /?&=]*(?:[ /?&=]|\Z)", r) for r in requests}
    cut = {r: parts[:-1] if len(parts) > 1 and parts[-1] == "" and r[-1] not in " /?&=" else parts for r, parts in cut.items()}
    start = dict.fromkeys(requests, "")
    for k in range(max(map(len, cut.values()))):
        texts = defaultdict(set)
        for r in requests:
            if k < len(cut[r]):
                texts[start[r]].add(re.match(r"[^ /?&=]*", cut[r][k])[0])
        start = {r: s if k >= len(cut[r]) else s + (re.sub(r"^[^ /?&=]*", "*", cut[r][k], count=1) if len(texts[s]) > most else cut[r][k]) for r, s in start.items()}
    return start


def test_templates_equal_a_plain_walk(spark):
    rng = random.Random(2)
    requests = ["", " ", "/", "*", "GET * HTTP/1.1", "GET /a/", "GET //x HTTP/1.1"]
    requests += [f"GET /products/{k} HTTP/1.1" for k in range(40)] + [f"GET /products/{k}/reviews?page={k % 7} HTTP/1.1" for k in range(40)]
    requests += [f"GET /search?q={rng.choice('äbc')}{k}&sort=up HTTP/1.1" for k in range(50)] + [f"PUT /few/{k}" for k in range(30)]
    requests += ["".join(rng.choices("ab/?&= ", k=rng.randrange(12))) for _ in range(400)]
    want = plain_templates(set(requests), 30)
    rows = spark.createDataFrame([(r,) for r in requests], "request string")
    assert dict(map(tuple, template_of_requests(rows).collect())) == want
    lines, texts = Counter(want[r] for r in requests), Counter(want.values())
    assert {r.template: (r.lines, r.requests) for r in request_templates(rows).collect()} == {t: (n, texts[t]) for t, n in lines.items()}
    assert want["GET /products/17 HTTP/1.1"] == "GET /products/* HTTP/1.1" and want["PUT /few/3"] == "PUT /few/3"


@pytest.fixture()
def planned_by_size(spark):
    """Joins are planned by the sizes known beforehand, as for tables far above the test's."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "10k"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_requests_that_start_alike_stay_spread_over_all_tasks(spark, monkeypatch, planned_by_size):
    largest = []

    def watched(df, name):
        table = stored(df, name)
        files = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
        if sum(files) >= 1000:
            largest.append(max(files) / sum(files))
        return table

    monkeypatch.setattr(templates, "stored", watched)
    rows = spark.createDataFrame([(f"GET /products/{k} HTTP/1.1",) for k in range(4000)], "request string")
    assert [tuple(r) for r in request_templates(rows).collect()] == [("GET /products/* HTTP/1.1", 4000, 4000)]
    assert largest and max(largest) < 0.5


def test_bursts_and_outages_but_no_weekly_rhythm(spark):
    def week(busy_at=None, silent_at=None, source=1):
        for h in range(24 * 28):
            n = 30 if 8 <= h % 24 < 18 else 4
            for _ in range(200 if h == busy_at else 0 if h == silent_at else n):
                yield source, MONDAY + dt.timedelta(hours=h, minutes=5)
    rows = [*week(busy_at=500, silent_at=345), *week(source=2), (None, MONDAY)]
    # A third host is seen in two weeks only, three weeks apart.
    rows += [(3, MONDAY + dt.timedelta(hours=h)) for h in (0, 1, 504, 505)]
    found = traffic_bursts(spark.createDataFrame(rows, "source_id long, ts timestamp")).withColumn(
        "h", ((F.unix_seconds("hour_start") - int(MONDAY.timestamp())) / 3600).cast("int")).collect()
    assert sorted((r.source_id, r.h, r.n, r.baseline, r.kind) for r in found) == [(1, 345, 0, 30.0, "outage"), (1, 500, 200, 4.0, "burst")]


def test_scanners_equal_all_pairs(spark):
    rng = random.Random(3)
    lists = [[f"/x{rng.randrange(60)}" for _ in range(12)] for _ in range(6)]
    rows = []
    for c in range(60):
        targets = set(rng.choice(lists)[:rng.randrange(3, 13)]) | {f"/own{c}-{k}" for k in range(rng.randrange(4))} | {"/favicon.ico"}
        rows += [(f"10.0.0.{c}", f"GET {t} HTTP/1.1", rng.choice((403, 404))) for t in targets for _ in range(2)]
    rows += [("9.9.9.9", f"GET /a b{k} HTTP/1.1", 404) for k in range(5)] + [("9.9.9.8", f"GET /a b{k} HTTP/1.1", 404) for k in range(5)]
    rows += [("9.9.9.7", f"GET /a b{k} HTTP/1.1", 200) for k in range(5)]
    sets = defaultdict(set)
    for ip, request, status in rows:
        if status != 200:
            sets[ip].add(request[4:-9])
    sets = {ip: s for ip, s in sets.items() if len(s) >= 5}
    group = {ip: ip for ip in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    sizes = Counter(group.values())
    want = {(ip, g, sizes[g], len(sets[ip])) for ip, g in group.items() if sizes[g] > 1}
    found = coordinated_scanners(spark.createDataFrame(rows, "ip string, request string, status int")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 5


def test_session_scores_equal_a_plain_version(spark):
    rng = random.Random(4)
    rows = []
    for c in range(40):
        at = rng.randrange(80_000)
        for k in range(rng.randrange(1, 60)):
            rows.append((f"c{c}", at, len(rows), rng.choice("abcd")))
            at += rng.choice((0, 30, 600, 1800, 1801, 50_000))
    sessions, steps = [], defaultdict(set)
    for ip, at, _, name in sorted(rows):
        if not sessions or sessions[-1][0] != ip or at - sessions[-1][1][-1][0] > 1800:
            sessions.append((ip, []))
        elif sessions[-1][1]:
            steps[sessions[-1][1][-1][1], name].add(ip)
        sessions[-1][1].append((at, name))
    out, into = Counter(), Counter()
    for (a, b), clients in steps.items():
        out[a] += len(clients)
        into[b] += len(clients)
    total = sum(out.values())
    want = sorted((ip, own[0][0], own[-1][0], len(own), round(sum(
        math.log(out[a] * into[b] / (total * len(steps[a, b]))) for (_, a), (_, b) in zip(own, own[1:])), 5)) for ip, own in sessions if len(own) > 1)
    table = spark.createDataFrame([(ip, MONDAY + dt.timedelta(seconds=at), i, name) for ip, at, i, name in rows], "ip string, ts timestamp, line_id long, template string")
    seconds = [(F.unix_seconds(c) - int(MONDAY.timestamp())).alias(c) for c in ("first_ts", "last_ts")]
    labelled = label_sessions(session_scores(table))
    found = sorted(labelled.select("ip", *seconds, "requests", "score").collect())
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in want]
    assert np.allclose([r.score for r in found], [w[4] for w in want], atol=2e-5)
    flagged = sorted((r.score for r in labelled.collect() if r.anomaly == -1), reverse=True)
    ordered = sorted((r.score for r in found), reverse=True)
    assert flagged == [s for s in ordered if s > ordered[math.ceil((len(ordered) - 1) / 100)]]
    assert label_sessions(session_scores(table.limit(0))).count() == 0


def test_requests_that_all_clients_send_stay_spread_over_all_tasks(spark, monkeypatch, planned_by_size):
    plans = []

    def watched(named):
        plans.append(named._jdf.queryExecution().executedPlan().toString())
        return session_scores(named)

    monkeypatch.setattr(monitoring, "session_scores", watched)
    rows = [(f"c{k % 50}", MONDAY + dt.timedelta(seconds=k), k, f"GET /products/{k} HTTP/1.1") for k in range(4000)]
    found = monitoring.label_request_sequences(spark.createDataFrame(rows, "ip string, ts timestamp, line_id long, request string"))
    assert found.count() == 50 and found.agg(F.sum("requests")).first()[0] == 4000
    # This join would bring all rows with the same request together.
    assert "SortMergeJoin" not in plans[0]


def test_sessions_go_on_past_midnight(spark):
    midnight = MONDAY + dt.timedelta(days=1)
    at = {"on": (-1800, 0), "off": (-1801, 0), "chain": (-3000, -1500, -10, 20, 1820), "week": (-5, 6 * 86_400)}
    rows = [(ip, midnight + dt.timedelta(seconds=s), i, "a") for ip, times in at.items() for i, s in enumerate(times)]
    found = session_scores(spark.createDataFrame(rows, "ip string, ts timestamp, line_id long, template string"))
    assert sorted(tuple(r) for r in found.select("ip", "requests").collect()) == [("chain", 5), ("on", 2)]


def test_equal_rows_walk_the_forest_once():
    class Leaves:
        walked = 0

        def __getitem__(self, node):
            self.walked += len(node)
            return node.astype(float)

    leaves = Leaves()
    model = {"feature": np.array([[-1, 0, -1, -1]]), "split": np.array([[0, 1.5, 0, 0]]), "leaf": [leaves], "trees": 1, "max_depth": 1}
    assert mean_path_length(model, np.array([[2.0], [1.0], [2.0]] * 1000)).tolist() == [3.0, 2.0, 3.0] * 1000
    assert leaves.walked == 2


def test_health_levels_tell_unknown_hosts_from_subtotals(spark):
    sources = spark.createDataFrame([(1, "eu", "api"), (2, "eu", "shop"), (3, "eu", "api")], "source_id long, site string, service string")
    rows = [(1, "a", 200), (1, "a", 404), (3, "a", 500), (2, "a", 200), (2, "b", 499), (9, "a", 503), (None, "c", 200)]
    parsed = spark.createDataFrame(rows, "source_id long, ip string, status long").withColumn("ts_local", F.lit(dt.datetime(2026, 2, 2, 23)).cast("timestamp_ntz"))
    found = {tuple(r)[1:] for r in service_health(parsed, sources).collect()}
    assert found == {("service", "eu", "api", 3, 1, 1, 1), ("service", "eu", "shop", 2, 2, 1, 0), ("service", None, None, 2, 2, 0, 1),
                     ("site", "eu", None, 5, 2, 2, 1), ("site", None, None, 2, 2, 0, 1), ("day", None, None, 7, 3, 2, 2)}


@pytest.mark.parametrize("n", [1, 2, 50, 101, 102, 2499, 60_000])
def test_daily_cutoffs_keep_their_error_bounds(spark, n):
    values = np.round(np.random.default_rng(n).gamma(4, 2, n), 1 if n > 200 else 3)
    rows = spark.createDataFrame([(float(v),) for v in values], "path_len double").withColumn("received_at", F.lit(MONDAY))
    r = cutoffs_from_sketches(daily_sketches(rows)).first()
    rank = math.ceil((n - 1) / 100)
    below, upto = (values < r.cutoff).sum(), (values <= r.cutoff).sum()
    assert r.n == n and upto > below and below - 0.001 * n <= rank <= upto - 1 + 0.001 * n
    assert abs(r.flagged - below) <= 0.001 * n


def test_daily_cutoffs_survive_restarts(spark, scratch):
    rng = np.random.default_rng(7)
    parts = [[(float(v), MONDAY + dt.timedelta(days=int(d))) for v, d in zip(rng.normal(10, 1, 700), rng.integers(0, 2, 700))] for _ in range(3)]
    for part in parts:
        spark.createDataFrame(part, "path_len double, received_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        sketches = daily_sketches(spark.readStream.schema("path_len double, received_at timestamp").parquet(f"{scratch}/feed"))
        run_to_end(live.start_running_counts(sketches, f"{scratch}/days", f"{scratch}/checkpoint", keys=["received_date"]))
    found = cutoffs_from_sketches(live.latest_counts(spark, f"{scratch}/days", sketches.schema, ["received_date"])).collect()
    for r in found:
        own = sorted(v for part in parts for v, at in part if at.date() == r.received_date)
        assert (r.n, r.cutoff, r.flagged) == (len(own), own[math.ceil((len(own) - 1) / 100)], math.ceil((len(own) - 1) / 100))
    assert len(found) == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0
