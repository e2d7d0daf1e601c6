"""Isolation forest: node laws, an independent re-walk of the trees, cut-off
rules and the detector's properties on small frames built here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from accesslens.functions.isolation import average_path_length, depth_limit
from accesslens.operators import forest
from accesslens.operators.features import FEATURES
from accesslens.operators.quantile import exact_rank, value_at_rank
from accesslens.plans import jobs


def feature_frame(spark, rows):
    return spark.createDataFrame(
        [(i, f"10.0.0.{i % 250}", h, d, s) for i, (h, d, s) in enumerate(rows)],
        "line_id bigint, ip string, hour int, day_of_week int, status bigint")


def planted(spark, normal=995, odd=5):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(9, 18)), int(rng.integers(0, 5)), 200) for _ in range(normal)]
    rows += [(2 + k % 3, 5 + k % 2, 500) for k in range(odd)]
    return feature_frame(spark, rows)


def walk(nodes, x):
    """Reference traversal of one tree from its node rows (dict by node id)."""
    k = 1
    while True:
        node = nodes[k]
        if node["feature"] is None:
            return node["path_len"]
        k = 2 * k if x[node["feature"]] <= node["split"] else 2 * k + 1


def test_node_laws_and_rewalk(spark):
    feats = planted(spark)
    model = forest.fit_forest(feats)
    nodes = model.nodes
    assert model.psi == 256 and model.trees == 100
    limit = depth_limit(model.psi)
    z = feats.toPandas()
    zs = {f: (z[f] - model.means[i]) / model.scales[i] for i, f in enumerate(FEATURES)}
    for t, tree in nodes.groupby("tree_id"):
        by_id = {int(r.node_id): r._asdict() for r in tree.itertuples(index=False)}
        assert by_id[1]["size"] == model.psi
        for k, node in by_id.items():
            if node["feature"] is None:
                assert node["depth"] <= limit
                expected = node["depth"] + average_path_length(node["size"])
                assert math.isclose(node["path_len"], expected)
            else:
                left, right = by_id[2 * k], by_id[2 * k + 1]
                assert left["size"] + right["size"] == node["size"]
                assert left["size"] > 0 and right["size"] > 0
                assert node["depth"] < limit
    forest_rows = {t: {int(r.node_id): {"feature": r.feature, "split": r.split, "path_len": r.path_len}
                       for r in tree.itertuples(index=False)} for t, tree in nodes.groupby("tree_id")}
    scored = forest.score_rows(feats, model).select("line_id", "path_len").toPandas()
    for row in scored.sample(50, random_state=1).itertuples(index=False):
        x = {f: zs[f][row.line_id] for f in FEATURES}
        expected = np.mean([walk(forest_rows[t], x) for t in sorted(forest_rows)])
        assert math.isclose(row.path_len, expected, rel_tol=1e-12)


def test_planted_rows_flagged_and_laws(spark):
    feats = planted(spark)
    det = forest.run_detector(feats)
    lab = det.labelled.toPandas()
    flagged = lab[lab.anomaly == -1]
    assert set(flagged.line_id) >= set(range(995, 1000))
    assert len(flagged) <= exact_rank(len(lab), 0.01)
    assert flagged.score.min() > lab[lab.anomaly == 1].score.max()
    same = lab.groupby(list(FEATURES)).agg(s=("score", "nunique"), a=("anomaly", "nunique"))
    assert (same.s == 1).all() and (same.a == 1).all()


def test_cutoff_matches_sorted_rule(spark):
    feats = planted(spark)
    det = forest.run_detector(feats)
    pl = np.sort(det.scored.rows.select("path_len").toPandas().path_len.to_numpy())
    rank = exact_rank(len(pl), 0.01)
    assert det.cut.cutoff == pl[rank]
    assert det.cut.flagged == int((pl < pl[rank]).sum())


def test_tied_top_row_is_not_flagged(spark):
    rows = [(12, 2, 200)] * 980 + [(3, 6, 500)] * 20
    det = forest.run_detector(feature_frame(spark, rows))
    assert det.labelled.where("anomaly = -1").count() == 0


def test_degenerate_inputs(spark):
    empty = feature_frame(spark, []).limit(0)
    assert forest.label_anomalies(empty).count() == 0
    one = feature_frame(spark, [(1, 1, 200)])
    assert forest.detect_anomalies(one).count() == 0
    const = feature_frame(spark, [(5, 3, 404)] * 50)
    lab = forest.label_anomalies(const).toPandas()
    assert (lab.anomaly == 1).all() and lab.score.nunique() == 1


def test_labels_survive_repartitioning_and_rescaling(spark):
    feats = planted(spark)
    base = dict(forest.label_anomalies(feats).select("line_id", "anomaly").collect())
    again = dict(forest.label_anomalies(feats.repartition(7)).select("line_id", "anomaly").collect())
    assert base == again
    shifted = feats.withColumn("status", F.col("status") * 10)
    moved = dict(forest.label_anomalies(shifted).select("line_id", "anomaly").collect())
    assert moved == base


def test_higher_contamination_flags_superset(spark):
    feats = planted(spark)
    det = forest.run_detector(feats)
    previous = set()
    for share in (0.001, 0.005, 0.01, 0.02, 0.05, 0.1):
        cut = forest.contamination_cutoff(det.scored, det.model.n, share)
        flagged = set(det.scored.rows.where(F.col("path_len") < cut.cutoff)
                      .select("line_id").toPandas().line_id)
        assert previous <= flagged
        assert len(flagged) <= cut.rank
        previous = flagged


def test_sample_is_per_tree_without_replacement(spark):
    feats = planted(spark)
    sample = forest.sample_for_trees(feats).toPandas()
    per_tree = sample.groupby("tree_id").line_id.agg(["count", "nunique"])
    assert len(per_tree) == 100
    assert (per_tree["count"] == 256).all() and (per_tree["nunique"] == 256).all()
    other = forest.sample_for_trees(feats.repartition(5)).toPandas()
    assert sorted(map(tuple, sample[["tree_id", "line_id"]].values)) == \
        sorted(map(tuple, other[["tree_id", "line_id"]].values))


def test_few_feature_rows_shared_by_many_lines(spark):
    feats = spark.range(60_000).select(F.col("id").alias("line_id"), (F.col("id") % 24).cast("int").alias("hour"))
    sample = forest.sample_for_trees(feats, trees=10, max_samples=64, cols=("hour",)).toPandas()
    assert len(sample) == 640 and (sample.groupby("tree_id").line_id.nunique() == 64).all()


def test_every_tree_is_grown_on_its_sample(spark):
    feats = planted(spark)
    model = forest.fit_forest(feats)
    sample = forest.sample_for_trees(feats).toPandas()
    for tree_id, rows in sample.groupby("tree_id"):
        nodes = {r.node_id: r for r in model.nodes[model.nodes.tree_id == tree_id].itertuples()}
        reached = dict.fromkeys(nodes, 0)
        for row in rows.itertuples():
            node = 1
            while True:
                reached[node] += 1
                if not isinstance(nodes[node].feature, str):
                    break
                i = FEATURES.index(nodes[node].feature)
                z = (getattr(row, FEATURES[i]) - model.means[i]) / model.scales[i]
                node = 2 * node + (z > nodes[node].split)
        assert reached == {k: r.size for k, r in nodes.items()}


def test_every_line_is_equally_likely_to_be_drawn(spark):
    rows = spark.range(2000).select(F.col("id").alias("line_id"), (F.col("id") % 3).alias("x"))
    times = forest.sample_for_trees(rows, trees=400, max_samples=100, cols=("x",)).groupBy("line_id").count().toPandas()["count"]
    assert len(times) == 2000 and abs(times.mean() - 20) < 1e-9 and 3.5 < times.std() < 5.5


def test_trees_draw_their_samples_independently(spark):
    rows = spark.range(512).select(F.col("id").alias("line_id"), F.col("id").cast("double").alias("x"))
    keyed = forest.sample_for_trees(rows, cols=("x",)).toPandas().groupby("tree_id").line_id.apply(frozenset)
    compact = forest.feature_counts(rows, ("x",))[0]
    counted = forest.sample_from_counts(compact, ("x",), 512, 100, 256, 7).toPandas().groupby("tree_id").x.apply(frozenset)
    assert keyed.nunique() == counted.nunique() == 100
    assert (keyed.map(len) == 256).all() and (counted.map(len) == 256).all()


def test_repeated_rows_are_drawn_as_often_as_they_occur(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, F.lit(-1.0)).otherwise(F.col("id").cast("double")).alias("x"))
    drawn = forest.sample_from_counts(forest.feature_counts(rows, ("x",))[0], ("x",), 4000, 100, 256, 7).toPandas()
    assert len(drawn) == 25_600 and abs((drawn.x == -1).mean() - 0.75) < 0.02


def test_stored_nodes_hold_nulls_not_nan(spark):
    nodes = forest.fit_forest(planted(spark)).nodes_frame(spark)
    inner = F.col("feature").isNotNull()
    assert nodes.where(inner & F.col("path_len").isNotNull() | ~inner & F.col("split").isNotNull()).count() == 0
    assert nodes.where(inner & F.col("split").isNull() | ~inner & F.col("path_len").isNull()).count() == 0


def test_value_at_rank_bucketed_matches_sort(spark):
    values = np.random.default_rng(5).normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for rank in (0, 49, 2500, 4999):
        got = value_at_rank(df, "v", rank, exact_limit=100, buckets=16)
        ordered = np.sort(values)
        assert got[0] == ordered[rank]
        assert got[1] == int((values < ordered[rank]).sum())


def test_exact_rank_is_integer_exact():
    assert exact_rank(21247, 0.01) == 213
    assert exact_rank(101, 0.01) == 1
    assert exact_rank(102, 0.01) == 2
    assert exact_rank(1, 0.01) == 0


def test_grouped_detector_is_per_group(spark):
    a = planted(spark).withColumn("source_id", F.lit(1))
    b = feature_frame(spark, [(12, 2, 200)] * 300).withColumn("source_id", F.lit(2)) \
        .withColumn("line_id", F.col("line_id") + 10_000)
    both = a.unionByName(b)
    lab = forest.run_grouped_detector(both, "source_id").toPandas()
    assert len(lab) == 1300
    assert (lab[lab.source_id == 2].anomaly == 1).all()
    g1 = lab[lab.source_id == 1]
    assert set(g1[g1.anomaly == -1].line_id) >= set(range(995, 1000))
    alone = forest.run_grouped_detector(a, "source_id").toPandas()
    assert sorted(alone[alone.anomaly == -1].line_id) == sorted(g1[g1.anomaly == -1].line_id)


def test_grouped_scoring_parts_do_not_change_results(spark, monkeypatch):
    a = planted(spark).withColumn("source_id", F.lit(1))
    b = planted(spark, normal=400, odd=3).withColumn("source_id", F.lit(2)) \
        .withColumn("line_id", F.col("line_id") + 10_000)
    both = a.unionByName(b)
    cols = ["source_id", "line_id", "score", "anomaly"]
    whole = forest.run_grouped_detector(both, "source_id").select(cols).toPandas()
    # Two distinct feature rows per scoring call: every group is cut into many parts.
    monkeypatch.setattr(forest, "ROWS_PER_SCORING_CALL", 2)
    split = forest.run_grouped_detector(both, "source_id").select(cols).toPandas()
    whole = whole.sort_values("line_id").reset_index(drop=True)
    split = split.sort_values("line_id").reset_index(drop=True)
    assert len(whole) == 1403
    assert (whole.anomaly == split.anomaly).all()
    assert np.allclose(whole.score, split.score, rtol=0, atol=1e-12)


def test_groups_need_no_key_and_cut_off_at_the_exact_position(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"host": np.repeat(["a", "b", "c"], [3000, 500, 1]), "hour": rng.normal(12, 3, 3501),
                         "day_of_week": rng.integers(0, 7, 3501), "status": 200})
    rows = pd.concat([rows, rows.iloc[:1000]])
    lab = forest.run_grouped_detector(spark.createDataFrame(rows), "host").toPandas()
    assert len(lab) == len(rows)
    for host, part in lab.groupby("host"):
        scores = np.sort(part.score.to_numpy())[::-1]
        limit = scores[exact_rank(len(part), 0.01)]
        assert (part.anomaly == np.where(part.score > limit, -1, 1)).all()
    assert (lab[lab.host != "c"].groupby("host").anomaly.min() == -1).all()


def test_stored_model_reproduces_labels(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    feats = jobs.stored_features(spark, base)
    det = forest.run_detector(feats)
    det.model.save(spark, f"{scratch}/model")
    loaded = forest.IsolationForestModel.load(spark, f"{scratch}/model")
    assert loaded.cutoff == det.model.cutoff and loaded.psi == det.model.psi
    again = forest.score_with_model(feats, loaded).select("line_id", "anomaly", "score")
    first = det.labelled.select("line_id", "anomaly", "score")
    assert sorted(again.collect()) == sorted(first.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detect_on_stored_tables(spark, data_root, folder):
    lab = jobs.label_anomalies(spark, f"{data_root}/{folder}").toPandas()
    flagged = lab[lab.anomaly == -1]
    assert len(flagged) <= exact_rank(len(lab), 0.01)
    if len(flagged):
        assert flagged.score.min() > lab[lab.anomaly == 1].score.max()


def test_flag_on_wider_rows_matches_labels(spark, data_root):
    base = f"{data_root}/sf0.01"
    det = jobs.detection(spark, base)
    flagged = {r[0] for r in det.labelled.where("anomaly = -1").select("line_id").collect()}
    wide = jobs.anomalous_lines(spark, base)
    rows = wide.collect()
    assert {r["line_id"] for r in rows} == flagged
    assert all(r["line"] is not None for r in rows)


def test_model_statistics_match_fit_scaler(spark, data_root):
    base = f"{data_root}/odd"
    model = jobs.detection(spark, base).model
    direct = {r["feature"]: (r["mean"], r["scale"]) for r in jobs.fit_scaler(spark, base).collect()}
    for f, m, s in zip(model.features, model.means, model.scales):
        assert math.isclose(m, direct[f][0], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(s, direct[f][1], rel_tol=1e-12)


def test_anomalies_by_hour_matches_labels_and_times(spark, data_root):
    base = f"{data_root}/sf0.01"
    labels = jobs.label_anomalies(spark, base).select("line_id", "anomaly").toPandas()
    times = (jobs.parse_access_log(spark, base)
             .select("line_id", F.unix_seconds("ts").alias("secs")).toPandas())
    both = labels.merge(times, on="line_id")
    assert len(both) == len(times)
    both["hour"] = both.secs - both.secs % 3600
    both["flag"] = (both.anomaly == -1).astype(int)
    expected = sorted((int(h), int(g.flag.sum()), len(g)) for h, g in both.groupby("hour"))
    got = sorted((int(r.secs), int(r.flagged), int(r.total)) for r in
                 jobs.anomalies_by_hour(spark, base)
                 .select(F.unix_seconds("hour_start").alias("secs"), "flagged", "total").collect())
    assert got == expected
    assert sum(f for _, f, _ in got) == int((labels.anomaly == -1).sum())
