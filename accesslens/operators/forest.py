"""Seeded Isolation Forest trained and applied on Spark.

Spark ML has no Isolation Forest, so the model is built from DataFrame steps:

1. **Sample** (:func:`sample_from_counts`).  The table is reduced to its distinct
   feature rows and their counts; every tree draws its own ``psi`` positions
   among the rows behind those counts.  No key is needed, and no task sees
   more than one part of the distinct rows.  :func:`sample_for_trees` draws
   from tables with a unique key instead and returns the keys.
2. **Grow** (:func:`fit_isolation_forest`).  ``groupBy`` + ``applyInPandas``
   over groups of ten trees, each group at most ``10 * psi`` rows.
3. **Score** (:func:`score_anomalies`).  The forest (at most ``trees * 511``
   nodes) is shipped to the tasks of an Arrow-batched pandas UDF, which scores
   every distinct feature row once; Spark chooses how the scores are joined
   back to the rows.
4. **Cut off** (:func:`contamination_cutoff`).  The path length at position
   ``ceil(contamination * (n - 1))`` of all rows sorted ascending, found with
   :func:`accesslens.operators.quantile.value_at_rank`; rows strictly below
   it are outliers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.isolation import (
    ForestArrays,
    average_path_length,
    depth_limit,
    draw_positions,
    grow_tree,
    mean_path_length,
)
from accesslens.operators.features import FEATURES
from accesslens.operators.quantile import exact_rank, value_at_rank
from accesslens.operators.scaling import ScalerStats, standardize
from accesslens.plans.workspace import stored

DEFAULT_SEED = 7
DEFAULT_TREES = 100
DEFAULT_MAX_SAMPLES = 256
DEFAULT_CONTAMINATION = 0.01

NODE_SCHEMA = (
    "tree_id int, node_id bigint, depth int, size bigint, feature string, "
    "split double, path_len double"
)
LABEL_COLUMNS = ["line_id", "ip", "hour", "day_of_week", "status", "score", "anomaly"]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


# Parts into which distinct feature rows are dealt to find a row by its position.
POSITION_BUCKETS = 4096


def position_bucket(cols: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(POSITION_BUCKETS)).cast("int")


def sample_from_counts(compact: DataFrame, cols: tuple[str, ...], n: int, trees: int, psi: int,
                       seed: int) -> DataFrame:
    """``(tree_id, j, nth, *cols)``: for each tree, ``psi`` of the ``n`` rows behind ``compact``.

    ``compact`` holds distinct feature rows and how often each occurs (``_n``).
    Every tree draws ``psi`` different positions on its own, so no key is needed
    and repeated rows are drawn as often as they occur; ``nth`` (from 0) tells which
    of the equal rows was drawn.
    """
    bucketed = compact.withColumn("_b", position_bucket(cols))
    sizes = np.zeros(POSITION_BUCKETS, np.int64)
    for bucket, size in bucketed.groupBy("_b").agg(F.sum("_n")).collect():
        sizes[bucket] = size
    ends = np.cumsum(sizes)
    place = draw_positions(n, trees, psi, [int(seed)])
    bucket = np.searchsorted(ends, place, "right")
    drawn = _spark(compact).createDataFrame(pd.DataFrame({
        "tree_id": np.repeat(np.arange(trees, dtype=np.int32), psi), "j": np.tile(np.arange(psi, dtype=np.int32), trees),
        "_b": bucket.astype(np.int32), "_at": place - ends[bucket] + sizes[bucket]}))
    run = Window.partitionBy("_b").orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = bucketed.withColumn("_end", F.sum("_n").over(run))
    # The draws number trees * psi, a bound fixed by the parameters.
    return (placed.join(F.broadcast(drawn), "_b")
            .where((F.col("_at") < F.col("_end")) & (F.col("_at") >= F.col("_end") - F.col("_n")))
            .select("tree_id", "j", (F.col("_at") - F.col("_end") + F.col("_n")).alias("nth"), *cols))


def sample_for_trees(features: DataFrame, trees: int = DEFAULT_TREES,
                     max_samples: int = DEFAULT_MAX_SAMPLES, seed: int = DEFAULT_SEED,
                     key_col: str = "line_id", cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """``(tree_id, j, key, *cols)``: the rows on which :func:`fit_forest` grows each tree.

    The forest draws positions among equal feature rows; here each position is
    traced to a row.  Equal rows are numbered by parts (a hash of the key) and by
    key within a part, and only parts that hold a drawn row are put in order,
    so no task sees more than one part of the equal rows.  ``j`` is the row's
    position within its tree's sample.
    """
    compact, _ = feature_counts(features, cols)
    n = compact.agg(F.sum("_n")).first()[0] or 0
    if n == 0:
        return features.select(F.lit(0).alias("tree_id"), F.lit(0).alias("j"), key_col, *cols).limit(0)
    drawn = sample_from_counts(compact, cols, n, trees, min(max_samples, n), seed)
    parted = features.select(key_col, *cols).withColumn("_part", F.pmod(F.xxhash64(key_col), F.lit(POSITION_BUCKETS)))
    run = Window.partitionBy(*cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = parted.groupBy(*cols, "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn("_end", F.sum("_n").over(run))
    places = (ends.join(drawn, list(cols)).where("nth < _end and nth >= _end - _n")
              .withColumn("nth", F.col("nth") - F.col("_end") + F.col("_n")).drop("_n", "_end"))
    places = _spark(features).createDataFrame(places.collect(), places.schema)  # trees * max_samples rows at most
    within = Window.partitionBy(*cols, "_part").orderBy(key_col)
    ordered = (parted.join(places.select(*cols, "_part").distinct(), [*cols, "_part"], "left_semi")
               .withColumn("nth", (F.row_number().over(within) - 1).cast("long")))
    return ordered.join(places, [*cols, "_part", "nth"]).select("tree_id", "j", key_col, *cols)


def sample_groups_from_counts(compact: DataFrame, group_col: str, cols: tuple[str, ...], trees: int,
                              max_samples: int, seed: int, own_seeds: bool = True) -> DataFrame:
    """``(group_col, tree_id, j, psi, *cols)``: :func:`sample_from_counts` for every group at once.

    The positions of a group are drawn in one task from its at most
    ``POSITION_BUCKETS`` part sizes, with a generator seeded by the group's key too
    unless ``own_seeds`` is false.
    """
    bucketed = compact.withColumn("_b", position_bucket(cols))
    sizes = (bucketed.groupBy(group_col, "_b").agg(F.sum("_n").alias("_size"))
             .withColumn("_salt", F.xxhash64(group_col).bitwiseAND(F.lit(2 ** 63 - 1))))

    def draw(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("_b")
        size = parts["_size"].to_numpy()
        ends = np.cumsum(size)
        psi = min(max_samples, int(ends[-1]))
        place = draw_positions(int(ends[-1]), trees, psi, [int(seed), *([int(parts["_salt"].iloc[0])] if own_seeds else [])])
        part = np.searchsorted(ends, place, "right")
        return pd.DataFrame({
            group_col: parts[group_col].iloc[0], "tree_id": np.repeat(np.arange(trees), psi),
            "j": np.tile(np.arange(psi), trees), "psi": psi,
            "_b": parts["_b"].to_numpy()[part], "_at": place - ends[part] + size[part]})

    key_type = dict(compact.dtypes)[group_col]
    drawn = sizes.groupBy(group_col).applyInPandas(
        draw, f"`{group_col}` {key_type}, tree_id int, j int, psi int, _b int, _at bigint")
    run = (Window.partitionBy(group_col, "_b").orderBy(*cols)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bucketed.withColumn("_end", F.sum("_n").over(run)).join(drawn, [group_col, "_b"])
            .where((F.col("_at") < F.col("_end")) & (F.col("_at") >= F.col("_end") - F.col("_n")))
            .select(group_col, "tree_id", "j", "psi", *cols))


# Trees grown per Python call: amortizes the per-group Arrow and pandas cost
# while keeping each group at most TREES_PER_CALL * psi rows.
TREES_PER_CALL = 10


def fit_isolation_forest(sample_z: DataFrame, z_cols: list[str], psi: int | str,
                         seed: int = DEFAULT_SEED, feature_names: list[str] | None = None,
                         group_cols: list[str] | None = None) -> DataFrame:
    """Grow one tree per ``tree_id``; one output row per node (``NODE_SCHEMA``).

    ``group_cols`` adds outer grouping keys (one forest per group), carried
    into the output ahead of the node columns; ``psi`` may then be a column
    name holding each group's sample size.  Each tree's random choices come
    from a generator seeded with (seed, group key, tree id), and its rows are
    taken in sample order, so the forest does not depend on partitioning.
    """
    names = list(feature_names or [c[:-2] if c.endswith("_z") else c for c in z_cols])
    groups = list(group_cols or [])
    schema = ", ".join([f"{g} {t}" for g, t in _types(sample_z, groups)] + [NODE_SCHEMA])
    columns = [*groups, "tree_id", "node_id", "depth", "size", "feature", "split", "path_len"]
    seed = int(seed)

    def grow_one(tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.sort_values("j", kind="stable")
        tree_id = int(tree["tree_id"].iloc[0])
        tree_psi = int(tree[psi].iloc[0]) if isinstance(psi, str) else int(psi)
        salt = [int(tree[g].iloc[0]) & (2 ** 63 - 1) for g in groups if pd.api.types.is_integer_dtype(tree[g])]
        rng = np.random.default_rng([seed, *salt, tree_id])
        nodes = grow_tree(tree[z_cols].to_numpy(dtype=np.float64), rng, depth_limit(tree_psi))
        node_id, depth, size, fidx, split, path_len = (np.asarray(v) for v in zip(*nodes))
        inner = fidx >= 0
        out = pd.DataFrame({
            "tree_id": tree_id, "node_id": node_id, "depth": depth, "size": size,
            "feature": [names[i] if i >= 0 else None for i in fidx],
            "split": np.where(inner, split, np.nan), "path_len": np.where(inner, np.nan, path_len),
        })
        for g in groups:
            out[g] = tree[g].iloc[0]
        return out[columns]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([grow_one(tree) for _, tree in pdf.groupby("tree_id", sort=True)],
                         ignore_index=True)

    batch = (F.col("tree_id") / F.lit(TREES_PER_CALL)).cast("int").alias("_batch")
    return sample_z.groupBy(*groups, batch).applyInPandas(grow, schema=schema)


def _types(df: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(c, types[c]) for c in cols]


@dataclass
class IsolationForestModel:
    """A fitted scaler, forest and cut-off; small enough to live on the driver."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n: int
    psi: int
    trees: int
    seed: int
    nodes: pd.DataFrame
    cutoff: float | None = None
    contamination: float = DEFAULT_CONTAMINATION
    _arrays: ForestArrays | None = field(default=None, repr=False, compare=False)

    @property
    def scaler(self) -> ScalerStats:
        return ScalerStats(self.features, self.means, self.scales, self.n)

    @property
    def c_psi(self) -> float:
        return average_path_length(self.psi)

    def arrays(self) -> ForestArrays:
        if self._arrays is None:
            index = {f: i for i, f in enumerate(self.features)}
            fidx = [index[f] if isinstance(f, str) else -1 for f in self.nodes["feature"]]
            self._arrays = ForestArrays(
                self.nodes["tree_id"].to_numpy(), self.nodes["node_id"].to_numpy(), fidx,
                self.nodes["split"].fillna(0.0).to_numpy(),
                self.nodes["path_len"].fillna(0.0).to_numpy(),
                self.trees, depth_limit(self.psi))
        return self._arrays

    def path_length(self, *cols: str) -> Column:
        """Mean isolation depth of the standardized ``cols`` (default: the model features)."""
        cols = cols or self.features
        # Shipped once per executor; at most trees * 2^(depth + 1) nodes.
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self.arrays().state())

        @F.pandas_udf("double")
        def mean_depth(*series: pd.Series) -> pd.Series:
            x = np.column_stack([s.to_numpy(dtype=np.float64) for s in series])
            return pd.Series(mean_path_length(shared.value, x))

        return mean_depth(*[self.scaler.z_column(f, F.col(c)) for f, c in zip(self.features, cols)])

    def score_from_path_length(self, path_len: Column) -> Column:
        """score = 2^(-path_len / c(psi)); 0.5 when psi = 1."""
        if self.c_psi <= 0:
            return F.lit(0.5)
        return F.pow(F.lit(2.0), -path_len / F.lit(self.c_psi))

    def label(self, path_len: Column) -> Column:
        if self.cutoff is None:
            return F.lit(1)
        return F.when(path_len < F.lit(self.cutoff), F.lit(-1)).otherwise(F.lit(1))

    # ---- storage -------------------------------------------------------------
    def metadata_frame(self, spark: SparkSession) -> DataFrame:
        row = [(self.n, self.psi, self.trees, list(self.features), [float(m) for m in self.means],
                [float(s) for s in self.scales], self.seed, self.cutoff, float(self.contamination))]
        return spark.createDataFrame(row, METADATA_SCHEMA)

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        nodes = spark.createDataFrame(self.nodes[NODE_COLUMNS], NODE_SCHEMA)
        return nodes.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("split", "path_len")})

    def save(self, spark: SparkSession, path: str) -> None:
        """Store tree nodes and one metadata row as Parquet tables under ``path``."""
        self.nodes_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        self.metadata_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = spark.read.parquet(f"{path}/metadata").first()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return cls(tuple(meta["features"]), tuple(meta["means"]), tuple(meta["scales"]),
                   int(meta["n"]), int(meta["psi"]), int(meta["trees"]), int(meta["seed"]),
                   nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
                   None if meta["cutoff"] is None else float(meta["cutoff"]),
                   float(meta["contamination"]))


NODE_COLUMNS = ["tree_id", "node_id", "depth", "size", "feature", "split", "path_len"]
METADATA_SCHEMA = (
    "n bigint, psi int, trees int, features array<string>, means array<double>, "
    "scales array<double>, seed bigint, cutoff double, contamination double"
)


def fit_forest(features: DataFrame, cols: tuple[str, ...] = FEATURES, trees: int = DEFAULT_TREES,
               max_samples: int = DEFAULT_MAX_SAMPLES, seed: int = DEFAULT_SEED,
               compact: DataFrame | None = None) -> IsolationForestModel:
    """Fit the scaler and grow the forest (no cut-off yet) on the distinct feature rows and
    their counts; ``compact`` passes those of :func:`feature_counts` if already known."""
    if compact is None:
        compact = feature_counts(features, cols)[0]
    stats = weighted_scaler_stats(compact, cols)
    n = stats.n
    psi = min(max_samples, n)
    if n == 0:
        nodes = pd.DataFrame({c: [] for c in NODE_COLUMNS})
        return IsolationForestModel(tuple(cols), (0.0,) * len(cols), (1.0,) * len(cols), 0, 0,
                                    trees, seed, nodes)
    sample_z = standardize(sample_from_counts(compact, cols, n, trees, psi, seed), stats)
    z_cols = [f"{c}_z" for c in cols]
    nodes = fit_isolation_forest(sample_z, z_cols, psi, seed, list(cols)).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    return IsolationForestModel(tuple(cols), stats.means, stats.scales, n, psi, trees, seed, nodes)


def score_rows(df: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Add ``path_len`` and ``score`` to every row by walking the forest."""
    path_len = model.path_length(*model.features)
    return (df.withColumn("path_len", path_len)
            .withColumn("score", model.score_from_path_length(F.col("path_len"))))


@dataclass
class ScoredTable:
    """Rows with ``path_len`` and ``score``, and the weighted distinct scores behind them."""

    rows: DataFrame
    weighted: DataFrame
    weight_col: str | None
    distinct: int | None = None


def feature_counts(features: DataFrame, cols: tuple[str, ...]) -> tuple[DataFrame, int]:
    """Distinct feature rows with their row counts ``_n``, written once, and how many there are."""
    compact = stored(features.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")), "feature-counts")
    return compact, compact.count()


def weighted_scaler_stats(compact: DataFrame, cols: tuple[str, ...]) -> ScalerStats:
    """Population mean and deviation per feature from distinct rows and their counts."""
    n_col = F.col("_n").cast("double")
    first = compact.agg(F.sum("_n").alias("n"),
                        *[(F.sum(n_col * F.col(c).cast("double")) / F.sum(n_col)).alias(c)
                          for c in cols]).first()
    n = int(first["n"] or 0)
    if n == 0:
        return ScalerStats(tuple(cols), tuple(), tuple(), 0)
    means = tuple(float(first[c]) for c in cols)
    spread = compact.agg(*[
        F.sum(n_col * F.pow(F.col(c).cast("double") - F.lit(m), 2)).alias(c)
        for c, m in zip(cols, means)]).first()
    scales = tuple(math.sqrt(spread[c] / n) or 1.0 for c in cols)
    return ScalerStats(tuple(cols), means, scales, n)


def score_anomalies(features: DataFrame, model: IsolationForestModel,
                    counted: tuple[DataFrame, int] | None = None) -> ScoredTable:
    """Score every row; equal feature rows always get equal path length and score.

    The forest runs once per distinct feature row; Spark chooses how the scores
    are joined back.  ``counted`` passes distinct feature rows already computed
    by :func:`feature_counts`.
    """
    cols = list(model.features)
    compact, distinct = counted or feature_counts(features, tuple(cols))
    scored = stored(score_rows(compact, model), "scored-features")
    return ScoredTable(features.join(scored.drop("_n"), on=cols, how="inner"), scored, "_n", distinct)


@dataclass(frozen=True)
class Cutoff:
    n: int
    rank: int
    cutoff: float | None
    flagged: int


def contamination_cutoff(scored: ScoredTable, n: int,
                         contamination: float = DEFAULT_CONTAMINATION) -> Cutoff:
    """Path length at ascending position ``ceil(contamination * (n - 1))`` and the
    number of rows strictly below it."""
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must lie in (0, 0.5]")
    if n == 0:
        return Cutoff(0, 0, None, 0)
    rank = exact_rank(n, contamination)
    hit = value_at_rank(scored.weighted, "path_len", rank, scored.weight_col,
                        known_distinct=scored.distinct, known_total=n)
    if hit is None:
        return Cutoff(n, rank, None, 0)
    return Cutoff(n, rank, hit[0], hit[1])


def cutoff_frame(spark: SparkSession, cut: Cutoff) -> DataFrame:
    rows = [] if cut.n == 0 else [(cut.n, cut.rank, cut.cutoff, cut.flagged)]
    return spark.createDataFrame(rows, "n bigint, rank bigint, cutoff double, flagged bigint")


@dataclass
class Detection:
    """The outcome of fitting and applying the detector to one table."""

    model: IsolationForestModel
    scored: ScoredTable
    cut: Cutoff

    @property
    def labelled(self) -> DataFrame:
        return self.scored.rows.withColumn("anomaly", self.model.label(F.col("path_len")))

    def label_rows(self, rows: DataFrame) -> DataFrame:
        """Another table with the same feature columns (for example the same
        lines with their times), with ``score`` and ``anomaly`` on every row."""
        cols = list(self.model.features)
        labelled = rows.join(self.scored.weighted.select(*cols, "path_len", "score"), on=cols, how="inner")
        return (labelled.withColumn("anomaly", self.model.label(F.col("path_len")))
                .drop("path_len"))

    def flag(self, rows: DataFrame) -> DataFrame:
        """Flagged rows of another table with the same feature columns (for
        example the same lines with more context), with their ``score``."""
        cols = list(self.model.features)
        if self.model.cutoff is None:
            return rows.withColumn("score", F.lit(None).cast("double")).limit(0)
        flagged = (self.scored.weighted.where(F.col("path_len") < F.lit(self.model.cutoff))
                   .select(*cols, "score"))
        return rows.join(flagged, on=cols, how="inner")


def run_detector(features: DataFrame, cols: tuple[str, ...] = FEATURES,
                 contamination: float = DEFAULT_CONTAMINATION, trees: int = DEFAULT_TREES,
                 max_samples: int = DEFAULT_MAX_SAMPLES, seed: int = DEFAULT_SEED) -> Detection:
    """Fit scaler, forest and cut-off on ``features`` and score the same rows.

    The rows are counted per distinct feature row once; the scaler statistics,
    the trees' samples, the scores and the cut-off all come from those counts, so
    the full table is read only for the counts and the final labels.  Rows need
    no key.
    """
    counted = feature_counts(features, cols)
    model = fit_forest(features, cols, trees, max_samples, seed, counted[0])
    if model.n == 0:
        empty = features.withColumns({"path_len": F.lit(None).cast("double"),
                                      "score": F.lit(None).cast("double")})
        return Detection(model, ScoredTable(empty, empty, None), Cutoff(0, 0, None, 0))
    scored = score_anomalies(features, model, counted=counted)
    cut = contamination_cutoff(scored, model.n, contamination)
    model = replace(model, cutoff=cut.cutoff, contamination=contamination)
    return Detection(model, scored, cut)


def label_anomalies(features: DataFrame, key_col: str = "line_id", **params) -> DataFrame:
    """Every row labelled -1 (outlier) or 1, with its score."""
    det = run_detector(features, **params)
    cols = [c for c in [key_col, "ip", *det.model.features] if c in features.columns]
    return det.labelled.select(*cols, "score", "anomaly")


def detect_anomalies(features: DataFrame, **params) -> DataFrame:
    """Only the rows labelled -1."""
    return label_anomalies(features, **params).where(F.col("anomaly") == -1)


def score_with_model(features: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Label rows with a stored model: nothing is refitted, so labels depend
    only on each row's own features."""
    scored = score_rows(features, model)
    return scored.withColumn("anomaly", model.label(F.col("path_len")))


# ---- one forest per group -------------------------------------------------------
# Largest number of a group's distinct feature rows scored in one Python call;
# a group with more is split into parts, each part receiving the group's trees.
ROWS_PER_SCORING_CALL = 200_000


def grouped_scaler_stats(compact: DataFrame, group_col: str, cols: tuple[str, ...]) -> DataFrame:
    """Per group: its rows ``g_n``, and mean ``m_<c>`` and deviation ``s_<c>`` (1 if constant) of each feature."""
    weight = F.col("_n").cast("double")
    means = compact.groupBy(group_col).agg(
        F.sum("_n").alias("g_n"),
        *[(F.sum(weight * F.col(c).cast("double")) / F.sum(weight)).alias(f"m_{c}") for c in cols])
    spread = compact.join(means, group_col).groupBy(group_col).agg(*[
        F.sqrt(F.sum(weight * F.pow(F.col(c).cast("double") - F.col(f"m_{c}"), 2)) / F.sum(weight)).alias(f"s_{c}")
        for c in cols])
    return means.join(spread, group_col).withColumns(
        {f"s_{c}": F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")) for c in cols})


def grouped_cutoffs(scored: DataFrame, group_col: str, contamination: float) -> DataFrame:
    """``(group_col, cutoff)``: each group's path length at position ``ceil(contamination * (g_n - 1))``.

    Counts per cell of path lengths, first 1/64 and then 1/262,144 wide, lead to
    the cell that holds the position; only the path lengths in it are sorted.
    """
    share = Fraction(str(contamination))
    left = (scored.groupBy(group_col, "path_len").agg(F.sum("_n").alias("w"), F.first("g_n").alias("g_n"))
            .withColumn("rank", F.expr(f"((g_n - 1) * {share.numerator} + {share.denominator - 1}) div {share.denominator}"))
            .drop("g_n"))
    for cells_per_unit in (2 ** 6, 2 ** 18):
        left = left.withColumn("cell", F.floor(F.col("path_len") * cells_per_unit))
        upto = F.sum("w").over(Window.partitionBy(group_col).orderBy("cell"))
        hit = (left.groupBy(group_col, "cell", "rank").agg(F.sum("w").alias("w")).withColumn("upto", upto)
               .where("rank < upto and rank >= upto - w")
               .select(group_col, "cell", (F.col("upto") - F.col("w")).alias("below")))
        left = (left.join(hit, [group_col, "cell"]).withColumn("rank", F.col("rank") - F.col("below"))
                .drop("cell", "below"))
    upto = F.sum("w").over(Window.partitionBy(group_col).orderBy("path_len"))
    return (left.withColumn("upto", upto).where("rank < upto and rank >= upto - w")
            .select(group_col, F.col("path_len").alias("cutoff")))


def run_grouped_detector(features: DataFrame, group_col: str,
                         cols: tuple[str, ...] = FEATURES,
                         contamination: float = DEFAULT_CONTAMINATION,
                         trees: int = DEFAULT_TREES, max_samples: int = DEFAULT_MAX_SAMPLES,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and apply a separate scaler, forest and cut-off per group.

    Rows with a null group are left out.  As in :func:`run_detector`, everything
    comes from each group's counted distinct feature rows
    (:func:`label_counted_groups`).  A group's result does not depend on other groups.
    Returns the input columns plus ``score`` and ``anomaly`` for every row.
    """
    rows = features.where(F.col(group_col).isNotNull())
    compact = rows.groupBy(group_col, *cols).agg(F.count(F.lit(1)).alias("_n"))
    labels = label_counted_groups(compact, group_col, cols, contamination, trees, max_samples, seed)
    return rows.join(labels, [group_col, *cols])


def label_counted_groups(compact: DataFrame, group_col: str, cols: tuple[str, ...] = FEATURES,
                         contamination: float = DEFAULT_CONTAMINATION, trees: int = DEFAULT_TREES,
                         max_samples: int = DEFAULT_MAX_SAMPLES, seed: int = DEFAULT_SEED,
                         own_seeds: bool = True) -> DataFrame:
    """``(group_col, *cols, score, anomaly)`` for every row of ``compact``.

    ``compact`` holds each group's distinct feature rows and how often each occurs
    (``_n``).  Rows with ``_n`` 0 take no part in fitting and are only scored; every group
    needs some other row.  Forests stay distributed: a group's feature rows meet its
    tree nodes in a cogroup, so no forest passes through the driver and the number of
    groups is not limited.  Without ``own_seeds`` a group is fitted exactly as
    :func:`run_detector` would fit its rows alone; an integer group column always
    seeds the trees too.
    """
    compact = stored(compact, "feature-counts")
    stats = grouped_scaler_stats(compact, group_col, cols)
    z_cols = [((F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(f"{c}_z") for c in cols]

    sample = (sample_groups_from_counts(compact, group_col, cols, trees, max_samples, seed, own_seeds)
              .join(stats, group_col).select(group_col, "tree_id", "j", "psi", *z_cols))
    nodes = fit_isolation_forest(sample, [f"{c}_z" for c in cols], "psi", seed, list(cols),
                                 group_cols=[group_col])

    # Groups with many distinct feature rows are scored in parts, each with all of the group's trees.
    parts = (compact.groupBy(group_col)
             .agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_SCORING_CALL)).cast("int").alias("_parts")))
    part_of = F.pmod(F.xxhash64(*cols), F.col("_parts")).cast("int").alias("_part")
    compact_parts = (compact.join(stats, group_col).join(parts, group_col)
                     .select(group_col, *cols, "_n", "g_n", F.least("g_n", F.lit(max_samples)).alias("psi"),
                             *z_cols, part_of))
    node_parts = (nodes.join(parts, group_col)
                  .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
                  .drop("_parts"))
    # Written once, so the cut-off and the labels below do not both run the forest.
    scored = stored(compact_parts.groupBy(group_col, "_part")
                    .cogroup(node_parts.groupBy(group_col, "_part"))
                    .applyInPandas(_group_scorer(group_col, cols, trees), _scored_schema(compact, group_col, cols)), "scored-features")
    return (scored.join(grouped_cutoffs(scored, group_col, contamination), group_col)
            .withColumn("anomaly", F.when(F.col("path_len") < F.col("cutoff"), F.lit(-1)).otherwise(F.lit(1)))
            .select(group_col, *cols, "score", "anomaly"))


def _scored_schema(compact: DataFrame, group_col: str, cols: tuple[str, ...]) -> str:
    types = dict(compact.dtypes)
    fields = [f"{c} {types[c]}" for c in (group_col, *cols)]
    return ", ".join(fields + ["_n bigint", "g_n bigint", "path_len double", "score double"])


def _group_scorer(group_col: str, cols: tuple[str, ...], trees: int):
    """Scores one part of one group's distinct feature rows with that group's trees."""
    names = list(cols)
    z_cols = [f"{c}_z" for c in cols]

    def score(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        out = rows[[group_col, *names, "_n", "g_n"]].copy()
        if rows.empty:
            return out.assign(path_len=[], score=[])
        psi = int(rows["psi"].iloc[0])
        fidx = [names.index(f) if isinstance(f, str) else -1 for f in nodes["feature"]]
        forest = ForestArrays(nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy(), fidx,
                              nodes["split"].fillna(0.0).to_numpy(),
                              nodes["path_len"].fillna(0.0).to_numpy(), trees, depth_limit(psi))
        path_len = forest.mean_path_length(rows[z_cols].to_numpy(dtype=np.float64))
        c_psi = average_path_length(psi)
        out["path_len"] = path_len
        out["score"] = np.power(2.0, -path_len / c_psi) if c_psi > 0 else 0.5
        return out

    return score
