"""Which feature made a row stand out, read from its way through the isolation forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.isolation import node_expectations, path_credits
from accesslens.operators.forest import Detection, IsolationForestModel


def feature_credits(model: IsolationForestModel) -> tuple[float, Column]:
    """The forest's mean expected path length, and per row how much each feature shortened it.

    A node expects the mean path length of its training rows; each split credits its
    feature with what the entered child expects less.  Credits are averaged over the trees
    and sum to the expected minus the row's own path length.
    """
    arrays = model.arrays()
    forest = arrays.state() | {"expected": node_expectations(arrays, model.nodes)}
    n_features = len(model.features)

    @F.pandas_udf("array<double>")
    def credits(*series: pd.Series) -> pd.Series:
        x = np.column_stack([s.to_numpy(dtype=np.float64) for s in series])
        return pd.Series(list(path_credits(forest, x, n_features)))

    return float(forest["expected"][:, 1].mean()), credits(*[model.scaler.z_column(f) for f in model.features])


def explain_flagged(detection: Detection, rows: DataFrame) -> DataFrame:
    """The flagged ones of ``rows`` with ``path_len``, ``baseline``, a ``<feature>_credit`` each and ``top_feature``.

    Positive credits mean more unusual; the highest is named, the first feature winning
    ties.  Credits are worked out once per distinct feature row, so equal rows have equal ones.
    """
    model = detection.model
    names = model.features
    if model.cutoff is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("path_len", "baseline", *(f"{f}_credit" for f in names))]
        return rows.select("*", *nothing, F.lit(None).cast("string").alias("top_feature")).limit(0)
    baseline, credits = feature_credits(model)
    flagged = (detection.scored.weighted.where(F.col("path_len") < model.cutoff).select(*names, "path_len", F.lit(baseline).alias("baseline"), credits.alias("_credits"))
               .select(*names, "path_len", "baseline", "_credits", *(F.col("_credits")[i].alias(f"{f}_credit") for i, f in enumerate(names))))
    top = F.element_at(F.array(*map(F.lit, names)), F.array_position("_credits", F.array_max("_credits")).cast("int"))
    return rows.join(flagged.withColumn("top_feature", top).drop("_credits"), list(names))
