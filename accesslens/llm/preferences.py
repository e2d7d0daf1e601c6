"""Preference pairs of conversations, formatted for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, n_prompt_turns, prompt, chosen, rejected``.

    Both inputs have ``pair_id, turn, role, text``.  The turns that both
    conversations share from the start are rendered once as ``prompt``.  What
    follows on each side is a list of ``(text, trained)`` segments in turn order;
    only those of the assistant are trained on, the others are masked.

    Rows without pair or turn are left out.  If a turn occurs more than once, its
    least role and text count.  A null text is rendered as an empty one but is not
    equal to it.  A pair of which only one side exists has no prompt and an empty
    list on the other side; equal conversations are all prompt.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.select("pair_id", "turn", F.lit(name).alias("side"), F.expr("struct(string(role) role, string(text) text)").alias("said"))

    turns = (side(chosen, "chosen").union(side(rejected, "rejected")).where("pair_id is not null and turn is not null")
             .groupBy("pair_id", "turn").agg(*(F.min(F.when(F.col("side") == s, F.col("said"))).alias(s) for s in ("chosen", "rejected"))))
    pairs = turns.groupBy("pair_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("split"),
        F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))

    def completion(name: str) -> Column:
        after = F.filter("turns", lambda t: (t["turn"] >= F.col("split")) & t[name].isNotNull())
        return F.coalesce(F.transform(after, lambda t: F.struct(
            render_turn(t[name]["role"], t[name]["text"]).alias("text"),
            F.coalesce(t[name]["role"] == TRAINED_ROLE, F.lit(False)).alias("trained"))), F.array()).alias(name)

    shared = F.filter("turns", lambda t: F.col("split").isNull() | (t["turn"] < F.col("split")))
    return pairs.select("pair_id", F.size(shared).cast("long").alias("n_prompt_turns"),
                        F.array_join(F.transform(shared, lambda t: render_turn(t["chosen"]["role"], t["chosen"]["text"])), "").alias("prompt"),
                        completion("chosen"), completion("rejected"))
