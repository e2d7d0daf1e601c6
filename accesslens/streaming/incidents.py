"""Incidents: alerts of one client that follow each other closely."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Tasks receive these helpers by value, so Python workers need not be able to
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Longest pause within an incident, in microseconds: 30 minutes.
LONGEST_PAUSE = 30 * 60 * 1_000_000

# A client's incidents, in order of time, as one list per value.  Times are in microseconds.
_LISTS = "first array<bigint>, last array<bigint>, alerts array<bigint>, max_score array<double>"


def merge_spans(spans: Iterable[tuple], longest_pause: int = LONGEST_PAUSE) -> list[tuple]:
    """Join ``(first, last, alerts, max_score)`` spans that overlap or lie at most ``longest_pause`` apart.

    The result does not depend on the order or on what was joined before.
    """
    out: list[tuple] = []
    for first, last, alerts, score in sorted(spans):
        if out and first - out[-1][1] <= longest_pause:
            begin, end, before, highest = out.pop()
            first, last, alerts, score = begin, max(end, last), before + alerts, max(highest, score)
        out.append((first, last, alerts, score))
    return out


def client_incidents(alerts: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """Streaming ``ip`` and the lists of all its incidents, whenever one of them changes.

    ``alerts`` has ``ip``, ``ts`` and ``score``.  The state of a client is its list of
    incidents, kept without a time limit, so that late alerts count whenever they
    arrive and may join two incidents.  Alerts of one half-hour of the clock always belong
    together; they are combined where they are read, so a busy client sends few rows.
    """
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["ts"] // longest_pause
            yield (batch.groupby([batch["ip"], slot.rename("slot")]).agg(first=("ts", "min"), last=("ts", "max"), alerts=("ts", "size"), max_score=("score", "max"))
                   .reset_index().drop(columns="slot"))

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spans = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            spans += zip(*(batch[c].tolist() for c in ("first", "last", "alerts", "max_score")))
        lists = tuple(map(list, zip(*merge_spans(spans, longest_pause))))
        state.update(lists)
        yield pd.DataFrame({"ip": [key[0]], **{c: [x] for c, x in zip(("first", "last", "alerts", "max_score"), lists)}})

    spans = (alerts.select("ip", F.unix_micros("ts").alias("ts"), "score")
             .mapInPandas(combine, "ip string, first bigint, last bigint, alerts bigint, max_score double"))
    return spans.groupBy("ip").applyInPandasWithState(update, f"ip string, {_LISTS}", _LISTS, "update", GroupStateTimeout.NoTimeout)


def incident_rows(clients: DataFrame) -> DataFrame:
    """One row per incident from the lists of :func:`client_incidents`."""
    return (clients.select("ip", F.inline(F.arrays_zip("first", "last", "alerts", "max_score")))
            .select("ip", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"), "alerts", "max_score"))
