"""One access log from several sources that report the same requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("ip", "ts", "ts_local", "request", "status")


def merge_sources(sources: dict[str, DataFrame], cols: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """One row per distinct ``cols`` over all sources, with a column per source that counts its records.

    Two nulls are equal; texts are compared exactly.  Every record is counted once, so
    each count column sums to the rows of its source.
    """
    def marked(name: str) -> DataFrame:
        return sources[name].select(*cols, *(F.lit(int(s == name)).cast("long").alias(s) for s in sources))

    together = reduce(DataFrame.unionByName, map(marked, sources))
    return together.groupBy(*cols).agg(*(F.sum(s).alias(s) for s in sources))
