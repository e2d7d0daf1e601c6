"""Row selection on columns that are expensive to derive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, flag_col: str, cols: list[str], keep: bool = True) -> DataFrame:
    """Rows whose boolean ``flag_col`` is ``keep``, projected to ``cols``.

    A plain ``where`` on a derived column is pushed below the projections
    that derive it, with every alias inlined: a long chain such as the log
    parser then evaluates each regular expression many times and its
    generated code outgrows the JVM's method limit.  Emitting each row as a
    zero-or-one element array through a generator keeps the derivation
    computed once, inside whole-stage code generation.
    """
    record = F.struct(*[F.col(c) for c in cols])
    chosen = F.coalesce(F.col(flag_col), F.lit(not keep)) == F.lit(keep)
    return df.select(F.inline(F.when(chosen, F.array(record))))
