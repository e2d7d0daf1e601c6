"""Request templates: requests that differ only in varying parts, such as product numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.plans.workspace import stored

#: A request is cut at each of these marks, which always stay.
_PART = r"^[^ /?&=]*"
_PARTS_WITH_MARKS = r"^(?:[^ /?&=]*+[ /?&=]){%d}"
_MOST_PARTS_AT_ONCE = 64
MOST_TEXTS = 30
VARYING = "*"
#: Joins planned together before the rows are written once.
_JOINS_PER_PLAN = 16


def _moved_on(rows: DataFrame, parts: int) -> DataFrame:
    """``rows(start, rest, ...)`` with the next ``parts`` parts of ``rest`` and the marks behind them moved to ``start``.

    A row with fewer marks left stays where it is.
    """
    while parts > 0:
        taken = F.regexp_extract("rest", _PARTS_WITH_MARKS % min(parts, _MOST_PARTS_AT_ONCE), 0)
        rows = (rows.withColumn("taken", taken)
                .withColumns({"start": F.concat("start", "taken"), "rest": F.expr("substring(rest, length(taken) + 1)")}).drop("taken"))
        parts -= _MOST_PARTS_AT_ONCE
    return rows


def _replaced(rows: DataFrame) -> DataFrame:
    """``rows(start, rest, varies, ...)`` with ``*`` for the next part where ``varies`` is true."""
    behind = F.substring("rest", F.length(F.regexp_extract("rest", _PART, 0)) + 1, F.length("rest"))
    return rows.withColumns({"start": F.when(F.col("varies"), F.concat("start", F.lit(VARYING))).otherwise(F.col("start")),
                             "rest": F.when(F.col("varies"), behind).otherwise(F.col("rest"))}).drop("varies")


def varying_parts(requests: DataFrame, most_texts: int = MOST_TEXTS) -> list[tuple[int, DataFrame]]:
    """Where parts become ``*``: the number of parts before them and the template up to there (``start, varies``).

    All requests take one part per round, and those that differ only in parts already
    replaced go on as one.  A request leaves as soon as at most ``most_texts`` share its
    template so far, since then none of its later parts can vary, so the rounds end after
    the few parts that many requests have in common.
    """
    found, place = [], 0
    ways = requests.select(F.lit("").alias("start"), F.col("request").alias("rest")).distinct()
    while True:
        ways = stored(ways, "request-ways")
        texts = ways.groupBy("start", F.regexp_extract("rest", _PART, 0).alias("part")).agg(F.count(F.lit(1)).alias("n"))
        # Written, so that Spark knows how small it is and joins it without moving the rows.
        busy = stored(texts.groupBy("start").agg(F.sum("n").alias("n"), (F.count(F.lit(1)) > most_texts).alias("varies"))
                      .where(F.col("n") > most_texts).select("start", "varies"), "busy-templates")
        starts, varying = busy.agg(F.count(F.lit(1)), F.count_if("varies")).first()
        if not starts:
            return found
        if varying:
            found.append((place, busy.where("varies")))
        going = _replaced(ways.join(busy, "start")).where(F.col("rest").rlike("[ /?&=]"))
        ways = _moved_on(going, 1).distinct()
        place += 1


def with_templates(rows: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``rows``, which have a ``request``, with its ``template``.

    From left to right a part becomes ``*`` when the requests whose templates are equal up
    to there have more than ``most_texts`` different texts as their next part.
    """
    named, at = rows.withColumns({"start": F.lit(""), "rest": F.col("request")}), 0
    for i, (place, starts) in enumerate(varying_parts(rows, most_texts), 1):
        named = _replaced(_moved_on(named, place - at).join(starts, "start", "left"))
        at = place
        if i % _JOINS_PER_PLAN == 0:
            named = stored(named, "request-steps")
    return named.select(*rows.columns, F.concat("start", "rest").alias("template"))


def template_of_requests(requests: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``(request, template)`` for every different text in ``requests(request)``."""
    return with_templates(stored(requests.select("request").distinct(), "requests"), most_texts)


def request_templates(parsed: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``template, lines, requests``: rows and different request texts behind each template."""
    counts = stored(parsed.groupBy("request").agg(F.count(F.lit(1)).alias("lines")), "request-counts")
    return with_templates(counts, most_texts).groupBy("template").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("requests"))
