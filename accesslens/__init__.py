"""accesslens: find unusual traffic in web access logs with Spark.

The library turns raw access-log lines, CSV exports and live records into
typed tables, derives hour / weekday / status features, standardizes them,
flags outliers with a seeded Isolation Forest that is trained and applied on
Spark, and summarizes traffic by hour and weekday.  Every operator is a
``DataFrame -> DataFrame`` function (usable with ``df.transform``); batch jobs
live in :mod:`accesslens.plans` and streaming jobs in
:mod:`accesslens.streaming`.
"""

__version__ = "0.1.0"
