"""Python workers must be able to run the forest's tasks without this package
being importable on their side (as on a cluster where only the driver has it)."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
from accesslens.operators import forest
rows = [(i, "10.0.0.1", 9 + i % 8, i % 5, 200 if i % 97 else 500, i % 2) for i in range(600)]
df = spark.createDataFrame(rows, "line_id bigint, ip string, hour int, day_of_week int, status bigint, g int")
det = forest.run_detector(df)
assert det.labelled.count() == 600
assert forest.run_grouped_detector(df, "g").count() == 600
print("WORKERS-OK")
spark.stop()
"""


def test_tasks_run_where_the_package_is_not_installed():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    cwd = tempfile.mkdtemp(prefix="accesslens-worker-test-")
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "WORKERS-OK" in done.stdout, done.stderr[-3000:]
