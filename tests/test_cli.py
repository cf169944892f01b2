"""The command-line application over topic folders built from the tables."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from lotwise.plans import vehicles as V
from lotwise.plans.streams import publish_inputs
from lotwise.session import shared_folder
from lotwise.sources.tables import read_table
from tests.oracle import spark_rows


def test_command_line_run_once(spark, small):
    root = shared_folder(spark, "cli-test")
    topics = f"{root}/topics"
    cap = publish_inputs(spark, small, topics, f"{root}/state")
    cap.run()
    read_table(spark, small, "sensor_feed").write.parquet(f"{root}/messages")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "lotwise.streaming", "--tables", small, "--topics", topics,
           "--checkpoints", f"{root}/ck", "--output", f"{root}/tables", "--messages", f"{root}/messages",
           "--keep-rejects", "--once"]
    submit = "--master local[4] --conf spark.sql.shuffle.partitions=4 --conf spark.ui.enabled=false pyspark-shell"
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_SUBMIT_ARGS=submit)
    done = subprocess.run(cmd, cwd=repo, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    alerts = spark.read.parquet(f"{topics}/tracked_vehicles").select(
        F.col("key").cast("string").cast("long").alias("id"))
    expected = V.tracked_vehicle_alerts(spark, small).select("activity_log_id")
    assert sorted(r[0] for r in spark_rows(alerts)) == sorted(r[0] for r in spark_rows(expected))
