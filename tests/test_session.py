"""The shared folder comes from the session's checkpoint setting."""

import os
import subprocess
import sys
import tempfile

from lotwise.session import shared_folder

SCRIPT = """
from pyspark.sql import SparkSession
from lotwise.session import shared_folder
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
a, b = shared_folder(spark, "a"), shared_folder(spark, "b")
print(a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0], "lotwise-" in a)
spark.stop()
"""


def test_folder_under_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    path = shared_folder(spark, "x")
    assert path.startswith(root.rstrip("/") + "/x-")
    assert shared_folder(spark, "x") != path


def test_local_session_without_setting_gets_its_own_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty_conf = tempfile.mkdtemp(prefix="lotwise-conf-")
    env = dict(os.environ, PYTHONPATH=repo, SPARK_CONF_DIR=empty_conf)
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().splitlines()[-1] == "True True"
