"""Executors need no copy of this package: the HTML stage ships its own code."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from verdant import jobs
print("cards", jobs.explode_cards(spark, {tables!r}).count())
"""


def test_parse_runs_without_the_package_on_worker_paths(tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=str(ROOT), tables=tables)],
        cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "cards " in done.stdout
