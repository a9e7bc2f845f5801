"""The command line runs one report end to end."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import tillroll

ROOT = Path(tillroll.__file__).resolve().parent.parent


def test_report_command_writes_the_report(data_dir, scratch):
    out = f"{scratch}/top_stores"
    settings = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={scratch}/checkpoints pyspark-shell"}
    done = subprocess.run(
        [sys.executable, "-m", "tillroll", "report", "top_stores_by_transactions", f"{data_dir}/sf0.001", out],
        env=settings, cwd=ROOT, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows == 5
    assert table.column_names == ["store_key", "transaction_count"]


def test_unknown_command_prints_usage():
    done = subprocess.run([sys.executable, "-m", "tillroll", "nope"], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert done.returncode == 2 and "report" in done.stdout
