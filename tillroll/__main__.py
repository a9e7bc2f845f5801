"""Command line.

    python -m tillroll <tables folder> <output folder>
        Run the ingest jobs and every report over the six tables under the
        tables folder, writing each under the output folder.

    python -m tillroll report <name> <tables folder> <output folder>
        Run one report of ``tillroll.jobs`` and write it as Parquet.

The session's ``spark.checkpoint.dir`` must name a folder every executor can
reach.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from tillroll import jobs
from tillroll.refresh import refresh_reports


def report_names() -> list[str]:
    """Names of the reports that ``report`` can run."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str]) -> int:
    if len(argv) == 2:
        spark = SparkSession.builder.appName("tillroll-refresh").getOrCreate()
        refresh_reports(spark, argv[0], argv[1]).show(200, truncate=False)
        return 0
    if len(argv) == 4 and argv[0] == "report" and argv[1] in report_names():
        spark = SparkSession.builder.appName(f"tillroll-{argv[1]}").getOrCreate()
        getattr(jobs, argv[1])(spark, argv[2]).write.mode("overwrite").parquet(argv[3])
        return 0
    print(__doc__)
    print("reports:", ", ".join(report_names()))
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
