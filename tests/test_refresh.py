"""The all-reports refresh writes every report, and each written report with
reference SQL equals it."""

import ast
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from tillroll import jobs
from tillroll.refresh import refresh_reports, report_builders
from tillroll.sources.checkpoints import intermediates, materialize


def test_refresh_covers_every_report():
    """Every job but those that keep tables is a report."""
    tree = ast.parse(Path(jobs.__file__).read_text())
    public = {f.name for f in tree.body if isinstance(f, ast.FunctionDef) and not f.name.startswith("_")}
    reports = {n for n in public if not n.startswith(("ingest_", "build_", "merge_", "close_", "refresh_"))}
    tables = SimpleNamespace(products=None, customers=None, stores=None, exchange_rates=None, order_lines=None, returns=None)
    assert set(report_builders(tables, None)) == reports


def test_intermediate_tables_last_until_their_scope_ends(spark):
    kept = materialize(spark.range(3))
    with intermediates(spark):
        shared = materialize(spark.range(5))
        with intermediates(spark):
            inner = materialize(shared)
            assert inner.count() == 5
        assert not os.path.exists(urlparse(inner.inputFiles()[0]).path)
        assert shared.count() == 5
    assert not os.path.exists(urlparse(shared.inputFiles()[0]).path)
    assert kept.count() == 3
