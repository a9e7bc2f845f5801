"""Ingest jobs: clean output plus quarantine account for every input, and
reruns give the same tables."""

import datetime as dt

import pytest
from tillroll.sources.schemas import ORDER_LINES, STORES
from tillroll.sources.tables import read_table


def test_order_lines_schema_is_declared(spark, data_dir):
    assert read_table(spark, f"{data_dir}/sf0.001", "order_lines").schema == ORDER_LINES
