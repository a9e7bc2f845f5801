"""Loading the retail tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The schema is given, never inferred, so a file with an unexpected column
    type fails at read time instead of silently changing results, and column
    pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The six raw tables, lazily defined."""

    order_lines: DataFrame
    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    exchange_rates: DataFrame
    returns: DataFrame


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Define all six raw tables under ``root`` (nothing is read yet)."""
    return Tables(**{name: read_table(spark, root, name) for name in SCHEMAS})
