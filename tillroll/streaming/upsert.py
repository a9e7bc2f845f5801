"""Upsert of order lines into a current-lines table.

The table is Parquet, partitioned by ``order_block`` = order_number div
``block_size``. A key's block never changes (the order number is the key),
and order numbers grow with time, so a batch of recent arrivals touches few
blocks. An upsert reads only the touched blocks, merges them with the
incoming rows under the current-lines rule, and overwrites just those blocks
(dynamic partition overwrite). The merged blocks are staged in the table's
own ``_staging`` folder (hidden from readers by its leading underscore) before
the write, so the write never reads the partitions it replaces.

Replacing a block deletes it before its new files are moved in; a driver
crash between the two would lose the block. ``commit_partitions`` therefore
stages the new partitions, records them in ``<table>/_commit`` as pending
before the overwrite and marks them committed after it. Every commit (and
every upsert, before it reads the table) first re-applies a pending commit
from its staged copy, which is complete, so a crash at any point leaves a
table that the next run repairs; re-applying a finished commit changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.lines import latest_versions
from tillroll.sources.checkpoints import ensure_checkpoint_dir
from tillroll.sources.schemas import ORDER_LINES

# Orders per partition of the target. At a few lines of ~16 bytes per order,
# a million orders make blocks of tens of megabytes.
DEFAULT_BLOCK_SIZE = 1_000_000

# How a table's commit record looks.
COMMIT_RECORD = "staged string, partition_cols string, state string"

# Tasks that list the folders of a table. By default each folder is a task of its own.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 32

# Orders that are merged in one task at least: a larger block is dealt to several.
ORDERS_TOGETHER = 100_000


def order_block(block_size: int) -> F.Column:
    """The partition of a line: its order number divided by ``block_size``."""
    return F.floor(F.col("order_number") / F.lit(block_size)).cast("long")


@contextmanager
def _listed_together(spark: SparkSession) -> Iterator[None]:
    """Tables read within this scope are listed by few tasks, many folders in each."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def read_target(spark: SparkSession, path: str, blocks: Sequence[int] | None = None) -> DataFrame | None:
    """The current-lines table at ``path`` in its declared columns, or None
    if nothing was written yet. Of ``blocks``, if given, only their folders are listed."""
    folders = path if blocks is None else f"{path}/order_block={{{','.join(map(str, blocks))}}}"
    schema = T.StructType([*ORDER_LINES, T.StructField("order_block", T.LongType())])
    try:
        with _listed_together(spark):
            df = spark.read.schema(schema).option("basePath", path).parquet(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.select(*ORDER_LINES.fieldNames(), "order_block")


def _commit_records(spark: SparkSession, path: str) -> list[Row]:
    try:
        return spark.read.schema(COMMIT_RECORD).parquet(f"{path}/_commit").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _last_staged(spark: SparkSession, path: str) -> str | None:
    rows = _commit_records(spark, path)
    return rows[0].staged if rows else None


def _stage(df: DataFrame, path: str) -> str:
    """Write ``df`` to the staging slot of table ``path`` that the last commit
    record does not name. Two slots alternate, so staging takes bounded space
    and a pending commit's slot is never the one being rewritten."""
    spark = df.sparkSession
    slot_a, slot_b = f"{path}/_staging/a", f"{path}/_staging/b"
    slot = slot_b if _last_staged(spark, path) == slot_a else slot_a
    df.write.mode("overwrite").parquet(slot)
    return slot


def touched_blocks(batch: DataFrame, block_size: int) -> list[int]:
    """The blocks of the order numbers in ``batch``."""
    return sorted(r[0] for r in batch.select(order_block(block_size)).distinct().collect() if r[0] is not None)


def _overwrite_partitions(spark: SparkSession, staged: str, path: str, partition_cols: str) -> None:
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols.split(","))
        .parquet(path)
    )


def _record_commit(spark: SparkSession, path: str, staged: str, partition_cols: str, state: str) -> None:
    # Literals, not rows made in Python, which would start a worker for each record.
    values = F.lit(staged).alias("staged"), F.lit(partition_cols).alias("partition_cols"), F.lit(state).alias("state")
    spark.range(0, 1, 1, 1).select(*values).write.mode("overwrite").parquet(f"{path}/_commit")


def recover_pending_commit(spark: SparkSession, path: str) -> bool:
    """Re-apply a partition overwrite of ``path`` that was recorded but not
    marked done; return True if one was re-applied."""
    pending = [r for r in _commit_records(spark, path) if r.state == "pending"]
    for r in pending:
        _overwrite_partitions(spark, r.staged, path, r.partition_cols)
        _record_commit(spark, path, r.staged, r.partition_cols, "committed")
    return bool(pending)


def commit_partitions(
    df: DataFrame, path: str, *partition_cols: str, sort_by: Sequence[str] = (), together: bool = False
) -> None:
    """Replace the partitions of ``path`` that ``df`` holds (by
    ``partition_cols``), recoverably: ``df`` is staged, the overwrite is
    recorded as pending, done, then marked committed.

    Rows of a partition are staged together, so that files do not multiply with
    tasks: large partitions are split over several tasks, small ones share one.
    ``together`` says that they already are, which saves a shuffle."""
    spark = df.sparkSession
    recover_pending_commit(spark, path)
    cols = ",".join(partition_cols)
    dealt = df if together else df.hint("rebalance", *map(F.col, partition_cols))
    staged = _stage(dealt.sortWithinPartitions(*partition_cols, *sort_by), path)
    _record_commit(spark, path, staged, cols, "pending")
    _overwrite_partitions(spark, staged, path, cols)
    _record_commit(spark, path, staged, cols, "committed")


def upsert_latest(batch: DataFrame, path: str, block_size: int = DEFAULT_BLOCK_SIZE) -> list[int]:
    """Merge ``batch`` (rows with an order number) into the table at ``path``;
    return the blocks rewritten."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    recover_pending_commit(spark, path)
    cols = ORDER_LINES.fieldNames()
    blocks = touched_blocks(batch, block_size)
    if not blocks:
        return []
    existing = read_target(spark, path, blocks)
    merged = batch.select(*cols)
    if existing is not None:
        merged = existing.select(*cols).unionByName(merged)
    # A stretch of order numbers holds all versions of its lines and lies within a block
    # (or is one), so one shuffle serves both the merge and the write. Dealt by hash, the
    # stretches need no sample of the lines to be drawn first.
    merged = merged.withColumn("order_block", order_block(block_size))
    stretch = F.floor(F.pmod("order_number", F.lit(block_size)) / F.lit(ORDERS_TOGETHER))
    merged = merged.withColumn("__stretch", stretch).repartition("order_block", "__stretch")
    merged = latest_versions(merged, F.col("order_block"), F.col("__stretch")).drop("__stretch")
    commit_partitions(merged, path, "order_block", sort_by=["order_number", "line_item"], together=True)
    return blocks
