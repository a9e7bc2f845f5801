"""The session's reliable checkpoint folder, and materializing a DataFrame in it.

A DataFrame used by several branches of one plan (a per-store table feeding a
rank's totals, offsets and join) is otherwise recomputed by each branch, down
to the shuffle of the raw order lines. ``materialize`` writes it once as
Parquet under the shared checkpoint folder and reads it back: the lineage is
cut, the branches read the written table with column pruning and filter
pushdown, and a lost executor does not replay the upstream shuffles.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# The folders that ``materialize`` wrote in the current ``intermediates`` scope.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tillroll-materialized/{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """What ``materialize`` writes within this scope, in its own thread, is removed at
    its end. Results must be written by then."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this scope a query's shuffle files are removed once it is done, not when
    the session happens to collect garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
