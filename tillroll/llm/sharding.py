"""A uniform shuffle of a table into shards of exactly equal size.

Rows lie in source partitions. For every partition, the number of its rows that
go to each shard is drawn from the multivariate hypergeometric distribution of
the places still free, which is exactly how a shuffle of all rows would spread
them. The rows of a partition are permuted and dealt by these counts, exchanged,
and permuted again inside their shard. No task ever holds a whole shard: the
second permutation orders rows by a random key, in ranges of that key.

All randomness hashes a row's content with the seed, so a recomputed task makes
the same choices as the lost one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import lists
from tillroll.sources.checkpoints import materialize

PARTITION_ROWS = 16_384
MAX_PARTITIONS = 1 << 16


def _log_factorial_ratio(a: int, b: int) -> float:
    """ln(a! / b!), also where both are far beyond the precision of their own logarithms."""
    if min(a, b) < 30:
        return math.lgamma(a + 1) - math.lgamma(b + 1)
    return (a + 0.5) * math.log1p((a - b) / b) + (a - b) * (math.log(b) - 1) + (1 / a - 1 / b) / 12 - (a**-3 - b**-3) / 360


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without return are good, for any number of items.

    By rejection from a ratio of uniforms around the mean; a value is accepted with its
    probability relative to the likeliest one."""
    least, most = max(0, draws - bad), min(good, draws)
    if least == most:
        return least
    total = good + bad
    mean = draws * (good / total)
    variance = mean * (bad / total) * ((total - draws) / (total - 1))
    mode = min(max((draws + 1) * (good + 1) // (total + 2), least), most)
    width = 2 * math.sqrt(2 / math.e) * math.sqrt(variance + 0.5) + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u, v = 1 - random.random(), random.random()
        x = math.floor(mean + 0.5 + width * (v - 0.5) / u)
        if least <= x <= most:
            log = _log_factorial_ratio(mode, x) + _log_factorial_ratio(good - mode, good - x)
            log += _log_factorial_ratio(draws - mode, draws - x) + _log_factorial_ratio(bad - draws + mode, bad - draws + x)
            if 2 * math.log(u) <= log:
                return x


def communication_matrix(sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard. Row sums are ``sizes``; column
    sums differ by at most one."""
    random = np.random.default_rng(seed)
    total = int(sizes.sum())
    free = [(total + shards - 1 - place) // shards for place in range(shards)]
    matrix = np.zeros((len(sizes), shards), np.int64)
    for row, size in enumerate(sizes.tolist()):
        left, places = size, sum(free)
        for shard in range(shards):
            places -= free[shard]
            matrix[row, shard] = taken = hypergeometric(random, free[shard], places, left)
            left -= taken
            free[shard] -= taken
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0).

    Every assignment of different rows to places is equally likely. Shard sizes differ
    by at most one row; slots have no gaps. Equal rows take separate places, which
    often lie side by side: they hash alike, and so share a partition. NULLs
    are hashed like values. An empty table stays empty; a column that is already
    named ``shard`` or ``slot`` is replaced.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*columns)
    count = rows.count()
    partitions = min(MAX_PARTITIONS, max(1, -(-count // PARTITION_ROWS)))
    keyed = rows.withColumns(
        {
            "__partition": F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(partitions)),
            "__first": F.xxhash64(F.lit(seed + 1), *columns),
            "__second": F.xxhash64(F.lit(seed + 2), *columns),
        }
    )
    sizes = np.zeros(partitions, np.int64)
    for part, size in keyed.groupBy("__partition").count().collect():  # at most MAX_PARTITIONS rows
        sizes[part] = size
    bounds = np.cumsum(communication_matrix(sizes, shards, seed), axis=1)
    matrix = spark.createDataFrame(
        pa.table({"__partition": np.arange(partitions), "__bounds": lists(pa.array(bounds.ravel()), np.full(partitions, shards))})
    )
    local = Window.partitionBy("__partition").orderBy("__first", "__second")
    dealt = (
        keyed.withColumn("__rank", F.row_number().over(local))
        .join(matrix, "__partition")
        .withColumn("shard", F.expr("size(filter(__bounds, b -> b < __rank))"))
        .withColumn("__range", F.floor(F.shiftrightunsigned("__second", 32) * F.lit(partitions) / F.lit(2**32)))
        .drop("__partition", "__bounds", "__rank", "__first")
    )
    dealt = materialize(dealt)
    in_shard = Window.partitionBy("shard").orderBy("__range")
    ranges = dealt.groupBy("shard", "__range").agg(F.count("*").alias("__size"))
    ranges = ranges.withColumn("__before", F.sum("__size").over(in_shard) - F.col("__size"))
    in_range = Window.partitionBy("shard", "__range").orderBy("__second")
    return (
        dealt.withColumn("__place", F.row_number().over(in_range))
        .join(ranges.select("shard", "__range", "__before"), ["shard", "__range"])
        .select(*columns, "shard", (F.col("__before") + F.col("__place") - 1).cast("long").alias("slot"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled rows as one folder per shard, whose files hold ranges of slots in order."""
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
