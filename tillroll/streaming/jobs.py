"""Structured Streaming jobs over a folder of order line files.

New Parquet files in the source folder are read as a stream with the declared
schema, a bounded number of files per micro-batch. Each micro-batch is handled
in ``foreachBatch``: every write is keyed by the batch id or by the table
blocks it replaces, so a batch that Spark replays after a failure (same id,
same rows) rewrites the same outputs. The checkpoint location holds the
progress, so a stopped query resumes exactly where it committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.orders import order_summary
from tillroll.sources.checkpoints import ensure_checkpoint_dir
from tillroll.sources.ingest import write_table
from tillroll.sources.schemas import ORDER_LINES
from tillroll.streaming.upsert import (
    DEFAULT_BLOCK_SIZE,
    commit_partitions,
    order_block,
    read_target,
    upsert_latest,
)

# Lateness rule: a row is late if it arrives at or after midnight starting
# the seventh day after its order day.
LATE_AFTER_DAYS = 7


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """True for rows whose ``loaded_at`` is at or after midnight of order_date + days."""
    deadline = F.date_add(F.col("order_date"), days).cast("timestamp_ntz")
    return F.col("loaded_at") >= deadline


def arrival_hour() -> F.Column:
    """``loaded_at`` truncated to its hour, built from the wall-clock fields so
    that no session time zone (or daylight-saving gap) can move it."""
    t = F.col("loaded_at")
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def _read_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(ORDER_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without data files
            raise
        return None


def stream_current_lines(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    files_per_batch: int = 1,
) -> None:
    """Keep ``target`` equal to the current lines with an order number of
    everything that has arrived; rows without one go to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(F.col("order_number").isNull()), quarantine, batch_id)
        upsert_latest(batch.where(F.col("order_number").isNotNull()), target, block_size)

    _run(_read_stream(spark, source, files_per_batch), handle, checkpoint)


def stream_order_totals(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    lines_target: str,
    totals_target: str,
    checkpoint: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    files_per_batch: int = 1,
) -> None:
    """Maintain per-order totals (as ``order_summary``): after each batch,
    the blocks of orders it touched are recomputed from all lines seen so far
    and overwritten in ``totals_target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = upsert_latest(batch.where(F.col("order_number").isNotNull()), lines_target, block_size)
        if not blocks:
            return
        lines = read_target(spark, lines_target, blocks)
        totals = order_summary(lines.drop("order_block"), products).withColumn(
            "order_block", order_block(block_size)
        )
        commit_partitions(totals, totals_target, "order_block")

    _run(_read_stream(spark, source, files_per_batch), handle, checkpoint)


def _day_sums(lines: DataFrame, *groups: str) -> DataFrame:
    """Lines and units per day, and per value of ``groups``."""
    return lines.groupBy(*groups, "order_date").agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"))


def _on_time_lines(spark: SparkSession, lines_target: str, blocks: list[int]) -> DataFrame:
    """The current on-time lines of ``blocks``."""
    return read_target(spark, lines_target, blocks)


def _daily_volume(sums: DataFrame | None, loose: DataFrame | None, batch_id: int) -> DataFrame | None:
    """Figures of every day in the months that batch ``batch_id`` touched.

    ``sums`` holds day sums per block, as of each batch that rewrote the block: the last
    ones count, and the earlier ones tell which days the block has lost. ``loose`` holds
    the rows without an order number, which count once per distinct row."""
    month = F.trunc("order_date", "month").alias("order_month")
    new = F.col("batch_id") == batch_id
    days, touched = [], []
    if sums is not None:
        last = sums.groupBy("order_block").agg(F.max("batch_id").alias("last_batch"))
        sums = sums.join(last, "order_block")
        touched.append(sums.where(F.col("last_batch") == batch_id).select(month))
        days.append(sums.where("batch_id = last_batch").select(month, "order_date", "line_count", "units"))
    if loose is not None:
        touched.append(loose.where(new).select("order_month"))
    if not touched:
        return None
    months = [r[0] for r in reduce(DataFrame.unionByName, touched).distinct().collect() if r[0] is not None]
    if not months:
        return None
    if loose is not None:
        rows = loose.where(F.col("order_month").isin(months)).select(*ORDER_LINES.fieldNames()).distinct()
        days.append(_day_sums(rows).select(month, "order_date", "line_count", "units"))
    daily = reduce(DataFrame.unionByName, days).groupBy("order_month", "order_date").agg(
        F.sum("line_count").alias("line_count"), F.coalesce(F.sum("units"), F.lit(0)).alias("daily_volume")
    )
    touched = daily.sparkSession.createDataFrame([(m,) for m in months], "order_month date")
    return touched.join(daily, "order_month", "left")


def stream_daily_volume(
    spark: SparkSession,
    source: str,
    lines_target: str,
    keyless: str,
    late: str,
    daily_target: str,
    checkpoint: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    files_per_batch: int = 1,
) -> None:
    """Daily line count and volume over rows that arrived on time.

    Late rows go to the ``late`` side output and are never counted. On-time
    rows are merged into their own current-lines table (rows without an order
    number are kept once per distinct row in ``keyless``, partitioned by order
    month). Each batch sums the blocks that it rewrote by day; from these sums,
    not from the lines of other blocks, the months it touched are recomputed,
    those of replaced versions included, and overwritten in ``daily_target``.
    A month left without lines holds one row without a date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("__late", is_late())
        _write_batch(tagged.where("__late").drop("__late"), late, batch_id)
        on_time = tagged.where(~F.col("__late")).drop("__late")
        (
            on_time.where(F.col("order_number").isNull())
            .distinct()
            .withColumn("order_month", F.trunc("order_date", "month"))
            .write.mode("overwrite")
            .partitionBy("order_month")
            .parquet(f"{keyless}/batch_id={batch_id}")
        )
        blocks = upsert_latest(on_time.where(F.col("order_number").isNotNull()), lines_target, block_size)
        sums = f"{daily_target}/_block_sums"
        if blocks:
            _write_batch(_day_sums(_on_time_lines(spark, lines_target, blocks), "order_block"), sums, batch_id)
        daily = _daily_volume(_read_optional(spark, sums), _read_optional(spark, keyless), batch_id)
        if daily is not None:
            commit_partitions(daily, daily_target, "order_month")

    _run(_read_stream(spark, source, files_per_batch), handle, checkpoint)


def read_daily_volume(spark: SparkSession, daily_target: str) -> DataFrame:
    """The daily volume table: order_date, line_count, daily_volume."""
    days = spark.read.parquet(daily_target).where(F.col("order_date").isNotNull())
    return days.select("order_date", "line_count", "daily_volume")


def read_late_lines(spark: SparkSession, late: str) -> DataFrame:
    """Distinct late rows with the whole days from order day to arrival day."""
    rows = spark.read.parquet(late).select(*ORDER_LINES.fieldNames()).distinct()
    return rows.withColumn(
        "delay_days", F.datediff(F.to_date("loaded_at"), F.col("order_date")).cast("int")
    )


def stream_hourly_arrivals(
    spark: SparkSession,
    source: str,
    partials: str,
    hourly_target: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Hourly arrival counts by ``loaded_at``: rows, distinct orders and late
    rows per hour, every raw row counted.

    Each batch writes its rows aggregated per (hour, order number) under its
    batch id and arrival month; then the hours of the months it touched are
    recomputed from those partial rows. Distinct orders stay exact across
    batch boundaries because the partial rows keep the order numbers."""

    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (
            batch.withColumn("window_start", arrival_hour())
            .groupBy("window_start", "order_number")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_late()).alias("late"))
            .withColumn("arrival_month", F.trunc(F.to_date("window_start"), "month"))
        )
        write_table(part, f"{partials}/batch_id={batch_id}", ["arrival_month"])
        stored = _read_optional(spark, partials)
        if stored is None:
            return
        months = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("arrival_month").distinct().collect()]
        if not months:
            return
        hourly = (
            stored.where(F.col("arrival_month").isin(months))
            .groupBy("arrival_month", "window_start")
            .agg(
                F.sum("rows").cast("long").alias("row_count"),
                F.count_distinct("order_number").alias("distinct_orders"),
                F.sum("late").cast("long").alias("late_rows"),
            )
        )
        commit_partitions(hourly, hourly_target, "arrival_month")

    _run(_read_stream(spark, source, files_per_batch), handle, checkpoint)


def read_hourly_arrivals(spark: SparkSession, hourly_target: str) -> DataFrame:
    """The hourly arrivals table: window_start, row_count, distinct_orders, late_rows."""
    return spark.read.parquet(hourly_target).select("window_start", "row_count", "distinct_orders", "late_rows")
