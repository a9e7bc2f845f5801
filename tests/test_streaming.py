"""Upserts, interval merges and streams: the result equals the current lines
whatever the batch boundaries, and reruns or restarts change nothing."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.operators.lines import current_lines
from tillroll.sources.schemas import ORDER_LINES
from tillroll.streaming.increments import merge_order_lines_increment
from tillroll.streaming.jobs import read_late_lines, stream_current_lines, stream_daily_volume, read_daily_volume
from tillroll.streaming.upsert import read_target, upsert_latest

T = dt.datetime
D = dt.date


def _rows():
    # Made-up arrival log: repeats, corrections, a tie on arrival time, a late
    # row and rows without an order number, over several order blocks.
    out = []
    for o in range(1, 40):
        day = D(2020, 1, 1) + dt.timedelta(days=o)
        arrive = T(day.year, day.month, day.day, 6)
        out.append((o, 1, day, 100 + o, o % 3, 7, 2, "EUR", arrive))
        out.append((o, 2, day, 100 + o, o % 3, 8, 1, "usd", arrive + dt.timedelta(hours=2)))
        if o % 4 == 0:
            out.append((o, 1, day, 100 + o, o % 3, 7, 5, "EUR", arrive + dt.timedelta(days=3)))
        if o % 5 == 0:
            out.append((o, 2, day, 100 + o, o % 3, 8, 1, "usd", arrive + dt.timedelta(hours=2)))
        if o % 7 == 0:
            out.append((o, 2, day, 100 + o, o % 3, 8, 9, "usd", arrive + dt.timedelta(hours=2)))
        if o % 9 == 0:
            out.append((o, 3, day, 100 + o, o % 3, 7, 4, "EUR", arrive + dt.timedelta(days=12)))
    out.append((None, 1, D(2020, 1, 2), 1, 0, 7, 3, None, T(2020, 1, 2, 9)))
    out.append((None, 1, D(2020, 1, 2), 1, 0, 7, 3, None, T(2020, 1, 2, 9)))
    return out


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_batch_independent_and_idempotent(spark, scratch):
    log = spark.createDataFrame(_rows(), ORDER_LINES)
    want = _set(current_lines(log).where(F.col("order_number").isNotNull()))
    keyed = log.where(F.col("order_number").isNotNull())
    target = f"{scratch}/target"
    cuts = [T(2020, 1, 1), T(2020, 1, 15), T(2020, 1, 20), T(2020, 3, 1)]
    for a, b in zip(cuts, cuts[1:]):
        part = keyed.where((F.col("loaded_at") >= F.lit(a.isoformat(sep=" ")).cast("timestamp_ntz"))
                           & (F.col("loaded_at") < F.lit(b.isoformat(sep=" ")).cast("timestamp_ntz")))
        upsert_latest(part, target, block_size=8)
        upsert_latest(part, target, block_size=8)
    assert _set(read_target(spark, target).drop("order_block")) == want
    # Applying everything again, in reverse order, leaves the same table.
    for a, b in reversed(list(zip(cuts, cuts[1:]))):
        upsert_latest(keyed.where(F.col("loaded_at").between(a, b)), target, block_size=8)
    assert _set(read_target(spark, target).drop("order_block")) == want


def test_interval_merge_restarts(spark, scratch):
    log = spark.createDataFrame(_rows(), ORDER_LINES)
    want = _set(current_lines(log).where(F.col("order_number").isNotNull()))
    intervals = [(T(2020, 1, 1) + dt.timedelta(days=10 * i), T(2020, 1, 1) + dt.timedelta(days=10 * (i + 1))) for i in range(6)]
    paths = (f"{scratch}/t", f"{scratch}/q", f"{scratch}/p")
    first = merge_order_lines_increment(log, intervals[:3], *paths, block_size=8)
    assert len(first) == 3
    again = merge_order_lines_increment(log, intervals, *paths, block_size=8)
    assert len(again) == 3
    assert merge_order_lines_increment(log, intervals, *paths, block_size=8) == []
    assert _set(read_target(spark, paths[0]).drop("order_block")) == want
    assert spark.read.option("recursiveFileLookup", "true").parquet(paths[1]).count() == 2


def _landing(spark, scratch, rows, pieces):
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(rows, ORDER_LINES)
    for i in range(pieces):
        df.where(F.pmod(F.hash("loaded_at"), F.lit(pieces)) == i).coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_stream_current_lines_survives_restart(spark, scratch):
    rows = _rows()
    landing = _landing(spark, scratch, rows, 4)
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    stream_current_lines(spark, landing, target, f"{scratch}/q", ckpt, block_size=8)
    first = _set(read_target(spark, target).drop("order_block"))
    # A restart from the saved progress finds nothing new and changes nothing.
    stream_current_lines(spark, landing, target, f"{scratch}/q", ckpt, block_size=8)
    assert _set(read_target(spark, target).drop("order_block")) == first
    want = _set(current_lines(spark.createDataFrame(rows, ORDER_LINES)).where(F.col("order_number").isNotNull()))
    assert first == want


def test_stream_daily_volume_counts_on_time_rows(spark, scratch):
    rows = _rows()
    landing = _landing(spark, scratch, rows, 3)
    stream_daily_volume(spark, landing, f"{scratch}/l", f"{scratch}/k", f"{scratch}/late",
                        f"{scratch}/daily", f"{scratch}/ckpt", block_size=8)
    log = spark.createDataFrame(rows, ORDER_LINES)
    late_rule = F.col("loaded_at") >= F.date_add("order_date", 7).cast("timestamp_ntz")
    on_time = current_lines(log.where(~late_rule))
    want = _set(on_time.groupBy("order_date").agg(F.count(F.lit(1)), F.coalesce(F.sum("quantity"), F.lit(0))))
    assert _set(read_daily_volume(spark, f"{scratch}/daily")) == want
    late = read_late_lines(spark, f"{scratch}/late").collect()
    assert len(late) == len({r for r in rows if r[0] and r[0] % 9 == 0 and r[2]} & {r for r in rows if r[1] == 3})
    assert all(r.delay_days >= 7 for r in late)


def test_daily_volume_follows_a_line_to_another_month(spark, scratch, monkeypatch):
    # Made-up corrections: order 1 moves from January to February, which leaves January
    # empty; order 2 moves within February.
    first = [(1, 1, D(2020, 1, 31), 1, 0, 7, 2, "EUR", T(2020, 1, 31, 6)), (2, 1, D(2020, 2, 3), 1, 0, 7, 3, "EUR", T(2020, 2, 3, 6))]
    second = [(1, 1, D(2020, 2, 1), 1, 0, 7, 4, "EUR", T(2020, 2, 2, 6)), (2, 1, D(2020, 2, 4), 1, 0, 7, 5, "EUR", T(2020, 2, 4, 6))]
    landing = f"{scratch}/landing"
    paths = [landing, *(f"{scratch}/{name}" for name in ("l", "k", "late", "daily", "ckpt"))]
    spark.createDataFrame(first, ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
    stream_daily_volume(spark, *paths, block_size=8)
    assert _set(read_daily_volume(spark, paths[4])) == [(D(2020, 1, 31), 1, 2), (D(2020, 2, 3), 1, 3)]

    # The second batch stops after its lines are merged and before its months are
    # recomputed; the restarted query replays it.
    spark.createDataFrame(second, ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as broken:
        broken.setattr("tillroll.streaming.jobs._on_time_lines", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            stream_daily_volume(spark, *paths, block_size=8)
    assert {r.order_date for r in read_target(spark, paths[1]).collect()} == {D(2020, 2, 1), D(2020, 2, 4)}
    stream_daily_volume(spark, *paths, block_size=8)
    assert _set(read_daily_volume(spark, paths[4])) == [(D(2020, 2, 1), 1, 4), (D(2020, 2, 4), 1, 5)]


def test_files_do_not_multiply_with_tasks(spark, scratch):
    from tillroll.streaming import upsert as up

    rows = spark.range(0, 400, 1, 8).withColumn("part", F.col("id") % 5)
    up.commit_partitions(rows, f"{scratch}/table", "part")
    written = spark.read.parquet(f"{scratch}/table")
    assert written.count() == 400 and len(written.inputFiles()) == 5


def test_upsert_shuffles_once_and_lists_touched_blocks(spark, scratch, monkeypatch):
    from tillroll.streaming import upsert as up

    keyed = spark.createDataFrame(_rows(), ORDER_LINES).where(F.col("order_number").isNotNull())
    target = f"{scratch}/target"
    upsert_latest(keyed, target, block_size=8)
    assert {r[0] for r in read_target(spark, target, [1, 3, 99]).select("order_block").distinct().collect()} == {1, 3}
    assert read_target(spark, target, [99]) is None

    plans, stage = [], up._stage

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, path)

    monkeypatch.setattr(up, "_stage", noted)
    assert upsert_latest(keyed.where("order_number < 8"), target, block_size=8) == [0]
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_pending_commit_is_reapplied_after_a_crash(spark, scratch):
    from tillroll.streaming import upsert as up

    log = spark.createDataFrame(_rows(), ORDER_LINES).where(F.col("order_number").isNotNull())
    target = f"{scratch}/target"
    early = log.where(F.col("loaded_at") < F.lit("2020-01-20 00:00:00").cast("timestamp_ntz"))
    up.upsert_latest(early, target, block_size=8)
    before = _set(read_target(spark, target))
    # A crash right after the pending record: the staged blocks hold the full
    # merge, but the table was not overwritten yet.
    want = current_lines(log).withColumn("order_block", up.order_block(8))
    staged = up._stage(want, target)
    up._record_commit(spark, target, staged, "order_block", "pending")
    assert _set(read_target(spark, target)) == before
    assert up.recover_pending_commit(spark, target)
    assert _set(read_target(spark, target)) == _set(want)
    assert not up.recover_pending_commit(spark, target)


def test_an_upsert_deals_stretches_of_orders_without_a_sample(spark, scratch, monkeypatch):
    from tillroll.streaming import upsert as up

    log = spark.createDataFrame(_rows(), ORDER_LINES).where(F.col("order_number").isNotNull())
    plans, stage = [], up._stage
    monkeypatch.setattr(up, "_stage", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df, path))
    monkeypatch.setattr(up, "ORDERS_TOGETHER", 3, raising=False)
    up.upsert_latest(log, f"{scratch}/target", block_size=8)
    assert plans and "rangepartitioning" not in plans[0]
    assert _set(read_target(spark, f"{scratch}/target").drop("order_block")) == _set(current_lines(log))


def test_daily_volume_reads_only_touched_blocks(spark, scratch, monkeypatch):
    from tillroll.streaming import jobs

    asked, read = [], jobs.read_target
    monkeypatch.setattr(jobs, "read_target", lambda spark, path, blocks=None: asked.append(blocks) or read(spark, path, blocks))
    landing = _landing(spark, scratch, _rows(), 1)
    stream_daily_volume(spark, landing, *(f"{scratch}/{name}" for name in ("l", "k", "late", "daily", "ckpt")), block_size=8)
    assert asked and None not in asked


def test_hourly_partial_rows_are_written_once(spark, scratch):
    from tillroll.streaming.jobs import read_hourly_arrivals, stream_hourly_arrivals

    rows = _rows()
    stream_hourly_arrivals(spark, _landing(spark, scratch, rows, 2), f"{scratch}/partials", f"{scratch}/hourly", f"{scratch}/ckpt")
    assert sum(r.row_count for r in read_hourly_arrivals(spark, f"{scratch}/hourly").collect()) == len(rows)
    assert sorted(p.name for p in Path(scratch, "partials").iterdir()) == ["batch_id=0", "batch_id=1"]


def test_folders_of_blocks_are_listed_by_few_tasks(spark, scratch):
    keyed = spark.createDataFrame(_rows(), ORDER_LINES).where(F.col("order_number").isNotNull())
    target = f"{scratch}/target"
    blocks = upsert_latest(keyed, target, block_size=1)
    spark.sparkContext.setJobGroup("listing", "folders of blocks")
    assert read_target(spark, target, blocks) is not None
    spark.sparkContext.setJobGroup("", "")
    jobs = spark.sparkContext.statusTracker()
    stages = [stage for job in jobs.getJobIdsForGroup("listing") for stage in jobs.getJobInfo(job).stageIds]
    tasks = [jobs.getStageInfo(stage).numTasks for stage in stages]
    assert len(blocks) == 39 and tasks and max(tasks) <= 32
