"""Connected components of a link table.

Links are first contracted where they lie: a task reads up to ``CHUNK`` of them at a
time, solves these in memory and returns a star for each component it finds. If all
links fit one chunk, that is the answer. Otherwise alternating star contractions join
the stars of different tasks: each round re-links the neighbours of every node to the
smallest one, first the larger neighbours, then the smaller ones, until nothing
changes. The number of rounds grows with the logarithm of a component's size; the
links of a round are written to the checkpoint folder, so that lineage stays short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.checkpoints import materialize

CHUNK = 1_000_000


def solve(links: pa.Table) -> pa.Table:
    """For each node of ``links`` (columns a and b) but the smallest of its component:
    the node and that smallest one, again as a and b."""
    ends = pa.chunked_array([*links["a"].chunks, *links["b"].chunks]).combine_chunks().dictionary_encode()
    order = pc.sort_indices(ends.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    left, right = np.split(rank[ends.indices.to_numpy()], 2)
    label = np.arange(len(order))
    while (label[left] != label[right]).any():
        np.minimum.at(label, np.maximum(label[left], label[right]), np.minimum(label[left], label[right]))
        while (label[label] != label).any():
            label = label[label]
    nodes = ends.dictionary.take(pa.array(order))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": nodes.take(pa.array(moved)), "b": nodes.take(pa.array(label[moved]))})


def _solve_chunks(chunk: int):
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= chunk:
                yield from solve(pa.Table.from_batches(held)).to_batches()
                held = []
        if held:
            yield from solve(pa.Table.from_batches(held)).to_batches()

    return contract


def _relink(neighbours: DataFrame, keep: str) -> DataFrame:
    lowest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = neighbours.join(lowest, "a")
    return joined.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``links`` has two columns of node ids of any ordered type.

    Returns ``node`` and ``component``, its component's smallest node, for every
    node with a link to a smaller one of its component. Links from a node to itself,
    repeated links and NULL ends are ignored.
    """
    a, b = links.columns
    kept = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    kept = materialize(kept)
    parts = -(-kept.count() // chunk)
    kind = kept.schema["a"].dataType.simpleString()
    stars = materialize(kept.repartition(max(parts, 1)).mapInArrow(_solve_chunks(2 * chunk), f"a {kind}, b {kind}"))
    before = None
    while parts > 1:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _relink(both, "b > a").where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        stars = materialize(smaller.select("l.a", "l.b").where("a <> b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
