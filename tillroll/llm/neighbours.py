"""Nearest neighbours with learned partitions.

On a sample, a graph links each vector to its nearest ones. The graph is cut into
equal halves again and again, each time along its slowest direction, so that
neighbours stay together and partitions have the same size. A small network then
learns to tell a vector's partition from the vector alone. It puts every row into
its most probable partition and sends every query to its several most probable
ones, where exact cosines rank the rows.

Only the model is learnt from the sample, of at most ``SAMPLE`` rows; every row is
indexed. How many partitions a query visits is chosen on the sample, for a recall
of ``RECALL``. Rows and queries of a partition are compared in blocks of bounded
size, so a partition that holds much of the table is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import lists
from tillroll.sources.checkpoints import materialize

SAMPLE = 16_000
LINKS = 10
PARTITION_ROWS = 1_500
MAX_PARTITIONS = 256
HIDDEN = 128
EPOCHS = 15
RECALL = 0.98
ROW_BLOCK = 4_096
QUERY_BLOCK = 16_384


class Router(NamedTuple):
    """A network with one hidden layer: probabilities of the partitions of unit vectors."""

    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray

    def logits(self, unit: np.ndarray) -> np.ndarray:
        return np.maximum(unit @ self.first + self.first_bias, 0) @ self.second + self.second_bias


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _graph(unit: np.ndarray, links: int) -> np.ndarray:
    """Each row's ``links`` nearest other rows by cosine."""
    out = np.empty((len(unit), links), np.int64)
    for start in range(0, len(unit), 1024):
        cosine = unit[start : start + 1024] @ unit.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -2
        out[start : start + 1024] = np.argpartition(-cosine, links - 1, axis=1)[:, :links]
    return out


def balanced_partition(graph: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) groups of equal size.

    A random value per node is smoothed over the links until only its slowest
    variation is left; the median of that cuts few links."""
    group = np.zeros(len(graph), np.int64)
    for level in range(parts.bit_length() - 1):
        value = random.normal(size=len(graph))
        inside = group[graph] == group[:, None]
        links = np.maximum(inside.sum(axis=1), 1)
        size = np.bincount(group)
        for _ in range(60):
            value = value + (value[graph] * inside).sum(axis=1) / links
            value -= (np.bincount(group, value) / size)[group]
            value /= np.sqrt(np.bincount(group, value**2) / size + 1e-30)[group]
        order = np.lexsort((value, group))
        place = np.empty(len(graph), np.int64)
        place[order] = np.arange(len(graph))
        start = np.cumsum(size) - size
        group = 2 * group + (2 * (place - start[group]) >= size[group])
    return group


def train_router(unit: np.ndarray, target: np.ndarray, random: np.random.Generator) -> Router:
    """Fit the network to each vector's share of neighbours in each partition, by Adam."""
    parts = target.shape[1]
    model = Router(
        random.normal(0, np.sqrt(2 / unit.shape[1]), (unit.shape[1], HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        random.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)).astype(np.float32), np.zeros(parts, np.float32),
    )
    unit = unit * np.float32(np.sqrt(unit.shape[1]))
    moments, steps = [(np.zeros_like(p), np.zeros_like(p)) for p in model], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(unit))
        for at in range(0, len(order), 128):
            x, y = unit[order[at : at + 128]], target[order[at : at + 128]]
            hidden = np.maximum(x @ model.first + model.first_bias, 0)
            error = hidden @ model.second + model.second_bias
            error = np.exp(error - error.max(axis=1, keepdims=True))
            error = (error / error.sum(axis=1, keepdims=True) - y) / len(x)
            back = (error @ model.second.T) * (hidden > 0)
            steps += 1
            for p, g, (m, v) in zip(model, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (2e-3 * m / (1 - 0.9**steps) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)).astype(np.float32)
    return model._replace(first=model.first * np.float32(np.sqrt(unit.shape[1])))


def fit_router(sample: np.ndarray, parts: int, seed: int = 1) -> tuple[Router, int]:
    """The router and how many partitions a query has to visit."""
    random = np.random.default_rng(seed)
    unit = _unit(sample)
    links = min(LINKS, len(unit) - 1)
    if parts == 1 or links < 1:
        zeros = np.zeros
        return Router(zeros((unit.shape[1], 1), np.float32), zeros(1, np.float32), zeros((1, 1), np.float32), zeros(1, np.float32)), 1
    graph = _graph(unit, links)
    group = balanced_partition(graph, parts, random)
    near = np.concatenate([group[:, None], group[graph]], axis=1)
    target = np.zeros((len(unit), parts), np.float32)
    np.add.at(target, (np.arange(len(unit))[:, None], near), np.float32(1 / near.shape[1]))
    router = train_router(unit, target, random)
    logits = router.logits(unit)
    home = logits.argmax(axis=1)
    rank = np.argsort(np.argsort(-logits, axis=1), axis=1)
    visits = np.take_along_axis(rank, home[graph], axis=1) + 1
    return router, int(min(parts, np.quantile(visits, RECALL) + 1))


def _nearest(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, id, cosine) of each query's ``k`` best rows, ties to smaller ids.

    Products of whole blocks find the candidates; their cosines are then computed
    one by one, so equal vectors get equal scores."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    # Of equal vectors, the first k + 1 ids are enough: one may be the query itself.
    _, same = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}").ravel(), return_inverse=True)
    by_value = np.lexsort((ids, same))
    starts = np.flatnonzero(np.diff(same[by_value], prepend=-1))
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    keep = np.sort(by_value[place <= k])
    rows, ids = rows[keep].astype(np.float64), ids[keep]
    length = np.sqrt((rows * rows).sum(axis=1))
    for start in range(0, len(queries), 512):
        part = queries[start : start + 512].astype(np.float64)
        size = np.sqrt((part * part).sum(axis=1))
        cosine = part @ rows.T / size[:, None] / length
        cosine[own[start : start + 512, None] == ids] = -2
        last = max(0, len(ids) - k)
        bound = np.partition(cosine, last, axis=1)[:, last] - 1e-9
        at, candidate = np.nonzero((cosine >= bound[:, None]) & (cosine > -1.5))
        score = (part[at] * rows[candidate]).sum(axis=1) / (size[at] * length[candidate])
        best = np.lexsort((ids[candidate], -score, at))
        at, candidate, score = at[best], candidate[best], score[best]
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        rank = np.arange(len(at)) - np.repeat(firsts, np.diff(np.append(firsts, len(at))))
        for i in np.flatnonzero(rank < k):
            yield start + int(at[i]), int(ids[candidate[i]]), float(score[i])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, by cosine.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties to the
    smaller id; all rows if there are fewer than ``k``. A row is never its own
    neighbour; a row that repeats the query's id is left out too. Vectors that are
    NULL, empty, zero, or hold NULL or non-finite components take no part, nor do
    rows without an id. Repeated query rows are answered once. All vectors must
    have one length. Other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        x = F.col(vector).cast("array<double>")
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))) & F.exists(x, lambda v: v != 0)
        return table.where(F.col(vec_id).isNotNull() & F.coalesce(good, F.lit(False))).select(F.col(vec_id).cast("long").alias("id"), x.alias("x"))

    rows, asked = usable(vectors), usable(queries).distinct()
    count = rows.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.sort(F.xxhash64("id"), "id").limit(SAMPLE).select("x").toArrow()["x"].combine_chunks()
    parts = 1
    while parts < MAX_PARTITIONS and parts * 2 * PARTITION_ROWS <= count and parts * 64 <= len(sample):
        parts *= 2
    width = len(sample[0])
    router, visits = fit_router(sample.flatten().to_numpy().reshape(-1, width), parts)
    shared = spark.sparkContext.broadcast(router)

    def placed(table: DataFrame, most: int) -> DataFrame:
        """``table`` with each row's ``most`` most probable partitions."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = batch.column("x").flatten().to_numpy().reshape(-1, width)
                    best = np.argsort(-shared.value.logits(_unit(x)), axis=1, kind="stable")[:, :most].astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists(pa.array(best.ravel()), np.full(len(x), best.shape[1]))], ["id", "x", "parts"])

        return table.mapInArrow(route, "id long, x array<double>, parts array<int>")

    index = materialize(placed(rows, 1).select("id", "x", F.col("parts")[0].alias("part")))
    sizes = np.zeros(parts, np.int64)
    for part, size in index.groupBy("part").count().collect():  # at most MAX_PARTITIONS rows
        sizes[part] = size
    # A query visits further partitions until they hold enough rows for k answers.
    size_of = F.array(*[F.lit(int(s)) for s in sizes])
    enough = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("held"), F.array().cast("array<int>").alias("parts")),
        lambda s, p: F.when((s["n"] >= visits) & (s["held"] > 2 * k), s).otherwise(
            F.struct((s["n"] + 1).alias("n"), (s["held"] + size_of[p]).alias("held"), F.concat(s["parts"], F.array(p)).alias("parts"))
        ),
        lambda s: s["parts"],
    )
    visiting = materialize(placed(asked, parts).select("id", "x", F.explode(enough).alias("part")))
    blocks = (
        visiting.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
        .join(index.groupBy("part").agg(F.ceil(F.count("*") / ROW_BLOCK).cast("int").alias("row_blocks")), "part")
    )
    blocks = F.broadcast(blocks)  # at most MAX_PARTITIONS rows
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    spread = lambda n: F.pmod(F.xxhash64("id", "x"), F.col(n)).cast("int")
    place = F.xxhash64("part", "row_block", "query_block").alias("place")
    left = index.join(blocks, "part").withColumn("row_block", spread("row_blocks")).withColumn("query_block", all_of("query_blocks"))
    right = visiting.join(blocks, "part").withColumn("query_block", spread("query_blocks")).withColumn("row_block", all_of("row_blocks"))

    def rank(_: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            x, q = (t["x"].combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (rows, queries))
            own, keys = queries["id"].to_numpy(), queries["query"].to_pylist()
            found = [(keys[i], int(own[i]), c, s) for i, c, s in _nearest(x, rows["id"].to_numpy(), q, own, k)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["query", "query_id", "vec_id", "score"])

    found = (
        left.select(place, "id", "x").groupBy("place")
        .cogroup(right.select(place, "id", "x", F.xxhash64("id", "x").alias("query")).groupBy("place"))
        .applyInArrow(rank, "query long, query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
