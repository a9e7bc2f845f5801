"""Documents that share almost all of their word n-grams: a grouped prefix join.

All shingles have one order, rare ones first. Two sets of Jaccard similarity t or more
must share a shingle among the first |x| - ceil(t |x|) + 1 of each, their *prefixes*. So a
document is only compared with those that have a prefix shingle in common with it.

1. Documents with the same set are one node. Nodes with the same prefix and set size form
   one group, and only groups meet at a shingle; a thousand near copies whose changes lie
   outside the prefix are one row there.
2. At each shingle, every group is paired with one of those present, unless their sizes
   rule a link out. Pairs of groups, and the members of each group, are verified on full
   sets by one member each.
3. Shingles at which several components still meet are expanded to all members of their
   groups. A map of 1,024 parity bits gives a lower bound for the difference of two sets;
   what it leaves is verified on full sets, in blocks (``set_links``). So no link is lost.

Shingles are ranked by how many nodes hold them, in steps. The steps are kept in tables of
bounded size, which now and then rank a shingle too high; the order stays the same for all
documents, so this costs time, never a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import NOT_SPACE, mix, slices, text_bytes, words
from tillroll.llm.components import connected_components
from tillroll.llm.membership import bit_table, maybe_in
from tillroll.llm.set_links import Collection, label, mixed_buckets, node_of, row_key, shingle_sets, smallest_ids
from tillroll.sources.checkpoints import materialize

SHINGLE = 3
SIMILARITY_PERCENT = 90
STEPS = (2, 16, 256, 4096)  # numbers of nodes from which a shingle ranks as more frequent
PART_SHINGLES = 4_000_000
PARITY_BITS = 1024


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    return shingle_sets(words(data, offsets, NOT_SPACE), SHINGLE)


def _nodes(documents: DataFrame) -> DataFrame:
    """id, row_key, node and n_shingles of every document row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch)
            nodes = pa.array([node_of(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"), nodes, pa.array([len(s) for s in sets], pa.int64())], ["id", "row_key", "node", "n_shingles"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"id {kind}, row_key long, node binary, n_shingles long")


def _chosen(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices of the rows whose row_key may be in ``table``."""
    for batch in batches:
        kept = batch.filter(pa.array(maybe_in(table, batch.column("row_key").to_numpy().view(np.uint64))))
        if kept.num_rows:
            yield from slices([kept])


def _short_keys(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A part and 32 further bits of each shingle, enough to tell most of them apart."""
    return ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), shingles.astype(np.uint32)


def _table_keys(part: np.ndarray | int, rest: np.ndarray) -> np.ndarray:
    return mix(rest.astype(np.uint64) + (np.asarray(part).astype(np.uint64) << np.uint64(32)) + np.uint64(1))


def frequency_steps(documents: DataFrame, chosen: np.ndarray, parts: int) -> list[np.ndarray]:
    """For each of ``STEPS``, a bit table of the shingles that so many of the ``chosen`` rows hold.

    Shingles travel as packed arrays of four bytes each and are counted by parts."""
    table = documents.sparkSession.sparkContext.broadcast(chosen)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, table.value):
            sets = _sets(batch)
            part, rest = _short_keys(np.concatenate(sets), parts)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            some = np.flatnonzero(np.diff(bounds))
            packed = [rest[order[bounds[i] : bounds[i + 1]]].tobytes() for i in some]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "shingles"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, group in groupby(rows, key=lambda row: row[0]):
            rest, n = np.unique(np.frombuffer(b"".join(packed for _, packed in group), np.uint32), return_counts=True)
            some = n >= STEPS[0]
            yield pa.RecordBatch.from_arrays([pa.array(_table_keys(part, rest[some]).view(np.int64)), pa.array(n[some])], ["key", "n"])

    packed = documents.select("row_key", "text").mapInArrow(pack, "part int, shingles binary")
    counts = materialize(packed.repartition("part").sortWithinPartitions("part").mapInArrow(count, "key long, n long"))
    return [bit_table(counts.where(F.col("n") >= step), "key") for step in STEPS]


def prefix_size(n: int, percent: int) -> int:
    """How many of a set's first shingles a similar set cannot all lack."""
    return n + (-percent * n // 100) + 1


def _prefixes(documents: DataFrame, chosen: np.ndarray, steps: list[np.ndarray], parts: int, percent: int) -> DataFrame:
    """node, size, cluster (a digest of prefix and size), prefix and sketch of the ``chosen`` rows.

    The sketch is the size and, for each of ``PARITY_BITS`` bits, whether an odd number of shingles fall on it."""
    tables = documents.sparkSession.sparkContext.broadcast((chosen, steps))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chosen(batches, tables.value[0]):
            sets = [s for s in _sets(batch) if len(s)]
            if not sets:
                continue
            keys = _table_keys(*_short_keys(np.concatenate(sets), parts))
            ranks = np.sum([maybe_in(table, keys) for table in tables.value[1]], axis=0, dtype=np.int64)
            out, at = [], 0
            for shingles in sets:
                order = np.argsort(ranks[at : at + len(shingles)], kind="stable")[: prefix_size(len(shingles), percent)]
                at += len(shingles)
                first, size = shingles[order].view(np.int64), np.uint32(len(shingles)).tobytes()
                parity = np.packbits(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=PARITY_BITS) & 1)
                out.append((node_of(shingles), len(shingles), hashlib.md5(first.tobytes() + size).digest(), first, size + parity.tobytes()))
            node, sizes, cluster, prefix, sketch = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.binary()), pa.array(sizes, pa.int64()), pa.array(cluster, pa.binary()), pa.array(prefix, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["node", "size", "cluster", "prefix", "sketch"],
            )

    return documents.select("row_key", "text").mapInArrow(scan, "node binary, size long, cluster binary, prefix array<long>, sketch binary")


def may_reach(table: np.ndarray, band: int, i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and parity bits let each of ``others`` reach the similarity with row ``i``."""
    sizes, own = table[others, 0].astype(np.int64), int(table[i, 0])
    differing = np.bitwise_count(table[others, 1:] ^ table[i, 1:]).sum(axis=1, dtype=np.int64)
    return (100 * np.minimum(sizes, own) >= percent * np.maximum(sizes, own)) & (differing * (100 + percent) <= (100 - percent) * (sizes + own))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """What every document reaches by links of ``similarity_percent`` % Jaccard similarity.

    One row per document row: ``doc_id``, ``n_shingles`` (distinct three-word shingles; a
    text of fewer words is one) and ``component_id``, the smallest ``doc_id`` reachable, its
    own included. Words are runs without white space, A-Z lower-cased.

    NULL and wordless texts have no shingles and are linked with nothing. Repeated ids
    count as separate documents; a NULL id is never the smallest.
    """
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), row_key(doc_id, text))
    rows = materialize(_nodes(docs))
    known = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n")))
    collection = Collection(docs, known, SHINGLE, similarity_percent)
    parts = 1 + (known.agg(F.sum("n")).first()[0] or 0) // PART_SHINGLES

    # Copies have done their part: one row of each node is read from here on.
    chosen = bit_table(known, "row_key")
    steps = frequency_steps(docs, chosen, parts)
    nodes = materialize(_prefixes(docs, chosen, steps, parts, similarity_percent).dropDuplicates(["node"]))

    heads = nodes.groupBy("cluster").agg(F.min("node").alias("head"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    met = heads.select("cluster", "head", "size", F.explode("prefix").alias("key"))
    order = F.struct(F.xxhash64("key", "cluster").alias("order"), "head", "size")
    chosen = met.groupBy("key").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    met = materialize(met.join(chosen.select("key", "first"), "key"))
    close = F.least("size", "first.size") * 100 >= F.greatest("size", "first.size") * similarity_percent
    between = met.where(close).select(F.col("head").alias("x"), F.col("first.head").alias("y"))
    within = nodes.join(heads.select("cluster", "head"), "cluster").select(F.col("node").alias("x"), F.col("head").alias("y"))
    pairs = between.unionByName(within).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).where("a <> b").distinct()
    links = materialize(collection.verified(materialize(pairs)))

    # A group whose members are in one component stands for them until its shingle is expanded.
    labelled = materialize(label(nodes.select("node", "cluster"), connected_components(links)))
    ends = labelled.groupBy("cluster").agg(F.array_distinct(F.array(F.min("component"), F.max("component"))).alias("ends"))
    present = met.select("cluster", "key").join(ends, "cluster").select(F.lit(0).alias("band"), "key", F.explode("ends").alias("component"))
    alone = labelled.join(ends.where("size(ends) > 1"), "cluster", "left_semi").select(F.lit(1).alias("band"), F.xxhash64("cluster").alias("key"), "node", "component")
    expanded = met.select("cluster", "key").join(mixed_buckets(present), "key").join(labelled, "cluster").select("band", "key", "node", "component")
    members = materialize(expanded.unionByName(alone).join(nodes.select("node", "sketch"), "node"))
    more = collection.remaining_links(members, partial(may_reach, percent=similarity_percent))
    found = smallest_ids(rows, connected_components(links.unionByName(more)))
    return found.select(F.col("id").alias(doc_id), "n_shingles", "component_id")


def document_ngram_links(spark: SparkSession, root: str) -> DataFrame:
    """The documents that each document reaches by near-equal n-grams."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
