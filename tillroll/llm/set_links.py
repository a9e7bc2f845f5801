"""Links between shingle sets: verification of candidate pairs, and whole buckets.

A *node* is one distinct set of shingles, known by a digest. Candidates come in buckets,
whose members may all be similar. Most links are found by comparing members with a few of
them; what then still lies in different components is compared in full here, in blocks, so
that no candidate pair is dropped, whatever the size of its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import NOT_SPACE, Words, grams, slices, text_bytes, words
from tillroll.llm.joins import left_join_known
from tillroll.llm.membership import bit_table, maybe_in
from tillroll.sources.checkpoints import materialize

BLOCK = 256
BLOCK_BYTES = 1 << 23

# Which of the rows ``others`` of a table of sketches may be linked with row ``i``, in a
# bucket of the given band.
MayLink = Callable[[np.ndarray, int, int, np.ndarray], np.ndarray]


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. A text of fewer
    words is one shingle; one without words has none."""
    hashes, out = grams(found.keys, size), []
    for first, last in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if last - first >= size:
            out.append(np.unique(hashes[first : last - size + 1]))
        else:
            out.append(grams(found.keys[first:last], last - first) if last > first else hashes[:0])
    return out


def node_of(shingles: bytes | np.ndarray) -> bytes | None:
    """The digest that names a set of shingles; none for an empty one."""
    return hashlib.md5(shingles).digest() if len(shingles) else None


def reaches(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two non-empty sorted sets have at least this Jaccard similarity."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    at = np.minimum(np.searchsorted(right, left), len(right) - 1)
    shared = int((right[at] == left).sum())
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def row_key(doc_id: str, text: str) -> Column:
    """A hash that names a document row."""
    return F.xxhash64(doc_id, text).alias("row_key")


class Collection(NamedTuple):
    """Texts and the nodes they make: ``documents`` has row_key and text, ``known`` one
    row_key for each node. Sets hold shingles of ``size`` words and are linked from
    ``percent`` % of Jaccard similarity on."""

    documents: DataFrame
    known: DataFrame
    size: int
    percent: int

    def full_sets(self, nodes: DataFrame) -> DataFrame:
        """node and shingles, the full set, of each of ``nodes``, perhaps with a few others.

        Sets are made again, from the texts of the nodes in question only: the document
        row that ``known`` names for each of them passes the scan's bit table. They are
        shuffled once, by node, and joins by node take them as they then lie."""
        chosen = materialize(nodes.join(self.known, "node").select("row_key"))
        table, size = self.documents.sparkSession.sparkContext.broadcast(bit_table(chosen, "row_key")), self.size

        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                some = np.flatnonzero(maybe_in(table.value, batch.column("row_key").to_numpy().view(np.uint64)))
                if len(some):
                    data, offsets = text_bytes(batch.column("text").take(pa.array(some)))
                    sets = [s.tobytes() for s in shingle_sets(words(data, offsets, NOT_SPACE), size)]
                    yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.binary()), pa.array(sets, pa.binary())], ["node", "shingles"])

        found = self.documents.select("row_key", "text").mapInArrow(make, "node binary, shingles binary")
        return found.dropDuplicates(["node"])

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets reach the threshold."""
        sets, percent = self.full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), self.percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                both = zip(batch.column("xa"), batch.column("xb"))
                keep = [reaches(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in both]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        joined = pairs.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b")
        return joined.select("a", "b", "xa", "xb").mapInArrow(compare, "a binary, b binary")

    def remaining_links(self, members: DataFrame, may_link: MayLink) -> DataFrame:
        """Links that tie together the components of each bucket.

        ``members`` are the rows (band, key, node, component, sketch) of buckets with
        several components. Sketches first tell which nodes of a bucket may have a link into
        another component; the full sets of these are compared inside the task that holds them."""
        undecided = materialize(_distinct_buckets(materialize(_undecided(members, may_link))))
        return _links_in_blocks(undecided, self.full_sets(undecided.select("node").distinct()), may_link, self.percent)


def mixed_buckets(labelled: DataFrame) -> DataFrame:
    """band and key of the buckets with members in several components."""
    low, high = F.min("component").alias("low"), F.max("component").alias("high")
    return labelled.groupBy("band", "key").agg(low, high).where("low <> high").select("band", "key")


def label(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """``buckets`` with the component of each node; a node without a link is its own."""
    return buckets.join(components, "node", "left").select(*buckets.columns, F.coalesce("component", "node").alias("component"))


def _deal(members: DataFrame, size: Column) -> DataFrame:
    """``members`` dealt to blocks of about ``BLOCK`` nodes and ``BLOCK_BYTES`` bytes of ``size``
    within their bucket. A ``place`` is a pair of blocks, or one block by itself."""
    count = F.greatest(F.count("*") / BLOCK, F.sum(size) / BLOCK_BYTES)
    sizes = members.groupBy("band", "key").agg(F.ceil(count).alias("blocks"))
    return (
        members.join(sizes, ["band", "key"])
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("place", F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")))
    )


def _gather(dealt: DataFrame, *columns: str) -> DataFrame:
    """The rows of each place, one after the other in one task."""
    return dealt.select("place", "band", "own", "node", "component", "sketch", *columns).repartition("place").sortWithinPartitions("place")


class _Place:
    """The rows of one place, and which of its pairs are to be compared."""

    def __init__(self, rows: list[tuple], may_link: MayLink) -> None:
        _, bands, own, self.nodes, components, sketches, *self.others = zip(*rows)
        self.band, self.own, self.may_link = bands[0], np.array(own), may_link
        self.one_block = self.own.min() == self.own.max()
        self.component = np.unique(np.array(components, "S32"), return_inverse=True)[1]
        self.table = np.frombuffer(b"".join(sketches), np.uint32).reshape(len(rows), -1)

    def partners(self, i: int) -> np.ndarray:
        """Later rows that may be linked with row ``i`` and lie in another component."""
        other = np.flatnonzero((self.component[i + 1 :] != self.component[i]) & (self.one_block | (self.own[i + 1 :] != self.own[i]))) + i + 1
        return other[self.may_link(self.table, self.band, i, other)] if len(other) else other

    def tie(self, i: int, j: int) -> None:
        self.component[self.component == self.component[j]] = self.component[i]


def _places(batches: Iterator[pa.RecordBatch], may_link: MayLink) -> Iterator[_Place]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[0]):
        yield _Place(list(group), may_link)


def _undecided(members: DataFrame, may_link: MayLink) -> DataFrame:
    """The ``members`` that have a possible link, by sketches, into another component of their bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in _places(batches, may_link):
            found = np.zeros(len(place.nodes), bool)
            for i in range(len(found) - 1):
                partners = place.partners(i)
                found[partners] = True
                found[i] |= len(partners) > 0
            if found.any():
                columns = [pa.array([place.band] * len(found), pa.int32()), pa.array(place.others[0], pa.int64()), pa.array(place.nodes, pa.binary())]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(found)) for c in columns], ["band", "key", "node"])

    dealt = _gather(_deal(members, F.octet_length("sketch")), "key")
    found = dealt.mapInArrow(compare, "band int, key long, node binary").distinct()
    return members.join(found, ["band", "key", "node"], "left_semi")


def _distinct_buckets(members: DataFrame) -> DataFrame:
    """One of all buckets of a band that hold the same nodes, as near copies meet again and again."""
    content = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"content_{seed}") for seed in range(2)]
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n"), *content)
    kept = buckets.groupBy("band", "n", "content_0", "content_1").agg(F.min("key").alias("key"))
    return members.join(kept.select("band", "key"), ["band", "key"], "left_semi")


def _links_in_blocks(members: DataFrame, sets: DataFrame, may_link: MayLink, percent: int) -> DataFrame:
    """Links (a, b) between the components of each bucket.

    ``members`` are dealt by name and size; their full ``sets`` are then sent to the places
    that compare them, and nowhere else. A task compares the pairs of its place and returns
    links alone, leaving out pairs that its earlier links connect."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in _places(batches, may_link):
            sets, found = [np.frombuffer(s, np.uint64) for s in place.others[0]], []
            for i in range(len(sets) - 1):
                for j in place.partners(i):
                    if place.component[i] != place.component[j] and reaches(sets[i], sets[j], percent):
                        place.tie(i, j)
                        found.append((place.nodes[i], place.nodes[j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["a", "b"])

    sized = members.join(sets.select("node", F.octet_length("shingles").alias("bytes")), "node")
    return _gather(_deal(sized, F.col("bytes")).join(sets, "node"), "shingles").mapInArrow(compare, "a binary, b binary")


def smallest_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` (id, node, ...) with ``component``, that of their node, and ``component_id``, the
    smallest id in it. Rows without a node are their own component."""
    joined = left_join_known(rows, components, "node").withColumn("component", F.coalesce("component", "node"))
    lowest = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("low"))
    return left_join_known(joined, lowest, "component").withColumn("component_id", F.coalesce("low", "id")).drop("low")
