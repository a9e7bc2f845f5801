"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

A document is the set of its distinct five-word shingles; documents with equal
sets are one node. Nodes whose Jaccard similarity reaches the threshold are
linked, and a document's component is what its links reach.

1. Every node gets a MinHash signature, cut into bands. With ``BANDS`` bands of
   ``ROWS`` values, a pair at similarity 0.85 shares no band with probability
   8e-6.
2. In every bucket of a band, all nodes are compared with one of them. The
   chosen one differs from band to band, so that a group of near copies is tied
   together by a few comparisons per member, never by all pairs.
3. In large buckets, nodes outside the largest component are compared with a few
   of its members, drawn anew in each round, until fewer than one in a hundred is a link.
4. Buckets that still hold several components are compared in full, in blocks of
   about ``BLOCK`` nodes, leaving out pairs that are connected already. So no
   candidate pair is dropped, whatever the size of its bucket. Pairs are compared
   and verified inside the task that holds their blocks; only links leave it.
5. A comparison reads the two signatures batch by batch. After each batch the
   posterior of the similarity, given the matches so far, tells whether it can
   still reach the threshold; below the chosen miss probability the pair is
   pruned. Survivors are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import NOT_SPACE, grams, lists, slices, text_bytes, words
from tillroll.llm.components import connected_components
from tillroll.llm.set_links import BLOCK, Collection, label, mixed_buckets, node_of, row_key, shingle_sets, smallest_ids
from tillroll.sources.checkpoints import materialize

SHINGLE = 5
SIMILARITY_PERCENT = 85
BANDS = 20
ROWS = 5
BATCH = 20
MISS_PROBABILITY = 1e-6
REPRESENTATIVES = 4

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, each the minimum of a random linear hash."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):
        part = values[start : start + 512]
        np.minimum(lowest, (_FACTORS[:, None] * part + _TERMS[:, None]).min(axis=1), out=lowest)
    return lowest


@cache
def least_matches(similarity: float, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For each number of compared values, the fewest matches at which the
    similarity, uniform beforehand, is above the threshold with probability
    ``miss`` or more."""
    grid = (np.arange(20000) + 0.5) / 20000
    least = np.zeros(BANDS * ROWS + 1, np.int64)
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                least[n] = matches
                break
    return least


def may_be_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Row by row, whether two signature tables survive every batch of the comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n in range(BATCH, left.shape[1] + 1, BATCH):
        matches = matches + (left[alive, n - BATCH : n] == right[alive, n - BATCH : n]).sum(axis=1)
        keep = matches >= least_matches(similarity)[n]
        alive, matches = alive[keep], matches[keep]
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out


def _sketches(documents: DataFrame) -> DataFrame:
    """id, row_key, node, n_shingles, signature and band keys of every document row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            sets = shingle_sets(words(data, offsets, NOT_SPACE), SHINGLE)
            full = np.array([len(s) > 0 for s in sets])
            signatures = np.array([signature(s) for s in sets if len(s)], np.uint32).reshape(-1, BANDS * ROWS)
            bands = np.stack([grams(row.astype(np.uint64), ROWS)[::ROWS] for row in signatures]) if len(signatures) else np.zeros((0, BANDS), np.uint64)
            at = np.where(full, np.cumsum(full) - 1, -1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("row_key"),
                    pa.array([node_of(s) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([signatures[k].tobytes() if k >= 0 else None for k in at], pa.binary()),
                    lists(pa.array(bands.ravel().view(np.int64)), np.where(full, BANDS, 0)),
                ],
                ["id", "row_key", "node", "n_shingles", "signature", "bands"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"id {kind}, row_key long, node binary, n_shingles long, signature binary, bands array<long>")


def _prune(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose signatures leave the threshold within reach."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(left, right, similarity)))

    return pairs.select("a", "b", "sa", "sb").mapInArrow(compare, "a binary, b binary")


def _with_signatures(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    return pairs.join(signatures.toDF("a", "sa"), "a").join(signatures.toDF("b", "sb"), "b")


def shares_first_band(table: np.ndarray, band: int, i: int, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each of ``others`` may be similar to row ``i`` and shares no earlier band
    with it; so a pair is met in one bucket only."""
    seen = band * ROWS
    earlier = (table[others, :seen] == table[i, :seen]).reshape(len(others), band, ROWS).all(axis=2).any(axis=1)
    return ~earlier & may_be_similar(np.broadcast_to(table[i], (len(others), table.shape[1])), table[others], similarity)


def _compare_strays(labelled: DataFrame, seed: int) -> DataFrame:
    """Pairs (a, b) that may tie a large bucket together: each node outside the bucket's
    largest component with ``REPRESENTATIVES`` random members of it.

    Buckets of at most ``BLOCK`` nodes are left to the full comparison."""
    sizes = labelled.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band", "key").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
    largest = largest.where((F.col("all") > BLOCK) & (F.col("top.n") < F.col("all"))).select("band", "key", F.col("top.component").alias("top"))
    members = labelled.join(largest, ["band", "key"])
    order = Window.partitionBy("band", "key").orderBy(F.xxhash64(F.lit(seed), "band", "node"))
    chosen = members.where("component = top").withColumn("place", F.row_number().over(order)).where(F.col("place") <= REPRESENTATIVES)
    pairs = members.where("component <> top").select("band", "key", "node").join(chosen.select("band", "key", F.col("node").alias("other")), ["band", "key"])
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def near_duplicate_components(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """The near-duplicate component of every document.

    One row per document row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` its links reach, its own included), ``node`` (a digest of
    its shingle set), ``component`` (the smallest such digest) and ``row_key`` (a
    hash of its id and text).

    Words are runs without white space, A-Z lower-cased. NULL and wordless texts
    have an empty set and are linked with nothing; so each is its own component.
    Repeated ids count as separate documents. A NULL id is never the smallest; a
    component of such documents alone has a NULL id.
    """
    similarity = similarity_percent / 100
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), row_key(doc_id, text))
    sketches = materialize(_sketches(docs))
    known = materialize(sketches.where("node IS NOT NULL").select("node", "row_key", "signature", "bands").dropDuplicates(["node"]))
    signatures = known.select("node", "signature")
    collection = Collection(docs, known, SHINGLE, similarity_percent)

    bands = known.select("node", F.posexplode("bands").alias("band", "key"))
    order = F.struct(F.xxhash64("band", "node").alias("order"), "node")
    chosen = bands.groupBy("band", "key").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    chosen = chosen.where("first <> last").select("band", "key", F.col("first.node").alias("b"))
    buckets = materialize(bands.join(chosen, ["band", "key"]))
    pairs = buckets.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).where("a <> b").distinct()
    buckets = buckets.select("band", "key", "node")

    def links_of(candidates: DataFrame) -> DataFrame:
        return materialize(collection.verified(materialize(_prune(_with_signatures(candidates, signatures), similarity))))

    links = links_of(pairs)
    labelled = materialize(label(buckets, connected_components(links)))
    while True:
        strays = materialize(_compare_strays(labelled, links.count()))
        if strays.isEmpty():
            break
        found = links_of(strays)
        links = materialize(links.unionByName(found))
        labelled = materialize(label(buckets, connected_components(links)))
        if 100 * found.count() < strays.count():
            break

    mixed = labelled.join(mixed_buckets(labelled), ["band", "key"], "left_semi")
    members = materialize(mixed.join(signatures.withColumnRenamed("signature", "sketch"), "node"))
    more = collection.remaining_links(members, partial(shares_first_band, similarity=similarity))
    found = smallest_ids(sketches, connected_components(links.unionByName(more)))
    return found.select(F.col("id").alias(doc_id), "n_shingles", "component_id", "node", "component", "row_key")


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each near-duplicate component: that with the
    smallest id, whatever its other columns. Texts without words all stay."""
    found = near_duplicate_components(documents, doc_id, text).where("node IS NOT NULL")
    rows = found.select("component", "row_key", F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "row_key").alias("order"))
    first = rows.groupBy("component").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = rows.join(first.select("component", F.col("first.row_key").alias("kept_key")), "component")
    keys = materialize(copies.groupBy("row_key", (F.col("row_key") == F.col("kept_key")).alias("kept")).agg(F.count("*").alias("n")).where("n > 1 OR NOT kept"))
    own = row_key(doc_id, text)
    single = documents.join(keys.select("row_key"), own == keys["row_key"], "left_anti")
    repeated = keys.where("kept").select("row_key")
    again = documents.join(repeated, own == repeated["row_key"], "left_semi").withColumn("__row_key", own)
    return single.unionByName(again.dropDuplicates(["__row_key"]).drop("__row_key"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document and whether the document is kept."""
    found = near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
