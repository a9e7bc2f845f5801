"""Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of one hash tree per group; the groups' roots are the leaves of a
last tree, whose root stands for the dataset. A row's proof is the siblings on its way
up. Whoever holds the row and its proof can recompute the root, without the dataset.

Interior nodes are cheap to make again, so only every ``LEVELS``-th level is stored.
Between two stored levels lie aligned subtrees of at most ``ARITY ** LEVELS`` nodes.
Proofs go from the top down: a task takes the stored nodes of one subtree, makes the
nodes above them again, writes each node's siblings before those of the subtree's own
head, and forgets the rest. So no task ever holds more than one subtree, whatever the
size of a group.

Rows are put in order by ranges of (group, order), which cut a large group over many
tasks; a row's position is its place in its range plus the rows of earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.checkpoints import materialize

ARITY = 3
LEVELS = 4
DIGEST = 64  # characters of a digest in hexadecimal


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], size: int, step: int) -> list[list[str]]:
    """``nodes`` of one subtree and the levels above them: exactly ``step`` more, or up
    to a single node if the whole tree has ``size`` nodes that fit one subtree."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= ARITY**step else len(levels) <= step:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level that node ``at`` of the lowest one passes: its place in its run,
    and the digests of the others."""
    steps = []
    for nodes in levels[:-1]:
        place = at % ARITY
        steps.append(str(place) + "".join(nodes[at - place : at] + nodes[at + 1 : at - place + ARITY]))
        at //= ARITY
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that ``leaf`` and its siblings lead to."""
    for step in steps:
        cut = 1 + DIGEST * int(step[0])
        leaf = digest(step[1:cut] + leaf + step[cut:])
    return leaf


def framed(values: list[Column]) -> Column:
    """The values as one text that no other values share: each with its length in bytes, NULL as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def positions(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``position``, from 0 by ``order`` within each ``tree``, and ``size``, the rows of the tree."""
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = materialize(ranged.withColumn("__at", F.monotonically_increasing_id()))
    task = F.shiftright("__at", 33).alias("__task")
    parts = ranged.groupBy(tree, task).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    every = Window.partitionBy(tree)
    before = F.sum("__n").over(every.orderBy("__task")) - F.col("__n") - F.col("__first")
    parts = parts.select(tree, "__task", before.alias("__shift"), F.sum("__n").over(every).alias("size"))
    placed = ranged.withColumn("__task", task).join(parts, [tree, "__task"])
    return placed.select(*rows.columns, (F.col("__at") + F.col("__shift")).alias("position"), "size")


class Forest(NamedTuple):
    """Stored levels, lowest first: tree, position, size and digest of their nodes. The
    last holds the roots; between two of them lie ``step`` levels."""

    layers: list[DataFrame]
    step: int

    @property
    def roots(self) -> DataFrame:
        return self.layers[-1].select("tree", "digest")


def _subtrees(nodes: DataFrame, step: int, *payload: str) -> DataFrame:
    block = F.floor(F.col("position") / ARITY**step).alias("block")
    return nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("position", "digest", *payload))).alias("nodes"))


def build(leaves: DataFrame, step: int = LEVELS) -> Forest:
    """The trees over ``leaves`` (tree, position, size and digest), every ``step``-th level stored."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            tops = [levels_above([n["digest"] for n in r["nodes"]], r["size"], step)[-1][0] for r in rows]
            sizes = [-(-r["size"] // ARITY**step) for r in rows]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(sizes, pa.int64()), pa.array(tops, pa.string())], ["tree", "position", "size", "digest"])

    layers = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1:
        layers.append(materialize(_subtrees(layers[-1], step).mapInArrow(heads, "tree string, position long, size long, digest string")))
        most = -(-most // ARITY**step)
    return Forest(layers, step)


ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def _with_siblings(nodes: DataFrame, step: int, above: DataFrame, columns: dict[str, str], row: Callable[[dict, dict, list[str]], tuple], *payload: str) -> DataFrame:
    """``row(subtree, node, steps)`` for every node. ``above`` has the steps from each
    subtree's head to the root; ``columns`` names the values of a row and their types."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                subtree = batch.slice(at, 1).to_pylist()[0]
                levels = levels_above([n["digest"] for n in subtree["nodes"]], subtree["size"], step)
                rows = [row(subtree, node, siblings(levels, i) + subtree["steps"]) for i, node in enumerate(subtree["nodes"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    subtrees = _subtrees(nodes, step, *payload).join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    return subtrees.mapInArrow(extract, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def stored_steps(forest: Forest, above: DataFrame, lowest: int) -> DataFrame:
    """tree, position and steps of the nodes of layer ``lowest``, or of the roots if that
    is higher. ``above`` has the steps from each tree's root on."""
    found = above.withColumn("position", F.lit(0).cast("long"))
    columns = {"tree": "string", "position": "long", "steps": "array<string>"}
    for layer in reversed(forest.layers[lowest:-1]):
        found = _with_siblings(layer, forest.step, found, columns, lambda subtree, node, steps: (subtree["tree"], node["position"], steps))
    return found


def prove(documents: DataFrame, key: str, group: str, values: list[Column], altered: list[Column] | None = None, step: int = LEVELS) -> DataFrame:
    """The manifest of ``documents`` with every row's proof.

    A row's leaf is the digest of ``values``. Rows are ordered by ``key`` within each
    ``group``, NULL first in both; rows of the same key by leaf. ``altered`` are the
    values as found today: the proof is folded from their leaf, and leads to another
    root if any of them has changed. Every ``step``-th level of the trees is stored.

    Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256``
    (of all siblings, from the leaf up) and ``folded_root``. An empty table gives no rows.
    """
    name = F.col(group).cast("string")
    leaves = documents.select(
        F.col(key).alias("key"),
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.sha2(framed(values), 256).alias("digest"),
        F.sha2(framed(altered or values), 256).alias("found"),
    )
    leaves = materialize(positions(leaves, "tree", "key", "digest", "found").withColumn("name", F.col("key").cast("string")))
    groups = build(leaves.select("tree", "position", "size", "digest"), step)

    heads = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    heads = materialize(positions(heads, "tree", "group"))
    top = build(heads.drop("group"), step)
    root = (top.roots.first() or {"digest": None})["digest"]

    no_steps = top.roots.select("tree", F.array().cast("array<string>").alias("steps"))
    of_heads = heads.join(stored_steps(top, no_steps, 0), ["tree", "position"]) if len(top.layers) > 1 else heads.join(no_steps, "tree")
    above = stored_steps(groups, materialize(of_heads.select(F.col("group").alias("tree"), "steps")), 1)
    above = above.join(groups.roots.withColumnRenamed("digest", "subroot"), "tree")

    def check(subtree: dict, node: dict, steps: list[str]) -> tuple:
        proof = digest("".join(step[1:] for step in steps))
        return node["name"], node["digest"], subtree["subroot"], proof, fold(node["found"], steps)

    columns = dict.fromkeys(["name", "leaf", "subroot", "proof_sha256", "folded_root"], "string")
    proven = _with_siblings(leaves, step, above, columns, check, "found", "name")
    kind = documents.schema[key].dataType
    return proven.select(F.col("name").cast(kind).alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root")


def document_manifest(spark: SparkSession, root: str, step: int = LEVELS) -> DataFrame:
    """Manifest and proofs of all documents. In every second document, by a checksum of
    its id, line feeds count as lost since: its proof holds only if it had none."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = prove(documents, "doc_id", "source", values, [*values[:-1], text], step)
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
