"""Benchmark decontamination by winnowing.

A document is contaminated where it repeats a run of ``span`` words of a
benchmark item (a shorter item counts as a whole). For each such run, winnowing
keeps the smallest hash of the ``gram``-word runs inside it. Equal runs have
equal minima, so a join on these fingerprints misses no shared run, however the
texts around it differ. Each fingerprint hit is then extended to the whole run
and compared word by word.

Only runs whose fingerprint may be in the benchmark leave the scan of the
documents: a bit table of bounded size (see ``membership``) stops the rest. Equal
documents are resolved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import ALPHANUMERIC, LOWER, Words, grams, slices, text_bytes, words
from tillroll.llm.joins import left_join_known
from tillroll.llm.membership import bit_table, maybe_in
from tillroll.sources.checkpoints import materialize

SPAN = 13
GRAM = 7


def fingerprints(keys: np.ndarray, span: int = SPAN, gram: int = GRAM) -> np.ndarray:
    """For every run of ``span`` words, the smallest hash of its ``gram``-word runs."""
    hashes = grams(keys, min(gram, span))
    count = len(keys) - span + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    lowest = hashes[:count].copy()
    for shift in range(1, len(hashes) - count + 1):
        np.minimum(lowest, hashes[shift : shift + count], out=lowest)
    return lowest + np.uint64(span)


def _run_text(lower: bytes, found: Words, first: int, length: int) -> str:
    run = slice(first, first + length)
    return b" ".join(lower[s:e] for s, e in zip(found.starts[run].tolist(), found.ends[run].tolist())).decode()


def benchmark_runs(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """Every run an item is recognised by: item_id, length, fingerprint, run."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            lower, found = LOWER[data].tobytes(), words(data, offsets, ALPHANUMERIC)
            rows: list[tuple] = []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                first, last = found.bounds[i], found.bounds[i + 1]
                if last > first:
                    length = int(min(span, last - first))
                    prints = fingerprints(found.keys[first:last], length).view(np.int64)
                    rows += [(item, length, p, _run_text(lower, found, first + k, length)) for k, p in enumerate(prints.tolist())]
            columns = list(zip(*rows)) or [(), (), (), ()]
            kinds = (batch.schema.field("item_id").type, pa.int32(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["item_id", "length", "fingerprint", "run"])

    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(runs, f"item_id {kind}, length int, fingerprint long, run string")


def _document_hits(documents: DataFrame, table: np.ndarray, lengths: Sequence[int]) -> DataFrame:
    """Per document its words and the runs that may be in the benchmark."""
    shared = documents.sparkSession.sparkContext.broadcast(table)
    hit = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("run", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = words(data, offsets, ALPHANUMERIC)
            text_end, lower = found.text_end, b""
            hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for length in lengths:
                prints = fingerprints(found.keys, length)
                maybe = np.flatnonzero(maybe_in(shared.value, prints))
                maybe = maybe[maybe + length <= text_end[maybe]]
                if len(maybe):
                    lower = lower or LOWER[data].tobytes()
                    rows = np.searchsorted(found.bounds, maybe, "right") - 1
                    for row, at, p in zip(rows.tolist(), maybe.tolist(), prints[maybe].view(np.int64).tolist()):
                        hits[row].append({"start": at - int(found.bounds[row]), "length": length, "fingerprint": p, "run": _run_text(lower, found, at, length)})
            raw = data.tobytes() if any(hits) else b""
            keys = [hashlib.md5(raw[offsets[i] : offsets[i + 1]]).digest() if h else None for i, h in enumerate(hits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(hits, pa.list_(hit))],
                ["id", "n_words", "text_key", "hits"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        scan, f"id {kind}, n_words long, text_key binary, hits array<struct<start:int,length:int,fingerprint:long,run:string>>"
    )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = SPAN,
) -> DataFrame:
    """What each document shares with the benchmark.

    One row per document row: ``doc_id``, ``n_words``, ``n_hit`` (its words in
    runs that also occur in an item), ``item_ids`` (those items, each once) and
    ``text_key`` (MD5 of the text where ``n_hit`` > 0, else NULL).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    NULL and wordless texts have no words and no hits. Repeated rows each get
    their row. Items without words match nothing; an item without an id marks
    words but is not listed. With an empty benchmark nothing is hit. Other
    columns of either table are ignored.
    """
    runs = materialize(benchmark_runs(benchmark, item_id, item_text, span))
    lengths = [r["length"] for r in runs.select("length").distinct().sort("length").collect()]  # at most `span`
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    found = materialize(_document_hits(docs, bit_table(runs, "fingerprint"), lengths))
    items = runs.groupBy("fingerprint", "run").agg(F.collect_set("item_id").alias("items"))
    hits = (
        found.where("text_key IS NOT NULL")
        .dropDuplicates(["text_key"])
        .select("text_key", F.inline("hits"))
        .join(items, ["fingerprint", "run"])
    )
    so_far = Window.partitionBy("text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    per_text = (
        hits.withColumn("new", end - F.greatest("start", F.least(end, F.coalesce(F.max(end).over(so_far), F.lit(0)))))
        .groupBy("text_key")
        .agg(F.sum("new").cast("long").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    )
    none = F.array().cast(per_text.schema["item_ids"].dataType)
    return left_join_known(found, per_text, "text_key").select(
        F.col("id").alias(doc_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.when(F.col("n_hit") > 0, F.col("text_key")).alias("text_key"),
    )


def is_contaminated() -> F.Column:
    """At least one word, and at least 5% of all words, lie in shared runs."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that ``is_contaminated`` marks. NULL texts stay."""
    bad = contamination(documents, benchmark).where(is_contaminated()).select("text_key").distinct()
    return documents.join(bad, F.unhex(F.md5(documents["text"])) == bad["text_key"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of all documents by all benchmark items, with a digest of the items."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
