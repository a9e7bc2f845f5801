"""Language identification by nearest centroids of TF-IDF n-gram vectors.

A text is a vector of its letter n-grams (one to three bytes, hashed to
``BUCKETS`` places), weighted by TF-IDF and scaled to length one. Each language
has several centroids, found by spherical k-means, since one language may come in
several styles. The language of the centroid with the largest cosine wins. A text
farther from it than almost all of its training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import LOWER, slices, text_bytes

BUCKETS = 4096
NGRAMS = 3
CENTROIDS = 4
ROWS = 256
# Texts of each language that training draws at most.
MAX_TEXTS = 1000
# Share of a centroid's own training texts that lie beyond its rejection distance.
REJECTED = 0.005

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


class Model(NamedTuple):
    """Rows of ``centroids`` belong to ``languages``; ``nearest`` is their smallest accepted cosine."""

    languages: list[str]
    centroids: np.ndarray
    nearest: np.ndarray
    weights: np.ndarray


def counts(column: pa.Array) -> np.ndarray:
    """N-gram counts of each text. Everything but letters counts as one space."""
    data, offsets = text_bytes(column)
    plain = np.where(_LETTERS[data], LOWER[data], np.uint8(32)).astype(np.uint32)
    row = np.repeat(np.arange(len(column), dtype=np.int64) * BUCKETS, np.diff(offsets))
    out = np.zeros(len(column) * BUCKETS, np.int64)
    spaces = plain == 32
    code = np.zeros(len(plain), np.uint32)
    for size in range(1, NGRAMS + 1):
        n = len(plain) - size + 1
        if n <= 0:
            break
        code = code[:n] * np.uint32(257) + plain[size - 1 :] + np.uint32(size)
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        whole = row[:n] == row[size - 1 :]
        if size == 1:
            whole &= ~spaces
        elif size > 1:
            whole &= ~(spaces[:n] & spaces[1 : n + 1])
        out += np.bincount((row[:n] + bucket)[whole], minlength=len(out))
    return out.reshape(len(column), BUCKETS)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train(texts: pa.Array, languages: list[str], seed: int = 1) -> Model:
    """Fit IDF weights and each language's centroids."""
    if not len(texts):
        return Model([], np.zeros((0, BUCKETS)), np.zeros(0), np.ones(BUCKETS))
    tf = np.concatenate([np.log1p(counts(texts.slice(i, ROWS))).astype(np.float32) for i in range(0, len(texts), ROWS)])
    weights = np.log((1 + len(tf)) / (1 + (tf > 0).sum(axis=0))) + 1
    vectors = _scaled(tf * weights.astype(np.float32))
    random, language = np.random.default_rng(seed), np.array(languages)
    names, centers, nearest = [], [], []
    for name in sorted(set(languages)):
        own = vectors[language == name]
        center = own[random.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
        for _ in range(10):
            closest = (own @ center.T).argmax(axis=1)
            center = _scaled(np.stack([own[closest == c].sum(axis=0) if (closest == c).any() else center[c] for c in range(len(center))]))
        cosine = own @ center.T
        for c in range(len(center)):
            members = cosine[cosine.argmax(axis=1) == c, c]
            names.append(name)
            centers.append(center[c])
            nearest.append(np.quantile(members, REJECTED) if len(members) else 0.0)
    return Model(names, np.stack(centers), np.array(nearest), weights)


def identify_languages(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` (the cosine,
    from 0 to 1) and ``rejected``.

    NULL texts, texts without a letter, and all texts if nothing was learnt, are
    ``und`` with score 0 and rejected. Other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centroids, nearest, weights = shared.value
        labels = np.array([*names, "und"], object)
        for part in slices(batches):
            for batch in (part.slice(i, ROWS) for i in range(0, part.num_rows, ROWS)):
                best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
                if names:
                    cosine = _scaled(np.log1p(counts(batch.column("text"))) * weights) @ centroids.T
                    lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                    best = np.where(lettered, cosine.argmax(axis=1), -1)
                    score = np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                rejected = (best < 0) | (score < np.append(nearest, 2.0)[best])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(labels[best], pa.string()), pa.array(score), pa.array(rejected)],
                    ["id", "lang_pred", "score", "rejected"],
                )

    docs = documents.select(
        F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    )
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(classify, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", doc_id)


def labelled_sample(documents: DataFrame) -> tuple[pa.Array, list[str]]:
    """Texts and languages of at most ``MAX_TEXTS`` documents a language, drawn by a hash of the id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    drawn = known.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= MAX_TEXTS).select("doc_id", "lang").distinct()
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(drawn), ["doc_id", "lang"]).sort("doc_id", "text").toArrow()
    return sample["text"].combine_chunks(), sample["lang"].to_pylist()


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(documents, train(*labelled_sample(documents.where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
