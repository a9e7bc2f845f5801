"""Toxicity by subword embeddings averaged into a linear softmax.

A text's distinct words are read in segments of ``SEGMENT``. A segment is the mean of the
embeddings of its words' character n-grams, and a linear softmax over that mean
gives its class; embeddings and softmax are trained together. Misspelt and
inflected words share n-grams with words seen in training. A text is as toxic as
its most toxic segment, so a long text does not dilute an insult; training
follows the same rule, since labels belong to whole texts.

At scoring time the two steps are linear, so each n-gram comes down to one number
and a text costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.batches import ALPHANUMERIC, LOWER, slices, text_bytes, words

SEGMENT = 24
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
MIN_STEPS = 400
RATE = 2
# Labelled texts that training draws at most, toxic and clean.
MAX_TOXIC = 2500
MAX_CLEAN = 5000

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


class Model(NamedTuple):
    """The evidence of each n-gram for class 1 over class 0, and the bias."""

    ngrams: np.ndarray
    bias: float


class Segments(NamedTuple):
    """N-gram buckets by place in the buffer (-1: none), the byte spans of the words
    that count, the first word of each segment, and texts' segment bounds."""

    buckets: list[np.ndarray]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray


def segments(column: pa.Array) -> Segments:
    """Character n-grams of all words, word edges included, and where segments begin."""
    column = pc.binary_join_element_wise("", pc.fill_null(column, ""), "", " ")
    data, offsets = text_bytes(column)
    found = words(data, offsets, ALPHANUMERIC)
    inside = ALPHANUMERIC[data]
    plain = np.where(inside, LOWER[data], np.uint8(32)).astype(np.uint32) + np.uint32(1)
    buckets = []
    for size in NGRAMS:
        n = max(0, len(data) - size + 1)
        codes, whole = np.full(n, size, np.uint32), np.ones(n, bool)
        for j in range(size):
            codes += plain[j : j + n] * _MULTIPLIERS[j]
            if 0 < j < size - 1:
                whole &= inside[j : j + n]
        codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        buckets.append(np.where(whole, (codes >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.int32(-1)))
    text = np.repeat(np.arange(len(column), dtype=np.uint64), found.counts)
    new = np.sort(np.unique(found.keys + text * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1])
    bounds = np.searchsorted(new, found.bounds)
    in_text = np.arange(len(new)) - np.repeat(bounds[:-1], np.diff(bounds))
    first = np.flatnonzero(in_text % SEGMENT == 0)
    return Segments(buckets, found.starts[new] - 1, found.ends[new] - 1, first, np.searchsorted(first, bounds))


def _segment_means(ngrams: np.ndarray, found: Segments) -> tuple[np.ndarray, np.ndarray]:
    """For each segment the mean of its n-grams' values, and their number."""
    if not len(found.first):
        return np.zeros(0), np.zeros(0)
    size = len(found.buckets[0]) + NGRAMS[0]
    total, number, table = np.zeros(size), np.zeros(size), np.append(ngrams, np.float32(0))
    for buckets in found.buckets:
        total[1 : len(buckets) + 1] += table[buckets]
        number[1 : len(buckets) + 1] += buckets >= 0
    total, number = (np.add.reduceat(np.diff(np.cumsum(x)[np.stack([found.starts, found.ends])], axis=0)[0], found.first) for x in (total, number))
    return total / np.maximum(number, 1), np.maximum(number, 1)


def margins(model: Model, column: pa.Array) -> np.ndarray:
    """For each text the largest class margin of its segments; the bias if it has no words."""
    found = segments(column)
    scores, _ = _segment_means(model.ngrams, found)
    out = np.full(len(column), float(model.bias))
    some = np.flatnonzero(np.diff(found.bounds))
    if len(some):
        out[some] += np.maximum.reduceat(scores, found.bounds[some])
    return out


def _ids_of(found: Segments, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of the chosen segments, and which of them each belongs to."""
    last = np.append(found.first[1:], len(found.starts))
    words_of = np.concatenate([np.arange(a, b) for a, b in zip(found.first[chosen], last[chosen])])
    of_word = np.repeat(np.arange(len(chosen)), (last - found.first)[chosen])
    size = (found.ends - found.starts)[words_of]
    place = np.repeat(found.starts[words_of] - np.cumsum(size) + size, size) + np.arange(size.sum())
    ids = np.concatenate([b[place[place < len(b)]] for b in found.buckets])
    owner = np.repeat(of_word, size)
    owner = np.concatenate([owner[place < len(b)] for b in found.buckets])
    return ids[ids >= 0], owner[ids >= 0]


def train(texts: pa.Array, labels: np.ndarray, shares: tuple[float, float] = (0.5, 0.5), seed: int = 1) -> Model:
    """Fit embeddings and softmax by gradient steps on the segment that decides each text.

    In the first epoch all segments carry their text's label. A fifth of the texts
    is left to calibrate the scores to the classes' ``shares`` in the corpus. With
    texts of one class only, all scores lie on its side; with none they are 0.5."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(10 * (2 * labels[0] - 1)) if len(labels) else 0.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    largest, seen_weights, seen_bias = 1e-9, np.full_like(weights, 1e-6), np.full(2, 1e-6, np.float32)
    learn = np.arange(len(texts)) % 5 != 0
    for epoch in range(max(EPOCHS, MIN_STEPS * 64 // len(texts))):
        order = random.permutation(np.flatnonzero(learn))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            found = segments(texts.take(pa.array(batch)))
            if not len(found.first):
                continue
            score, count = _segment_means(vectors @ (weights[:, 1] - weights[:, 0]), found)
            text = np.repeat(np.arange(len(batch)), np.diff(found.bounds))
            chosen = np.arange(len(text))
            if epoch:
                best = np.lexsort((score, text))
                chosen = best[np.append(np.flatnonzero(np.diff(text[best])), len(best) - 1)]
            ids, owner = _ids_of(found, chosen)
            mean = np.stack([np.bincount(owner, vectors[ids, d], len(chosen)) for d in range(DIMENSIONS)], 1) / count[chosen, None]
            error = mean @ weights + bias
            error = np.exp(error - error.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[batch][text[chosen]]] -= 1
            down = error @ weights.T / count[chosen, None]
            step_weights, step_bias = mean.T @ error / len(chosen), error.mean(axis=0)
            seen_weights += step_weights**2
            seen_bias += step_bias**2
            weights -= (RATE * step_weights / np.sqrt(seen_weights)).astype(np.float32)
            bias -= (RATE * step_bias / np.sqrt(seen_bias) / 5).astype(np.float32)
            touched, back = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(back, down[owner, d], len(touched)) for d in range(DIMENSIONS)], 1)
            # One step size for all n-grams: those of many texts move far, rare ones hardly.
            largest = max(largest, float(np.sqrt((step**2).sum(axis=1).max())))
            vectors[touched] -= (RATE * step / largest).astype(np.float32)
    raw = Model((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    rest = np.flatnonzero(~learn)
    slope, offset = _calibrate(np.concatenate([margins(raw, texts.take(pa.array(rest[i : i + 64]))) for i in range(0, len(rest), 64)]), labels[rest], shares)
    return Model(raw.ngrams * np.float32(slope), raw.bias * slope + offset)


def _calibrate(margin: np.ndarray, label: np.ndarray, shares: tuple[float, float]) -> tuple[float, float]:
    """Slope and offset of a logistic fit of labels on margins, with classes weighted to ``shares``."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    weight = np.array(shares)[label] / np.bincount(label)[label] * len(label)
    fit = np.array([1.0, 0.0])
    inputs = np.stack([margin, np.ones(len(margin))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        gradient = inputs.T @ (weight * (p - label)) + 0.1 * (fit - [1, 0])
        fit -= np.linalg.solve((inputs.T * (weight * np.maximum(p * (1 - p), 1e-3))) @ inputs + 0.1 * np.eye(2), gradient)
    return float(max(fit[0], 1e-3)), float(fit[1])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str) -> tuple[pa.Array, np.ndarray, tuple[float, float]]:
    """Texts and labels of at most ``MAX_TOXIC`` and ``MAX_CLEAN`` documents, drawn by a
    hash of the id, and the shares of classes 0 and 1 among all labelled ids.

    An id with several labels counts as 1 if any of them is."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    drawn = [known.where(F.col("label") == c).sort(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((1, MAX_TOXIC), (0, MAX_CLEAN))]
    # At most MAX_TOXIC + MAX_CLEAN ids.
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").sort(F.xxhash64("doc_id"), "doc_id", "text").toArrow()
    toxic = known.agg(F.avg("label")).first()[0] or 0.0
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64), (1 - toxic, toxic)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1. NULL and wordless texts get the
    model's bias. An older column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            probability = 1 / (1 + np.exp(-np.clip(margins(shared.value, batch.column("text")), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probability)], [*batch.schema.names, "toxicity"])

    documents = documents.drop("toxicity")
    return documents.mapInArrow(score, StructType([*documents.schema, StructField("toxicity", DoubleType())]))


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on labelled documents outside the held-out fifth."""
    return train(*labelled_sample(documents, labels.where(~_held_out()), "toxic"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored 0.5 or more."""
    return score_toxicity(documents, fit(documents, labels)).where("toxicity < 0.5").select(*documents.columns)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, fit(documents, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
