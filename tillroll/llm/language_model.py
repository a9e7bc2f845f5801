"""Document log-likelihood under a gated recurrent language model.

The output softmax is factored by classes: the network gives the probability of
the next word's class, and the word's share in its class comes from counts of the
whole training corpus. Words with the same last three bytes form a class, if they
are frequent together; all others share one, and the text's end has its own.

Training is truncated backpropagation through time in numpy. It starts from a
short warm-up on the driver; then every task trains on its part of the corpus, and
the weights are averaged. Scoring runs many texts side by side
and carries the state of each from window to window, so a text of any length is
scored as a whole.

Counts of frequent words are sent to all tasks, at most ``HEAD_WORDS`` of them;
the others are joined. Equal texts are resolved once.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import LOWER, NOT_SPACE, Words, lists, slices, text_bytes, words
from tillroll.llm.joins import left_join_known
from tillroll.sources.checkpoints import materialize

CLASSES = 96
HIDDEN = 24
WINDOW = 32
LANES = 128
HEAD_WORDS = 1 << 19
SCORE_BYTES = 8 << 20
WARM_UP_TEXTS = 400
WARM_UP_CHARACTERS = 20_000
WARM_UP_EPOCHS = 4
END_KEY = np.uint64(0x5851F42D4C957F2D)
END_SUFFIX = 1 << 24
COUNTED_WORDS = 1 << 21


class Network(NamedTuple):
    """Input rows by class, recurrent weights (update, reset, candidate), output weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Lanes(NamedTuple):
    """Texts laid end to end in parallel lanes: class and text of each step (-1: none), and where texts begin."""

    classes: np.ndarray
    texts: np.ndarray
    begins: np.ndarray


def suffixes(data: np.ndarray, found: Words) -> np.ndarray:
    """The last three bytes of each word, A-Z lower-cased, as a number."""
    code = np.zeros(len(found.ends), np.int64)
    for back in range(3):
        at = found.ends - 1 - back
        code |= np.where(at >= found.starts, LOWER[data[np.maximum(at, 0)]], 0).astype(np.int64) << (8 * back)
    return code


def _class_of(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Class numbers: 0 for the text's end, 1 for rare endings, then ``classes`` in order."""
    at = np.minimum(np.searchsorted(classes, codes), max(0, len(classes) - 1))
    return np.where(classes[at] == codes, at + 2, 1) if len(classes) else np.ones(len(codes), np.int64)


def lay_out(classes: np.ndarray, bounds: np.ndarray, most: int = LANES) -> Lanes:
    """Deal the texts to lanes, longest first to the shortest lane; each ends with class 0."""
    lengths = np.diff(bounds) + 1
    lanes = int(np.clip(lengths.sum() // max(1, lengths.max()) + 1, 1, most))
    heap = [(0, lane) for lane in range(lanes)]
    places = []
    for text in np.argsort(-lengths, kind="stable").tolist():
        used, lane = heapq.heappop(heap)
        places.append((text, lane, used))
        heapq.heappush(heap, (used + int(lengths[text]), lane))
    steps = max(used for used, _ in heap)
    out = Lanes(np.zeros((lanes, steps), np.int32), np.full((lanes, steps), -1, np.int32), np.zeros((lanes, steps), bool))
    for text, lane, at in places:
        n = int(lengths[text])
        out.classes[lane, at : at + n - 1] = classes[bounds[text] : bounds[text + 1]]
        out.texts[lane, at : at + n] = text
        out.begins[lane, at] = True
    return Lanes(*(np.ascontiguousarray(x.T) for x in out))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _windows(lanes: Lanes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(input classes, target classes, begins) of each window; a text starts from class 0."""
    before = np.vstack([np.zeros((1, lanes.classes.shape[1]), np.int32), lanes.classes[:-1]])
    before[lanes.begins] = 0
    for at in range(0, len(before), WINDOW):
        yield before[at : at + WINDOW], lanes.classes[at : at + WINDOW], lanes.begins[at : at + WINDOW]


def _run(net: Network, inputs: np.ndarray, begins: np.ndarray, state: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States after each step of a window, and the last one."""
    out = np.empty((*inputs.shape, HIDDEN), np.float32)
    table, any_begins = net.inputs[inputs], begins.any(axis=1)
    for t in range(len(inputs)):
        if any_begins[t]:
            state = np.where(begins[t][:, None], np.float32(0), state)
        push = state @ net.recurrent
        gates = _sigmoid(table[t][:, : 2 * HIDDEN] + push[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(table[t][:, 2 * HIDDEN :] + reset * push[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((state, update, reset, new, push[:, 2 * HIDDEN :]))
        state = new + update * (state - new)
        out[t] = state
    return out, state


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def class_log_likelihood(net: Network, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text's classes, its end included."""
    lanes = lay_out(classes, bounds)
    total, at = np.zeros(len(bounds) - 1), 0
    state = np.zeros((lanes.classes.shape[1], HIDDEN), np.float32)
    for inputs, targets, begins in _windows(lanes):
        states, state = _run(net, inputs, begins, state)
        chance = np.take_along_axis(_log_softmax(states @ net.output + net.bias), targets[..., None], -1)[..., 0]
        text = lanes.texts[at : at + len(inputs)]
        total += np.bincount(text[text >= 0], chance[text >= 0], len(total))
        at += len(inputs)
    return total


def new_network(classes: int, shares: np.ndarray, seed: int = 1) -> Network:
    """Small random weights, and an output bias that gives the classes' shares."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
    return Network(draw(classes, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, classes), np.log(shares).astype(np.float32))


class Trainer:
    """Adam over the windows of texts, with the state carried but not the gradient."""

    def __init__(self, net: Network, rate: float):
        self.net, self.rate, self.steps = Network(*(p.copy() for p in net)), rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]

    def learn(self, classes: np.ndarray, bounds: np.ndarray) -> None:
        net, lanes, at = self.net, lay_out(classes, bounds), 0
        state = np.zeros((lanes.classes.shape[1], HIDDEN), np.float32)
        for inputs, targets, begins in _windows(lanes):
            trace: list = []
            states, state = _run(net, inputs, begins, state, trace)
            valid = lanes.texts[at : at + len(inputs)] >= 0
            at += len(inputs)
            error = states @ net.output + net.bias
            np.exp(error - error.max(axis=-1, keepdims=True), out=error)
            error /= error.sum(axis=-1, keepdims=True)
            np.put_along_axis(error, targets[..., None], np.take_along_axis(error, targets[..., None], -1) - 1, -1)
            error *= (valid / max(1, valid.sum()))[..., None].astype(np.float32)
            back, pushed = error @ net.output.T, np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
            recurrent, later = np.zeros_like(net.recurrent), np.zeros_like(state)
            for t in range(len(inputs) - 1, -1, -1):
                old, update, reset, new, push = trace[t]
                down = back[t] + later
                d_new = down * (1 - update) * (1 - new * new)
                d_update = down * (old - new) * update * (1 - update)
                d_reset = d_new * push * reset * (1 - reset)
                pushed[t] = np.concatenate([d_update, d_reset, d_new], 1)
                d_push = np.concatenate([d_update, d_reset, d_new * reset], 1)
                recurrent += old.T @ d_push
                later = np.where(begins[t][:, None], np.float32(0), down * update + d_push @ net.recurrent.T)
            hot = np.zeros((inputs.size, len(net.inputs)), np.float32)
            hot[np.arange(inputs.size), inputs.ravel()] = 1
            flat = error.reshape(-1, error.shape[-1])
            self._step((hot.T @ pushed.reshape(-1, 3 * HIDDEN), recurrent, states.reshape(-1, HIDDEN).T @ flat, flat.sum(0)))

    def _step(self, gradients: tuple[np.ndarray, ...]) -> None:
        self.steps += 1
        for p, g, (m, v) in zip(self.net, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (self.rate * m / (1 - 0.9**self.steps) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)


def count_words(documents: DataFrame) -> DataFrame:
    """Every distinct token of ``text`` with its last bytes and its count: key, suffix, n.

    Tasks add up their own tokens first, as far as ``COUNTED_WORDS`` fit."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, suffix, n = (np.concatenate(x) for x in zip(*parts))
        keys, first, back = np.unique(keys, return_index=True, return_inverse=True)
        return keys, suffix[first], np.bincount(back, n, len(keys)).astype(np.int64)

    def rows(part: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])], ["key", "suffix", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = words(data, offsets, NOT_SPACE)
            ends = np.array([END_KEY]), np.array([END_SUFFIX]), np.array([batch.num_rows])
            held.append(merged([(found.keys, suffixes(data, found), np.ones(len(found.keys), np.int64)), ends]))
            if sum(len(x[0]) for x in held) > COUNTED_WORDS:
                held = [merged(held)]
                if len(held[0][0]) > COUNTED_WORDS // 2:
                    yield rows(held.pop())
        if held:
            yield rows(merged(held))

    counted = documents.select("text").mapInArrow(count, "key long, suffix long, n long")
    return counted.groupBy("key", "suffix").agg(F.sum("n").alias("n"))


def warm_up_texts(documents: DataFrame) -> pa.Array:
    """``WARM_UP_TEXTS`` distinct texts in the order of their hashes; of a long one, a
    window of ``WARM_UP_CHARACTERS`` from anywhere in it."""
    drawn = documents.where("text IS NOT NULL").select(F.xxhash64("text").alias("order"), "text")
    last = drawn.select("order").distinct().sort("order").limit(WARM_UP_TEXTS).agg(F.max("order")).first()[0]
    start = F.pmod("order", F.greatest(F.length("text") - WARM_UP_CHARACTERS + 1, F.lit(1))).cast("int") + 1
    windows = drawn.where(F.col("order") <= F.lit(last)).select("order", F.col("text").substr(start, F.lit(WARM_UP_CHARACTERS)).alias("text"))
    return windows.groupBy("order").agg(F.min("text").alias("text")).sort("order").select("text").toArrow()["text"].combine_chunks()


def _train(documents: DataFrame, net: Network, classes: np.ndarray) -> Network:
    """Train the network on ``documents`` in every task and average by the number of texts."""
    shared = documents.sparkSession.sparkContext.broadcast((net, classes))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, classes = shared.value
        trainer, texts = Trainer(net, 1e-3), 0
        for batch in slices(batches, most=SCORE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = words(data, offsets, NOT_SPACE)
            trainer.learn(_class_of(suffixes(data, found), classes), found.bounds)
            texts += batch.num_rows
        if texts:
            flat = np.concatenate([p.ravel() for p in trainer.net]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * texts), pa.array(np.full(len(flat), texts))], ["place", "value", "texts"])

    trained = documents.select("text").mapInArrow(learn, "place long, value double, texts long").groupBy("place")
    found = trained.agg((F.sum("value") / F.sum("texts")).alias("value")).sort("place").toArrow()  # one row per weight
    if not found.num_rows:
        return net
    parts = np.split(found["value"].to_numpy().astype(np.float32), np.cumsum([p.size for p in net])[:-1])
    return Network(*(part.reshape(p.shape) for part, p in zip(parts, net)))


def score_documents(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10-probability of every text of ``documents``, learnt from ``training``.

    Returns per document row ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (of the smoothed word
    frequencies alone) and ``score`` (of the network). Words are runs without white
    space, A-Z lower-cased. NULL counts as an empty text, which is just its end. With
    no training texts all words are unseen. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    corpus = training.select(F.col(text).cast("string").alias("text"))

    counts = materialize(count_words(corpus))
    by_suffix = materialize(counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.count("*").alias("v")))
    total, distinct = (int(x or 0) for x in by_suffix.agg(F.sum("n"), F.sum("v")).first())
    top = by_suffix.where(F.col("suffix") != END_SUFFIX).sort(F.desc("n"), "suffix").limit(CLASSES).collect()
    classes = np.array(sorted(r["suffix"] for r in top), np.int64)
    end = by_suffix.where(F.col("suffix") == END_SUFFIX).first()
    mass = {r["suffix"]: r["n"] + r["v"] for r in top}
    ends = end["n"] + end["v"] if end else 0
    sizes = np.array([ends, total + distinct - ends - sum(mass.values()), *(mass[s] for s in classes.tolist())], np.float64) + 1

    net = new_network(len(sizes), sizes / sizes.sum())
    warm_up = warm_up_texts(corpus)
    if len(warm_up):
        data, offsets = text_bytes(warm_up)
        found, trainer = words(data, offsets, NOT_SPACE), Trainer(net, 5e-3)
        for _ in range(WARM_UP_EPOCHS):
            trainer.learn(_class_of(suffixes(data, found), classes), found.bounds)
        net = trainer.net
    net = _train(corpus.where("text IS NOT NULL"), net, classes)

    # The least count at which the words counted so often are at most HEAD_WORDS.
    least, held = 1 << 62, 0
    for n, size in counts.groupBy("n").count().sort(F.desc("n")).toLocalIterator():
        held += size
        if held > HEAD_WORDS:
            break
        least = n
    head = counts.where(F.col("n") >= least).select("key", "n").toArrow()
    order = np.argsort(head["key"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((net, classes, np.log10(sizes), head["key"].to_numpy().view(np.uint64)[order], np.log10(head["n"].to_numpy()[order] + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, classes, log_sizes, keys, logs = shared.value
        for batch in slices(batches, most=SCORE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = words(data, offsets, NOT_SPACE)
            kind = _class_of(suffixes(data, found), classes)
            own = np.repeat(np.arange(batch.num_rows), found.counts)
            at = np.minimum(np.searchsorted(keys, found.keys), max(0, len(keys) - 1))
            known = keys[at] == found.keys if len(keys) else np.zeros(len(at), bool)
            add = lambda value, where=slice(None): np.bincount(own[where], value, batch.num_rows)
            network = class_log_likelihood(net, kind, found.bounds) / np.log(10) - add(log_sizes[kind]) - log_sizes[0]
            rare = np.flatnonzero(~known)
            missing = np.bincount(own[rare], minlength=batch.num_rows)
            raw = data.tobytes()
            digests = [hashlib.md5(raw[a:b]).digest() if m else None for a, b, m in zip(offsets, offsets[1:], missing)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(digests, pa.binary()), pa.array(found.counts + 1), pa.array(add(None, known).astype(np.int64)),
                    pa.array(add(logs[at[known]], known), pa.float64()), pa.array(network, pa.float64()), lists(pa.array(found.keys[rare].view(np.int64)), missing),
                ],
                ["id", "text_key", "n_tokens", "known", "logs", "network", "rare"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    scored = materialize(
        docs.mapInArrow(score, f"id {kind}, text_key binary, n_tokens long, known long, logs double, network double, rare array<long>")
    )
    rare = scored.where("text_key IS NOT NULL").select("text_key", "rare").dropDuplicates(["text_key"]).select("text_key", F.explode("rare").alias("key"))
    rest = (
        rare.join(counts.where(F.col("n") < least).select("key", "n"), "key")
        .groupBy("text_key")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    )
    end_logs = float(np.log10((end["n"] if end else 0) + 1))
    words_log = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + F.lit(end_logs)
    return left_join_known(scored, rest, "text_key").select(
        F.col("id").alias(doc_id),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(end is not None))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (words_log + F.col("network")).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log-likelihood of every document, learnt from six sevenths of the ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(documents, documents.where(~held_out)).withColumn("held_out", held_out)
