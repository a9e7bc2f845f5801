"""Phrases whose words belong together, by best-first growth with score bounds.

A phrase's score compares how often it occurs with how often its two parts would meet
by chance, at its weakest cut. No phrase occurs more often than its parts do, so a
phrase that starts or ends with a word of frequency f scores at most ``1000 n / f``, in a
language of n words: rare words promise most, and frequent ones can be left alone
once enough good phrases are known.

The frontier is the set of words that phrases may start and end with. It opens with the
rarest words, up to an eighth of a language's text. Phrases are grown from it over all
texts: pairs first, then longer ones along frequent pairs. The last score of the resulting
top list tells which further words could still reach it, ties included. The frontier is
extended by exactly these and the growth repeated; the list can only have risen then,
so it is settled. In a language with too few phrases, every word joins the frontier.

Growth decides by hashes what may be frequent, with tables of bounded size; what passes
is counted again by its text. So counts are exact, and no table grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import LOWER, grams, mix, slices, text_bytes, words
from tillroll.llm.membership import bit_table, maybe_in
from tillroll.sources.checkpoints import materialize

LONGEST = 5
LEAST = 100
TOP = 2000
OPENING_SHARE = 1 / 8

# Bytes that end a piece of text (. , ; : ! ? and line ends) and those that part words.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[[*b" \t"]] = False


class _Runs(NamedTuple):
    """The words of a slice. ``piece`` numbers the pieces; ``salt`` is a hash of the language."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    piece: np.ndarray
    salt: np.ndarray
    language: np.ndarray
    languages: list[str]

    def phrase_keys(self, size: int) -> np.ndarray:
        """A hash of language and words for each run of ``size`` words; 0 where a run crosses pieces."""
        found = mix(grams(self.keys, size) + self.salt[: max(len(self.keys) - size + 1, 0)])
        return np.where(self.piece[size - 1 :] == self.piece[: len(found)], found | np.uint64(1), np.uint64(0))

    def phrase(self, at: int, size: int) -> str:
        return b" ".join(self.text[self.starts[at] : self.ends[at + size - 1]].split()).decode("utf-8", "replace")


def _runs(batch: pa.RecordBatch) -> _Runs:
    data, offsets = text_bytes(batch.column("text"))
    found = words(data, offsets, WORD_BYTES)
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    passed = breaks[found.starts]
    new = np.ones(len(text), bool)
    new[1:] = (passed[1:] != passed[:-1]) | (text[1:] != text[:-1])
    language = batch.column("lang").dictionary_encode()
    names = language.dictionary.to_pylist()
    salts = np.array([int.from_bytes(md5(name.encode()).digest()[:8], "little") for name in names], np.uint64)
    own = language.indices.to_numpy()[text]
    return _Runs(LOWER[data].tobytes(), found.starts, found.ends, found.keys, np.cumsum(new), salts[own], own, names)


def _scan(documents: DataFrame, schema: str, rows: Callable[[_Runs], Iterator[list]]) -> DataFrame:
    """The columns that ``rows`` gives for each slice of the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = _runs(batch)
            if len(runs.keys):
                for columns in rows(runs):
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, typed.types)], schema=typed)

    kinds = {"string": pa.string(), "long": pa.int64()}
    typed = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(","))])
    return documents.mapInArrow(scan, schema)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(keys, return_counts=True)
    return found.view(np.int64), counts


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, phrase (a single word), key and f, its frequency."""

    def rows(runs: _Runs) -> Iterator[list]:
        keys, at, counts = np.unique(runs.phrase_keys(1), return_index=True, return_counts=True)
        yield [[runs.languages[i] for i in runs.language[at]], [runs.phrase(i, 1) for i in at], keys.view(np.int64), counts]

    return _scan(documents, "lang string, phrase string, key long, f long", rows).groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f"))


def _frequent(keys: DataFrame, least: int) -> DataFrame:
    return materialize(keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"))


def _grow(documents: DataFrame, frequent_words: np.ndarray, frontier: np.ndarray, least: int) -> DataFrame:
    """Phrases of two to ``LONGEST`` words between words of the frontier that occur at
    least ``least`` times.

    Columns: lang, phrase, size, a (its frequency) and alone, whether its neighbours
    differ: no phrase one word longer is as frequent."""
    share = documents.sparkSession.sparkContext.broadcast
    known = share((frequent_words, frontier))

    def marks(runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
        keys = runs.phrase_keys(1)
        return maybe_in(known.value[0], keys), maybe_in(known.value[1], keys)

    def pairs(runs: _Runs) -> Iterator[list]:
        frequent, open_words = marks(runs)
        keys = runs.phrase_keys(2)
        yield [*_counted(keys[(keys != 0) & open_words[:-1] & frequent[1:]])]

    pair_table = share(bit_table(_frequent(_scan(documents, "key long, n long", pairs), least), "key"))

    def likely(runs: _Runs) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """size, places and keys of the phrases whose pairs may all be frequent."""
        frequent, open_words = marks(runs)
        keys = runs.phrase_keys(2)
        fits = (keys != 0) & frequent[:-1] & frequent[1:] & (~open_words[:-1] | maybe_in(pair_table.value, keys))
        chain = fits & open_words[:-1]
        for size in range(2, LONGEST + 1):
            if size > 2:
                chain = chain[:-1] & fits[size - 2 :]
            at = np.flatnonzero(chain & open_words[size - 1 :])
            yield size, at, runs.phrase_keys(size)[at]

    def longer(runs: _Runs) -> Iterator[list]:
        yield [*_counted(np.concatenate([keys for size, _, keys in likely(runs) if size > 2]))]

    table = share(bit_table(_frequent(_scan(documents, "key long, n long", longer), least), "key"))

    def phrases(runs: _Runs) -> Iterator[list]:
        same = np.concatenate([[False], runs.piece[1:] == runs.piece[:-1], [False]])
        around = np.concatenate([[0], runs.keys.view(np.int64), [0]])
        before, after = np.where(same[:-1], around[:-2], 0), np.where(same[1:], around[2:], 0)
        for size, at, keys in likely(runs):
            if size > 2:
                kept = maybe_in(table.value, keys)
                at, keys = at[kept], keys[kept]
            if len(at):
                order = np.argsort(keys, kind="stable")
                first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
                at = at[order]
                one = at[first]
                ends = [f.reduceat(side, first) for side in (before[at], after[at + size - 1]) for f in (np.minimum, np.maximum)]
                counts = np.diff(np.append(first, len(at)))
                yield [[runs.languages[i] for i in runs.language[one]], [runs.phrase(i, size) for i in one], np.full(len(one), size), counts, *ends]

    found = _scan(documents, "lang string, phrase string, size long, a long, b0 long, b1 long, c0 long, c1 long", phrases)
    sums = found.groupBy("lang", "phrase", "size").agg(
        F.sum("a").alias("a"), F.min("b0").alias("b0"), F.max("b1").alias("b1"), F.min("c0").alias("c0"), F.max("c1").alias("c1")
    )
    bound = F.expr(f"size < {LONGEST} AND ((b0 = b1 AND b0 <> 0) OR (c0 = c1 AND c0 <> 0))")
    return sums.where(F.col("a") >= least).select("lang", "phrase", "size", "a", (~bound).alias("alone"))


def _frequencies(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """lang, phrase and f of the given phrases of two words or more."""

    def whole(runs: _Runs) -> Iterator[list]:
        for size in range(2, LONGEST):
            keys = runs.phrase_keys(size)
            yield [keys[keys != 0].view(np.int64)]

    table = documents.sparkSession.sparkContext.broadcast(bit_table(materialize(_scan(parts.withColumnRenamed("phrase", "text"), "key long", whole)), "key"))

    def rows(runs: _Runs) -> Iterator[list]:
        for size in range(2, LONGEST):
            keys = runs.phrase_keys(size)
            at = np.flatnonzero((keys != 0) & maybe_in(table.value, keys))
            _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
            one = at[first]
            yield [[runs.languages[i] for i in runs.language[one]], [runs.phrase(i, size) for i in one], counts]

    found = _scan(documents, "lang string, phrase string, f long", rows)
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).join(parts, ["lang", "phrase"], "left_semi")


def _scored(phrases: DataFrame, known: DataFrame, totals: DataFrame, documents: DataFrame) -> DataFrame:
    """``phrases`` with l, r, n and score of their weakest cut (the first of equal ones)."""
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(split, F.lit(1), F.col("k").cast("int")), " ").alias("left"),
        F.array_join(F.slice(split, (F.col("k") + 1).cast("int"), F.col("size").cast("int")), " ").alias("right"),
    )
    parts = materialize(cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase")).where("instr(phrase, ' ') > 0").distinct())
    counts = materialize(known.select("lang", "phrase", "f").unionByName(_frequencies(documents, parts)))
    big = "CAST({} AS DECIMAL(17, 0))".format
    score = F.expr(f"(1000BD * {big('a')} * {big('n')}) DIV ({big('l')} * {big('r')})")
    joined = (
        cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals.select("lang", "n"), "lang")
        .withColumn("score", score)
    )
    weakest = joined.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.*").drop("k")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, best first.

    Words are runs without white space, A-Z lower-cased, in pieces that end at
    punctuation or a line end. A phrase occurs at least ``least`` times; its score is
    floor(1000 a n / (l r)) at the cut where that is lowest: a is its frequency, l and r
    those of its parts, and n all words of the language. A phrase that always stands in
    one longer phrase is left to that one. NULL texts are empty; a NULL language is
    ``und``. Repeated rows count as often as they occur.

    Returns lang, rank (from 1), phrase, a, l, r, n and score. Ties go to the larger a, then
    to the phrase in byte order.
    """
    docs = documents.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counts = materialize(word_counts(docs))
    frequent = materialize(counts.where(F.col("f") >= least))
    frequent_table = bit_table(frequent, "key")

    # The rarest frequent words, as long as together they make up a small share of the text.
    totals = materialize(counts.groupBy("lang").agg(F.sum("f").alias("n")))
    by_frequency = frequent.groupBy("lang", "f").agg((F.count("*") * F.col("f")).alias("words"))
    below = F.expr("sum(words) OVER (PARTITION BY lang ORDER BY f)")
    opening = by_frequency.withColumn("below", below).join(totals, "lang").where(F.col("below") <= OPENING_SHARE * F.col("n"))
    reach = totals.join(opening.groupBy("lang").agg(F.max("f").alias("upto")), "lang", "left")
    reach = materialize(reach.select("lang", "n", F.coalesce("upto", F.lit(least)).alias("upto")))

    while True:
        frontier = bit_table(frequent.join(reach, "lang").where("f <= upto"), "key")
        phrases = materialize(_grow(docs, frequent_table, frontier, least).where("alone"))
        scored = _scored(phrases, frequent, reach, docs)
        order = "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"
        ranked = materialize(scored.withColumn("rank", F.expr(order)).where(F.col("rank") <= top))
        last = ranked.where((F.col("rank") == top) & (F.col("score") > 0)).select("lang", F.col("score").alias("least_score"))
        wanted = F.coalesce(F.least(F.floor(1000 * F.col("n").cast("decimal(20,0)") / F.col("least_score")).cast("long"), F.col("n")), F.col("n"))
        wider = materialize(reach.join(last, "lang", "left").select("lang", "n", F.greatest("upto", wanted).alias("upto")))
        if wider.join(reach.withColumnRenamed("upto", "before"), "lang").where("upto > before").isEmpty():
            return ranked.select("lang", F.col("rank").cast("int").alias("rank"), "phrase", "a", "l", "r", "n", "score")
        reach = wider


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
