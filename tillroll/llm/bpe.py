"""Byte-pair encoding as a streaming transducer with bounded lookahead.

A merge can depend on text to its right only through earlier merges, so for a
given merge list there is a distance beyond which later bytes cannot change a
token. ``sufficient_lookahead`` computes a bound for it. The encoder reads a word
piece by piece, emits a token once it lies that far behind the last byte read,
and forgets it; a word of any length takes constant memory. Decoding feeds token
ids one by one through a byte-to-text state machine.

The encoder follows a tokenizer file of the ``tokenizers`` library: composed
Unicode, white space squeezed, lower case, its split pattern, byte symbols, and a
suffix on the last symbol of a word.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.batches import lists, slices

TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 200_000
PIECE_CHARACTERS = 1 << 20
NEVER = 1 << 30  # the rank of a pair that does not merge
SPACE = regex.compile(r"[ \n]")


class Memo(dict):
    """Results of ``make`` for short strings, made when first asked for. Once half of
    ``CACHED_WORDS`` are held, these become the older half, and those asked for again
    move back; so frequent words stay and the size is bounded."""

    def __init__(self, make: Callable[[str], str]):
        self.make = make
        self.older: dict[str, str] = {}

    def __missing__(self, key: str) -> str:
        value = self.older.get(key) or self.make(key)
        if len(key) < 64:
            if len(self) >= CACHED_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable in Latin-1, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """How many symbols behind a token's end can still change it, at most.

    Whether ``left + right`` merge depends on ``right`` and on earlier merges that
    take an end of ``right`` away to the right; those depend on what they took.
    """
    reach: dict[str, int] = {}
    longest = most = 1
    for left, right in merges:
        length = len(right.removesuffix(suffix))
        own = length
        if not right.endswith(suffix):
            own += max((reach.get(right[k:], 0) for k in range(length)), default=0)
        reach[left] = max(reach.get(left, 0), own)
        longest, most = max(longest, len(left) + length), max(most, own)
    return most + longest


class Tokenizer:
    """Encoder and decoder for the text of a tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # By the ids of two symbols: the rank of their merge. By rank: the id of the result.
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.chunk = 4 * self.lookahead
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = added
        self.symbols = {i: s for s, i in self.ids.items()} | {i: s for s, i in added.items()}
        self.special_pattern = regex.compile("|".join(f"({regex.escape(s)})" for s in sorted(added, key=len, reverse=True)) or r"(?!)")
        self.word_pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.of_byte = byte_symbols()
        self.to_byte = {s: b for b, s in enumerate(self.of_byte)}
        self.inner = [self.ids[s] for s in self.of_byte]
        self.last = [self.ids[s + self.suffix] for s in self.of_byte]
        self.width = {i: len(s.removesuffix(self.suffix)) for s, i in self.ids.items()}
        self.ids_of_word = Memo(lambda word: " ".join(map(str, self.tokens(word))))
        self.symbols_of_ids = Memo(lambda ids: " ".join(self.symbols[int(i)] for i in ids.split()))

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to the ids of symbols, by rank, then from the left."""
        rank_of, merged = self.ranks.get, self.merged
        if len(symbols) <= 64:
            ranks = [rank_of(pair, NEVER) for pair in zip(symbols, symbols[1:])]
            while ranks and (rank := min(ranks)) < NEVER:
                i = ranks.index(rank)
                symbols[i : i + 2] = [merged[rank]]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank_of((symbols[i - 1], symbols[i]), NEVER)
                if i < len(ranks):
                    ranks[i] = rank_of((symbols[i], symbols[i + 1]), NEVER)
            return symbols
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap = [(self.ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := (symbols[a], symbols[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, pair))
        return [s for s in symbols if s >= 0]

    def tokens(self, word: str) -> Iterator[int]:
        """The token ids of one word. Each is emitted once no later byte can change it."""
        held: list[int] = []
        for start in range(0, len(word), self.chunk):
            piece = word[start : start + self.chunk].encode("utf-8", "replace")
            held += [self.inner[b] for b in piece]
            if start + self.chunk >= len(word):
                held[-1] = self.last[piece[-1]]
                yield from self._merge(held)
                return
            stable, at = len(held) - self.lookahead, 0
            for token in self._merge(list(held)):
                if at + self.width[token] > stable:
                    break
                at += self.width[token]
                yield token
            held = held[at:]

    def encoded_pieces(self, text: str) -> Iterator[list[str]]:
        """The ids of each word or special token, as text, for one piece of ``text`` after
        another. Pieces end at white space, which no token crosses."""
        start = 0
        while start < len(text):
            end = SPACE.search(text, start + PIECE_CHARACTERS)
            piece, start = text[start : end.start() if end else None], end.start() if end else len(text)
            for part in self.special_pattern.split(piece) if "<|" in piece else (piece,):
                if part in self.special:
                    yield [str(self.special[part])]
                elif part:
                    # Lower case is taken character by character, without Greek final sigma.
                    plain = part if part.isascii() else regex.sub(r"\s+", " ", unicodedata.normalize("NFC", part)).replace("Σ", "σ")
                    yield list(map(self.ids_of_word.__getitem__, self.word_pattern.findall(plain.lower())))

    def encode(self, text: str) -> list[int]:
        """All token ids of ``text``."""
        return [int(i) for words in self.encoded_pieces(text) for ids in words for i in ids.split()]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text of a stream of ids, piece by piece. Word ends become spaces;
        a character is emitted when its last byte has come."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            symbol = self.symbols[i]
            if symbol in self.special:
                yield machine.decode(b"", True) + symbol
                machine.reset()
                continue
            ends = bool(self.suffix) and symbol.endswith(self.suffix)
            yield machine.decode(bytes(self.to_byte[c] for c in (symbol.removesuffix(self.suffix) if ends else symbol)), ends) + " " * ends
        yield machine.decode(b"", True)


_loaded: dict[str, Tokenizer] = {}


def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer of a file's text, made once in each Python process."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Tokenizer(definition)
    return _loaded[key]


def encode_documents(documents: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every text.

    ``definition`` is the text of a tokenizer file. Returns per document row
    ``doc_id``, ``n_tokens``, ``ids`` (array<int>; left out without ``with_ids``),
    ``ids_sha256`` (of the decimal ids, joined by one space) and
    ``decoded_sha256`` (of the symbols that the ids stand for, joined likewise, as the
    library decodes where a tokenizer file names no decoder). NULL counts as an empty
    text, which has no tokens. Other columns are ignored.

    A text is encoded and hashed piece by piece, so it is never held as a list of words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in slices(batches):
            counts, digests, pieces = [], [], []
            for value in batch.column("text").to_pylist():
                n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                for words in tokenizer.encoded_pieces(value or ""):
                    if words:
                        joined = " ".join(words)
                        ids_hash.update((" " * (n > 0) + joined).encode())
                        text_hash.update((" " * (n > 0) + " ".join(map(tokenizer.symbols_of_ids.__getitem__, words))).encode())
                        n += joined.count(" ") + 1
                        if with_ids:
                            pieces.append(joined)
                counts.append(n)
                digests.append((ids_hash.hexdigest(), text_hash.hexdigest()))
            columns = {"id": batch.column("id"), "n_tokens": pa.array(counts, pa.int64())}
            if with_ids:
                columns["ids"] = lists(pa.array(np.fromstring(" ".join(pieces), np.int32, sep=" ")), np.array(counts))
            first, second = zip(*digests)
            yield pa.RecordBatch.from_pydict(columns | {"ids_sha256": pa.array(first, pa.string()), "decoded_sha256": pa.array(second, pa.string())})

    docs = documents.selectExpr(f"`{doc_id}` AS id", f"CAST(`{text}` AS string) AS text")
    kind = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(encode, f"id {kind}, n_tokens long, {'ids array<int>, ' * with_ids}ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", doc_id)


def read_definition(path: str | None = None) -> str:
    """The text of the tokenizer file at ``path``, by default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded ids."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), read_definition(), with_ids=False)
