"""Secrets in text: known patterns and a battery of randomness tests.

Patterns find assignments to password-like names, access key ids and long hex
strings. Beyond them, every unbroken string of 20 or more key characters is
tested. Its encoding is inferred (hex, base32 or base64) and sets the alphabet:

* chi-squared uniformity, runs and serial correlation: a random string uses its
  symbols evenly, changes between the halves of its alphabet like a coin, and its
  neighbouring symbols are uncorrelated. A string that deviates by more than
  ``MAX_Z`` deviations is structured, not random.
* likelihood: how much likelier the string is as random symbols of its alphabet than
  as ordinary text. Text prefers its frequent letters and stays among lower-case
  letters, capitals or digits for a while, so long numbers and words in capitals
  are text, though they consist of hex or base32 symbols. Text exceeds a ratio of r
  with a chance of 1/r at most, which makes 1/r the string's p-value.

The false-discovery rate over all tested strings of the table is kept below
``FALSE_DISCOVERY_RATE`` by the Benjamini-Hochberg rule.

All of it is column expressions: one pass over the texts for the rule's
threshold, one for the spans, and no shuffle of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
KEY_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Letters a to z in a thousand of running text, the mean of common Latin-script languages.
LETTER_SHARES = (85, 15, 30, 42, 140, 13, 17, 30, 75, 4, 8, 45, 27, 75, 65, 23, 5, 65, 68, 70, 35, 13, 14, 4, 12, 8)
# How often text in unbroken strings changes between lower case, capitals, digits and signs.
TEXT_CHANGES = 0.25
CHANGE = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[+/_-])[^+/_-]"
MAX_Z = 3.3
FALSE_DISCOVERY_RATE = 0.001
EVIDENCE_STEPS = 8
MAX_EVIDENCE = 200

HEX_SYMBOLS = "0123456789abcdef"
BASE32_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
TEXT_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789"
BASE64_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str, secret: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost matches that do not overlap: (start, kind, end, found).

    What lies between the matches gives their places. Matches whose group
    ``secret`` is shorter than ``least`` are left out afterwards."""
    number = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(secret)).alias("secret"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), part["found"].alias("found"))
        spans = F.when(F.length(part["secret"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), spans.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _text_surprise(string: Column) -> Column:
    """Minus the logarithm of the chance of ``string`` as ordinary text.

    The class of the first symbol is left out: one of four, it weighs as much as the
    choice among the four alphabets (hex in either case, base32, base64) of random strings."""
    shares = [4, *(sum(LETTER_SHARES) / share for share in LETTER_SHARES), *[10] * 10]  # signs, letters, digits
    surprise = F.array(*(F.lit(math.log(x)) for x in shares))
    symbols = F.aggregate(F.split(F.lower(string), ""), F.lit(0.0), lambda total, c: total + surprise[F.instr(F.lit(TEXT_SYMBOLS), c)])
    changes = F.regexp_count(string, F.lit(CHANGE))
    return symbols - changes * math.log(TEXT_CHANGES / 3) - (F.length(string) - 1 - changes) * math.log(1 - TEXT_CHANGES)


def evidence(string: Column) -> Column:
    """Minus the logarithm of the p-value of ``string`` as ordinary text; 0 if it is
    structured. Large values mean random symbols."""
    lower = F.lower(string)
    is_hex = string.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    is_base32 = string.rlike("^[A-Z2-7]+$")
    symbols = F.when(is_hex, HEX_SYMBOLS).when(is_base32, BASE32_SYMBOLS).otherwise(BASE64_SYMBOLS)
    plain = F.when(is_hex, lower).otherwise(F.translate(string, "-_", "+/"))

    def places(pair: Column) -> Column:
        return F.transform(F.split(pair["plain"], ""), lambda c: F.instr(pair["symbols"], c) - 1)

    def tests(x: Column, size: Column) -> Column:
        n = F.size(x).cast("double")
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, c: total + F.pow(F.size(F.filter(x, lambda y: y == c)), F.lit(2.0)))
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] * 2 < size) != (p["b"] * 2 < size)))
        runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle)) / spread / F.sqrt(n - 1)

        uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        ratio = F.greatest(_text_surprise(string) - n * F.log(size), F.lit(0.0))
        return F.when((uneven <= MAX_Z) & (F.abs(runs) <= MAX_Z) & (F.abs(serial) <= MAX_Z), ratio).otherwise(0.0)

    return _let(
        F.struct(plain.alias("plain"), symbols.alias("symbols")),
        lambda pair: _let(places(pair), lambda x: tests(x, F.length(pair["symbols"]).cast("double"))),
    )


def discovery_threshold(documents: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> float:
    """The least evidence at which the expected share of false discoveries stays below ``rate``."""
    strings = documents.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(KEY_STRING), F.lit(0))).alias("string"))
    step = F.least(F.floor(evidence(F.col("string")) * EVIDENCE_STEPS), F.lit(MAX_EVIDENCE * EVIDENCE_STEPS))
    counts = sorted(strings.groupBy(step.alias("step")).count().collect(), reverse=True)  # one row per step at most
    tested, found, least = sum(n for _, n in counts), 0, math.inf
    for at, n in counts:
        found += n
        if at > 0 and tested * math.exp(-at / EVIDENCE_STEPS) <= rate * found:
            least = at / EVIDENCE_STEPS
    return least


def secret_spans(text: Column, threshold: float) -> Column:
    """All spans of secrets in ``text``, by start: array of (start, kind, end).

    Places count characters; ``end`` is exclusive. ``kind`` indexes ``KINDS``.
    Random strings that touch a pattern's span are not listed again. A NULL or
    empty text has none."""
    text = F.coalesce(text, F.lit(""))
    known = F.concat(_matches(text, ASSIGN, "assign", 1, 8), _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"))
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))

    def with_random(both: Column) -> Column:
        new = F.filter(
            both["strings"],
            lambda s: ~F.exists(both["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & (evidence(s["found"]) >= threshold),
        )
        return F.array_sort(F.transform(F.concat(both["known"], new), place))

    return _let(F.struct(known.alias("known"), _matches(text, KEY_STRING, "random").alias("strings")), with_random)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "<redacted>") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``. All rows and
    columns stay; a column ``n_chars`` is counted anew."""
    spans = secret_spans(F.col(text), discovery_threshold(documents, text))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        before = F.col(text).substr(state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = F.aggregate("__spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.col(text).substr(s["at"] + 1, F.length(text))))
    out = documents.withColumn("__spans", spans).withColumn(text, F.when(F.size("__spans") > 0, whole).otherwise(F.col(text)))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by pattern and all spans."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text"), discovery_threshold(documents)).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
