"""Phrases against plain counting of every run of words, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.collocations import collocations


def plain(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in found:
            if p not in covered:
                score, _, left, right = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    plain_words = ["the", "of", "and", "a", "to"] * 6 + [f"w{i}" for i in range(40)] + ["É", "Zürich", "x|y"]
    phrases = ["new york", "New  York", "par\tavion", "in spite of the", "one two three four five six seven", "a b a b a b"]
    texts = []
    for i in range(900):
        words = pick.choices(plain_words, k=pick.randrange(1, 40))
        for _ in range(pick.randrange(3)):
            words.insert(pick.randrange(len(words) + 1), pick.choice(phrases))
        texts.append((pick.choice([" ", "  "]).join(words) + pick.choice([".", "\n", "!? "]) + pick.choice(words), pick.choice(["en", "en", "fr", None])))
    return texts + [(None, "en"), ("", "de"), ("...", None), ("one", "es")] + texts[:40]


@pytest.mark.parametrize("top, least", [(5, 20), (40, 8), (2000, 12)])
def test_phrases_equal_plain_counting(spark, rows, top, least):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(4)
    found = collocations(table, top=top, least=least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(rows, top, least)
    assert sorted(map(tuple, found.collect())) == want and len({r[0] for r in want}) >= 3


def test_batches_without_any_phrase(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = spark.createDataFrame([("lonely", "en")] * 50 + rows, "text string, lang string").coalesce(1)
        assert sorted(map(tuple, collocations(table, top=9, least=12).collect())) == plain([("lonely", "en")] * 50 + rows, 9, 12)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
