"""The n-gram join against all pairs of plain sets, on made-up families of near copies."""

import random
import re

import pytest

from tillroll.llm import ngram_join, set_links


def reachable(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


def family(pick, first, count, length, most):
    base = [f"b{first}x{i}" for i in range(length)]
    for doc in range(count):
        words = list(base)
        for _ in range(pick.randrange(most + 1)):
            words[pick.randrange(length)] = f"c{pick.randrange(10**6)}"
        yield first + doc, " ".join(words)


@pytest.mark.parametrize("block", [8, 256])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_links, "BLOCK", block)
    pick = random.Random(block)
    shared = " ".join(f"s{i}" for i in range(60))  # a passage that many texts repeat
    rows = [*family(pick, 0, 70, 100, 4), *family(pick, 100, 40, 300, 12), *family(pick, 200, 20, 12, 1)]
    rows += [(300 + i, f"{shared} " + " ".join(pick.choices("abcdefgh", k=pick.randrange(30)))) for i in range(60)]
    rows += [(400, "One two"), (401, "one  TWO"), (402, "one"), (403, None), (404, " \n "), (None, "one two"), (400, "one two"), (None, "lonely text here now"), (5, rows[5][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    got = sorted((tuple(r) for r in ngram_join.similar_documents(table).collect()), key=str)
    assert got == reachable(rows) and len({r[2] for r in got}) > 40


def test_sets_are_fetched_only_where_a_link_is_open(spark):
    # Nodes 1 and 2 may be linked and meet in two buckets; 3 is unlike them, 4 is settled with 1.
    sketch = {b"1": 10, b"2": 10, b"3": 99, b"4": 10}
    nodes = {7: b"12", 8: b"123", 9: b"34", 10: b"14"}
    rows = [(0, key, bytes([n]), b"1" if n == ord("4") else bytes([n]), sketch[bytes([n])].to_bytes(4, "little")) for key, held in nodes.items() for n in held]
    members = spark.createDataFrame(rows, "band int, key long, node binary, component binary, sketch binary")
    undecided = set_links._undecided(members, lambda table, band, i, others: table[others, 0] == table[i, 0])
    assert sorted((r.key, bytes(r.node)) for r in undecided.collect()) == [(7, b"1"), (7, b"2"), (8, b"1"), (8, b"2")]
    assert sorted((r.key, bytes(r.node)) for r in set_links._distinct_buckets(undecided).collect()) == [(7, b"1"), (7, b"2")]


def test_prefix_covers_the_allowed_difference():
    for n in range(1, 300):
        assert ngram_join.prefix_size(n, 90) == n - -(-90 * n // 100) + 1


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
