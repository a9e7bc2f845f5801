"""The manifest against a tree built at once in plain Python, with odd and repeated rows."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [*(row[f] for f in FIELDS[:-1]), text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The root, and for each node the siblings and places on its way."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
            paths[i].append((at % 3, run[: at % 3] + run[at % 3 + 1 :]))
        nodes = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        own = [at // 3 for at in own]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([leaf(r, r["text"]) for r in groups[s]]) for s in names}
    root, tops = grow([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for r, path in zip(groups[s], trees[s][1]):
            lost = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0
            node = leaf(r, r["text"].replace("\n", "") if lost and r["text"] else r["text"])
            for place, others in path + top:
                node = h("".join(others[:place] + [node] + others[place:]))
            proof = h("".join(x for _, others in path + top for x in others))
            out.append((r["doc_id"], leaf(r, r["text"]), trees[s][0], root, proof, node, node == root))
    return sorted(out, key=str)


def check(spark, tmp_path, rows, step=4):
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string, size long")
    table.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path), step)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = sorted((tuple(r) for r in found.collect()), key=str)
    assert got == plain_manifest([dict(zip((*FIELDS, "tree", "size"), r)) for r in rows])
    return got


@pytest.mark.parametrize("step", [1, 2, 4])
def test_manifest_equals_a_plain_tree(spark, tmp_path, step):
    # One group of most rows, a lone row, NULL and empty groups, and texts with lost line feeds.
    sources = ["web"] * 100 + [None] * 10 + ["", "ä"] + ["book"] * 27 + ["z1", "z2"] * 4
    rows = [(i * 7 % 1009, s, None if i % 5 else "en", i, None if i % 11 == 0 else f"é line {i}\n" * (i % 3), "x", 1) for i, s in enumerate(sources)]
    got = check(spark, tmp_path, rows, step)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_is_its_own_root(spark, tmp_path):
    ((_, own, subroot, root, *_),) = check(spark, tmp_path, [(3, None, None, None, None, None, None)])
    assert own == subroot == root


def test_repeated_and_missing_keys(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)], "k long, v string")
    rows = manifest.prove(table, "k", "v", [F.col("v")]).collect()
    assert len(rows) == 5 and all(r.folded_root == r.root for r in rows)
    assert manifest.prove(table.limit(0), "k", "v", [F.col("v")]).count() == 0
