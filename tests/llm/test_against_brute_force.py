"""Operators against plain versions of the same rule, and models on held-out rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import bpe, decontamination, language_model, near_duplicates, neighbours, set_links, sharding, toxicity


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


def test_contamination_finds_every_shared_run(spark, data_dir, documents):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {}
    for item, text in items.collect():
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[i : i + size]), set()).add(item)
    want = {}
    for doc, text in documents.select("doc_id", "text").collect():
        words, hit, found = split(text), set(), set()
        for size in {len(run) for run in runs}:
            for i in range(len(words) - size + 1):
                if same := runs.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= same
        want[doc] = (len(words), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in decontamination.contamination(documents, items).collect()}
    assert got == want and any(hit for _, hit, _ in want.values())


def similar_groups(documents):
    """The smallest doc_id that each document's links reach, from all pairs of sets."""
    sets = {}
    for doc, text in documents.select("doc_id", "text").collect():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return group


def test_near_duplicates_link_every_similar_pair(documents):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(documents).collect()}
    assert got == similar_groups(documents)


def test_near_duplicates_in_a_bucket_of_many_blocks(spark, monkeypatch):
    # Made-up texts: variants of one text, most pairs of them just below the threshold.
    monkeypatch.setattr(set_links, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    pick = random.Random(5)
    rows = []
    for doc in range(80):
        words = [f"w{i}" for i in range(150)]
        for at in pick.sample(range(150), pick.randrange(1, 5)):
            words[at] = f"x{pick.randrange(10**6)}"
        rows.append((doc, " ".join(words)))
    family = spark.createDataFrame(rows, "doc_id long, text string")
    want = similar_groups(family)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(family).collect()}
    assert got == want and 1 < len(set(want.values())) < len(want)


def test_token_digests_equal_the_tokenizers_library(spark, monkeypatch, documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    rows.append((-1, "Long text é of many words.\n" * 90_000 + "<|endoftext|> end"))  # more than one slice and piece
    found = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), bpe.read_definition(path))
    got = {r.doc_id: (r.n_tokens, r.ids, r.ids_sha256, r.decoded_sha256) for r in found.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (len(ids), ids, digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))), doc


def test_tokens_equal_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer(bpe.read_definition(path))
    pick = random.Random(3)
    pieces = ["a", "Σ", "İ", "ß", "é", " ", "\n", "\x85", "\x1c", "'s", "'RE", "1", "½", "漢", "😀", "<|endoftext|>", "<|", "_", "th", "ing"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 30))) for _ in range(3000)]
    # Unbroken words far longer than the encoder's window.
    texts += ["".join(pick.choices(["th", "in", "an", "e", "r", "ing", "s"], k=6000)) for _ in range(5)] + ["a" * 20000]
    for text in texts:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_neighbour_recall():
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(40, 16))
    vectors = centers[draw.integers(0, 40, 4000)] + draw.normal(size=(4000, 16)) * 0.6
    router, visits = neighbours.fit_router(vectors, 8)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(-router.logits(unit.astype(np.float32)), axis=1)
    nearest = neighbours._graph(unit.astype(np.float32), 5)
    found = (order[:, :visits][:, None, :] == order[nearest, 0][:, :, None]).any(axis=2)
    assert visits < 8 and found.mean() >= 0.9


def test_communication_matrix_is_exact_and_fair():
    sizes = np.array([10, 0, 7, 33, 1])
    draws = np.stack([sharding.communication_matrix(sizes, 4, seed) for seed in range(400)])
    assert (draws.sum(axis=2) == sizes).all() and np.ptp(draws.sum(axis=1), axis=1).max() <= 1
    assert np.abs(draws.mean(axis=0) - sizes[:, None] / 4).max() < 0.5


def test_toxicity_recognises_unseen_spellings():
    pick = random.Random(1)
    plain = ["".join(pick.choices("aeioulmnrst", k=pick.randint(2, 8))) for _ in range(400)]
    bad = ["grumblox", "grumbloxed", "snarkwit", "snarkwits"]  # invented insults
    texts, labels = [], []
    for i in range(1500):
        words = pick.choices(plain, k=40)
        if i % 3 == 0:
            words[pick.randrange(40)] = pick.choice(bad)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(pa.array(texts), np.array(labels), (2 / 3, 1 / 3))
    new = [" ".join(pick.choices(plain, k=40) + extra) for extra in [["grumbloxes"], ["snarkwitty"]] * 20 + [[]] * 40]
    margin = toxicity.margins(model, pa.array(new))
    assert ((margin > 0) == np.repeat([True, False], 40)).mean() > 0.9


def test_likelihood_beats_word_frequencies_on_held_out_texts(spark, data_dir):
    rows = language_model.document_likelihood(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)


def test_window_states_carry_over():
    """A text scores the same alone and beside others, whatever the windows."""
    draw = np.random.default_rng(2)
    net = language_model.new_network(5, np.full(5, 0.2))
    classes, bounds = draw.integers(1, 5, 300), np.array([0, 200, 200, 300])
    together = language_model.class_log_likelihood(net, classes, bounds)
    alone = [language_model.class_log_likelihood(net, classes[a:b], np.array([0, b - a]))[0] for a, b in zip(bounds, bounds[1:])]
    assert np.allclose(together, alone, rtol=1e-5)
