"""Periodic runs, exact vector search and the conversation trie against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hopgraph.llm.conversation_trie import conversation_trie
from hopgraph.llm.periodic_runs import periodic_runs, word_runs
from hopgraph.llm.vector_search import digits, embedding_neighbours, nearest_vectors, weights


def _plain_runs(words, min_words=6, min_repeats=4):
    """Try every period from every word; a run whose words also repeat with a smaller period is left out."""
    runs = []
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            part = words[start : start + length]
            smaller = any(part[p:] == part[:-p] for p in range(1, q))
            if length >= max(min_words, min_repeats * q) and end > start and not smaller:
                runs.append((start, length, q))
            start = end + 1
    return sorted(runs)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (10, 3)])
def test_runs_of_random_words_equal_a_plain_search(limits):
    r = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(r.randrange(1, 4)):
            parts = [[r.randrange(r.choice([1, 2, 3])) for _ in range(r.randrange(1, 6))] * r.randrange(1, 8) for _ in range(r.randrange(5))]
            texts.append([w for p in parts for w in p])
        firsts = np.cumsum([0] + [len(t) for t in texts])
        expected = sorted((a + int(f), n, q) for f, t in zip(firsts, texts) for a, n, q in _plain_runs(t, *limits))
        assert sorted(word_runs(np.array([w for t in texts for w in t], np.uint64), firsts, *limits)) == expected


def test_runs_of_odd_texts(spark):
    texts = {
        0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a a a a a", 5: " a\ta a\n a a a ", 6: "x " + "b c " * 4 + "y", 7: "A a A a a A",
        8: "ß é " * 5, 9: "a " * 300_000, 10: "\x1c \x1c \x1c \x1c \x1c \x1c",
    }
    docs = spark.createDataFrame([(i, "other", t) for i, t in texts.items()] + [(5, None, texts[5])], "doc_id int, runs string, text string")
    rows = periodic_runs(docs).collect()
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert len(rows) == len(texts) + 1
    assert found == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([], "a a a a a"), 5: ([(0, 6, 1)], "a"),
        6: ([(1, 8, 2)], "x b c y"), 7: ([], "A a A a a A"), 8: ([(0, 10, 2)], "ß é"), 9: ([(0, 300_000, 1)], "a"), 10: ([(0, 6, 1)], "\x1c"),
    }
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digits_give_back_the_integers():
    values = np.array([[0, 1, -1, 7, 8, -8, -9], [255, 256, -256, 4095, -4096, 123456, -654321]])
    parts = digits(values)
    assert (sum(w * p for w, p in zip(weights(len(parts)), parts, strict=True)) == values).all()
    assert all(p.min() >= -128 and p.max() <= 127 for p in parts)


def _plain_neighbours(rows, queries, k, scale=256):
    whole = {i: np.floor(np.array(v, float) * scale).astype(int) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for q in queries:
        if q in whole:
            best = sorted((-int((whole[q] * v).sum()), i) for i, v in whole.items() if i != q)[:k]
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize(("spread", "k"), [(1.0, 5), (40.0, 3), (0.004, 5)])
def test_neighbours_equal_a_plain_search(spark, spread, k):
    r = np.random.default_rng(3)
    made = (r.normal(size=(700, 12)) * spread).tolist()
    made[100:400] = [made[100]] * 300  # one vector many times over
    rows = list(enumerate(made)) + [(700, None), (710, [None] * 12), (720, [float("nan")] * 12), (730, [float("inf")] + [0.0] * 11)]
    vectors = spark.createDataFrame([(i, "x", v) for i, v in rows], "vec_id long, score string, embedding array<double>").repartition(3)
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == _plain_neighbours(rows, range(0, 740, 10), k)


def test_neighbours_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [0.5, 1.0]), (1, [1.0]), (2, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(vectors, vectors).orderBy("query_id").collect()] == [(0, 1, 1, 128 * 256), (1, 1, 0, 128 * 256)]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbours_in_the_embeddings_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = embedding_neighbours(spark, odd).collect()
    assert sorted(map(tuple, found)) == _plain_neighbours(rows, [r.vec_id for r in rows if r.vec_id % 50 == 0], 5)


def _plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, rows = defaultdict(int), defaultdict(int), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_turns", [7, 60, 10**6])
def test_trie_equals_a_plain_one_however_the_ranges_are_split(spark, range_turns):
    r = random.Random(5)
    turns = [("user", "é"), ("user", ""), ("", "user"), ("bot", "yes"), ("bot", "no")]  # made-up turns
    conversations = {c: tuple(r.choice(turns[: r.choice([1, 2, 5])]) for _ in range(r.randrange(6))) for c in range(-20, 200)}
    conversations |= {c: (turns[0], turns[3]) * 4 for c in range(300, 500)}  # one conversation many times over
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, t in conversations.items() for k, (role, text) in enumerate(t)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(table.repartition(3), ids, range_turns)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_trie(conversations)


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none).count() == 0
