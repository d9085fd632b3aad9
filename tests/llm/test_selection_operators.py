"""Resampling, quality scores and the prefix trie against brute-force versions or held-out labels, on small rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from cohortlens.llm import prefix_trie, quality, resampling

SCHEMA = "doc_id long, text string, score string, rank int, fit boolean"


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, True) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"W{rng.randrange(vocabulary)}{rng.choice(['', '', ',', '.', '!?'])}" for _ in range(words))


@pytest.mark.parametrize("most", [1, 2])
def test_resampling_follows_its_definition(spark, most):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "É́ß中😀 a", "x" * 5000, "a-b_c\x00d"] + [prose(rng, rng.randrange(60)) for _ in range(300)]
    texts += texts[-20:]
    target = [None, "", *[prose(rng, 30, 50) for _ in range(20)]]

    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
        return [crc32(r.encode()) % 100 for r in runs], len(words)
    found = [features(t) for t in texts]
    s, t = Counter(b for f, _ in found for b in f), Counter(b for x in target for b in features(x)[0])
    gains = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)}
    want = {}
    for i, (f, n) in enumerate(found):
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    drawn = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for place, i in enumerate(drawn[:10 * len(drawn) // 100]):
        want[i][4] = place + 1
    rows = resampling.resample(table(spark, texts), table(spark, target), max_words=most, buckets=100).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in rows} == want and len(rows) == len(texts)


def test_equal_scores_are_ranked_by_id(spark):
    scored = spark.createDataFrame([(i, 30 if i % 3 else 5, 7) for i in range(90)], "doc_id long, n_words long, score long")
    ranks = {r.doc_id: r["rank"] for r in resampling.with_ranks(scored, percent=50).collect()}
    fit = [i for i in range(90) if i % 3]
    assert ranks == {i: fit.index(i) + 1 if i in fit[:30] else None for i in range(90)}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    # Made-up texts: good ones are prose, bad ones shout, repeat a word or are full of signs.
    bad = [lambda: prose(rng, 80).upper().replace(" ", "!! "), lambda: "again " * rng.randrange(20, 90), lambda: prose(rng, 60).replace(" ", " ### ")]
    texts = [bad[i % 3]() if i % 4 == 0 else prose(rng, rng.randrange(5, 200)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0) if i % 50 else None) for i in range(900)], "doc_id long, quality int")
    model = quality.learn_quality(table(spark, texts), labels.where("doc_id < 600"))
    rows = {r.doc_id: r.score for r in quality.score_quality(table(spark, texts + [None, "", "x" * 100_000]), model).collect()}
    assert len(rows) == 903 and all(0 <= s <= 1 for s in rows.values()) and rows[900] == rows[901]
    assert sum((rows[i] >= 0.5) == (i % 4 != 0) for i in range(600, 900)) > 285


def test_quality_without_labels_or_documents(spark):
    docs = table(spark, ["some text", None])
    none = spark.createDataFrame([(0, None)], "doc_id long, quality int")
    assert len({r.score for r in quality.score_quality(docs, quality.learn_quality(docs, none)).collect()}) == 1
    assert quality.score_quality(docs.limit(0), quality.learn_quality(docs.limit(0), none)).count() == 0


def test_calibration_rises_and_keeps_the_mean():
    rng = np.random.default_rng(3)
    outputs = rng.normal(size=500)
    labels = (rng.random(500) < 1 / (1 + np.exp(-3 * outputs))).astype(float)
    at, chances = quality.isotonic(outputs, labels)
    assert all(np.diff(at) > 0) and all(np.diff(chances) > 0) and (chances[0], chances[-1]) == (0, 1)
    assert abs(np.interp(outputs, at, chances).mean() - labels.mean()) < 0.05


def brute_trie(conversations):
    members, children, nodes = defaultdict(set), defaultdict(set), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        below = [nodes[k] for k in children[node]]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        nodes[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1,
                       sum(b[6] for b in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b""),
                       hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return Counter(nodes.values())


@pytest.mark.parametrize("cells", [1 << 16, 8])
def test_trie_equals_brute_force(spark, monkeypatch, cells):
    # With few cells the sketch takes nearly every prefix for a shared one.
    spread = prefix_trie._cells
    monkeypatch.setattr(prefix_trie, "_cells", lambda digests, n: spread(digests, n) // n * n + spread(digests, n) % n % cells)
    rng = random.Random(4)
    # Made-up chat turns.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "", "née", "a" * 50])) for _ in range(rng.randrange(6))] for c in range(150)}
    conversations |= {200 + c: [("user", "same"), ("bot", "answer")] for c in range(30)}
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(tuple(r) for r in prefix_trie.conversation_trie(turns, ids).collect()) == brute_trie(conversations)
    spoken = {c: t for c, t in conversations.items() if t}
    assert Counter(tuple(r) for r in prefix_trie.conversation_trie(turns).collect()) == brute_trie(spoken)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0
