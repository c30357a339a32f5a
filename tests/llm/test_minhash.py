import random
from collections import Counter

import numpy as np
import pytest

from postlens.llm import minhash as m
from postlens.llm.components import connected_components


def slow_similarity(a, b):
    def bag(text):
        w = text.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / sum((x | y).values())


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, text, n):
    text = list(text)
    for _ in range(n):
        text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return text


def test_similarity_equals_the_slow_one(monkeypatch):
    monkeypatch.setattr(m, "WORDS_AT_ONCE", 7)
    rng = random.Random(1)
    for n in (1, 3, 5, 6, 40, 200):
        a = words(rng, n) * rng.randint(1, 3)
        for b in (a, edited(rng, a, 2), words(rng, n)):
            x, y = " ".join(a), "\n".join(b)
            assert m.similarity(m.shingles(x.encode()), m.shingles(y.encode())) == pytest.approx(slow_similarity(x, y))


def test_registers_agree_as_often_as_the_bags_overlap():
    rng = np.random.default_rng(3)
    for _ in range(5):
        keys = m.mixed(np.arange(60, dtype=np.uint64) + rng.integers(1 << 40, dtype=np.uint64))
        a, b = rng.integers(0, 12, 60), rng.integers(0, 12, 60)
        want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        got = m.signature(keys[a > 0], a[a > 0], 4000) == m.signature(keys[b > 0], b[b > 0], 4000)
        assert got.mean() == pytest.approx(want, abs=0.04)


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    smallest = {}
    for a, b in links:
        smallest.setdefault(a, a), smallest.setdefault(b, b)
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == {k: v for k, v in smallest.items() if k != v}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for n in (30, 60, 120, 400):
        for _ in range(6):
            first = words(rng, n)
            texts += [first] + [edited(rng, first, k) for k in (1, 1, 2, 4)]
    big = words(rng, 150)
    texts += [edited(rng, big, 2) for _ in range(60)] + [big] * 80
    docs = [" ".join(t) for t in texts] + ["", None, "one two", "one two", " ", "a b c d e", "a  b c d\ne"]
    rng.shuffle(docs)
    group = list(range(len(docs)))
    for i, a in enumerate(docs):
        for j in range(i):
            if a and docs[j] and a.split() and docs[j].split() and slow_similarity(a, docs[j]) >= 0.8:
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    frame = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(docs)], "doc_id long, text string, id long, bucket string")
    got = {r.doc_id: r for r in m.near_duplicates(frame).collect()}
    assert [got[i].group_id for i in range(len(docs))] == group
    assert all(got[i].n_copies == (docs.count(t) if t and t.split() else 1) for i, t in enumerate(docs))
    kept = m.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if i == g}
    assert m.near_duplicates(frame.limit(0)).count() == 0


def test_many_nearly_similar_texts_give_fewer_links_than_texts(spark):
    # Any two of these texts are about as similar as the threshold asks.
    rng = random.Random(4)
    first = words(rng, 300)
    texts = [" ".join(edited(rng, first, rng.choice((3, 6, 7)))) for _ in range(90)]
    want = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if slow_similarity(a, texts[j]) >= 0.8:
                x, y = sorted((want[i], want[j]))
                want = [x if g == y else g for g in want]
    rows = [(0, 5, i, i, len(texts) // 30 * m.BLOCK, [i], t.encode()) for i, t in enumerate(texts)]
    state = spark.createDataFrame(rows, "band int, bucket long, id long, group long, volume long, bands array<long>, text binary")
    signed = state.select("id", "bands", "text", m.fine_marks(state.text).alias("marks"))
    links = m.links_of_groups(state.drop("bands", "text"), signed)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == want and 1 < len(set(want)) < len(texts)
    sole = m.links_of_groups(state.drop("bands", "text").withColumn("volume", m.F.lit(1)), signed)
    assert sole.count() == len(texts) - len(set(want))
