import random
import zlib

import numpy as np
import pytest

from postlens.llm import toxicity as m


def test_held_out_texts_are_told_apart(spark):
    """The words and labels are made up; 'grr' words stand for insults."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(2500):
        toxic = i % 8 == 0
        words = [f"w{rng.randrange(800)}" for _ in range(60)] + [f"grr{rng.randrange(5)}" for _ in range(3 * toxic)]
        rng.shuffle(words)
        docs.append((i, " ".join(words), i))
        if i % 3:
            labels.append((i, int(toxic)))
    docs += [(5000, None, 0), (5001, "", 0), (5002, "calm words " * 5000, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score int")
    marks = spark.createDataFrame(labels + [(5001, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in m.toxicity_scores(frame, marks).collect()}
    assert len(got) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    right = [r.predicted == (i % 8 == 0) for i, r in got.items() if r.held_out and i < 2500]
    assert sum(right) > 0.97 * len(right)
    assert got[5000].score == got[5001].score < 0.5
    assert m.toxicity_scores(frame.limit(0), marks.limit(0)).count() == 0
    assert {r.predicted for r in m.toxicity_scores(frame, marks.where("toxic = 0")).collect()} == {0}


@pytest.mark.parametrize("shift, negative", [(0.0, False), (-4.0, True)])
def test_risk_and_its_slope_follow_the_definition(shift, negative):
    """With the logits of unlabelled texts far down, the clean part turns
    negative, and steps go the other way on it."""
    rng, n, prior = np.random.default_rng(2), 5, 0.4
    z = rng.normal(size=14) + np.where(np.arange(14) < n, 0.5, shift)

    def parts(z):
        toxic = sum(np.log(1 + np.exp(-x)) for x in z[:n]) / n
        clean = sum(np.log(1 + np.exp(x)) for x in z[n:]) / (14 - n) - prior * sum(np.log(1 + np.exp(x)) for x in z[:n]) / n
        return prior * toxic, clean

    value, slope = m.risk(z, n, prior)
    toxic, clean = parts(z)
    assert (clean < 0) == negative and value == pytest.approx(toxic + max(clean, 0))
    for i in range(14):
        step = np.eye(14)[i] * 1e-6
        up, down = parts(z + step), parts(z - step)
        wanted = (down[1] - up[1] if negative else sum(up) - sum(down)) / 2e-6
        assert slope[i] == pytest.approx(wanted, abs=1e-6)


def test_features_are_chosen_by_their_rates(spark):
    rng = np.random.default_rng(3)
    texts = [(i < 200, [f for f in range(30) if rng.random() < (0.1 + 0.03 * f if i < 200 else 0.5)]) for i in range(700)]
    own, other = (np.array([sum(f in x for t, x in texts if t == side) for f in range(30)]) for side in (True, False))
    rate = (own + other) / 700
    clear = np.abs(own / 200 - other / 500) > m.CLEAR * np.sqrt(rate * (1 - rate) * (1 / 200 + 1 / 500))
    got = m.clear_features(spark.createDataFrame(texts, "toxic boolean, features array<int>"))
    assert sorted(r.feature for r in got.collect()) == np.flatnonzero(clear).tolist() and 0 < clear.sum() < 30
