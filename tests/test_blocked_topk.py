"""Blocked top-k dot products equal a brute-force pass over all pairs, for any
block and chunk size, with ties, negative weights and keys sharing nothing."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from postlens.operators import blocked_topk
from postlens.operators.blocked_topk import top_k_dot_products


def _vectors(seed: int, n_keys: int, n_terms: int, key_fmt=None) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n_keys):
        key = key_fmt(i) if key_fmt else 10**15 + i
        if i % 7 == 3 and i > 0:
            # An exact copy of the previous key's vector, so scores tie.
            prev = key_fmt(i - 1) if key_fmt else 10**15 + i - 1
            rows += [(key, t, w) for k, t, w in rows if k == prev]
            continue
        terms = rng.sample(range(n_terms), rng.randint(1, 6))
        rows += [(key, f"t{t}", float(rng.choice([-2, -1, 1, 2, 3, 0.5]))) for t in terms]
    rows.append((key_fmt(n_keys) if key_fmt else 10**15 + n_keys, "lonely", 1.0))
    return rows


def _brute(left, right, k, min_score, exclude_self):
    lp = pd.DataFrame(left, columns=["key", "term", "weight"])
    rp = pd.DataFrame(right, columns=["other", "term", "w2"])
    m = lp.merge(rp, on="term")
    m = m.assign(score=m.weight * m.w2).groupby(["key", "other"], as_index=False)["score"].sum()
    # Every pair is a candidate; pairs sharing no term score 0.
    pairs = lp[["key"]].drop_duplicates().merge(rp[["other"]].drop_duplicates(), how="cross")
    m = pairs.merge(m, on=["key", "other"], how="left").fillna({"score": 0.0})
    if exclude_self:
        m = m[m.key != m.other]
    if min_score is not None:
        m = m[m.score.round(9) > min_score]
    m = m.sort_values(["key", "score", "other"], ascending=[True, False, True])
    m["rank"] = m.groupby("key").cumcount() + 1
    return m[m["rank"] <= k]


def _check(got, want):
    got = sorted(got, key=lambda r: (r[0], r[1]))
    want = sorted(want.itertuples(index=False), key=lambda r: (r.key, r.rank))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g.key, g.rank, g.other) == (w.key, w.rank, w.other)
        assert abs(g.score - w.score) < 1e-9


@pytest.mark.parametrize("block_rows,term_chunk", [(7, 3), (1000, 1000)])
def test_symmetric_matches_brute_force(spark, block_rows, term_chunk):
    rows = _vectors(1, 60, 25)
    df = spark.createDataFrame(rows, "key long, term string, weight double")
    got = top_k_dot_products(df, k=4, min_score=0.0, decimals=9, block_rows=block_rows, term_chunk=term_chunk).collect()
    _check(got, _brute(rows, rows, 4, 0.0, True))
    scores = {(r.key, r.other): r.score for r in got}
    for (a, b), s in scores.items():
        if (b, a) in scores:
            assert scores[(b, a)] == s


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
@pytest.mark.parametrize("block_rows,term_chunk", [(5, 2), (1000, 1000)])
def test_two_sided_matches_brute_force(spark, block_rows, term_chunk, broadcast_rows):
    left = _vectors(2, 40, 15)
    right = _vectors(3, 23, 15, key_fmt=lambda i: f"tag{i:03d}")
    ldf = spark.createDataFrame(left, "key long, term string, weight double")
    rdf = spark.createDataFrame(right, "key string, term string, weight double")
    got = top_k_dot_products(
        ldf, rdf, k=3, block_rows=block_rows, term_chunk=term_chunk, broadcast_rows=broadcast_rows
    ).collect()
    want = _brute(left, right, 3, None, False)
    _check(got, want)
    assert all(isinstance(r.other, str) and isinstance(r.key, int) for r in got)


@pytest.mark.parametrize("symmetric", [True, False])
def test_many_parts_meet_without_copies_of_their_vectors(spark, monkeypatch, symmetric):
    monkeypatch.setattr(blocked_topk, "PART_ENTRIES", 40)
    monkeypatch.setattr(blocked_topk, "LEFT_ENTRIES", 40)
    left, right = _vectors(4, 50, 15), _vectors(5, 40, 15)
    frames = [spark.createDataFrame(rows, "key long, term string, weight double") for rows in (left, right)]
    best = top_k_dot_products(*frames[: 1 if symmetric else 2], k=3, decimals=9, block_rows=4, broadcast_rows=0)
    _check(best.collect(), _brute(left, left if symmetric else right, 3, None, symmetric))
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "FlatMapGroupsInPandas" not in plan


def test_products_of_rare_terms_need_little_memory():
    rng = np.random.default_rng(1)
    n, terms = 2048, np.repeat(np.arange(1000), 100)
    rows = np.concatenate([rng.choice(n, 100, replace=False) for _ in range(1000)])
    block = blocked_topk.Block(0, n, rows, terms, np.ones(len(rows)))
    tracemalloc.start()
    scores = blocked_topk.dot_products(block, block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.sum() == 1000 * 100 * 100
    assert peak < 200e6
