import numpy as np
import pytest

from postlens.llm import vectors as m


def brute_force(ids, x):
    ok = np.array([v is not None and len(v) == 16 and None not in v and np.isfinite(np.array(v, float)).all() and any(v) for v in x])
    found = {i: (0, i) for i in ids}
    good = np.array(ids)[ok]
    unit = m.unit(np.array([v for v, k in zip(x, ok) if k], float))
    link = unit @ unit.T >= 0.95
    np.fill_diagonal(link, False)
    group = good.copy()
    for _ in good:
        new = np.where(link, group[None, :], group[:, None]).min(axis=1)
        new = np.minimum(new, group)
        if (new == group).all():
            break
        group = new
    return found | {int(i): (int(n), int(g)) for i, n, g in zip(good, link.sum(axis=1), group)}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(m, "PER_CELL", 20)
    monkeypatch.setattr(m, "STORED", 30)
    monkeypatch.setattr(m, "ASKING", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 16))
    near = [v + rng.normal(size=16) * 0.16 for v in x[:150] for _ in range(2)]
    hot = [x[0] + rng.normal(size=16) * 0.1 for _ in range(200)]
    rows = [[float(np.float32(a)) for a in v] for v in [*x, *near, *hot, *[x[5]] * 150, *(3 * x[:10])]]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] + [1.0] * 15, [1.0] * 4, []]
    ids = [int(i) for i in rng.permutation(len(rows))]
    frame = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, rows)], f"vec_id long, embedding array<{kind}>, copies int")
    want = brute_force(ids, rows)
    got = {r.vec_id: r for r in m.link_vectors(frame).collect()}
    assert got.keys() == want.keys()
    total = sum(n for n, _ in want.values())
    assert 0.97 * total <= sum(r.n_links for r in got.values()) <= total
    assert all(r.n_links <= want[i][0] for i, r in got.items())
    assert np.mean([got[i].component_id == g for i, (_, g) in want.items()]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in m.link_vectors(frame).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert m.link_vectors(frame.limit(0)).count() == 0
