import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import periodic as m


def by_comparison(words):
    """All runs, from comparing every pair of words."""
    n, out = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                root = words[start : start + period]
                if not any(period % p == 0 and root == root[:p] * (period // p) for p in range(1, period)):
                    out.append((start, end - start, period))
            start = end - period + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def check(texts):
    rows, counts, collapsed = m.search(texts)
    rows, at = [tuple(r) for r in rows.tolist()], 0
    for text, count, short in zip(texts, counts, collapsed):
        words = m.WORD.findall(text or "")
        runs = by_comparison(words)
        assert rows[at : at + count] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert short == " ".join(w for i, w in enumerate(words) if i not in gone)
        at += count
    assert at == len(rows)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=60), max_size=5))
def test_runs_of_few_words_equal_those_of_all_comparisons(texts):
    check([" ".join(t) for t in texts])


@pytest.mark.parametrize("seed", range(12))
def test_planted_runs_equal_those_of_all_comparisons(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(25):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice("abcdefgh") for _ in range(rng.randrange(40))]
            root = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 40]))]
            inner = root * rng.randint(2, 9)
            words += (inner + inner[: rng.randrange(len(root))]) * rng.choice([1, 1, 1, 5])
        texts.append(" ".join(words))
    check(texts)


def test_rows_of_a_table(spark):
    rows = [(1, None, 3), (2, "", 3), (3, " \n\t ", 3), (4, "x y " * 6, 3), (5, "x y " * 6, 3)]
    rows += [(6, "a b\nc d e " * 40_000 + "end", 3), (7, "w " * 300_000, 3), (8, "one two three", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in m.periodic_runs(docs).collect()}
    assert got[1] == got[2] == got[3] == ([], "")
    assert got[4] == got[5] == ([(0, 6, 1)], "x y")
    assert got[6] == ([(0, 200_000, 5)], "a b c d e end")
    assert got[7] == ([(0, 300_000, 1)], "w")
    assert got[8] == ([], "one two three")
    assert m.periodic_runs(docs.limit(0)).count() == 0
