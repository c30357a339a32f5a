import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from postlens.operators import blocked_topk, search
from postlens.plans import jobs
from postlens.sources.exports import Exports
from tests.helpers import assert_same_rows, spark_rows


def by_full_scan(searches, docs, k=10):
    """BM25 of every document for every search, from its formula."""
    n, mean = len(docs), sum(map(len, docs.values())) / len(docs)
    containing = Counter(w for words in docs.values() for w in set(words))
    postings = defaultdict(list)
    for i, words in docs.items():
        for w, tf in Counter(words).items():
            postings[w].append((i, 2.2 * tf / (tf + 0.3 + 0.9 * len(words) / mean)))
    out = []
    for i, words in searches.items():
        found = defaultdict(float)
        for w in set(words):
            idf = math.log(1 + (n - containing[w] + 0.5) / (containing[w] + 0.5))
            for other, weight in postings[w]:
                found[other] += idf * weight
        found.pop(i, None)
        best = sorted((-round(s, 9), other) for other, s in found.items())[:k]
        out += [(i, rank, other, -s) for rank, (s, other) in enumerate(best, 1)]
    return out


def made_up_words(rng, n):
    """Words with very common ones and many rare ones."""
    return [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]


def block_of(vectors, first=0):
    """A block of vectors given as {term: weight} each."""
    rows = [(i, int(t[1:]), w) for i, v in enumerate(vectors) for t, w in v.items()]
    rows, terms, weights = map(np.array, zip(*sorted(rows, key=lambda r: r[1])))
    return blocked_topk.Block(first, len(vectors), rows, terms, weights)


@pytest.mark.parametrize("seed", range(2))
def test_the_best_ten_equal_a_full_scan_and_most_blocks_are_skipped(spark, seed, monkeypatch):
    rng = random.Random(seed)
    docs = {i: made_up_words(rng, rng.choice([3, 30, 150])) for i in range(4000)}
    searches = {i * 7: made_up_words(rng, rng.randint(1, 9)) for i in range(60)} | {10**6: docs[5][:3], 10**6 + 1: ["unknown"]}
    texts = spark.createDataFrame([(i, "", " ".join(w)) for i, w in docs.items()], "id long, title string, body string")
    asked = spark.createDataFrame(list(searches.items()), "id long, words array<string>")
    want = by_full_scan(searches, docs)
    assert_same_rows(spark_rows(search.search_questions(asked, texts, block_rows=500)), want)

    visited, original = [], blocked_topk.dot_products

    def counted(queries, *others):
        visited.append(queries.n)
        return original(queries, *others)

    monkeypatch.setattr(blocked_topk, "dot_products", counted)
    size, mean = 8, sum(map(len, docs.values())) / len(docs)
    containing = Counter(w for words in docs.values() for w in set(words))
    queries = block_of([{w: math.log(1 + (4000.5 - containing[w]) / (containing[w] + 0.5)) for w in set(words) if w[1:].isdigit()} for words in searches.values()])
    vectors = [{w: 2.2 * tf / (tf + 0.3 + 0.9 * len(words) / mean) for w, tf in Counter(words).items()} for words in docs.values()]
    best = blocked_topk.Best(queries.n, 10, 0.0, 9)
    same = np.array([i if i in docs else -1 for i in searches])
    for first in range(0, 4000, size):
        blocked_topk.match(queries, block_of(vectors[first : first + size], first), best, same, 1000)
    found = [
        (i, rank, int(other), score)
        for i, others, scores in zip(searches, best.others, best.scores)
        for rank, (other, score) in enumerate(zip(others, scores), 1)
        if other >= 0
    ]
    assert_same_rows(found, want)
    assert sum(visited) < 0.5 * len(searches) * 4000 / size


def test_titles_of_the_later_export_find_questions(spark, sf0001):
    docs = {r.id: r.words for r in search.question_words(jobs.prepare_questions(spark, sf0001)).collect()}
    got = spark_rows(jobs.search_questions(spark, sf0001))
    updates = Exports(spark, sf0001).question_updates
    title = jobs.text.clean_text("title").alias("title")
    titles = {r.id: r.title.split() for r in updates.where(~jobs.is_missing("title")).select("id", title).collect()}
    assert_same_rows(got, by_full_scan(titles, docs))


def test_without_documents_or_searches_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "a", "b c d")], "id long, title string, body string")
    asked = spark.createDataFrame([(1, ["a"]), (2, ["a", "a"]), (3, [])], "id long, words array<string>")
    assert [r[:3] for r in search.search_questions(asked, docs).collect()] == [(2, 1, 1)]
    assert search.search_questions(asked, docs.limit(0)).count() == 0
    assert search.search_questions(asked.limit(0), docs).count() == 0
