"""Approximate summaries stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from postlens.operators import approx, terms
from postlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_bounded_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    scores = sorted(r.score for r in jobs.prepared_answers(spark, d).select("score").collect())
    n = len(scores)
    got = jobs.approx_answer_score_quantiles(spark, d).orderBy("q").collect()
    assert [r.q for r in got] == list(approx.QUANTILES)
    assert [r.score for r in got] == sorted(r.score for r in got)
    for r in got:
        ranks = [i + 1 for i, v in enumerate(scores) if v == r.score]
        assert min(abs(i - r.q * n) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_size_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = jobs.question_body_word_count(spark, d).count()
    est = jobs.approx_question_vocabulary_size(spark, d).collect()[0].distinct_words
    assert 0.95 * exact <= est <= 1.05 * exact


def _check_top_words(exact_counts, got, total, slack):
    ranked = sorted(exact_counts.values(), reverse=True)
    c10 = ranked[9] if len(ranked) >= 10 else 0
    words = {r.word: r.n for r in got}
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for w, n in words.items():
        assert exact_counts[w] >= c10 - slack
        assert abs(n - exact_counts[w]) <= slack
    for w, c in exact_counts.items():
        if c > c10 + slack:
            assert w in words


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_within_count_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {r.word: r.n for r in jobs.answer_word_count(spark, d).collect()}
    total = sum(exact.values())
    _check_top_words(exact, jobs.approx_top_answer_words(spark, d).collect(), total, 0.001 * total)


def test_small_summaries_keep_their_bound(spark, sf001):
    words = terms.answer_words(jobs.prepared_answers(spark, sf001)).repartition(4)
    exact = {r.word: r.n for r in words.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    capacity = 256
    summary = {r.word: r.n for r in approx.frequent_words(words, 100, capacity).collect()}
    bound = 5 * total / capacity
    for w, n in summary.items():
        assert abs(exact[w] - n) <= bound
    for w, c in exact.items():
        if c > min(summary.values()) + bound:
            assert w in summary


def test_no_quantiles_for_empty_input(spark):
    empty = spark.createDataFrame([], "score int")
    assert approx.approx_score_quantiles(empty).count() == 0
    assert approx.approx_top_words(spark.createDataFrame([], "word string")).count() == 0
