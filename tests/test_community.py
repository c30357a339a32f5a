"""Tag and author reports against plain Python over the odd tables, and small
rows with known results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import pytest

from postlens import schemas
from postlens.operators import community
from postlens.plans import jobs
from postlens.sources.exports import NULL_TOKENS, Exports


@pytest.fixture()
def tags_of(spark, odd):
    tags = defaultdict(set)
    for r in Exports(spark, odd).post_tags.collect():
        tags[r.id].add("nan" if r.tag is None or r.tag in NULL_TOKENS else r.tag)
    return tags


def posts_by_id(df):
    return {r.id: r for r in df.collect()}


def test_tag_experts(spark, odd, tags_of):
    total, count = defaultdict(Counter), defaultdict(Counter)
    for a in posts_by_id(jobs.prepare_answers(spark, odd)).values():
        for t in tags_of.get(a.parent_id, ()):
            total[t][a.owner_user_id] += a.score
            count[t][a.owner_user_id] += 1
    want = set()
    for t, authors in total.items():
        best = sorted(authors.items(), key=lambda x: (-x[1], -x[0]))[:10]
        want |= {(t, i, owner, score, count[t][owner]) for i, (owner, score) in enumerate(best, 1)}
    got = [tuple(r) for r in jobs.tag_experts(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_related_tags(spark, odd, tags_of):
    uses, pairs = Counter(), Counter()
    for tags in tags_of.values():
        uses.update(tags)
        pairs.update((a, b) for a in tags for b in tags if a != b)
    got = {(r.tag, r.other_tag): r for r in jobs.related_tags(spark, odd).collect()}
    assert got.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        r = got[a, b]
        assert r.together == n
        assert math.isclose(r.confidence, n / uses[a])
        assert math.isclose(r.lift, n * len(tags_of) / (uses[a] * uses[b]))


QUESTIONS = [
    (1, 10, "2015-01-01T00:00:00Z", None, 1, "t", "b"),
    (1, 10, "2015-01-01T00:00:00Z", None, 1, "t", "b"),
    (2, 11, "2015-01-01T00:00:00Z", None, 1, "t", "b"),
    (3, 12, "NA", None, 1, "t", "b"),
    (4, None, "2015-01-01T00:00:00Z", None, 1, "t", "b"),
]
ANSWERS = [
    (20, 11, "2015-01-01T00:01:00Z", 1, 1, "b"),
    (21, 12, "2014-12-31T20:00:30-04:00", 1, 1, "b"),
    (22, 12, "2014-01-01T00:00:00Z", 1, 1, "b"),
    (23, 12, "2015-01-01T00:00:40.5Z", 2, 1, "b"),
    (24, 11, "2015-01-01T00:00:00Z", 3, 1, "b"),
    (25, 12, "2015-01-01T00:00:00Z", 3, 1, "b"),
    (26, 12, "2015-01-01T00:00:00Z", None, 1, "b"),
]
TAGS = [(1, "x", 1), (1, "x", 1), (2, "x", 1), (3, "x", 1), (3, "y", 2), (4, "z", 1), (9, "w", 1)]


@pytest.fixture()
def small(spark):
    return (
        spark.createDataFrame(QUESTIONS, schemas.RAW_QUESTIONS),
        spark.createDataFrame(ANSWERS, schemas.RAW_ANSWERS),
        spark.createDataFrame(TAGS, schemas.RAW_TAGS),
    )


def test_response_times_of_small_rows(small):
    got = {r.tag: tuple(r)[1:] for r in community.tag_response_times(*small).collect()}
    assert got == {"x": (3, 3, 2, 35.25), "y": (1, 1, 0, None), "z": (1, 0, 0, None)}


def test_response_times_of_tables(spark, odd, tags_of):
    def instant(text):
        try:
            when = datetime.fromisoformat(text)
        except (TypeError, ValueError):
            return None
        return when if when.tzinfo else None

    answers = defaultdict(list)
    for a in Exports(spark, odd).answer_posts.collect():
        answers[a.parent_id].append(instant(a.creation_date))
    rows = defaultdict(list)
    for q in posts_by_id(Exports(spark, odd).question_posts).values():
        asked = instant(q.creation_date)
        waits = [(a - asked).total_seconds() for a in answers[q.id] if a and asked and a >= asked]
        for t in tags_of.get(q.id, ()):
            rows[t].append((bool(answers[q.id]), min(waits, default=None)))
    got = {r.tag: tuple(r)[1:] for r in jobs.tag_response_times(spark, odd).collect()}
    want = {}
    for t, seen in rows.items():
        timed = [w for _, w in seen if w is not None]
        want[t] = (len(seen), sum(a for a, _ in seen), len(timed), median(timed) if timed else None)
    assert got == want


def test_author_expertise_solves_its_equation(small):
    questions, answers, _ = small
    got = {r.owner_user_id: r.score for r in community.author_expertise(questions, answers).collect()}
    links = {10: {11: 1, 12: 2}, 11: {12: 1}, 12: {11: 1}}
    assert got.keys() == {10, 11, 12}
    assert math.isclose(sum(got.values()), 1)
    for a, score in got.items():
        received = sum(got[b] * to[a] / sum(to.values()) for b, to in links.items() if a in to)
        assert math.isclose(score, 0.15 / 3 + 0.85 * received, rel_tol=1e-8)


def test_no_posts(spark, small):
    questions, answers, tags = (df.limit(0) for df in small)
    assert community.author_expertise(questions, answers).count() == 0
    assert community.tag_response_times(questions, answers, tags).count() == 0
    assert community.related_tags(tags).count() == 0


def test_trend_preview(spark, odd):
    trends = sorted((r.year, r.tag, r.total_score) for r in jobs.yearly_trend_topics(spark, odd).collect())
    got = [tuple(r) for r in jobs.yearly_trend_preview(spark, odd).collect()]
    assert got == [(i, *t) for i, t in enumerate(trends[:10], 1)]


def test_suggest_answerers(spark, sf0001):
    tags, ex = defaultdict(set), Exports(spark, sf0001)
    for r in ex.post_tags.collect():
        tags[r.id].add("nan" if r.tag is None or r.tag in NULL_TOKENS else r.tag)
    totals = defaultdict(Counter)
    for a in posts_by_id(jobs.prepare_answers(spark, sf0001)).values():
        for t in tags.get(a.parent_id, ()):
            totals[t][a.owner_user_id] += a.score
    answered, want = {a.parent_id for a in ex.answer_posts.collect()}, {}
    for q in posts_by_id(ex.question_posts).values():
        if q.id in answered or not (q.closed_date is None or q.closed_date in NULL_TOKENS):
            continue
        scores = Counter()
        for t in tags.get(q.id, ()):
            positive = {a: s for a, s in totals[t].items() if s > 0}
            for a, s in positive.items():
                scores[a] += s / sum(positive.values())
        scores.pop(q.owner_user_id, None)
        best = sorted(((round(s, 12), a) for a, s in scores.items()), reverse=True)[:5]
        want |= {(q.id, i): (a, s) for i, (s, a) in enumerate(best, 1)}
    got = {(r.id, r["rank"]): (r.owner_user_id, r.score) for r in jobs.suggest_answerers(spark, sf0001).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for key, (author, score) in want.items():
        assert got[key][0] == author and math.isclose(got[key][1], score, abs_tol=1e-11)
    none = community.suggest_answerers(ex.question_posts, ex.answer_posts, ex.answer_posts.limit(0), ex.post_tags)
    assert none.count() == 0


def test_newcomer_retention(spark):
    day = "2015-01-0{}T00:00:00Z".format
    questions = [
        (1, 10, day(1)), (1, 10, day(1)), (2, 10, day(2)),  # returned, answered by another
        (3, 11, day(1)),  # answered only by themselves, which also counts as coming back
        (4, 12, day(3)),  # first post is an answer
        (5, 13, "2015-12-31T23:30:00-05:00"),  # answered by an unknown author
        (6, 14, "NA"), (7, 14, day(5)),  # the undated post does not count
        (8, None, day(1)),
    ]
    answers = [(20, 99, "NA", 1), (21, 11, day(9), 3), (22, 12, day(1), 1), (23, None, None, 5), (24, 12, day(2), None)]
    q = spark.createDataFrame(questions, "id long, owner_user_id long, creation_date string")
    a = spark.createDataFrame(answers, "id long, owner_user_id long, creation_date string, parent_id long")
    got = sorted(map(tuple, community.newcomer_retention(q, a).collect()))
    assert got == [(2015, False, 2, 1), (2015, True, 2, 1)]
    assert community.newcomer_retention(q.limit(0), a).count() == 0
