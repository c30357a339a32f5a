"""Tag suggestions: scores equal a direct Naive Bayes computation over every
tag, and the model recovers planted tag vocabularies on held-out questions.
Most questions here are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

from postlens.operators import tagging
from postlens.plans import jobs

SCHEMA = "id long, title string, body string, tags array<string>"


def _brute_force(train, test, alpha, k):
    vocab = {w for _, t, b, _ in train for w in (t + " " + b).split()}
    seen = {}
    for i, t, b, tags in train:
        seen[i] = ((t + " " + b).split(), sorted(set(tags)))
    n_docs = len(seen)
    docs, n_wt, total = Counter(), Counter(), Counter()
    for words, tags in seen.values():
        for tag in tags:
            docs[tag] += 1
            for w in words:
                n_wt[(w, tag)] += 1
                total[tag] += 1
    out = {}
    for i, t, b, _ in test:
        words = [w for w in (t + " " + b).split() if w in vocab]
        scored = []
        for tag in docs:
            s = math.log(docs[tag] / n_docs)
            for w in words:
                s += math.log((n_wt[(w, tag)] + alpha) / (total[tag] + alpha * len(vocab)))
            scored.append((-s, tag))
        out[i] = [(tag, -s) for s, tag in sorted(scored)[:k]]
    return out


def test_scores_match_direct_naive_bayes(spark):
    train = [
        (1, "join tables", "inner join two tables", ["sql", "joins"]),
        (2, "sort list", "sort the list quickly", ["python"]),
        (3, "", "select rows from tables", ["sql"]),
        (4, "list comprehension", "python list comprehension", ["python", "python"]),
        (5, "join lists", "join two lists", ["python", "joins"]),
        (5, "join lists", "join two lists", ["python", "joins"]),
        (6, "index tables", "index the rows", ["sql", "performance"]),
    ]
    test = [(7, "join rows", "join tables and unknownword", ["sql"]), (8, "", "", ["nan"])]
    df = spark.createDataFrame(train, SCHEMA)
    model = tagging.train_tag_model(df, alpha=0.5)
    got = tagging.suggest_tags(model, spark.createDataFrame(test, SCHEMA), k=3, block_rows=1, term_chunk=2)
    rows = sorted(got.collect(), key=lambda r: (r.id, r.rank))
    want = _brute_force(train[:5] + train[6:], test, 0.5, 3)
    assert {r.id for r in rows} == {7, 8}
    for r in rows:
        tag, score = want[r.id][r.rank - 1]
        assert r.tag == tag and abs(r.score - score) < 1e-9
        assert r.carried == (r.id == 7 and r.tag == "sql")


def test_held_out_questions_get_their_planted_tags(spark):
    rng = random.Random(7)
    topics = {
        "databases": [f"db{i}" for i in range(30)],
        "frontend": [f"ui{i}" for i in range(30)],
        "networking": [f"net{i}" for i in range(30)],
    }
    noise = [f"common{i}" for i in range(20)]
    rows = []
    for i in range(600):
        topic = rng.choice(sorted(topics))
        words = rng.choices(topics[topic], k=6) + rng.choices(noise, k=10)
        extra = rng.choice(["beginner", "help", "question"])
        rows.append((i, " ".join(words[:3]), " ".join(words[3:]), [topic, extra]))
    train = spark.createDataFrame([r for r in rows if r[0] % 5], SCHEMA)
    test = spark.createDataFrame([r for r in rows if r[0] % 5 == 0], SCHEMA)
    got = tagging.suggest_tags(tagging.train_tag_model(train), test, k=1).collect()
    assert len(got) == 120
    hits = sum(r.carried and r.tag in topics for r in got)
    assert hits / len(got) >= 0.95


def test_a_question_does_not_find_its_own_tag(spark):
    rows = [(i, f"word{i}", f"word{i} common text", [f"tag{i}"]) for i in range(40)]
    questions = spark.createDataFrame(rows, SCHEMA)
    got = tagging.suggest_for_training_questions(questions, k=1).collect()
    assert len(got) == 40 and not any(r.carried for r in got)


def test_suggestions_beat_the_commonest_tags(spark, sf001):
    """Share of tagged questions that carry their first suggestion."""
    questions = jobs.stored_sister_questions(spark, sf001)
    got = jobs.sister_tag_suggestions(spark, sf001).where("rank = 1").collect()
    tags = {r.id: set(r.tags) for r in questions.collect()}
    commonest = max(sum(t in own for own in tags.values()) for t in set().union(*tags.values()))
    assert len(got) == len(tags)
    assert sum(r.carried for r in got) > 1.5 * commonest


def test_words_of_tags_are_counted_in_small_partitions_and_moved_once(spark, monkeypatch):
    monkeypatch.setattr(tagging, "PART_QUESTIONS", 2)
    rows = [(i // 2, f"word{i // 2}", "common text", [f"tag{i % 7}", "all"]) for i in range(80)]
    docs = tagging.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert docs.count() == 40 and docs.rdd.getNumPartitions() == 40
    weights = tagging.train_tag_model(spark.createDataFrame(rows, SCHEMA)).weights
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
