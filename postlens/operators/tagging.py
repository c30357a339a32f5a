"""Tag suggestions from a multinomial Naive Bayes model over title and body words.

Training is plain aggregation.  Each prepared question is one document whose
words are its cleaned title and body words and whose labels are its distinct
tags; a question with several tags counts once for each.  With smoothing
``alpha`` and vocabulary size ``V``:

    score(q, t) = ln P(t) + sum over words w of c(q, w) * ln P(w | t)
    P(t)        = questions tagged t / questions
    P(w | t)    = (n(w, t) + alpha) / (n(t) + alpha * V)

where ``n(w, t)`` counts w in questions tagged t and ``n(t)`` sums those
counts over w.  Splitting ln P(w | t) into a per-tag constant and a term that
is zero for words never seen with t gives

    score(q, t) = ln P(t) + |q| * ln(alpha / (n(t) + alpha * V))
                  + sum over w of c(q, w) * ln(1 + n(w, t) / alpha)

which is a dot product between a question vector (word counts, plus 1 on a
"prior" entry and |q| on a "length" entry) and a tag vector (the log terms).
Scoring therefore runs on the blocked top-k operator: every tag is scored for
every question, exactly, without a join that fans a common word out to all of
its tags row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import words_by_whitespace_run
from postlens.operators.blocked_topk import top_k_dot_products
from postlens.session import checkpointed

# Entries of the vectors that are not words; cleaned words never hold spaces.
PRIOR_TERM = " prior"
LENGTH_TERM = " length"
PART_QUESTIONS = 5_000


@dataclass(frozen=True)
class TagModel:
    """weights: tag, term, weight; vocabulary: word."""

    weights: DataFrame
    vocabulary: DataFrame


def _words(questions: DataFrame) -> Column:
    title = F.filter(words_by_whitespace_run("title"), lambda w: w != "")
    body = F.filter(words_by_whitespace_run("body"), lambda w: w != "")
    return F.concat(title, body)


def one_of_each(questions: DataFrame) -> DataFrame:
    """id, title, body, tags: one stored row per question id, with distinct tags.

    Rows that share an id are copies of one question, so each id is counted
    once, with the tags of all its rows.  The rows are stored in partitions of
    about ``PART_QUESTIONS``, since their words and tags are counted there in
    memory.
    """
    spark = questions.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, math.ceil(questions.count() / PART_QUESTIONS))
    text = F.struct("title", "body")
    tags = F.array_distinct(F.flatten(F.collect_list("tags")))
    docs = questions.repartition(n_parts, "id").groupBy("id").agg(F.first(text).alias("text"), tags.alias("tags"))
    return checkpointed(docs.select("id", "text.*", "tags"))


def train_tag_model(questions: DataFrame, alpha: float = 1.0) -> TagModel:
    """Fit the model on prepared questions (id, title, body, tags)."""
    return _trained(one_of_each(questions), alpha)


def _trained(docs: DataFrame, alpha: float = 1.0) -> TagModel:
    n_docs = docs.count()
    words = docs.select(_words(docs).alias("words"), "tags")
    # Stored, so that joins on a very common word can be split.
    vocabulary = checkpointed(words.select(F.explode("words").alias("word")).distinct())
    n_words = vocabulary.count()

    tagged = words.select(F.explode("tags").alias("tag"), "words")
    word_tag = tagged.select("tag", F.explode("words").alias("term")).groupBy("tag", "term").agg(F.count("*").alias("n"))
    per_tag = tagged.groupBy("tag").agg(F.count("*").alias("docs"), F.sum(F.size("words")).alias("total"))
    a = F.lit(float(alpha))
    prior = F.struct(F.lit(PRIOR_TERM).alias("term"), F.ln(F.col("docs") / n_docs).alias("weight"))
    length = F.struct(F.lit(LENGTH_TERM).alias("term"), F.ln(a / (F.col("total") + a * n_words)).alias("weight"))
    weights = word_tag.select("tag", "term", F.log1p(F.col("n") / a).alias("weight")).unionByName(
        per_tag.select("tag", F.inline(F.array(prior, length)))
    )
    return TagModel(weights, vocabulary)


def _vectors(model: TagModel, docs: DataFrame) -> DataFrame:
    """key, term, weight: a row for each known word of a text, plus the prior
    and length entries.  Words the model never saw are ignored."""
    one = F.lit(1.0).alias("weight")
    words = docs.select(F.col("id").alias("key"), F.explode(_words(docs)).alias("word"))
    known = words.join(model.vocabulary, "word", "left_semi")
    lengths = known.groupBy("key").agg(F.count("*").cast("double").alias("weight"))
    return (
        known.select("key", F.col("word").alias("term"), one)
        .unionByName(docs.select(F.col("id").alias("key"), F.lit(PRIOR_TERM).alias("term"), one))
        .unionByName(lengths.select("key", F.lit(LENGTH_TERM).alias("term"), "weight"))
    )


def suggest_tags(model: TagModel, questions: DataFrame, k: int = 3, **blocking) -> DataFrame:
    """id, rank, tag, score, carried: each question's k highest-scoring tags.

    score is the model's log joint probability (higher is better; ties go to
    the smaller tag); carried tells whether the question already has the tag.
    """
    return _suggested(model, one_of_each(questions), k, **blocking)


def _suggested(model: TagModel, docs: DataFrame, k: int, **blocking) -> DataFrame:
    tags = model.weights.select(F.col("tag").alias("key"), "term", "weight")
    best = top_k_dot_products(_vectors(model, docs), tags, k=k, **blocking)
    carried = F.coalesce(F.array_contains("tags", F.col("other")), F.lit(False))
    return (
        best.withColumnRenamed("key", "id")
        .join(docs.select("id", "tags"), "id", "left")
        .select("id", "rank", F.col("other").alias("tag"), "score", carried.alias("carried"))
    )


def suggest_for_training_questions(questions: DataFrame, k: int = 3, folds: int = 2, **blocking) -> DataFrame:
    """As :func:`suggest_tags`, for the questions that the models are trained on.

    The questions are dealt into ``folds`` by id, and each fold is scored by a
    model of the others, so no question finds its own tags in the model.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(folds))
    docs = one_of_each(questions)
    parts = [_suggested(_trained(docs.where(fold != i)), docs.where(fold == i), k, **blocking) for i in range(folds)]
    return reduce(DataFrame.unionByName, parts)
