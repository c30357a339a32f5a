"""Preparation of the raw exports into the tables the analyses read.

Questions: drop rows with a missing field (the closed date is ignored), clean
title and body, attach each question's tag list, then keep questions whose
cleaned body has at least three words and whose score is positive.
Answers: drop rows with a missing field, clean the body, keep answers with at
least three cleaned words.  Repeated input rows stay repeated.

Plan notes.  The cheap checks (missing fields, score) run before the costly
regex cleaning so Spark pushes them to the scan.  The cleaned text is produced
by a generator rather than a projection: a filter on a projected column would
be rewritten by the optimizer to recompute the whole cleaning chain, doubling
the regex work, while a generator's output cannot be inlined.  The tag lists
are aggregated by id and joined on id, so the join reuses the aggregation's
partitioning and only the question side is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import Stage, clean_text, word_count
from postlens.sources.exports import any_missing, is_missing

MIN_BODY_WORDS = 3

QUESTION_REQUIRED = ["owner_user_id", "creation_date", "score", "title", "body"]
ANSWER_REQUIRED = ["owner_user_id", "creation_date", "parent_id", "score", "body"]

# Reasons a raw row is left out of the prepared tables, in the order checked.
MISSING_FIELD = "missing_field"
NO_TAGS = "no_tags"
SHORT_BODY = "short_body"
NON_POSITIVE_SCORE = "non_positive_score"


def _tag_or(missing_tag: str) -> Column:
    return F.when(is_missing("tag"), F.lit(missing_tag)).otherwise(F.col("tag"))


def question_tags(post_tags: DataFrame, missing_tag: str = "nan") -> DataFrame:
    """id, tag: one row for each different tag of each question id."""
    return post_tags.select("id", _tag_or(missing_tag).alias("tag")).distinct()


def collect_tags(post_tags: DataFrame, missing_tag: str = "nan") -> DataFrame:
    """One row per question id with all its tags, ordered by (pos, tag).

    Repeated tag rows are kept.  A missing tag (null or a null token) becomes
    ``missing_tag``; other tag text is left as it is.
    """
    return (
        post_tags.select("id", F.struct(F.col("pos"), _tag_or(missing_tag).alias("tag")).alias("pt"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("pt")).getField("tag").alias("tags"))
    )


def _cleaned(df: DataFrame, keep: Sequence[str], text_cols: Sequence[str], steps) -> DataFrame:
    """Replace ``text_cols`` by their cleaned form, computed once per row."""
    cleaned = F.inline(
        F.array(F.struct(*[clean_text(F.col(c), steps).alias(c) for c in text_cols]))
    )
    return df.select(*keep, cleaned)


def prepare_questions(
    question_posts: DataFrame,
    post_tags: DataFrame | None,
    steps: Sequence[Stage | str] | None = None,
    tag_lists: DataFrame | None = None,
) -> DataFrame:
    """Prepared questions: id, owner_user_id, creation_date, score, title, body, tags.

    ``tag_lists`` may replace ``post_tags`` with an already gathered
    :func:`collect_tags` table (a stream joins a stored one).
    """
    q = question_posts.select("id", *QUESTION_REQUIRED)
    q = q.where(~any_missing(q, QUESTION_REQUIRED) & (F.col("score") > 0))
    q = _cleaned(q, ["id", "owner_user_id", "creation_date", "score"], ["title", "body"], steps)
    q = q.where(word_count("body") >= MIN_BODY_WORDS)
    tags = collect_tags(post_tags) if tag_lists is None else tag_lists
    return q.join(tags, "id", "inner").select(
        "id", "owner_user_id", "creation_date", "score", "title", "body", "tags"
    )


def prepare_answers(
    answer_posts: DataFrame, steps: Sequence[Stage | str] | None = None
) -> DataFrame:
    """Prepared answers: id, owner_user_id, creation_date, parent_id, score, body.

    Answers to absent or dropped questions stay; this plan has no shuffle.
    """
    a = answer_posts.select("id", *ANSWER_REQUIRED)
    a = a.where(~any_missing(a, ANSWER_REQUIRED))
    a = _cleaned(a, ["id", "owner_user_id", "creation_date", "parent_id", "score"], ["body"], steps)
    return a.where(word_count("body") >= MIN_BODY_WORDS)


def _first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _with_reason(df: DataFrame, reason: Column) -> DataFrame:
    # Generated, not projected, so the filter does not re-run the cleaning.
    out = df.select("id", F.inline(F.array(F.struct(reason.alias("reason")))))
    return out.where(F.col("reason").isNotNull())


def rejected_questions(
    question_posts: DataFrame,
    post_tags: DataFrame,
    steps: Sequence[Stage | str] | None = None,
) -> DataFrame:
    """Every raw question that preparation drops, with the first rule it fails.

    Checks in order: missing_field, no_tags, short_body, non_positive_score.
    Together with :func:`prepare_questions` this accounts for every row once.
    """
    q = question_posts.select("id", *QUESTION_REQUIRED)
    missing = any_missing(q, QUESTION_REQUIRED)
    # The body check runs before the join so raw bodies are never shuffled;
    # only the narrow flags travel to the join with the tagged ids.
    short = F.when(~missing, word_count(clean_text(F.col("body"), steps)) < MIN_BODY_WORDS)
    q = q.select(
        "id", "score", F.inline(F.array(F.struct(missing.alias("_missing"), short.alias("_short"))))
    )
    tagged_ids = post_tags.select("id").distinct().withColumn("_tagged", F.lit(True))
    q = q.join(tagged_ids, "id", "left")
    reason = _first_reason(
        [
            (F.col("_missing"), MISSING_FIELD),
            (F.col("_tagged").isNull(), NO_TAGS),
            (F.col("_short"), SHORT_BODY),
            (F.col("score") <= 0, NON_POSITIVE_SCORE),
        ]
    )
    return _with_reason(q, reason)


def rejected_answers(
    answer_posts: DataFrame, steps: Sequence[Stage | str] | None = None
) -> DataFrame:
    """Every raw answer that preparation drops: missing_field or short_body."""
    a = answer_posts.select("id", *ANSWER_REQUIRED)
    missing = any_missing(a, ANSWER_REQUIRED)
    short = F.when(~missing, word_count(clean_text(F.col("body"), steps)) < MIN_BODY_WORDS)
    reason = _first_reason([(missing, MISSING_FIELD), (short, SHORT_BODY)])
    return _with_reason(a, reason)
