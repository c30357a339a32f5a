"""Preparation that accounts for every raw row.

Each post goes through the rules once and comes out with an outcome: kept, or
the first rule that it fails.  One write stores all of them, a folder for each
outcome, so the rejected rows are a quarantine table beside the prepared one.
The rows that go in and those of every outcome are counted on the way, and the
run fails if the numbers differ.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.functions.text import clean_text, word_count
from postlens.operators.prepare import (
    ANSWER_REQUIRED,
    MIN_BODY_WORDS,
    MISSING_FIELD,
    NO_TAGS,
    NON_POSITIVE_SCORE,
    QUESTION_REQUIRED,
    SHORT_BODY,
    collect_tags,
)
from postlens.sources.exports import any_missing

KEPT = "kept"
QUESTION_OUTCOMES = (KEPT, MISSING_FIELD, NO_TAGS, SHORT_BODY, NON_POSITIVE_SCORE)
ANSWER_OUTCOMES = (KEPT, MISSING_FIELD, SHORT_BODY)


def _cleaned(posts: DataFrame, required: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """The posts with clean ``texts`` and _missing, whether a required field is.
    A generator computes them, so that no later test cleans the text again."""
    missing = any_missing(posts, required)
    fields = [missing.alias("_missing"), *[F.when(~missing, clean_text(F.col(c))).alias(c) for c in texts]]
    kept = [c for c in ["id", *required] if c not in texts]
    return posts.select(*kept, F.inline(F.array(F.struct(*fields))))


def question_outcomes(question_posts: DataFrame, post_tags: DataFrame) -> DataFrame:
    """The columns of prepared questions and outcome, for every raw question.
    Only kept rows have their texts; those of the others are in the export."""
    q = _cleaned(question_posts, QUESTION_REQUIRED, ["title", "body"])
    q = q.withColumn("_short", word_count("body") < MIN_BODY_WORDS)
    may_stay = ~F.col("_missing") & ~F.col("_short") & (F.col("score") > 0)
    q = q.withColumns({c: F.when(may_stay, F.col(c)) for c in ("title", "body")})
    outcome = (
        F.when(F.col("_missing"), MISSING_FIELD)
        .when(F.col("tags").isNull(), NO_TAGS)
        .when(F.col("_short"), SHORT_BODY)
        .when(F.col("score") <= 0, NON_POSITIVE_SCORE)
        .otherwise(KEPT)
    )
    tagged = q.join(collect_tags(post_tags), "id", "left")
    return tagged.select(*schemas.QUESTION_COLUMNS, outcome.alias("outcome"))


def answer_outcomes(answer_posts: DataFrame) -> DataFrame:
    """The columns of prepared answers and outcome, for every raw answer."""
    a = _cleaned(answer_posts, ANSWER_REQUIRED, ["body"])
    short = word_count("body") < MIN_BODY_WORDS
    outcome = F.when(F.col("_missing"), MISSING_FIELD).when(short, SHORT_BODY).otherwise(KEPT)
    return a.select(*schemas.ANSWER_COLUMNS, outcome.alias("outcome"))


def read_kept(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The prepared posts of an audited run; only their files are read."""
    return _read(spark, path, schema).where(F.col("outcome") == KEPT).drop("outcome")


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """id, reason of every rejected post of an audited run."""
    rejected = _read(spark, path, schema).where(F.col("outcome") != KEPT)
    return rejected.select("id", F.col("outcome").alias("reason"))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])).parquet(path)


def write_audited(raw: DataFrame, outcomes: DataFrame, path: str, names: Sequence[str], counted: Observation) -> dict[str, int]:
    """Store ``outcomes``, replacing ``path``, and return the number of rows of each.

    ``counted`` observes the raw rows as ``n`` on their way in.  A task that is
    run again after a loss may count its rows twice; so before a difference
    fails the run, the stored and the raw rows are counted.
    """
    result = Observation()
    watched = outcomes.observe(result, *[F.count_if(F.col("outcome") == n).alias(n) for n in names])
    watched.write.mode("overwrite").partitionBy("outcome").parquet(path)
    numbers, rows_in = {n: result.get[n] for n in names}, counted.get["n"]
    if sum(numbers.values()) != rows_in:
        stored = raw.sparkSession.read.schema("outcome string").parquet(path).groupBy("outcome").count().collect()
        numbers, rows_in = dict.fromkeys(names, 0) | {r.outcome: r["count"] for r in stored}, raw.count()
        if sum(numbers.values()) != rows_in:
            raise RuntimeError(f"{rows_in} rows came in, but {numbers} came out")
    return numbers


def prepare_with_audit(
    question_posts: DataFrame, answer_posts: DataFrame, post_tags: DataFrame, out_dir: str
) -> DataFrame:
    """Prepare both exports into ``out_dir/questions`` and ``out_dir/answers``,
    replacing earlier ones, and return source, outcome, n for every outcome."""
    rows = []
    for source, raw, names in (("questions", question_posts, QUESTION_OUTCOMES), ("answers", answer_posts, ANSWER_OUTCOMES)):
        counted = Observation()
        watched = raw.observe(counted, F.count(F.lit(1)).alias("n"))
        outcomes = question_outcomes(watched, post_tags) if source == "questions" else answer_outcomes(watched)
        numbers = write_audited(raw, outcomes, os.path.join(out_dir, source), names, counted)
        rows += [(source, name, numbers[name]) for name in names]
    return question_posts.sparkSession.createDataFrame(rows, "source string, outcome string, n bigint")
