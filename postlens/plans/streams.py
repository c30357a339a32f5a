"""Streaming jobs over a folder of export tables.

Each function streams an export table from the folder, processes all of it
(the stream's checkpoint and output live in a fresh folder under the shared
checkpoint folder), and returns the table the stream maintains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.operators.upsert import QuestionStore
from postlens.session import work_dir
from postlens.sources.exports import (
    ANSWER_POSTS,
    POST_TAGS,
    QUESTION_POSTS,
    QUESTION_UPDATES,
    Exports,
    table_path,
)
from postlens.sources.keyed import KeyedTable
from postlens.streaming import jobs as streaming


def _folders(spark: SparkSession, name: str) -> tuple[str, str, str]:
    base = work_dir(spark, name)
    return base, os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _tag_lists(spark: SparkSession, tables_dir: str, base: str) -> KeyedTable:
    return streaming.save_tag_lists(
        spark, table_path(tables_dir, POST_TAGS), os.path.join(base, "tag_lists")
    )


def stream_prepare_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, out, ck = _folders(spark, "stream-prepare-answers")
    streaming.run_prepare_answers(spark, table_path(tables_dir, ANSWER_POSTS), out, ck)
    return spark.read.schema(schemas.ANSWERS).parquet(out)


def stream_prepare_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, out, ck = _folders(spark, "stream-prepare-questions")
    tags = _tag_lists(spark, tables_dir, base)
    streaming.run_prepare_questions(spark, table_path(tables_dir, QUESTION_POSTS), tags, out, ck)
    return streaming.read_prepared_batches(spark, out)


def stream_answer_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, out, ck = _folders(spark, "stream-answer-word-count")
    streaming.run_answer_word_count(spark, table_path(tables_dir, ANSWER_POSTS), out, ck)
    return streaming.word_totals(spark, out).read()


def stream_answer_score_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, out, ck = _folders(spark, "stream-answer-score-statistics")
    streaming.run_answer_score_statistics(spark, table_path(tables_dir, ANSWER_POSTS), out, ck)
    return streaming.read_latest_version(spark, out, streaming.RUNNING_STATS_SCHEMA)


def stream_question_body_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, out, ck = _folders(spark, "stream-question-body-word-count")
    tags = _tag_lists(spark, tables_dir, base)
    streaming.run_question_body_word_count(spark, table_path(tables_dir, QUESTION_POSTS), tags, out, ck)
    return streaming.word_totals(spark, out).read()


def stream_user_question_score_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, out, ck = _folders(spark, "stream-user-question-score-sum")
    tags = _tag_lists(spark, tables_dir, base)
    streaming.run_user_question_score_sum(spark, table_path(tables_dir, QUESTION_POSTS), tags, out, ck)
    return streaming.author_totals(spark, out).read()


def stream_yearly_trend_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, out, ck = _folders(spark, "stream-yearly-trend-topics")
    tags = _tag_lists(spark, tables_dir, base)
    streaming.run_yearly_trend_topics(spark, table_path(tables_dir, QUESTION_POSTS), tags, out, ck)
    return streaming.read_yearly_trends(spark, out)


def stream_question_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, _, ck = _folders(spark, "stream-question-upserts")
    store = QuestionStore(spark, os.path.join(base, "store"))
    store.seed(Exports(spark, tables_dir).question_posts)
    streaming.run_question_upserts(spark, store, table_path(tables_dir, QUESTION_UPDATES), ck)
    return store.read()
