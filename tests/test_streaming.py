"""Streams fed in two rounds, with a restart from the checkpoint in between,
end with the same tables as the batch jobs over the whole input."""

from __future__ import annotations

import os

from postlens import schemas
from postlens.operators import prepare, scores, terms
from postlens.operators.upsert import QuestionStore, upsert_by_id
from postlens.sources.exports import read_answer_posts, read_post_tags, read_question_posts, read_question_updates
from postlens.streaming import jobs as streaming
from tests.helpers import assert_same_rows, spark_rows


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one folder each."""
    df = df.repartition(parts)
    for i in range(parts):
        df.where(f"spark_partition_id() = {i}").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _land(spark, staged, inbox, names):
    for n in names:
        spark.read.parquet(os.path.join(staged, n)).coalesce(1).write.parquet(os.path.join(inbox, f"{n}.landed"))


def _two_rounds(spark, df, scratch, run):
    staged = os.path.join(scratch, "staged")
    inbox = os.path.join(scratch, "inbox")
    _split_into_files(df, staged, 4)
    _land(spark, staged, inbox, ["part0", "part1"])
    run(inbox + "/*")
    _land(spark, staged, inbox, ["part2", "part3"])
    run(inbox + "/*")


def test_prepare_answers_stream_survives_restart(spark, sf001, scratch):
    raw = read_answer_posts(spark, os.path.join(sf001, "answer_posts.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _two_rounds(spark, raw, scratch, lambda p: streaming.run_prepare_answers(spark, p, out, ck, 1))
    got = spark.read.schema(schemas.ANSWERS).parquet(out)
    assert_same_rows(spark_rows(got), spark_rows(prepare.prepare_answers(raw)))


def test_running_word_count_survives_restart(spark, sf001, scratch):
    raw = read_answer_posts(spark, os.path.join(sf001, "answer_posts.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _two_rounds(spark, raw, scratch, lambda p: streaming.run_answer_word_count(spark, p, out, ck, 1))
    got = streaming.word_totals(spark, out).read()
    want = terms.answer_word_count(prepare.prepare_answers(raw))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_running_statistics_survive_restart(spark, odd, scratch):
    raw = read_answer_posts(spark, os.path.join(odd, "answer_posts.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _two_rounds(spark, raw, scratch, lambda p: streaming.run_answer_score_statistics(spark, p, out, ck, 1))
    got = streaming.read_latest_version(spark, out, streaming.RUNNING_STATS_SCHEMA)
    want = scores.score_statistics(prepare.prepare_answers(raw)).drop("median")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_yearly_trend_stream_counts_late_rows(spark, odd, scratch):
    raw = read_question_posts(spark, os.path.join(odd, "question_posts.parquet"))
    tags = read_post_tags(spark, os.path.join(odd, "post_tags.parquet"))
    tag_lists = streaming.save_tag_lists(spark, os.path.join(odd, "post_tags.parquet"), os.path.join(scratch, "tags"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _two_rounds(
        spark, raw, scratch, lambda p: streaming.run_yearly_trend_topics(spark, p, tag_lists, out, ck, 1)
    )
    got = streaming.read_yearly_trends(spark, out)
    want = scores.yearly_trend_topics(prepare.prepare_questions(raw, tags))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_running_question_results_survive_restart(spark, odd, scratch):
    raw = read_question_posts(spark, os.path.join(odd, "question_posts.parquet"))
    tags = read_post_tags(spark, os.path.join(odd, "post_tags.parquet"))
    tag_lists = streaming.save_tag_lists(spark, os.path.join(odd, "post_tags.parquet"), os.path.join(scratch, "tags"))
    out = {n: os.path.join(scratch, n) for n in ("prepared", "words", "authors")}

    def run(path):
        for name, job in (
            ("prepared", streaming.run_prepare_questions),
            ("words", streaming.run_question_body_word_count),
            ("authors", streaming.run_user_question_score_sum),
        ):
            job(spark, path, tag_lists, out[name], out[name] + "-checkpoint", 1)

    _two_rounds(spark, raw, scratch, run)
    want = prepare.prepare_questions(raw, tags)
    assert_same_rows(spark_rows(streaming.read_prepared_batches(spark, out["prepared"])), spark_rows(want))
    words = streaming.word_totals(spark, out["words"]).read()
    assert_same_rows(spark_rows(words), spark_rows(terms.question_body_word_count(want)))
    authors = streaming.author_totals(spark, out["authors"]).read()
    assert_same_rows(spark_rows(authors), spark_rows(scores.user_score_sum(want)))


def test_upsert_stream_replays_harmlessly(spark, odd, scratch):
    base = read_question_posts(spark, os.path.join(odd, "question_posts.parquet"))
    updates = read_question_updates(spark, os.path.join(odd, "question_updates.parquet"))
    store = QuestionStore(spark, os.path.join(scratch, "store"))
    store.seed(base)
    ck = os.path.join(scratch, "ck")
    _two_rounds(spark, updates, scratch, lambda p: streaming.run_question_upserts(spark, store, p, ck, 1))
    want = spark_rows(upsert_by_id(base, updates))
    assert_same_rows(spark_rows(store.read()), want)
    # Merging the same updates again leaves the store as it is.
    store.merge(updates)
    assert_same_rows(spark_rows(store.read()), want)
