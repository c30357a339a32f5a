"""Every job with a SQL statement of its result matches DuckDB on the test
tables, including the small table set full of nulls, copies and odd text."""

from __future__ import annotations

import os

import pytest

from postlens.plans import duckdb_sql as sql
from postlens.plans import jobs
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "prepare_questions": (jobs.prepare_questions, sql.PREPARED_QUESTIONS),
    "prepare_answers": (jobs.prepare_answers, sql.PREPARED_ANSWERS),
    "rejected_questions": (jobs.rejected_questions, sql.REJECTED_QUESTIONS),
    "rejected_answers": (jobs.rejected_answers, sql.REJECTED_ANSWERS),
    "question_tag_lists": (jobs.question_tag_lists, sql.QUESTION_TAG_LISTS),
    "strip_urls": (jobs.strip_urls, sql.STRIP_URLS),
    "strip_html": (jobs.strip_html, sql.STRIP_HTML),
    "strip_mentions": (jobs.strip_mentions, sql.STRIP_MENTIONS),
    "strip_hashtags": (jobs.strip_hashtags, sql.STRIP_HASHTAGS),
    "strip_emoji": (jobs.strip_emoji, sql.STRIP_EMOJI),
    "strip_digits": (jobs.strip_digits, sql.STRIP_DIGITS),
    "strip_non_alphanumeric": (jobs.strip_non_alphanumeric, sql.STRIP_NON_ALPHANUMERIC),
    "fix_dotted_i": (jobs.fix_dotted_i, sql.FIX_DOTTED_I),
    "collapse_whitespace": (jobs.collapse_whitespace, sql.COLLAPSE_WHITESPACE),
    "strip_punctuation": (jobs.strip_punctuation, sql.STRIP_PUNCTUATION),
    "filter_word_length": (jobs.filter_word_length, sql.FILTER_WORD_LENGTH),
    "user_question_score_sum": (jobs.user_question_score_sum, sql.USER_QUESTION_SCORE_SUM),
    "user_answer_score_sum": (jobs.user_answer_score_sum, sql.USER_ANSWER_SCORE_SUM),
    "question_body_word_count": (jobs.question_body_word_count, sql.QUESTION_BODY_WORD_COUNT),
    "question_title_word_count": (jobs.question_title_word_count, sql.QUESTION_TITLE_WORD_COUNT),
    "answer_word_count": (jobs.answer_word_count, sql.ANSWER_WORD_COUNT),
    "question_score_statistics": (jobs.question_score_statistics, sql.QUESTION_SCORE_STATISTICS),
    "answer_score_statistics": (jobs.answer_score_statistics, sql.ANSWER_SCORE_STATISTICS),
    "answer_score_sample_statistics": (
        jobs.answer_score_sample_statistics,
        sql.ANSWER_SCORE_SAMPLE_STATISTICS,
    ),
    "tag_score_statistics": (jobs.tag_score_statistics, sql.TAG_SCORE_STATISTICS),
    "question_term_frequency": (jobs.question_term_frequency, sql.QUESTION_TERM_FREQUENCY),
    "question_body_tfidf": (jobs.question_body_tfidf, sql.QUESTION_BODY_TFIDF),
    "question_body_tfidf_corpus": (jobs.question_body_tfidf_corpus, sql.QUESTION_BODY_TFIDF_CORPUS),
    "top_tfidf_terms_per_question": (
        jobs.top_tfidf_terms_per_question,
        sql.TOP_TFIDF_TERMS_PER_QUESTION,
    ),
    "similar_question_pairs": (jobs.similar_question_pairs, sql.SIMILAR_QUESTION_PAIRS),
    "yearly_tag_scores": (jobs.yearly_tag_scores, sql.YEARLY_TAG_SCORES),
    "yearly_trend_topics": (jobs.yearly_trend_topics, sql.YEARLY_TREND_TOPICS),
    "top_users": (jobs.top_users, sql.TOP_USERS),
    "top_question_body_words": (jobs.top_question_body_words, sql.TOP_QUESTION_BODY_WORDS),
    "top_question_title_words": (jobs.top_question_title_words, sql.TOP_QUESTION_TITLE_WORDS),
    "top_answer_words": (jobs.top_answer_words, sql.TOP_ANSWER_WORDS),
    "tfidf_preview": (jobs.tfidf_preview, sql.TFIDF_PREVIEW),
    "upsert_question_store": (jobs.upsert_question_store, sql.UPSERT_QUESTION_STORE),
    "answer_prefix_sample": (jobs.answer_prefix_sample, sql.ANSWER_PREFIX_SAMPLE),
    "answer_prefix_score_statistics": (
        jobs.answer_prefix_score_statistics,
        sql.ANSWER_PREFIX_SCORE_STATISTICS,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    job, statement = CASES[name]
    tables = os.path.join(data_root, folder)
    df = job(spark, tables)
    cols, want = duckdb_rows(statement, tables)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want)
