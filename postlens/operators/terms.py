"""Word counts and TF-IDF over prepared text.

All counts are grouped aggregations, so Spark combines them map-side before
the shuffle: a very common word costs one partial count per task, not one
shuffled row per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.text import words_by_delimiters, words_by_unicode_whitespace, words_by_whitespace_run
from postlens.session import checkpointed

# Corpus size the fixed inverse document frequency assumes.
FIXED_CORPUS_SIZE = 585888
# Document frequency the fixed form assumes for every term.
FIXED_DOCUMENT_FREQUENCY = 1


def fixed_idf(n_docs: int = FIXED_CORPUS_SIZE, df: int = FIXED_DOCUMENT_FREQUENCY) -> float:
    """ln(n_docs / (df + 1)) with both numbers fixed: about 12.5877 by default."""
    return math.log(n_docs / (df + 1))


def word_occurrences(df: DataFrame, words: Column, name: str = "word") -> DataFrame:
    """Count every word of the ``words`` array column over all rows."""
    return df.select(F.explode(words).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def question_body_words(questions: DataFrame) -> DataFrame:
    """word: one row per word occurrence in prepared question bodies."""
    return questions.select(F.explode(words_by_whitespace_run("body")).alias("word"))


def answer_words(answers: DataFrame) -> DataFrame:
    """word: one row per word occurrence in prepared answer bodies."""
    return answers.select(F.explode(words_by_delimiters("body")).alias("word"))


def question_body_word_count(questions: DataFrame) -> DataFrame:
    """word, n: occurrences of each word in prepared question bodies."""
    return word_occurrences(questions, words_by_whitespace_run("body"))


def question_title_word_count(questions: DataFrame) -> DataFrame:
    """word, n: occurrences of each title word; an empty title is one '' word."""
    return word_occurrences(questions, words_by_whitespace_run("title"))


def answer_word_count(answers: DataFrame) -> DataFrame:
    """word, n: occurrences of each word in prepared answer bodies."""
    return word_occurrences(answers, words_by_delimiters("body"))


def answer_word_count_by_any_space(answers: DataFrame) -> DataFrame:
    """As :func:`answer_word_count`, but any Unicode white space ends a word, a
    no-break space for one.  The two differ on answers that are not cleaned."""
    return word_occurrences(answers, words_by_unicode_whitespace("body"))


def term_frequency(questions: DataFrame) -> DataFrame:
    """id, term, tf: raw count of each body term per question id.

    Rows sharing an id add up; the count is not normalised by body length.
    """
    return (
        questions.select("id", F.explode(words_by_whitespace_run("body")).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_fixed(
    questions: DataFrame, n_docs: int = FIXED_CORPUS_SIZE, df: int = FIXED_DOCUMENT_FREQUENCY
) -> DataFrame:
    """id, term, tf, tfidf with a fixed inverse document frequency."""
    return term_frequency(questions).withColumn("tfidf", F.col("tf") * F.lit(fixed_idf(n_docs, df)))


def tfidf_corpus(questions: DataFrame) -> DataFrame:
    """id, term, tf, df, tfidf with N and df measured from the questions.

    tfidf = tf * ln(N / (df + 1)) where N is the number of distinct question
    ids and df the number of ids whose body holds the term.  N is a scalar
    subquery, evaluated once and shipped to the tasks as a constant.  Term
    counts and document frequencies are stored first: the questions are read
    once, and the join reads both sides from plain shuffles, which adaptive
    execution can split where a term is in a large share of the questions.
    """
    tf = checkpointed(term_frequency(questions))
    n_docs = tf.select(F.count_distinct("id")).scalar()
    dfs = checkpointed(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return tf.join(dfs, "term").select(
        "id",
        "term",
        "tf",
        "df",
        (F.col("tf") * F.ln(n_docs.cast("double") / (F.col("df") + 1))).alias("tfidf"),
    )


def top_terms_per_question(tfidf: DataFrame, k: int = 5) -> DataFrame:
    """id, rank, term, tfidf: each id's k terms with the highest tfidf.

    Ties go to the smaller term.  The window is partitioned by id, and Spark
    limits each partition to k rows before ranking.
    """
    w = Window.partitionBy("id").orderBy(F.desc("tfidf"), F.asc("term"))
    return (
        tfidf.select("id", "term", "tfidf", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")
    )
