"""Run the eight standard analyses from one preparation of the raw exports.

The prepared questions and answers are written once as Parquet under the run's
folder and every analysis reads them back, so the cleaning chain runs once per
table however many analyses follow, and a lost executor only recomputes
partitions of the stored tables, never the whole preparation.

Each analysis replaces its own output folder with sorted text lines, and keeps
the same rows as a typed table beside it.  Prepared files of an earlier run can
be analysed without preparing again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import prepare, scores, terms
from postlens.session import work_dir
from postlens.sources import files
from postlens.sources.exports import Tables, exports_of

# Each analysis takes (prepared questions, prepared answers).
Analysis = Callable[[DataFrame, DataFrame], DataFrame]

ANALYSES: dict[str, Analysis] = {
    "user_question_score_sum": lambda q, a: scores.user_score_sum(q),
    "question_body_tfidf": lambda q, a: terms.tfidf_fixed(q),
    "question_body_word_count": lambda q, a: terms.question_body_word_count(q),
    "question_title_word_count": lambda q, a: terms.question_title_word_count(q),
    "answer_word_count": lambda q, a: terms.answer_word_count(a),
    "question_score_statistics": lambda q, a: scores.score_statistics(q),
    "answer_score_statistics": lambda q, a: scores.score_statistics(a),
    "yearly_trend_topics": lambda q, a: scores.yearly_trend_topics(q),
}

# How the lines of a result read: key<TAB>value, or key<TAB>item, separator and value.
# Results that are not listed are score summaries, written as labelled reports.
LINES: dict[str, tuple[str, str | None, str, str]] = {
    "user_question_score_sum": ("owner_user_id", None, "", "total_score"),
    "question_body_tfidf": ("id", "term", ":", "tfidf"),
    "question_body_word_count": ("word", None, "", "n"),
    "question_title_word_count": ("word", None, "", "n"),
    "answer_word_count": ("word", None, "", "n"),
    "yearly_trend_topics": ("year", "tag", ", ", "total_score"),
}

RESULT_SCHEMA = T.StructType(
    [T.StructField("job", T.StringType(), False), T.StructField("result_rows", T.LongType(), False)]
)


def check_names(names: Sequence[str] | None) -> list[str]:
    """The analyses to run, in the order given; all of them when ``names`` is None."""
    if names is None:
        return list(ANALYSES)
    unknown = [n for n in names if n not in ANALYSES]
    if unknown:
        raise ValueError(f"unknown analyses {unknown}; known: {sorted(ANALYSES)}")
    return list(names)


def write_result(name: str, result: DataFrame, path: str) -> None:
    """Write the result of analysis ``name`` as text lines, replacing ``path``."""
    if name not in LINES:
        return files.write_stats_report(result, path)
    key, item, separator, value = LINES[name]
    if item is None:
        return files.write_results(result, path, [key], F.col(value))
    text = F.concat(F.col(item), F.lit(separator), F.col(value).cast("string"))
    return files.write_results(result, path, [key], text, [item])


def result_entries(name: str, result: DataFrame) -> DataFrame:
    """job, key, item, value: the numbers in the text lines of one analysis."""
    if name in LINES:
        key, item, _, value = LINES[name]
        entry = F.struct(
            F.col(key).cast("string").alias("key"),
            (F.col(item) if item else F.lit("")).alias("item"),
            F.col(value).cast("double").alias("value"),
        )
        return result.select(F.lit(name).alias("job"), entry.alias("entry")).select("job", "entry.*")
    figures = [
        F.struct(F.lit(label).alias("item"), F.col(c).cast("double").alias("value"))
        for label, c in files.STAT_LABELS
    ]
    return result.select(
        F.lit(name).alias("job"), F.lit("statistics").alias("key"), F.inline(F.array(*figures))
    )


def run_analyses(
    questions: DataFrame, answers: DataFrame | None, out_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Run ``names`` on prepared posts: lines in ``out_dir/<name>``, and the rows
    that they state, which are also returned, in ``out_dir/_tables/<name>``."""
    results = {}
    for name in names:
        table = os.path.join(out_dir, "_tables", name)
        ANALYSES[name](questions, answers).write.mode("overwrite").parquet(table)
        results[name] = questions.sparkSession.read.parquet(table)
        write_result(name, results[name], os.path.join(out_dir, name))
    return results


def analyse_prepared_files(
    spark: SparkSession, questions_path: str, answers_path: str, out_dir: str
) -> DataFrame:
    """All eight analyses of the prepared files of an earlier run.

    Returns job, key, item, value for every entry of the result files.  A
    malformed line in a prepared file fails the run.
    """
    questions = files.read_prepared_questions(spark, questions_path)
    answers = files.read_prepared_answers(spark, answers_path)
    results = run_analyses(questions, answers, out_dir, list(ANALYSES))
    return reduce(DataFrame.unionByName, [result_entries(n, r) for n, r in results.items()])


def prepare_csv_exports(
    spark: SparkSession, questions_csv: str, answers_csv: str, tags_csv: str, out_dir: str
) -> DataFrame:
    """Turn the three raw CSV exports into the prepared files ``out_dir/questions``
    and ``out_dir/answers``, replacing earlier ones.

    Returns file, line for every line written.
    """
    q_path, a_path = os.path.join(out_dir, "questions"), os.path.join(out_dir, "answers")
    posts, tags = files.read_raw_questions(spark, questions_csv), files.read_raw_tags(spark, tags_csv)
    files.write_prepared_questions(prepare.prepare_questions(posts, tags), q_path)
    files.write_prepared_answers(prepare.prepare_answers(files.read_raw_answers(spark, answers_csv)), a_path)
    written = [
        spark.read.text(path).select(F.lit(os.path.basename(path)).alias("file"), F.col("value").alias("line"))
        for path in (q_path, a_path)
    ]
    return written[0].unionByName(written[1])


def run_analysis_suite(
    spark: SparkSession,
    question_posts: DataFrame,
    answer_posts: DataFrame,
    post_tags: DataFrame,
    out_dir: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Prepare once, run ``names`` (default: all eight) into ``out_dir/<name>``.

    Returns job, result_rows.  Unknown names fail before any data is read.
    """
    chosen = check_names(names)
    prepared = os.path.join(out_dir, "_prepared")
    q_path, a_path = os.path.join(prepared, "questions"), os.path.join(prepared, "answers")
    needs_answers = any(n.startswith("answer_") for n in chosen)
    prepare.prepare_questions(question_posts, post_tags).write.mode("overwrite").parquet(q_path)
    if needs_answers:
        prepare.prepare_answers(answer_posts).write.mode("overwrite").parquet(a_path)
    questions = spark.read.parquet(q_path)
    answers = spark.read.parquet(a_path) if needs_answers else None

    results = run_analyses(questions, answers, out_dir, chosen)
    rows = [(name, result.count()) for name, result in results.items()]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def analysis_suite(
    spark: SparkSession, tables_dir: Tables, names: Sequence[str] | None = None
) -> DataFrame:
    """The suite over the export tables in ``tables_dir``, into a fresh folder."""
    chosen = check_names(names)
    ex = exports_of(spark, tables_dir)
    out = work_dir(spark, "analysis-suite")
    return run_analysis_suite(spark, ex.question_posts, ex.answer_posts, ex.post_tags, out, chosen)
