"""The analysis suite prepares once and writes each analysis to its own folder,
with the same rows as the single jobs."""

from __future__ import annotations

import os

import pytest

from postlens.operators import terms
from postlens.plans import jobs, suite
from tests.helpers import assert_same_rows, spark_rows


def test_unknown_names_fail_before_any_work(spark, scratch):
    with pytest.raises(ValueError, match="no_such_job"):
        suite.analysis_suite(spark, os.path.join(scratch, "missing-tables"), ["answer_word_count", "no_such_job"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suite_counts_and_outputs_match_single_jobs(spark, data_root, folder, scratch):
    d = os.path.join(data_root, folder)
    out = os.path.join(scratch, "suite")
    from postlens.sources.exports import Exports

    ex = Exports(spark, d)
    got = suite.run_analysis_suite(spark, ex.question_posts, ex.answer_posts, ex.post_tags, out)
    counts = {r.job: r.result_rows for r in got.collect()}
    assert list(counts) == list(suite.ANALYSES)
    for name in suite.ANALYSES:
        single = getattr(jobs, name)(spark, d)
        assert counts[name] == single.count(), name
        written = spark.read.parquet(os.path.join(out, "_tables", name))
        assert_same_rows(spark_rows(written), spark_rows(single.select(*written.columns)))


def test_suite_runs_a_chosen_subset_and_replaces_outputs(spark, sf001, scratch):
    from postlens.sources.exports import Exports

    ex = Exports(spark, sf001)
    out = os.path.join(scratch, "suite")
    for _ in range(2):
        got = suite.run_analysis_suite(
            spark, ex.question_posts, ex.answer_posts, ex.post_tags, out, ["question_score_statistics"]
        )
    assert [(r.job, r.result_rows) for r in got.collect()] == [("question_score_statistics", 1)]
    labels = [line.split(":")[0] for line in _lines(spark, out, "question_score_statistics")]
    assert labels == ["statistics\tCount", "Average", "Median", "Min", "Max", "Standard Deviation"]


# Made-up prepared lines and CSV exports.
PREPARED_QUESTIONS = [
    "2,7,2015-03-01T10:00:00Z,4,,red fox red,zeta alpha",
    "1,7,2015-02-01T10:00:00Z,2,big fox,red hen ran,zeta",
]
PREPARED_ANSWERS = ["3,8,2015-03-01T11:00:00Z,2,-1,red fox ran"]
QUESTIONS_CSV = """Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body
1,7,2015-02-01T10:00:00Z,NA,2,Big fox,"<p>red hen
ran</p>"
"""
ANSWERS_CSV = """Id,OwnerUserId,CreationDate,ParentId,Score,Body
3,8,2015-03-01T11:00:00Z,1,-1,<p>red fox ran</p>
"""
TAGS_CSV = "Id,Tag\n1,zeta\n1,alpha\n2,none\n1,mid\n"


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1") as f:
        f.write(text)
    return path


def _lines(spark, out, name):
    return [r.value for r in spark.read.text(os.path.join(out, name)).coalesce(1).collect()]


def test_analyses_of_prepared_files(spark, scratch):
    questions = _file(scratch, "questions.csv", "\n".join(PREPARED_QUESTIONS))
    answers = _file(scratch, "answers.csv", "\n".join(PREPARED_ANSWERS))
    out = os.path.join(scratch, "results")
    got = {(r.job, r.key, r.item): r.value for r in suite.analyse_prepared_files(spark, questions, answers, out).collect()}
    idf = terms.fixed_idf()
    assert _lines(spark, out, "user_question_score_sum") == ["7\t6"]
    assert _lines(spark, out, "question_title_word_count") == ["\t1", "big\t1", "fox\t1"]
    assert _lines(spark, out, "yearly_trend_topics") == ["2015\tzeta, 6"]
    assert _lines(spark, out, "question_body_tfidf") == [
        f"1\then:{idf}", f"1\tran:{idf}", f"1\tred:{idf}", f"2\tfox:{idf}", f"2\tred:{2 * idf}"
    ]
    assert got["question_body_tfidf", "2", "red"] == 2 * idf
    assert got["question_title_word_count", "", ""] == 1
    assert got["answer_score_statistics", "statistics", "Average"] == -1
    assert got["question_score_statistics", "statistics", "Standard Deviation"] == 1
    assert len(got) == 1 + 5 + 4 + 3 + 3 + 6 + 6 + 1


def test_csv_exports_keep_the_tag_order_of_the_file(spark, scratch):
    paths = [
        _file(scratch, name, text)
        for name, text in (("Q.csv", QUESTIONS_CSV), ("A.csv", ANSWERS_CSV), ("T.csv", TAGS_CSV))
    ]
    got = {(r.file, r.line) for r in suite.prepare_csv_exports(spark, *paths, os.path.join(scratch, "out")).collect()}
    assert got == {
        ("questions", "1,7,2015-02-01T10:00:00Z,2,big fox,red hen ran,zeta alpha mid"),
        ("answers", "3,8,2015-03-01T11:00:00Z,1,-1,red fox ran"),
    }
