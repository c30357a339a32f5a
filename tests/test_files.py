"""Raw CSV exports, the prepared exchange lines, result files and the typed
store, on small files the tests write themselves (all rows are made up)."""

from __future__ import annotations

import os

import pytest

from postlens.operators import prepare, scores
from postlens.sources import files

QUESTIONS_CSV = (
    "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"
    '1,10,2008-08-01T13:57:07Z,NA,5,How to join tables?,"<p>Join two tables, then\n'
    'join ""again"".</p>"\n'
    "2,10,2008-09-02T08:00:00Z,2009-01-05T00:00:00Z,3,C# 4?,<p>Parse the café file</p>\n"
    "3,20,2008-12-31T23:30:00-05:00,NA,2,Join files,<p>Join the file</p>\n"
    "4,30,2009-03-04T10:00:00Z,NA,8,Sort tables,<p>Sort two tables</p>\n"
    "5,30,not-a-date,NA,1,Sort files,<p>Sort the file</p>\n"
    "6,20,2009-06-01T00:00:00Z,NA,4,Null check,<p>Check null values</p>\n"
    "7,NA,2009-01-01T00:00:00Z,NA,9,No owner,<p>dropped missing owner</p>\n"
    "8,40,2009-01-01T00:00:00Z,NA,0,Zero score,<p>dropped zero score</p>\n"
    "9,40,2009-01-01T00:00:00Z,NA,7,Too short,<p>it is too short</p>\n"
    "10,40,2009-01-01T00:00:00Z,NA,7,No tags,<p>dropped without tags</p>\n"
    "11,40,2009-01-01T00:00:00Z,NA,7,null,<p>dropped null title</p>\n"
)
TAGS_CSV = "Id,Tag\n1,sql\n2,c#\n3,c#\n4,sql\n4,sorting\n5,sql\n6,null\n6,sql\n7,sql\n8,sql\n9,sql\n11,sql\n99,orphan\n"
ANSWERS_CSV = (
    "Id,OwnerUserId,CreationDate,ParentId,Score,Body\n"
    "101,20,2008-08-01T14:00:00Z,1,-3,<p>Use inner join</p>\n"
    "102,30,2008-08-02T14:00:00Z,1,-2,<p>Use outer join</p>\n"
    "103,10,2008-09-03T09:00:00Z,2,-5,<p>Read the docs at https://example.com/x first</p>\n"
    "104,10,2009-03-05T09:00:00Z,999,6,<p>Use the index</p>\n"
    "105,NA,2009-03-05T09:00:00Z,4,1,<p>dropped missing owner</p>\n"
    "106,20,2009-03-05T09:00:00Z,4,1,<p>+1 thanks</p>\n"
)
EXPECTED_QUESTION_LINES = [
    "1,10,2008-08-01T13:57:07Z,5,how join tables,join two tables then join again,sql",
    "2,10,2008-09-02T08:00:00Z,3,,parse the caf file,c#",
    "3,20,2008-12-31T23:30:00-05:00,2,join files,join the file,c#",
    "4,30,2009-03-04T10:00:00Z,8,sort tables,sort two tables,sql sorting",
    "5,30,not-a-date,1,sort files,sort the file,sql",
    "6,20,2009-06-01T00:00:00Z,4,null check,check null values,nan sql",
]
EXPECTED_ANSWER_LINES = [
    "101,20,2008-08-01T14:00:00Z,1,-3,use inner join",
    "102,30,2008-08-02T14:00:00Z,1,-2,use outer join",
    "103,10,2008-09-03T09:00:00Z,2,-5,read the docs first",
    "104,10,2009-03-05T09:00:00Z,999,6,use the index",
]


def _write(folder, name, text, encoding="ISO-8859-1"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def raw(spark, scratch):
    q = files.read_raw_questions(spark, _write(scratch, "Questions.csv", QUESTIONS_CSV))
    t = files.read_raw_tags(spark, _write(scratch, "Tags.csv", TAGS_CSV))
    a = files.read_raw_answers(spark, _write(scratch, "Answers.csv", ANSWERS_CSV))
    return q, t, a


def test_raw_csv_decodes_utf8_bytes_as_latin1(spark, scratch):
    path = _write(scratch, "Tags-utf8.csv", "Id,Tag\n1,café\n2,N/A\n", encoding="UTF-8")
    rows = {r.id: r.tag for r in files.read_raw_tags(spark, path).collect()}
    assert rows == {1: "cafÃ©", 2: None}


def test_raw_csv_reads_latin1_multiline_and_null_tokens(raw):
    q, t, a = raw
    rows = {r.id: r for r in q.collect()}
    assert len(rows) == 11
    assert rows[1].body == '<p>Join two tables, then\njoin "again".</p>'
    assert rows[1].closed_date is None
    assert rows[2].body == "<p>Parse the café file</p>"
    assert rows[7].owner_user_id is None
    assert rows[11].title is None
    assert {r.tag for r in t.where("id = 6").collect()} == {None, "sql"}
    assert a.count() == 6


def test_raw_csv_fails_on_non_numeric_id(spark, scratch):
    path = _write(scratch, "Bad.csv", "Id,Tag\nx1,sql\n")
    with pytest.raises(Exception):
        files.read_raw_tags(spark, path).collect()


def test_raw_csv_fails_on_non_numeric_score_without_ansi(spark, scratch):
    path = _write(scratch, "Bad.csv", "Id,OwnerUserId,CreationDate,ParentId,Score,Body\n1,2,d,3,high,<p>b</p>\n")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="Score"):
            files.read_raw_answers(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_exchange_lines_round_trip(spark, raw, scratch):
    q, t, a = raw
    # Raw CSV carries no position column; tags keep file order within an id.
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    t = t.withColumn("pos", F.row_number().over(Window.partitionBy("id").orderBy(F.monotonically_increasing_id())))
    questions = prepare.prepare_questions(q, t)
    answers = prepare.prepare_answers(a)
    assert sorted(r.line for r in files.question_lines(questions).collect()) == EXPECTED_QUESTION_LINES
    assert sorted(r.line for r in files.answer_lines(answers).collect()) == EXPECTED_ANSWER_LINES
    qpath, apath = os.path.join(scratch, "qpre"), os.path.join(scratch, "apre")
    files.write_prepared_questions(questions, qpath)
    files.write_prepared_answers(answers, apath)
    back = files.read_prepared_questions(spark, qpath)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, questions.collect()))
    assert back.where("id = 2").collect()[0].title == ""
    assert sorted(map(tuple, files.read_prepared_answers(spark, apath).collect())) == sorted(
        map(tuple, answers.collect())
    )


def test_exchange_field_quoting(spark):
    df = spark.createDataFrame([(1, 'a,b "c"'), (2, "plain")], "id bigint, body string")
    import pyspark.sql.functions as F

    got = [r[0] for r in df.select(F.concat_ws(",", files.csv_field(F.col("id")), files.csv_field(F.col("body")))).collect()]
    assert got == ['1,"a,b ""c"""', "2,plain"]


@pytest.mark.parametrize(
    "line",
    ["x,10,2008-01-01T00:00:00Z,5,t,b,sql", "1,10,2008-01-01T00:00:00Z,5,t,b", "1,10,2008-01-01T00:00:00Z,five,t,b,sql"],
)
def test_malformed_exchange_rows_fail(spark, scratch, line):
    path = _write(scratch, "bad.csv", line + "\n", "utf-8")
    with pytest.raises(Exception):
        files.read_prepared_questions(spark, path).collect()


def test_invalid_date_is_kept(spark, scratch):
    path = _write(scratch, "ok.csv", "1,10,not-a-date,5,t,body text here,sql\n", "utf-8")
    assert files.read_prepared_questions(spark, path).collect()[0].creation_date == "not-a-date"


def test_result_lines_and_report(spark, raw, scratch):
    q, t, a = raw
    answers = prepare.prepare_answers(a)
    totals = scores.user_score_sum(answers)
    lines = [r.line for r in files.result_lines(totals, ["owner_user_id"], totals.total_score).collect()]
    assert lines == ["10\t1", "20\t-3", "30\t-2"]
    report = files.stats_report_lines(scores.score_statistics(answers)).collect()[0].line
    assert report.startswith("statistics\tCount: 4\nAverage: -1.0\nMedian: -2\nMin: -5\nMax: 6\nStandard Deviation: 4.18")
    out = os.path.join(scratch, "report")
    files.write_stats_report(scores.score_statistics(answers), out)
    assert spark.read.text(out).count() == 6


def test_question_store_round_trip_keeps_unicode(spark, scratch):
    from postlens import schemas

    rows = [(1, 2, "2009-01-01T00:00:00Z", 3, "Ünïcödé 漢字", "body", ["b", "a", "b"])]
    df = spark.createDataFrame(rows, schemas.QUESTIONS)
    path = os.path.join(scratch, "store")
    files.write_question_store(df, path)
    back = files.read_question_store(spark, path)
    assert [tuple(r) for r in back.collect()] == rows
    files.write_question_store(df.drop("tags").withColumn("tags", df.title), os.path.join(scratch, "bad"))
    with pytest.raises(ValueError):
        files.read_question_store(spark, os.path.join(scratch, "bad"))


@pytest.mark.parametrize("line", ["1,,d,3,t,b,x", "1,2,d,,t,b,x", ",2,d,3,t,b,x", "1,2,d,five,t,b,x", "1,NA,d,3,t,b,x"])
def test_broken_prepared_rows_fail_whatever_is_read(spark, scratch, line):
    path = f"{scratch}/lines"
    spark.createDataFrame([(line,)], "line string").write.text(path)
    with pytest.raises(Exception):
        files.read_prepared_questions(spark, path).select("title").collect()


def test_null_fields_keep_their_place(spark):
    row = spark.createDataFrame([(1, None, "d", 3, "t", "b", ["x"])], "id long, owner_user_id long, creation_date string, score int, title string, body string, tags array<string>")
    assert files.question_lines(row).collect()[0].line == "1,NA,d,3,t,b,x"
