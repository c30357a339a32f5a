import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from postlens.sources import files, records


@pytest.fixture()
def small_ranges(spark):
    """Files are split every few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write_csv(folder, name, rows, header, line_end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=line_end).writerows([header, *rows] if header else rows)
    path = f"{folder}/{name}.csv"
    with open(path, "wb") as f:
        f.write(out.getvalue().encode("utf-8"))
    return path


def made_up_posts(seed, n=150):
    """Made-up questions with line feeds, quotes and commas in their bodies."""
    rng, rows = random.Random(seed), []
    parts = ["word ", "\n", "\r\n", '"', '""', ",", "é", "漢", '\n"', '",', "x" * 40, "\\", "\n\n"]
    for i in range(n):
        body = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 5, 30, 200])))
        rows.append([i, rng.choice(["", "NA", 5]), "2010-01-01T00:00:00Z", "NA", i % 7, f"t{i}", body])
    return rows


def by_one_task(spark, path):
    """The same file by Spark's own multi-line reader."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "ISO-8859-1")
    raw = reader.schema(files._as_text(files.RAW_QUESTION_HEADER)).csv(path)
    return files._typed(raw, files.schemas.RAW_QUESTIONS, files.RAW_QUESTION_HEADER)


@pytest.mark.parametrize("seed", range(3))
def test_one_large_file_is_read_by_many_tasks(spark, scratch, small_ranges, seed):
    path = write_csv(scratch, "q", made_up_posts(seed), files.RAW_QUESTION_HEADER)
    got = files.read_raw_questions(spark, path)
    assert records.file_lines(spark, path).select("range").distinct().count() > 20
    assert got.rdd.getNumPartitions() > 20
    assert sorted(map(repr, got.collect())) == sorted(map(repr, by_one_task(spark, path).collect()))


def test_text_stays_as_written_whatever_ends_the_records(spark, scratch, small_ranges):
    rows = made_up_posts(9)
    path = write_csv(scratch, "q", rows, files.RAW_QUESTION_HEADER, "\r\n")
    got = {r.id: r.body for r in files.read_raw_questions(spark, path).collect()}
    assert got == {r[0]: r[-1].encode().decode("latin-1") or None for r in rows}


def test_records_longer_than_several_ranges(spark, scratch, small_ranges):
    rows = [[1, 2, "d", "NA", 3, "t", 'say ""\n' * 300], [2, 2, "d", "NA", 3, "t", "b"], [3, 2, "d", "NA", 3, "t", "\n" * 2000 + '"']]
    write_csv(scratch, "a", rows, files.RAW_QUESTION_HEADER)
    write_csv(scratch, "b", [[i, *r[1:]] for i, r in enumerate(rows, 10)], files.RAW_QUESTION_HEADER)
    got = {r.id: r.body for r in files.read_raw_questions(spark, scratch).collect()}
    assert got == {i: r[-1] for i, r in zip([1, 2, 3, 10, 11, 12], rows + rows)}


def test_files_without_quoted_line_feeds_are_read_line_by_line(spark, scratch):
    path = write_csv(scratch, "plain", [[1, "a,b"], [2, 'say "hi"'], [3, ""]], None)
    read = records.read_records(spark, path, header=False)
    assert "MapInArrow" not in read._jdf.queryExecution().toString()
    assert sorted(bytes(r.record) for r in read.collect()) == [b'1,"a,b"', b'2,"say ""hi"""', b"3,"]


def test_broken_records_fail_and_empty_files_have_none(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n1,2\n")
    with pytest.raises(Exception):
        files.read_raw_questions(spark, f"{scratch}/bad.csv").collect()
    with open(f"{scratch}/cut.csv", "w") as f:
        f.write('Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n1,2,d,NA,3,t,"cut off\nhere')
    assert records.read_records(spark, f"{scratch}/cut.csv", header=True).count() == 1
    open(f"{scratch}/empty.csv", "w").close()
    assert files.read_raw_questions(spark, f"{scratch}/empty.csv").count() == 0


def test_prepared_dates_may_hold_line_feeds(spark, scratch):
    rows = [(1, 2, "2010\n-01", 3, "t", "some body text", ["a", "b"]), (2, 2, "x", 3, "", "other body text", ["c"])]
    questions = spark.createDataFrame(rows, files.schemas.QUESTIONS)
    files.write_prepared_questions(questions, f"{scratch}/questions")
    assert sorted(map(tuple, files.read_prepared_questions(spark, f"{scratch}/questions").collect())) == rows
    answers = spark.createDataFrame([(5, 1, "a\nb", 1, 0, "an answer body")], files.schemas.ANSWERS)
    files.write_prepared_answers(answers, f"{scratch}/answers")
    assert files.read_prepared_answers(spark, f"{scratch}/answers").select(F.max("creation_date")).first()[0] == "a\nb"
