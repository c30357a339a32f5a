"""Hand-derived expected results on a small corpus built in the test.

The rows are made up for the test.  They cover a missing owner, a zero score,
a short body, an untagged question, a question titled 'null', a tag named
'null', an orphan tag, a date in a local offset that is still December
locally, an unparseable date and answers to an absent question.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from postlens import schemas
from postlens.functions import text
from postlens.operators import ordering, prepare, scores, terms

D = "2009-01-01T00:00:00Z"
QUESTIONS = [
    (1, 10, "2008-08-01T13:57:07Z", "NA", 5, "How to join tables?", '<p>Join two tables, then\njoin "again".</p>'),
    (2, 10, "2008-09-02T08:00:00Z", "2009-01-05T00:00:00Z", 3, "C# 4?", "<p>Parse the café file</p>"),
    (3, 20, "2008-12-31T23:30:00-05:00", "NA", 2, "Join files", "<p>Join the file</p>"),
    (4, 30, "2009-03-04T10:00:00Z", "NA", 8, "Sort tables", "<p>Sort two tables</p>"),
    (5, 30, "not-a-date", "NA", 1, "Sort files", "<p>Sort the file</p>"),
    (6, 20, "2009-06-01T00:00:00Z", "NA", 4, "Null check", "<p>Check null values</p>"),
    (7, None, D, "NA", 9, "No owner", "<p>dropped missing owner</p>"),
    (8, 40, D, "NA", 0, "Zero score", "<p>dropped zero score</p>"),
    (9, 40, D, "NA", 7, "Too short", "<p>it is too short</p>"),
    (10, 40, D, "NA", 7, "No tags", "<p>dropped without tags</p>"),
    (11, 40, D, "NA", 7, "null", "<p>dropped null title</p>"),
]
TAGS = [
    (1, "sql", 1), (2, "c#", 1), (3, "c#", 1), (4, "sql", 1), (4, "sorting", 2), (5, "sql", 1),
    (6, "null", 1), (6, "sql", 2), (7, "sql", 1), (8, "sql", 1), (9, "sql", 1), (11, "sql", 1),
    (99, "orphan", 1),
]
ANSWERS = [
    (101, 20, "2008-08-01T14:00:00Z", 1, -3, "<p>Use inner join</p>"),
    (102, 30, "2008-08-02T14:00:00Z", 1, -2, "<p>Use outer join</p>"),
    (103, 10, "2008-09-03T09:00:00Z", 2, -5, "<p>Read the docs at https://example.com/x first</p>"),
    (104, 10, "2009-03-05T09:00:00Z", 999, 6, "<p>Use the index</p>"),
    (105, None, "2009-03-05T09:00:00Z", 4, 1, "<p>dropped missing owner</p>"),
    (106, 20, "2009-03-05T09:00:00Z", 4, 1, "<p>+1 thanks</p>"),
]


@pytest.fixture(scope="module")
def raw(spark):
    q = spark.createDataFrame(QUESTIONS, schemas.RAW_QUESTIONS)
    t = spark.createDataFrame(TAGS, schemas.RAW_TAGS)
    a = spark.createDataFrame(ANSWERS, schemas.RAW_ANSWERS)
    return q, t, a


@pytest.fixture(scope="module")
def questions(raw):
    q, t, _ = raw
    return prepare.prepare_questions(q, t).cache()


@pytest.fixture(scope="module")
def answers(raw):
    return prepare.prepare_answers(raw[2]).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_prepared_questions(questions):
    got = sorted(tuple(r) for r in questions.collect())
    assert got == [
        (1, 10, "2008-08-01T13:57:07Z", 5, "how join tables", "join two tables then join again", ["sql"]),
        (2, 10, "2008-09-02T08:00:00Z", 3, "", "parse the caf file", ["c#"]),
        (3, 20, "2008-12-31T23:30:00-05:00", 2, "join files", "join the file", ["c#"]),
        (4, 30, "2009-03-04T10:00:00Z", 8, "sort tables", "sort two tables", ["sql", "sorting"]),
        (5, 30, "not-a-date", 1, "sort files", "sort the file", ["sql"]),
        (6, 20, "2009-06-01T00:00:00Z", 4, "null check", "check null values", ["nan", "sql"]),
    ]


def test_prepared_answers(answers):
    got = sorted(tuple(r) for r in answers.collect())
    assert got == [
        (101, 20, "2008-08-01T14:00:00Z", 1, -3, "use inner join"),
        (102, 30, "2008-08-02T14:00:00Z", 1, -2, "use outer join"),
        (103, 10, "2008-09-03T09:00:00Z", 2, -5, "read the docs first"),
        (104, 10, "2009-03-05T09:00:00Z", 999, 6, "use the index"),
    ]


def test_rejections_account_for_every_row(raw):
    q, t, a = raw
    rq = {r.id: r.reason for r in prepare.rejected_questions(q, t).collect()}
    assert rq == {7: "missing_field", 11: "missing_field", 8: "non_positive_score", 9: "short_body", 10: "no_tags"}
    ra = {r.id: r.reason for r in prepare.rejected_answers(a).collect()}
    assert ra == {105: "missing_field", 106: "short_body"}


def test_user_score_sum(questions):
    assert as_dict(scores.user_score_sum(questions), "owner_user_id", "total_score") == {10: 8, 20: 6, 30: 9}


def test_word_counts(questions, answers):
    body = as_dict(terms.question_body_word_count(questions), "word", "n")
    assert body == {
        "file": 3, "join": 3, "the": 3, "sort": 2, "tables": 2, "two": 2,
        "again": 1, "caf": 1, "check": 1, "null": 1, "parse": 1, "then": 1, "values": 1,
    }
    title = as_dict(terms.question_title_word_count(questions), "word", "n")
    assert title == {"files": 2, "join": 2, "sort": 2, "tables": 2, "": 1, "check": 1, "how": 1, "null": 1}
    ans = as_dict(terms.answer_word_count(answers), "word", "n")
    assert ans == {
        "use": 3, "join": 2, "the": 2, "docs": 1, "first": 1, "index": 1, "inner": 1, "outer": 1, "read": 1,
    }


def test_score_statistics(questions, answers):
    q = scores.score_statistics(questions).collect()[0]
    assert (q.n, q.median, q.min, q.max) == (6, 3, 1, 8)
    assert q.mean == pytest.approx(3.833333, abs=1e-6)
    assert q.stddev == pytest.approx(2.266912, abs=1e-6)
    a = scores.score_statistics(answers).collect()[0]
    assert (a.n, a.median, a.min, a.max) == (4, -2, -5, 6)
    assert a.mean == pytest.approx(-1.0)
    assert a.stddev == pytest.approx(4.183300, abs=1e-6)
    s = scores.score_sample_statistics(answers).collect()[0]
    assert s.median == -2.5
    assert s.stddev == pytest.approx(4.830459, abs=1e-6)


def test_empty_input_gives_no_summary(questions):
    empty = questions.where("false")
    assert scores.score_statistics(empty).count() == 0
    assert scores.score_sample_statistics(empty).count() == 0


def test_tfidf(questions):
    fixed = {(r.id, r.term): r for r in terms.tfidf_fixed(questions).collect()}
    assert fixed[(1, "join")].tf == 2
    assert fixed[(1, "join")].tfidf == pytest.approx(25.175473, abs=1e-6)
    corpus = {(r.id, r.term): r for r in terms.tfidf_corpus(questions).collect()}
    assert corpus[(1, "join")].tfidf == pytest.approx(1.386294, abs=1e-6)


def test_yearly(questions):
    got = {(r.year, r.tag): r.total_score for r in scores.yearly_tag_scores(questions).collect()}
    assert got == {(2008, "c#"): 5, (2008, "sql"): 5, (2009, "nan"): 4, (2009, "sorting"): 8, (2009, "sql"): 12}
    top = sorted(tuple(r) for r in scores.yearly_trend_topics(questions).collect())
    assert top == [(2008, "c#", 5), (2008, "sql", 5), (2009, "sql", 12)]


def test_repeated_tag_and_duplicate_rows_count_each_time(spark, raw):
    q, t, _ = raw
    q2 = q.unionByName(q.where("id = 4"))
    t2 = t.unionByName(spark.createDataFrame([(4, "sorting", 3)], schemas.RAW_TAGS))
    prepared = prepare.prepare_questions(q2, t2)
    got = {(r.year, r.tag): r.total_score for r in scores.yearly_tag_scores(prepared).collect()}
    assert got[(2009, "sorting")] == 8 * 2 * 2
    assert prepared.where("id = 4").count() == 2


def test_sum_above_32_bits(spark):
    rows = [Row(owner_user_id=1, score=2_000_000_000), Row(owner_user_id=1, score=2_000_000_000)]
    df = spark.createDataFrame(rows, "owner_user_id bigint, score int")
    assert scores.user_score_sum(df).collect()[0].total_score == 4_000_000_000


def test_top_words_breaks_ties_by_word_descending(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("", 9)], "word string, n bigint")
    got = [tuple(r) for r in ordering.top_words(counts, k=2).collect()]
    assert got == [(1, "b", 2), (2, "a", 2)]


CLEANING_CASES = [
    ("<p>Hello, World!</p>", "hello world"),
    ("<p>one</p><p>two</p>", "onetwo"),
    ('see <a href="http://x.io/a">this link</a> now', "see now"),
    ('see <a href="http://x.io/a">link</a> now', "see href now"),
    ("<div\nclass>text", "div classtext"),
    ("<div\rclass>text", "text"),
    ("get ftp://host/f &lt;div&gt; &AMP;", "get div amp"),
    ("mail bob@example.com #include C# code", "mail bobcom code"),
    ("#caféteria menu", "menu"),
    ("don't use foo_bar or utf8string", "dont use foobar utf string"),
    ("café naïve", "caf nave"),
    ("foo bar", "foo bar"),
    ("abc😀def 漢字", "abc def"),
    ("İstanbul", "istanbul"),
    ("ab abc abcdefghijklmnopqrstuvwx abcdefghijklmnopqrstuvwxy", "abc abcdefghijklmnopqrstuvwx"),
    ("42 !!", ""),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame(CLEANING_CASES, "src string, want string")
    for r in df.select("want", text.clean_text("src").alias("got")).collect():
        assert r.got == r.want


STAGE_CASES = [
    ("strip_urls", "a http:// b https://x.y/z c WWW.up www.lo d", "a http:// b  c WWW.up  d"),
    ("strip_mentions", "bob@example.com ftp://host/f @abé://x", "bob.com  "),
    ("strip_hashtags", "C# #tag #", "C#   #"),
    ("strip_emoji", "abc😀def 漢字", "abc def  "),
    ("strip_digits", "utf8string ٣x", "utf string  x"),
    ("lowercase_text", "İSTANBUL ΣΟΦΟΣ Straße", "i̇stanbul σοφος straße"),
    ("fix_dotted_i", "i̇ İ ȧ", "i İ ȧ"),
    ("collapse_whitespace", " a\u0085 b\n\tc　 ", "a b c"),
    ("strip_punctuation", "don't “x” foo_bar", "dont “x” foobar"),
    ("strip_html", "&AMP; &#X27; &amp; &#39; &#x2f; <b\nc> <i>", "&AMP; &#X27;    <b\nc> "),
]


@pytest.mark.parametrize("stage,src,want", STAGE_CASES)
def test_single_stage(spark, stage, src, want):
    df = spark.createDataFrame([(src,)], "s string")
    assert df.select(text.STAGES_BY_NAME[stage]("s")).collect()[0][0] == want


def test_long_unbroken_word_is_linear(spark):
    # A 200,000-character word would take quadratic time with a naive scheme pattern.
    df = spark.createDataFrame([("x" * 200_000 + " tail",)], "s string")
    assert df.select(text.strip_mentions("s")).collect()[0][0].endswith(" tail")
