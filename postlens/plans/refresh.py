"""Question analyses that follow the question store without starting over.

Every result is a sum over questions: of scores, of word occurrences, or of
questions with a certain score.  So when questions change, it is enough to
prepare those questions as they were and as they are, and to add the
difference.  Two tables hold the sums: ``entries`` those that are results
themselves, and the much smaller ``summaries`` those from which the score
statistics and the yearly trends follow.

A refresh changes the two tables, writes the results and then changes the
store.  The tables remember the store's version that a difference belongs to,
so a refresh that was cut off can simply be run again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.functions.dates import local_year
from postlens.functions.text import words_by_whitespace_run
from postlens.operators import prepare, scores, terms
from postlens.operators.upsert import QuestionStore
from postlens.plans import suite
from postlens.session import checkpointed, work_dir
from postlens.sources.exports import Tables, exports_of
from postlens.sources.keyed import KeyedTable

# The value of an entry and the number of occurrences behind it; it exists while there are any.
SUMS = reduce(lambda s, c: s.add(c, "string"), ("job", "key", "item"), T.StructType()).add("value", "long").add("n", "long")
USERS, TFIDF, BODIES, TITLES, STATISTICS, TRENDS = (
    "user_question_score_sum", "question_body_tfidf", "question_body_word_count",
    "question_title_word_count", "question_score_statistics", "yearly_trend_topics",
)
SUMMARIES = (STATISTICS, TRENDS)


def contributions(questions: DataFrame) -> DataFrame:
    """job, key, item, value, n: what prepared questions add to each sum."""
    score, one, none = F.col("score").cast("long"), F.lit(1).cast("long"), F.lit("")
    body, title = (F.explode(words_by_whitespace_run(c)).alias("word") for c in ("body", "title"))
    bodies, titles = questions.select("id", body), questions.select(title)
    dated = questions.select(local_year("creation_date").alias("year"), "score", F.explode("tags").alias("tag"))
    parts = [
        (USERS, questions, F.col("owner_user_id"), none, score),
        (TFIDF, bodies, F.col("id"), F.col("word"), one),
        (BODIES, bodies, F.col("word"), none, one),
        (TITLES, titles, F.col("word"), none, one),
        (STATISTICS, questions, F.col("score"), none, one),
        (TRENDS, dated.where("year IS NOT NULL"), F.col("year"), F.col("tag"), score),
    ]
    rows = [
        df.select(F.lit(job).alias("job"), key.cast("string").alias("key"), item.alias("item"), value.alias("value"))
        for job, df, key, item, value in parts
    ]
    sums = reduce(DataFrame.unionByName, rows).groupBy("job", "key", "item")
    return sums.agg(F.sum("value").alias("value"), F.count("*").alias("n"))


def statistics_of_counts(counts: DataFrame) -> DataFrame:
    """n, mean, median, min, max, stddev of scores given as score and count."""
    score, count = F.col("score"), F.col("count")
    n, total = F.sum(count), F.sum(score * count)
    squares = F.sum((score * score * count).cast("decimal(38,0)"))
    spread = (n * squares - total.cast("decimal(38,0)") * total).cast("double")
    return counts.agg(
        n.alias("n"),
        (total / n).alias("mean"),
        F.percentile("score", 0.5, count).cast("int").alias("median"),
        F.min("score").cast("int").alias("min"),
        F.max("score").cast("int").alias("max"),
        (F.sqrt(spread) / n).alias("stddev"),
    ).where("n > 0")


def results(sums: DataFrame, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The tables of the analyses ``names``, as the jobs of these names give them."""

    def part(name: str) -> DataFrame:
        return sums.where((F.col("job") == name) & (F.col("n") > 0))

    def read(name: str) -> DataFrame:
        key, value = F.col("key"), F.col("value")
        if name == USERS:
            return part(name).select(key.cast("long").alias("owner_user_id"), value.alias("total_score"))
        if name == TFIDF:
            tfidf = (value * F.lit(terms.fixed_idf())).alias("tfidf")
            return part(name).select(key.cast("long").alias("id"), F.col("item").alias("term"), value.alias("tf"), tfidf)
        if name == STATISTICS:
            return statistics_of_counts(part(name).select(key.cast("long").alias("score"), value.alias("count")))
        if name == TRENDS:
            totals = part(name).select(key.cast("int").alias("year"), F.col("item").alias("tag"), value.alias("total_score"))
            return scores.top_per_group(totals, "year", "total_score")
        return part(name).select(key.alias("word"), value.alias("n"))

    return {name: read(name) for name in names}


def result_entries(sums: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, [suite.result_entries(n, r) for n, r in results(sums, names).items()])


class QuestionAnalyses:
    """The question store and the six analyses of it, under one folder."""

    DIRECT = (USERS, TFIDF, BODIES, TITLES)
    NAMES = (*DIRECT, *SUMMARIES)

    def __init__(self, spark: SparkSession, root: str):
        self.store = QuestionStore(spark, os.path.join(root, "questions"))
        self.entries, self.summaries = (
            KeyedTable(spark, os.path.join(root, name), SUMS, ["job", "key", "item"]) for name in ("entries", "summaries")
        )
        self.out = os.path.join(root, "results")

    def _contributions(self, posts: DataFrame, post_tags: DataFrame) -> DataFrame:
        tags = post_tags.join(posts.select("id"), "id", "left_semi")
        return contributions(checkpointed(prepare.prepare_questions(posts, tags)))

    def refresh(self, posts: DataFrame, post_tags: DataFrame) -> DataFrame:
        """Merge a questions export into the store, bring all results up to date
        and return job, key, item, old_value and new_value of every entry that
        changed.  The first export fills the store."""
        posts = checkpointed(posts.select(*schemas.RAW_QUESTION_COLUMNS).dropDuplicates(["id"]))
        stored = self.store.read_for(posts)
        changed = checkpointed(posts.subtract(stored))
        before = stored.join(changed.select("id"), "id", "left_semi")
        after, earlier = self._contributions(changed, post_tags), self._contributions(before, post_tags)
        taken = earlier.withColumns({"value": -F.col("value"), "n": -F.col("n")})
        change = after.unionByName(taken).groupBy("job", "key", "item").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
        change = checkpointed(change.where("value != 0 OR n != 0"))

        if changed.isEmpty():
            return posts.sparkSession.createDataFrame([], "job string, key string, item string, old_value double, new_value double")

        is_summary = F.col("job").isin(*SUMMARIES)
        old_entries, new_entries = self._add(self.entries, change.where(~is_summary))
        old_summaries, new_summaries = self._add(self.summaries, change.where(is_summary))
        untouched = checkpointed(self.summaries.read().join(new_summaries.select(*self.summaries.keys), self.summaries.keys, "left_anti"))
        for name, result in self.results().items():
            suite.write_result(name, result, os.path.join(self.out, name))
        self.store.merge(changed)

        old, new = result_entries(old_entries, self.DIRECT), result_entries(new_entries, self.DIRECT)
        old = old.unionByName(result_entries(untouched.unionByName(old_summaries), SUMMARIES))
        new = new.unionByName(result_entries(untouched.unionByName(new_summaries), SUMMARIES))
        return changed_entries(old, new)

    def _add(self, table: KeyedTable, change: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add ``change`` to the sums of its keys and return their rows before and
        after, also if a run that was cut off has added it already."""
        version = self.store.latest()
        batch = 0 if version is None else version + 1
        done = table.has_merged("questions", batch)
        stored = table.read_for(change).join(change.select(*table.keys), table.keys, "left_semi")
        taken = change.withColumns({"value": -F.col("value"), "n": -F.col("n")})
        both = stored.unionByName(taken if done else change).groupBy(*table.keys)
        stored, other = checkpointed(stored), checkpointed(both.agg(F.sum("value").alias("value"), F.sum("n").alias("n")))
        if done:
            return other, stored
        table.merge(change, "questions", batch, add=True)
        return stored, other

    def results(self) -> dict[str, DataFrame]:
        """The current tables of all six analyses."""
        return results(self.entries.read(), self.DIRECT) | results(self.summaries.read(), SUMMARIES)


def changed_entries(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """job, key, item, old_value, new_value of the entries that only one side
    has or whose values differ by more than ``tolerance`` of themselves."""
    a, b = F.col("old_value"), F.col("new_value")
    both = old.withColumnRenamed("value", "old_value").join(
        new.withColumnRenamed("value", "new_value"), ["job", "key", "item"], "full"
    )
    same = a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
    return both.where(~same)


def refresh_question_analyses(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """What the later questions export changes in the analyses of the first one."""
    ex = exports_of(spark, tables_dir)
    analyses = QuestionAnalyses(spark, work_dir(spark, "question-analyses"))
    analyses.refresh(ex.question_posts, ex.post_tags)
    return analyses.refresh(ex.question_updates, ex.post_tags)
