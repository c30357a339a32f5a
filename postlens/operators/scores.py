"""Score totals and score summaries.

Sums are 64-bit.  Medians are exact: Spark's ``median`` keeps one count per
distinct score, which is small for integer votes and merges map-side, so even
one very hot group is combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.functions.dates import local_year


def score_sum_by(df: DataFrame, key: str, out: str = "total_score") -> DataFrame:
    """key, total_score: 64-bit sum of ``score`` per key."""
    return df.groupBy(key).agg(F.sum(F.col("score").cast("bigint")).alias(out))


def user_score_sum(posts: DataFrame) -> DataFrame:
    """owner_user_id, total_score over prepared questions or answers."""
    return score_sum_by(posts, "owner_user_id")


def _population_stats(score: Column) -> list[Column]:
    x = score.cast("double")
    return [
        F.count(score).alias("n"),
        F.avg(x).alias("mean"),
        F.median(score).cast("int").alias("median"),
        F.min(score).alias("min"),
        F.max(score).alias("max"),
        F.stddev_pop(x).alias("stddev"),
    ]


def score_statistics(posts: DataFrame) -> DataFrame:
    """n, mean, median, min, max, stddev of ``score``: one row, none if empty.

    The median of an even count is the mean of the two middle values
    truncated toward zero; the deviation is the population form.
    """
    return posts.agg(*_population_stats(F.col("score"))).where(F.col("n") > 0)


def score_sample_statistics(posts: DataFrame) -> DataFrame:
    """As :func:`score_statistics`, with an exact fractional median and the
    sample deviation (n - 1 denominator, null for one row)."""
    x = F.col("score").cast("double")
    return posts.agg(
        F.count("score").alias("n"),
        F.avg(x).alias("mean"),
        F.median("score").cast("double").alias("median"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.stddev_samp(x).alias("stddev"),
    ).where(F.col("n") > 0)


def tag_contributions(questions: DataFrame) -> DataFrame:
    """One row per tag occurrence of each prepared question: tag, score."""
    return questions.select(F.explode("tags").alias("tag"), "score")


def tag_score_statistics(questions: DataFrame) -> DataFrame:
    """tag, n, mean, median, min, max, stddev of question scores per tag."""
    return tag_contributions(questions).groupBy("tag").agg(*_population_stats(F.col("score")))


def yearly_tag_scores(questions: DataFrame) -> DataFrame:
    """year, tag, total_score for every dated question and tag occurrence.

    The year is the local year of the creation text; undated rows are
    skipped before the tags are exploded.
    """
    dated = questions.select(local_year("creation_date").alias("year"), "score", "tags").where(
        F.col("year").isNotNull()
    )
    return (
        dated.select("year", F.explode("tags").alias("tag"), "score")
        .groupBy("year", "tag")
        .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
    )


def top_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest of their ``group``, ties kept."""
    w = Window.partitionBy(group).orderBy(F.desc(value))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def yearly_trend_topics(questions: DataFrame) -> DataFrame:
    """year, tag, total_score: each year's highest-scoring tags, all ties kept."""
    return top_per_group(yearly_tag_scores(questions), "year", "total_score")
