"""Score quantiles of any period, from a stored table of daily summaries.

Each day's scores are kept as a quantile sketch, a few kilobytes however many
posts the day has.  Sketches merge, so the quantiles of a period take one row
per day and never the posts.  With ACCURACY items per sketch the rank of a
returned score is off by well under one in a hundred.  Counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import parse_created_at

ACCURACY = 2048
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def daily_summaries(posts: DataFrame) -> DataFrame:
    """day, n, sketch over the posts with a valid date.  The day is that of the
    date's own offset, as written in its text."""
    dated = posts.where(parse_created_at("creation_date").isNotNull() & F.col("score").isNotNull())
    day = F.substring("creation_date", 1, 10).cast("date").alias("day")
    return dated.groupBy(day).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(F.col("score").cast("bigint"), ACCURACY).alias("sketch")
    )


def write_daily_summaries(posts: DataFrame, path: str) -> None:
    """Store the daily summaries, replacing ``path``."""
    daily_summaries(posts).write.mode("overwrite").parquet(path)


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("day date, n bigint, sketch binary").parquet(path)


def calendar_periods(daily: DataFrame) -> DataFrame:
    """first_day, last_day of every month and year with a summary."""
    month, year = (F.to_date(F.date_trunc(unit, "day")) for unit in ("month", "year"))
    months = daily.select(month.alias("first_day"), F.last_day("day").alias("last_day"))
    years = daily.select(year.alias("first_day"), F.date_sub(F.add_months(year, 12), 1).alias("last_day"))
    return months.unionByName(years).distinct()


def period_quantiles(daily: DataFrame, periods: DataFrame, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """first_day, last_day, q, n, score for every period of ``periods`` (first_day
    and last_day, both included) that has posts.  Periods may overlap."""
    periods = periods.select("first_day", "last_day").where("first_day <= last_day").distinct()
    days = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = daily.join(days, "day").groupBy("first_day", "last_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", ACCURACY).alias("sketch")
    )
    ranks = F.array(*[F.lit(float(q)) for q in sorted(qs)])
    found = F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("score"))
    return merged.select("first_day", "last_day", "n", F.inline(found)).select(
        "first_day", "last_day", "q", "n", F.col("score").cast("int").alias("score")
    )
