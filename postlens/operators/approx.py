"""Approximate summaries for inputs too large for exact answers.

* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary):
  each returned score is a value present in the data whose rank is within
  ``1 / accuracy`` of the exact rank.
* Distinct words use HyperLogLog++ (``approx_count_distinct``).
* Frequent words use ``approx_top_k``: each task keeps about ``capacity``
  counters, whatever the vocabulary, and passes on only those.  A count is off
  by at most 5 T / capacity, T being the number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ordering import top_words

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_score_quantiles(
    posts: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """q, score for each quantile q; no rows for empty input."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    summary = posts.agg(
        F.count("score").alias("_n"),
        F.percentile_approx("score", probs, accuracy).alias("_v"),
    ).where(F.col("_n") > 0)
    return summary.select(F.inline(F.arrays_zip(probs.alias("q"), F.col("_v").alias("score")))).select(
        F.col("q").cast("double").alias("q"), F.col("score").cast("int").alias("score")
    )


def approx_distinct_words(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """distinct_words: HyperLogLog++ estimate of the distinct values of ``word``."""
    return words.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def frequent_words(words: DataFrame, k: int, capacity: int = 10_000) -> DataFrame:
    """word, n: about the ``k`` most frequent words with their approximate counts."""
    found = words.agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("found"))
    return found.select(F.inline("found")).select(F.col("item").alias("word"), F.col("count").alias("n"))


def approx_top_words(words: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """rank, word, n: the k most frequent words from one pass of summaries."""
    return top_words(frequent_words(words, k, capacity), k, drop_empty=False)
