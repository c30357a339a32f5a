"""The best documents for many queries at once, by weighted words.

The score of a document is the sum, over the query's terms, of the query's
weight times the document's, so queries and documents are vectors for
:func:`top_k_dot_products`.  It keeps no list of the documents that could match
a query: each task holds some of the documents, skips for each query the
blocks that can't hold a better one than those found, and passes on only the
best.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.blocked_topk import top_k_dot_products
from postlens.session import checkpointed

# How soon repeats of a word stop counting, and how much a text's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
DECIMALS = 9  # that scores are rounded to


def question_words(questions: DataFrame) -> DataFrame:
    """id, words: the words of title and body, one row for each id."""
    text = F.split(F.concat_ws(" ", "title", "body"), " ")
    return questions.dropDuplicates(["id"]).select("id", F.filter(text, lambda w: w != "").alias("words"))


def search_questions(searches: DataFrame, questions: DataFrame, k: int = 10, **blocking) -> DataFrame:
    """search_id, rank, id, score: the ``k`` prepared questions that match the
    words of each search best by BM25, never the one with the search's own id.

    ``searches`` has id and words; of repeated words one counts.  How rare a
    word is weighs on the side of the searches, so the documents' vectors hold
    only what a document makes of it, and only words that are searched for."""
    docs = checkpointed(question_words(questions))
    size = docs.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    if not size.n:
        return docs.sparkSession.createDataFrame([], "search_id bigint, rank int, id bigint, score double")
    words = checkpointed(searches.select(F.col("id").alias("key"), F.explode("words").alias("term")).distinct())
    counts = docs.select("id", F.size("words").alias("length"), F.explode("words").alias("term"))
    counts = counts.join(words.select("term").distinct(), "term", "left_semi")
    counts = checkpointed(counts.groupBy("id", "length", "term").agg(F.count("*").alias("tf")))
    share = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / size.mean
    weight = (SATURATION + 1) * F.col("tf") / (F.col("tf") + SATURATION * share)

    n_docs = counts.groupBy("term").agg(F.count("*").alias("n_docs"))
    rarity = F.log1p((size.n - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    best = top_k_dot_products(
        words.join(n_docs, "term").select("key", "term", rarity.alias("weight")),
        counts.select(F.col("id").alias("key"), "term", weight.alias("weight")),
        k,
        min_score=0.0,
        decimals=DECIMALS,
        others_only=True,
        **blocking,
    )
    return best.select(F.col("key").alias("search_id"), "rank", F.col("other").alias("id"), "score")
