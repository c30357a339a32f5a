"""Most similar questions by cosine similarity of TF-IDF body vectors.

Each question's vector maps its body terms to their corpus TF-IDF.  Vectors
are scaled to unit length with a window over the question's own terms (one
shuffle by id, no join), and the cosine of two questions is then the dot
product of their unit vectors, found for all pairs by the blocked top-k
operator: no term, however common, turns into a row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.operators.blocked_topk import top_k_dot_products

# Cosines are rounded to this many places, so that equal similarities reached
# by different summation orders tie and fall back to the smaller id.
COSINE_DECIMALS = 12


def unit_vectors(tfidf: DataFrame) -> DataFrame:
    """key, term, weight: each id's tfidf over its vector length; ids whose
    vector has zero length are left out."""
    norm = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("id")))
    return (
        tfidf.select("id", "term", "tfidf", norm.alias("norm"))
        .where(F.col("norm") > 0)
        .select(F.col("id").alias("key"), "term", (F.col("tfidf") / F.col("norm")).alias("weight"))
    )


def similar_pairs(tfidf: DataFrame, k: int = 5, **blocking) -> DataFrame:
    """id, rank, other_id, cosine: each id's k most similar other ids with a
    positive cosine, by cosine descending and then other_id ascending."""
    best = top_k_dot_products(
        unit_vectors(tfidf), k=k, min_score=0.0, decimals=COSINE_DECIMALS, **blocking
    )
    return best.select(
        F.col("key").alias("id"), "rank", F.col("other").alias("other_id"), F.col("score").alias("cosine")
    )
