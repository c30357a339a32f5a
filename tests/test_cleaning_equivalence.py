"""The full cleaning chain runs in a rewritten, faster form; it must give the
same text as the twelve stages applied literally one after the other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postlens.functions import text
from postlens.sources.exports import read_answer_posts, read_question_posts


def test_fused_chain_equals_stepwise_chain(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        q = read_question_posts(spark, os.path.join(d, "question_posts.parquet"))
        a = read_answer_posts(spark, os.path.join(d, "answer_posts.parquet"))
        texts = q.select(F.col("title").alias("t")).unionByName(q.select(F.col("body").alias("t")))
        texts = texts.unionByName(a.select(F.col("body").alias("t")))
        diff = texts.where(~text.clean_text("t").eqNullSafe(text.clean_text_stepwise("t")))
        assert diff.count() == 0


def test_fused_chain_on_characters_that_lower_case_to_ascii(spark):
    # Made-up strings around the two characters whose lower case is ASCII.
    rows = [("İSTANBUL Kelvin ÇAİ ẋy",), ("ΣΑΣ Straße ǅemal",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(text.clean_text("t"), text.clean_text_stepwise("t")).collect()
    for fused, stepwise in got:
        assert fused == stepwise
