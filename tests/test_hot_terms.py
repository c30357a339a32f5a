"""A term that every question holds does not put all of them in one task."""

from __future__ import annotations

import pytest

from postlens.operators import terms

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture()
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_corpus_tfidf_splits_a_common_term(spark, small_partitions):
    questions = spark.range(0, 20000, 1, 8).selectExpr("id", "concat('the w', id % 50) AS body")
    tfidf = terms.tfidf_corpus(questions)
    rows = tfidf.collect()
    assert len(rows) == 40000
    assert {r.df for r in rows if r.term == "the"} == {20000}
    assert "skew=true" in tfidf._jdf.queryExecution().executedPlan().toString()
