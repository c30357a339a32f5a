import os
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import audit, prepare
from postlens.sources.exports import Exports
from tests.helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize("empty", [False, True])
def test_every_row_is_kept_or_rejected_once(spark, odd, scratch, empty):
    ex = Exports(spark, odd)
    q, a, tags = ex.question_posts, ex.answer_posts, ex.post_tags
    if empty:
        q, a = q.limit(0), a.limit(0)
    got = {(r.source, r.outcome): r.n for r in audit.prepare_with_audit(q, a, tags, scratch).collect()}
    assert len(got) == 8
    for source, schema, kept, rejected, raw in (
        ("questions", schemas.QUESTIONS, prepare.prepare_questions(q, tags), prepare.rejected_questions(q, tags), q),
        ("answers", schemas.ANSWERS, prepare.prepare_answers(a), prepare.rejected_answers(a), a),
    ):
        path = os.path.join(scratch, source)
        if not empty:
            assert_same_rows(spark_rows(audit.read_kept(spark, path, schema)), spark_rows(kept))
            assert_same_rows(spark_rows(audit.read_quarantine(spark, path, schema)), spark_rows(rejected))
        numbers = Counter(r.reason for r in rejected.collect()) + Counter({audit.KEPT: kept.count()})
        assert {o: n for (s, o), n in got.items() if s == source and n} == dict(numbers)
        assert sum(n for (s, _), n in got.items() if s == source) == raw.count()


def test_lost_rows_fail_the_run(spark, odd, scratch):
    raw = Exports(spark, odd).answer_posts
    counted = Observation()
    outcomes = audit.answer_outcomes(raw.observe(counted, F.count(F.lit(1)).alias("n"))).where("id % 5 > 0")
    with pytest.raises(RuntimeError, match="came in"):
        audit.write_audited(raw, outcomes, os.path.join(scratch, "out"), audit.ANSWER_OUTCOMES, counted)
