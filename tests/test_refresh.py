from postlens.operators import prepare
from postlens.operators.upsert import upsert_by_id
from postlens.plans import suite
from postlens.plans.refresh import QuestionAnalyses
from postlens.sources.exports import Exports
from tests.helpers import assert_same_rows, spark_rows


def full_run(posts, tags):
    """Every entry of the six analyses, computed anew."""
    questions = prepare.prepare_questions(posts, tags)
    out = {}
    for name in QuestionAnalyses.NAMES:
        for r in suite.result_entries(name, suite.ANALYSES[name](questions, None)).collect():
            out[r.job, r.key, r.item] = r.value
    return out


def test_changes_lead_from_the_old_results_to_the_new_ones(spark, odd, scratch):
    ex = Exports(spark, odd)
    first, tags = ex.question_posts.dropDuplicates(["id"]), ex.post_tags
    analyses = QuestionAnalyses(spark, scratch)
    old, new = full_run(first, tags), full_run(upsert_by_id(first, ex.question_updates), tags)

    assert_same_rows(spark_rows(analyses.refresh(first, tags)), [(*k, None, v) for k, v in old.items()])
    changes = spark_rows(analyses.refresh(ex.question_updates, tags))
    different = {k for k in old.keys() | new.keys() if k not in old or k not in new or abs(old[k] - new[k]) > 1e-9 * abs(new[k])}
    assert_same_rows(changes, [(*k, old.get(k), new.get(k)) for k in different])
    assert len(different) > 20

    for name, result in analyses.results().items():
        got = {(r.job, r.key, r.item): r.value for r in suite.result_entries(name, result).collect()}
        assert_same_rows([(*k, v) for k, v in got.items()], [(*k, v) for k, v in new.items() if k[0] == name])
    assert analyses.refresh(ex.question_updates, tags).count() == 0


def test_a_refresh_that_was_cut_off_can_run_again(spark, odd, scratch, monkeypatch):
    ex = Exports(spark, odd)
    analyses = QuestionAnalyses(spark, scratch)
    analyses.refresh(ex.question_posts, ex.post_tags)
    with monkeypatch.context() as patch:
        patch.setattr(analyses.store, "merge", lambda rows: 1 / 0)
        try:
            analyses.refresh(ex.question_updates, ex.post_tags)
        except ZeroDivisionError:
            pass
    old = full_run(ex.question_posts.dropDuplicates(["id"]), ex.post_tags)
    changes = spark_rows(analyses.refresh(ex.question_updates, ex.post_tags))
    assert changes and all(old.get(r[:3]) == r[3] for r in changes if r[0] == "question_body_word_count")
    want = full_run(upsert_by_id(ex.question_posts, ex.question_updates), ex.post_tags)
    got = [r for n, x in analyses.results().items() for r in spark_rows(suite.result_entries(n, x))]
    assert_same_rows(got, [(*k, v) for k, v in want.items()])
