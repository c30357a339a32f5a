from collections import Counter

from postlens.operators import terms

TEXTS = ["a b\tc\r\nb", "no break next\u0085line", "thin space　wide", "file\x1cmarks\x1f here", "", " \n ", None, "zero​width b"]


def test_words_end_at_any_white_space(spark):
    answers = spark.createDataFrame(list(enumerate(TEXTS)), "id long, body string")
    got = {r.word: r.n for r in terms.answer_word_count_by_any_space(answers).collect()}
    assert got == Counter(w for t in TEXTS for w in (t or "").split())
