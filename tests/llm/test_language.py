import math
import random
from collections import Counter, defaultdict

import pytest

from postlens.llm import language as m

WORDS = {"aa": ["kolo", "malko", "koma", "lok", "oma"], "bb": ["tisse", "site", "esti", "is", "tess"], "cc": ["kiste", "molis", "toks"]}


def by_definition(words, windows):
    """Interpolated Kneser-Ney bits of the last character of each window."""
    levels = [Counter()]
    for word, n in words.items():
        padded = m.PAD + word + m.END
        for i in range(len(word) + 1):
            levels[0][padded[i : i + m.ORDER]] += n
    for _ in range(m.ORDER - 1):
        levels.append(Counter(seq[1:] for seq in levels[-1]))
    out = []
    for window in windows:
        p = 1 / m.CHARACTERS
        for size in range(1, m.ORDER + 1):
            counts = levels[m.ORDER - size]
            once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
            d = min(once / (once + 2 * twice), 0.9) if once else 0.5
            seq = window[m.ORDER - size :]
            after = [n for s, n in counts.items() if s[:-1] == seq[:-1]]
            if after:
                p = max(counts[seq] - d, 0) / sum(after) + d * len(after) / sum(after) * p
        out.append(-math.log2(p))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of three languages; every seventh has no language."""
    rng, rows = random.Random(4), []
    for i in range(1200):
        lang = rng.choice(sorted(WORDS))
        text = " ".join(rng.choice(WORDS[lang]) for _ in range(rng.choice([4, 30, 200])))
        rows.append((i, text.capitalize(), None if i % 7 == 0 else lang, lang, 1))
    rows += [(2000, None, "aa", None, 1), (2001, "12 34 !", "aa", None, 1), (2002, "", None, None, 1)]
    rows += [(2003, "zzz qqq xxx 漢字 " * 30, None, None, 1), (2004, "kolo malko " * 60_000, None, "aa", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string, score int")


def test_character_bits_follow_the_definition(spark):
    words = {"aa": {"kolo": 5, "kom": 1, "lok": 2, "ökol": 1}, "bb": {"tis": 1}}
    rows = [(lang, (w + " ") * n) for lang, counts in words.items() for w, n in counts.items()]
    models = m.Models(m.model_rows(spark.createDataFrame(rows, "lang string, text string")).toPandas())
    tried = ["kolo", "k", "xyz", "lokolo", "tis"]
    got = models.word_bits(tried)
    windows = defaultdict(list)
    for w in tried:
        padded = m.PAD + w + m.END
        windows[w] = [padded[i : i + m.ORDER] for i in range(len(w) + 1)]
    for j, lang in enumerate(["aa", "bb"]):
        assert got[:, j] == pytest.approx([sum(by_definition(words[lang], windows[w])) for w in tried], rel=1e-4)


def test_held_out_languages_are_found(docs):
    truth = {r.doc_id: r.truth for r in docs.collect()}
    got = {r.doc_id: r for r in m.languages(docs).collect()}
    assert got.keys() == truth.keys()
    assert all(r.lang_pred == truth[i] and r.score > 0.9 for i, r in got.items() if truth[i] and r.held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    for i in (2000, 2001, 2002):
        assert (got[i].lang_pred, got[i].score) == (m.UNKNOWN, 0.0)
    assert got[2003].rejected and got[2003].lang_pred in WORDS
    assert sum(r.rejected for i, r in got.items() if truth[i]) < 0.02 * len(got)


def test_tables_without_anything_to_learn(docs):
    assert m.languages(docs.limit(0)).count() == 0
    unknown = m.languages(docs.withColumn("lang", m.F.lit(None).cast("string"))).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {(m.UNKNOWN, 0.0)}
