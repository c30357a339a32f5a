from collections import Counter

import pytest

from postlens.llm import quality as q


def slow_counts(text):
    """The same counts written out character by character."""
    text = text or ""
    space = " \t\n\r\x0b\x0c"
    for c in space[1:]:
        flat = text.replace(c, " ") if c == "\t" else flat.replace(c, " ")
    words = [w for w in flat.split(" ") if w]
    found = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if line.strip(space):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


@pytest.mark.parametrize("text", [
    None, "", "  \n\t ", "a b c a b c", "a a a a a", "ä é x y z\n\nä é x y z", "x\x0by\x0cz\r\nx\x0by",
    "a b c d a b c\na b\na b\n a b", "<p> # * $ % & | </p>", "w " * 400, "\x1c\x1d a",
])
def test_counts_equal_the_slow_ones(text):
    assert q.count_text(None if text is None else text.encode())[:5] == slow_counts(text)


def test_binomial_tail_is_exact():
    assert q.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert q.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_a_cutoff_needs_proof():
    none, bad = [0] * 101, [0] * 101
    few, many = list(none), list(none)
    few[3], many[3], bad[40] = 50, 5000, 200
    assert q.choose_cutoff(few, bad, 0.01, 0.01) is None
    assert q.choose_cutoff(many, bad, 0.01, 0.01) == 40
    assert q.choose_cutoff(many, none, 0.01, 0.01) is None


def plain(i, n=80):
    return " ".join(f"word{i}x{j}" for j in range(n))


def test_noisy_texts_go_and_good_ones_stay(spark):
    docs = [(i, plain(i), "en", "s", i) for i in range(3000)]
    docs += [(i, " ".join(w + "###" for w in plain(i).split()), "en", "s", i) for i in range(3000, 3300)]
    docs += [(9000, None, None, None, None), (9001, "", "en", "s", 0), (9002, plain(1) + " ###", "??", "s", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, counts string, stratum long")
    labels = spark.createDataFrame(
        [(i, int(i < 3000)) for i in range(3300) if i % 3000 < 2900] + [(9001, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in q.quality_verdicts(frame.withColumnRenamed("counts", "source"), labels).collect()}
    assert len(got) == 3303
    assert all(got[i].kept for i in range(3000)) and not any(got[i].kept for i in range(3000, 3300))
    assert "symbols" in got[3000].rejected_by
    assert got[9000].base_failed and got[9001].base_failed and got[9002].kept
    kept = q.keep_good(frame, labels)
    assert kept.columns == frame.columns and kept.count() == 3001


def test_the_path_tightens_every_share():
    path = [q.path_cutoffs(place) for place in range(q.STEPS, 0, -1)]
    assert path[0] == [100] * 5 and path[q.STEPS - q.STRICT] == list(q.ORDINARY) and path[-1] == [1] * 5
    assert all(b <= a for one, other in zip(path, path[1:]) for a, b in zip(one, other))


def test_a_share_that_good_texts_have_does_not_shield_the_others():
    good = [[5000] + [0] * 100 for _ in range(6)]
    bad = [[0] * 101 for _ in range(6)]
    good[4], good[5] = [0] * 100 + [5000], [0] * 100 + [5000]  # long words in every good text
    bad[0][40] = 200
    assert q.language_cutoffs(good, bad, 0.01, 0.0125) == [40, None, None, None, None]


def test_a_few_hundred_labels_in_a_language_are_enough(spark):
    # Prose and its noise are made up for the test.
    docs = [(i, plain(i, 60), lang, 1) for n, lang in enumerate(("en", "de", "fr", "es")) for i in range(n * 1000, n * 1000 + 470)]
    docs += [(i + 500, text.replace("x1", "#####"), lang, 0) for i, text, lang, _ in docs if i % 1000 < 20]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, quality int")
    got = q.quality_verdicts(frame.drop("quality"), frame.select("doc_id", "quality")).join(frame, "doc_id").collect()
    assert len(got) == 4 * 490
    assert all(r.kept == bool(r.quality) for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert q.quality_verdicts(docs, labels).count() == 0
    assert q.keep_good(docs, labels).count() == 0
