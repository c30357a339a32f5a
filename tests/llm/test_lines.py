import random

import pytest
from pyspark.sql import functions as F

from postlens.llm import lines as m


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é", "ab"]) + text[at + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_distance_equals_the_slow_one(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "a"), ("ab", ""), ("aaaa", "aa"), ("abab", "baba"), ("a" * 50, "a" * 49)]
    for _ in range(300):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(12)))
        pairs.append((a, edited(rng, a, rng.randrange(4))))
    frame = spark.createDataFrame(pairs, "a string, b string")
    for r in frame.select("a", "b", m.line_distance(frame.a, frame.b, edits).alias("d")).collect():
        want = slow_distance(r.a, r.b)
        assert r.d == (want if want <= edits else None), (r.a, r.b)


@pytest.mark.parametrize("edits", [1, 2])
def test_join_finds_every_near_pair(spark, edits):
    rng = random.Random(7)
    lines = {"".join(rng.choice("ab ") for _ in range(rng.randrange(8, 14))) for _ in range(300)}
    lines = sorted(lines | {edited(rng, x, 2) for x in lines})
    want = {(a, b) for a in lines for b in lines if a < b and slow_distance(a, b) <= edits}
    frame = spark.createDataFrame([(x, i, i) for i, x in enumerate(lines)], "line string, h1 long, h2 long")
    got = {tuple(sorted((lines[r.a1], lines[r.b1]))) for r in m.near_lines(frame, edits).collect()}
    assert got == want and len(want) > 50


def test_few_small_rows_find_near_lines(spark):
    frame = spark.createDataFrame([(sentence(1),)], "line string")
    keys = frame.select(m.probe_keys(frame.line, 2).alias("probed"), m.index_keys(frame.line, 2).alias("indexed")).first()
    assert len(keys.probed) <= 8 and not set(keys.probed) & set(keys.indexed)
    assert frame.select(m.letter_counts(frame.line).alias("n")).first().n < 1 << 32


def sentence(i, n=90):
    rng = random.Random(i)
    return "".join(rng.choice("abcdefgh ") for _ in range(n))


def test_first_lines_stay_and_repeats_go(spark):
    s = sentence
    docs = [
        (1, f"{s(1)}\nshort\n{s(2)}\n{s(1)}", "en", 9),
        (2, f"{s(3)}\nshort\n{s(2)[:40]}#{s(2)[40:]}", "en", 9),
        (3, f"{s(1)}\n \n{s(2)}", "en", 9),
        (4, None, None, None),
        (5, "", "en", 0),
        (6, f"{s(4)}\n{s(5)}", "en", 7),
        (7, f"{s(2)[:30]}", "en", 30),
    ]
    docs += [(i, f"{s(6)}\n{s(100 + i)}", "en", 1) for i in range(10, 400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, line string, n_chars long")
    out = m.drop_repeated_lines(frame)
    assert out.columns == frame.columns
    got = {r.doc_id: r for r in out.collect()}
    assert got[1].text == f"{s(1)}\nshort\n{s(2)}"
    assert got[2].text == f"{s(3)}\nshort" and got[2].n_chars == len(got[2].text)
    assert 3 not in got
    assert [tuple(got[i]) for i in (4, 5, 6, 7)] == docs[3:7]
    assert got[10].text == docs[7][1] and all(got[i].text == s(100 + i) for i in range(11, 400))
    links = {r.doc_id: r.repeats for r in m.repeated_lines(frame).collect()}
    assert [tuple(x) for x in links[2]] == [(2, 1, 2, 1)]
    assert m.drop_repeated_lines(frame.limit(0)).count() == 0


def test_short_lines_and_two_edits_count(spark):
    # The changes to the lines are made up for the test.
    long, short = sentence(1), sentence(2, 20)
    texts = [f"{long}\n{short}", f"{long[:20]}#{long[20:50]}#{long[51:]}", f"{short[:5]}#{short[6:]}!", f"###{short}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in m.without_repeats(frame).select("row.doc_id", "text").collect()}
    assert got == {0: texts[0], 1: "", 2: "", 3: texts[3]}


def test_large_groups_of_near_lines_meet_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(m, "BLOCK", 4)
    text = sentence(3)
    lines = [text[:i] + "#" + text[i + 1 :] for i in range(0, 60, 3)]
    frame = spark.createDataFrame([(x, i, i) for i, x in enumerate(lines)], "line string, h1 long, h2 long")
    got = sorted((r.a1, r.b1) for r in m.near_lines(frame).collect())
    assert got == [(i, j) for i in range(len(lines)) for j in range(len(lines)) if i != j]
    assert m.neighbours(frame.withColumn("place", F.lit(0))).agg(F.max(F.size("near"))).first()[0] < len(lines) - 1


def test_texts_without_a_shared_piece_never_move(spark):
    alone = [sentence(i) for i in range(500)]
    near = [sentence(1000), sentence(1000) + "#"]
    frame = spark.createDataFrame([(x, i, i, 0) for i, x in enumerate(alone + near)], "line string, h1 long, h2 long, place int")
    moved = {r.h1 for r in m.sharing_keys(frame, 2).collect()}
    assert {500, 501} <= moved and len(moved) < 100
