from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import mixing as m


def slots(splits, blocks):
    """The slots of a stream's first blocks, in plain numbers."""
    for block in range(blocks):
        for x in splits:
            block = ((2 * block + 1) * x["both"] - x["first"]) // (2 * x["part"])
        yield block


@settings(deadline=None, max_examples=60)
@given(st.lists(st.floats(0.01, 100), min_size=1, max_size=40))
def test_every_prefix_is_near_its_target_weights(weights):
    end, total = 3000, sum(weights)
    splits = m.slot_splits({f"s{i}": w for i, w in enumerate(weights)})
    order = [None] * end
    for i in range(len(weights)):
        for slot in slots(splits[f"s{i}"], end):
            if slot >= end:
                break
            assert order[slot] is None
            order[slot] = i
    had = [0] * len(weights)
    for now, i in enumerate(order, 1):
        had[i] += 1
        assert all(abs(n - now * w / total) < 2 for n, w in zip(had, weights))


def test_the_share_holds_after_many_slots(spark):
    weights = {"big": 10.0} | {f"s{i}": 20 / 19 for i in range(19)}  # a third and 19 equal parts
    splits = m.slot_splits(weights)["big"]
    rows = m.table_of(spark, [{"splits": splits}], "splits array<struct<part: bigint, both: bigint, first: bigint>>")
    blocks = [0, 1, 2, 1000, 10**6, 10**8]
    got = rows.select(*[m.slot_of(F.lit(n), F.col("splits")).alias(f"b{n}") for n in blocks]).first()
    assert list(got)[:3] == list(slots(splits, 3))
    assert all(abs(n + 1 - (slot + 1) / 3) < 2 for n, slot in zip(blocks, got))


def test_all_rows_are_interleaved(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 3 else f"small{i % 2}", "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, stream string")
    target = {"big": 0.5, "small0": 0.25, "small1": 0.125, None: 0.125}
    got = sorted(m.mix_sources(docs, target, block_rows=4).collect(), key=lambda r: r.position)
    assert sorted(tuple(r.row) for r in got) == sorted(rows, key=lambda r: r[0])
    assert len({r.position for r in got}) == len(got)
    for end in (400, 800, 1200):
        head = [r.row.source for r in got if r.position < end]
        for source, weight in target.items():
            assert abs(head.count(source) - weight * end) <= 2 * 4
    ordered = m.in_mixed_order(docs, weights=target, block_rows=4)
    assert ordered.columns == docs.columns
    assert [r.doc_id for r in ordered.collect()] == [r.row.doc_id for r in got]


def test_small_sources_keep_their_weights(spark):
    docs = spark.range(16000).selectExpr("id as doc_id", "if(id < 8000, id % 50, 50 + id % 10) as source")
    got = m.mix_sources(docs, max_sources=5, block_rows=4).select("row.source", "position").collect()
    assert len(got) == 16000 and len({r.position for r in got}) == 16000
    total = 50 * 160**0.7 + 10 * 800**0.7
    for end in (2000, 4000):
        had = Counter(r.source for r in got if r.position < end)
        for source in range(60):
            weight = (160 if source < 50 else 800) ** 0.7 / total
            assert abs(had[source] - weight * end) <= 2 * 4, source


@pytest.mark.parametrize("options", [{}, {"max_sources": 2}, {"weights": {"s1": 1.0}}])
def test_many_sources_and_no_rows(spark, options):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('s', id % 40) as source")
    got = m.mix_sources(docs, **options).collect()
    assert sorted(r.row.doc_id for r in got) == list(range(500))
    assert len({r.position for r in got}) == 500
    assert m.mix_sources(docs.limit(0), **options).count() == 0
