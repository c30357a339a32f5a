"""Positions from the distributed sort and prefix summaries equal a direct
computation, over many partitions and with repeated ids (made-up rows)."""

from __future__ import annotations

import random
import statistics

from postlens.operators.ordering import (
    positions,
    prefix_score_statistics,
    read_nested_sample,
    write_nested_samples,
)


def _rows():
    rng = random.Random(11)
    rows = [(rng.randint(1, 400), rng.randint(-5, 30)) for _ in range(500)]
    return rows + rows[:40]


def test_positions_follow_the_sort_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, score int").repartition(7)
    got = sorted((r.pos, r.id, r.score) for r in positions(df, ["id", "score"]).collect())
    want = [(i, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want


def test_prefix_statistics_match_direct_computation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, score int").repartition(5)
    sizes = (1, 3, 50, 600, 10**6)
    got = {r.size: r for r in prefix_score_statistics(df, sizes).collect()}
    ordered = [s for _, s in sorted(rows)]
    assert sorted(got) == [1, 3, 50, len(rows)]
    for size, r in got.items():
        head = ordered[:size]
        assert r.n == len(head) and r.min == min(head) and r.max == max(head)
        assert abs(r.mean - statistics.fmean(head)) < 1e-9
        assert r.median == statistics.median(head)
        if size == 1:
            assert r.stddev is None
        else:
            assert abs(r.stddev - statistics.stdev(head)) < 1e-9


def test_prefix_statistics_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "id long, score int")
    assert prefix_score_statistics(df).count() == 0


def test_nested_samples_take_the_first_rows_by_id_and_share_files(spark, scratch):
    rows = [(i // 3, f"body {i // 3}") for i in range(90)]  # each id three times
    df = spark.createDataFrame(rows, "id long, body string").repartition(6)
    sizes = (0, 1, 4, 45, 90, 500)
    write_nested_samples(df, scratch, sizes)
    for n in sizes:
        sample = read_nested_sample(spark, scratch, df.schema, n)
        assert [(r.id, r.body) for r in sample.collect()] == sorted(rows)[:n]
        assert "PartitionFilters: [isnotnull(up_to" in sample._jdf.queryExecution().toString()
    assert sum(spark.read.parquet(f"{scratch}/up_to={n}").count() for n in (1, 4, 45, 90)) == 90
