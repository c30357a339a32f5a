import os

import pytest
from pyspark.sql import types as T

from postlens.sources.keyed import KeyedTable

SCHEMA = T.StructType().add("word", "string").add("n", "long")


@pytest.fixture()
def table(spark, scratch):
    return KeyedTable(spark, scratch, SCHEMA, ["word"], buckets=16)


def rows(spark, **totals):
    return spark.createDataFrame(list(totals.items()), SCHEMA)


def content(table):
    return dict(map(tuple, table.read().collect()))


def test_a_merge_replaces_and_adds_rows_and_rewrites_only_their_buckets(spark, table):
    assert table.read().count() == 0 and table.latest() is None
    first = {f"w{i}": i for i in range(500)}
    table.merge(rows(spark, **first))
    before = table.versions()[table.latest()]["folders"]
    table.merge(rows(spark, w7=70, new=1))
    after = table.versions()[table.latest()]["folders"]
    assert content(table) == first | {"w7": 70, "new": 1}
    assert len(before) == 16 and 1 <= sum(before[b] != after[b] for b in before) <= 2
    changed = table.read_for(rows(spark, w7=0))
    assert "w7" in {r.word for r in changed.collect()} and changed.count() < 100


def test_replayed_batches_change_nothing_and_other_merges_survive(spark, table):
    table.merge(rows(spark, a=1, b=1), "stream", 0)
    table.merge(rows(spark, a=5))
    table.merge(rows(spark, b=2), "stream", 1)
    version = table.latest()
    table.merge(rows(spark, a=1, b=1), "stream", 0)
    table.merge(rows(spark, b=2), "stream", 1)
    assert table.latest() == version and content(table) == {"a": 5, "b": 2}
    table.merge(rows(spark, c=3), "other stream", 0)
    assert content(table) == {"a": 5, "b": 2, "c": 3}


def test_added_rows_are_summed_once(spark, table):
    for batch in (0, 1, 1):
        table.merge(spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (f"only {batch}", 1)], SCHEMA), "stream", batch, add=True)
    assert content(table) == {"a": 6, None: 10, "only 0": 1, "only 1": 1}


def test_of_two_merges_at_once_none_is_lost(spark, table, monkeypatch):
    table.merge(rows(spark, a=1))
    write, other = KeyedTable._write, KeyedTable(spark, table.root, SCHEMA, ["word"])

    def interrupted(self, *args):
        write(self, *args)
        if self is table and other.latest() == 0:
            other.merge(rows(spark, a=2, b=2))

    monkeypatch.setattr(KeyedTable, "_write", interrupted)
    table.merge(rows(spark, c=3))
    assert content(table) == {"a": 2, "b": 2, "c": 3}


def test_old_versions_expire_but_only_what_the_object_wrote(spark, table):
    KeyedTable(spark, table.root, SCHEMA, ["word"], buckets=16).merge(rows(spark, **{f"w{i}": i for i in range(99)}))
    (first,) = os.listdir(f"{table.root}/data")
    for i in range(4):
        table.merge(rows(spark, **{f"w{j}": i for j in range(99)}))
    assert len(os.listdir(f"{table.root}/data")) == 3
    assert table.unused_folders() == [os.path.join(table.root, "data", first)]
    assert table.read(table.latest() - 1).where("n = 2").count() == 99


def test_null_keys_repeated_keys_and_unfinished_versions(spark, table):
    table.merge(spark.createDataFrame([(None, 1), ("a", 1), ("a", 1)], SCHEMA))
    table.merge(spark.createDataFrame([(None, 2)], SCHEMA))
    open(f"{table.root}/versions/{table.latest() + 1:012d}", "w").close()  # its writer was lost
    table.merge(rows(spark, b=1))
    table.merge(spark.createDataFrame([], SCHEMA))
    assert content(table) == {None: 2, "a": 1, "b": 1}
