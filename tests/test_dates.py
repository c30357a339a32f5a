"""Creation texts with unusual fractions."""

from __future__ import annotations

from datetime import datetime

from postlens.functions.dates import with_created_at


def test_fractions_of_any_length(spark):
    rows = [("2015-01-01T00:00:00.5Z",), ("2015-01-01T00:00:00.123456789012Z",), ("2015-01-01T00:00:00.Z",)]
    got = with_created_at(spark.createDataFrame(rows, "creation_date string")).collect()
    assert [r.created_at for r in got] == [
        datetime(2015, 1, 1, 0, 0, 0, 500000),
        datetime(2015, 1, 1, 0, 0, 0, 123456),
        None,
    ]
    assert [r.year for r in got] == [2015, 2015, None]
