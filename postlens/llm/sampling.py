"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, size: int, key: str) -> DataFrame:
    """All of ``rows``, or about ``size`` of them chosen by a hash of ``key``,
    so that a repeated task chooses the same ones."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))
