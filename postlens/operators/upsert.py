"""Merging a later questions export into the first one by id.

The later row wins; ids found in only one export keep their row; repeated
copies of a row in the first export collapse to one.  Applying the same
updates twice gives the same table, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.sources.keyed import BUCKETS, KeyedTable


def upsert_by_id(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per id of either table, taken from ``updates`` when present.

    The base is deduplicated and anti-joined on id; adaptive execution turns
    the anti join into a broadcast only when the measured update side is small.
    """
    cols = schemas.RAW_QUESTION_COLUMNS
    kept = base.select(*cols).dropDuplicates(["id"]).join(updates.select("id"), "id", "left_anti")
    return kept.unionByName(updates.select(*cols).dropDuplicates(["id"]))


class QuestionStore(KeyedTable):
    """A questions table kept current by merging later exports into it."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root, schemas.RAW_QUESTIONS, ["id"], buckets)

    def seed(self, questions: DataFrame) -> int:
        """Start the store from a first export, one row per id.  A store that
        has been seeded stays as it is."""
        return self.merge(questions, "first export", 0)
