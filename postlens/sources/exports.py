"""Readers for the site's exports stored as Parquet tables.

The exports carry the site's null marker ``NA`` (and its relatives) as text.
:data:`NULL_TOKENS` lists every string treated as a missing value; it is the
default missing-value list of the pandas CSV reader the exports were first
prepared with, so results agree with that preparation.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas

# Strings that stand for a missing value (exact, case-sensitive, untrimmed).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUESTION_POSTS = "question_posts"
ANSWER_POSTS = "answer_posts"
POST_TAGS = "post_tags"
QUESTION_UPDATES = "question_updates"
TOPIC_POSTS = "topic_posts"
TOPIC_TAGS = "topic_tags"


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True where a value is null or, for text, one of :data:`NULL_TOKENS`."""
    col = F.col(c) if isinstance(c, str) else c
    if dtype is None or isinstance(dtype, T.StringType):
        return col.isNull() | col.isin(list(NULL_TOKENS))
    return col.isNull()


def any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = F.lit(False)
    for c in cols:
        out = out | is_missing(c, types[c])
    return out


def null_out_tokens(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace null tokens by real nulls in the string columns ``cols``."""
    string_cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (cols is None or f.name in cols)
    ]
    return df.withColumns(
        {c: F.when(~F.col(c).isin(list(NULL_TOKENS)), F.col(c)) for c in string_cols}
    )


def table_path(tables_dir: str, name: str) -> str:
    """Path of one export table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_question_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw questions export: id, owner, dates, score, title and HTML body."""
    return _read(spark, path, schemas.RAW_QUESTIONS)


def read_answer_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw answers export: id, owner, date, parent question, score, HTML body."""
    return _read(spark, path, schemas.RAW_ANSWERS)


def read_post_tags(spark: SparkSession, path: str) -> DataFrame:
    """Raw tags export: one row per (question id, tag) with the tag's position."""
    return _read(spark, path, schemas.RAW_TAGS)


def read_question_updates(spark: SparkSession, path: str) -> DataFrame:
    """A later questions export with the same columns as the first one."""
    return _read(spark, path, schemas.RAW_QUESTIONS)


class Exports:
    """The export tables of one folder, read lazily by name.

    ``text_partitions`` deals the rows of the text tables out to that many
    partitions, for exports stored in fewer splits than there are cores.  By
    default they stay as scanned, without a shuffle.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, text_partitions: int | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.text_partitions = text_partitions

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def _text(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.text_partitions) if self.text_partitions else df

    @property
    def question_posts(self) -> DataFrame:
        return self._text(read_question_posts(self.spark, self.path(QUESTION_POSTS)))

    @property
    def answer_posts(self) -> DataFrame:
        return self._text(read_answer_posts(self.spark, self.path(ANSWER_POSTS)))

    @property
    def post_tags(self) -> DataFrame:
        return read_post_tags(self.spark, self.path(POST_TAGS))

    @property
    def question_updates(self) -> DataFrame:
        return read_question_updates(self.spark, self.path(QUESTION_UPDATES))

    @property
    def topic_posts(self) -> DataFrame:
        """Questions of the sister site."""
        return self._text(read_question_posts(self.spark, self.path(TOPIC_POSTS)))

    @property
    def topic_tags(self) -> DataFrame:
        """Tags of the sister site's questions."""
        return read_post_tags(self.spark, self.path(TOPIC_TAGS))


Tables = str | Exports


def exports_of(spark: SparkSession, tables: Tables) -> Exports:
    """The exports of a folder, or ``tables`` itself where a caller has already
    said how to read them."""
    return tables if isinstance(tables, Exports) else Exports(spark, tables)
