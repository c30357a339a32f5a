"""Schemas of the raw exports, the prepared tables and the analysis results.

Every reader passes one of these explicitly; nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_QUESTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("closed_date", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_ANSWERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_TAGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# Prepared questions: the closed date is gone and the tags are attached.
QUESTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# Prepared answers keep the raw answer columns.
ANSWERS = RAW_ANSWERS

# The seven text fields of a prepared question line (tags joined by spaces).
QUESTION_LINE = T.StructType(
    [f for f in QUESTIONS.fields if f.name != "tags"]
    + [T.StructField("tags", T.StringType())]
)
ANSWER_LINE = ANSWERS

QUESTION_COLUMNS = [f.name for f in QUESTIONS.fields]
ANSWER_COLUMNS = [f.name for f in ANSWERS.fields]
RAW_QUESTION_COLUMNS = [f.name for f in RAW_QUESTIONS.fields]


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
