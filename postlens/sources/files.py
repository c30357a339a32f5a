"""File sources and sinks: raw CSV exports, prepared exchange lines, result
text files and the typed question store.

Raw CSV exports are Latin-1 files with a header and quoted multi-line HTML.
The prepared exchange form has no header and mostly one line per row, but a
date may hold a line feed.  Both are read by many tasks, however large a
file is (see :mod:`postlens.sources.records`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlens import schemas
from postlens.sources.exports import null_out_tokens
from postlens.sources.records import read_records

# Character set of the raw exports: every byte is one character.
RAW_ENCODING = "ISO-8859-1"

RAW_QUESTION_HEADER = ["Id", "OwnerUserId", "CreationDate", "ClosedDate", "Score", "Title", "Body"]
RAW_ANSWER_HEADER = ["Id", "OwnerUserId", "CreationDate", "ParentId", "Score", "Body"]
RAW_TAG_HEADER = ["Id", "Tag"]


def _as_text(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def parse_records(records: DataFrame, schema: T.StructType, encoding: str) -> DataFrame:
    """The fields of CSV records; one with too few or too many fails the job."""
    options = {"escape": '"', "mode": "FAILFAST", "multiLine": "true"}
    # Generated, so that reading several fields parses a record once.
    row = F.from_csv(F.decode("record", encoding), schemas.ddl(schema), options)
    return records.select(F.inline(F.array(row)))


def _typed(raw: DataFrame, schema: T.StructType, header: Sequence[str]) -> DataFrame:
    """Null out the export's null tokens in text fields, then cast them.

    Casting after the token check lets 'NA' in a numeric column mean null,
    while any other non-numeric text fails the job, whatever the session's
    ANSI setting.
    """
    raw = null_out_tokens(raw)
    return raw.select(
        *[_strict_cast(h, f.dataType).alias(f.name) for h, f in zip(header, schema.fields[: len(header)])]
    )


def _read_posts(spark: SparkSession, path: str, schema: T.StructType, header: Sequence[str]) -> DataFrame:
    records = read_records(spark, path, header=True)
    return _typed(parse_records(records, _as_text(header), RAW_ENCODING), schema, header)


def _strict_cast(name: str, dtype: T.DataType):
    """Text column ``name`` as ``dtype``; text that does not convert fails the job."""
    if isinstance(dtype, T.StringType):
        return F.col(name)
    value = F.col(name).try_cast(dtype)
    bad = F.raise_error(F.concat(F.lit(f"{name}: not a {dtype.simpleString()}: "), F.col(name)))
    return F.when(F.col(name).isNull() | value.isNotNull(), value).otherwise(bad.cast(dtype))


def read_raw_questions(spark: SparkSession, path: str) -> DataFrame:
    """Raw questions export from Latin-1 multi-line CSV."""
    return _read_posts(spark, path, schemas.RAW_QUESTIONS, RAW_QUESTION_HEADER)


def read_raw_answers(spark: SparkSession, path: str) -> DataFrame:
    """Raw answers export from Latin-1 multi-line CSV."""
    return _read_posts(spark, path, schemas.RAW_ANSWERS, RAW_ANSWER_HEADER)


def read_raw_tags(spark: SparkSession, path: str) -> DataFrame:
    """Raw tags export (Id, Tag) from Latin-1 CSV; single-line, so splittable.

    ``pos`` counts the tags of each question in file order.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", RAW_ENCODING)
        .option("mode", "FAILFAST")
        .schema(_as_text(RAW_TAG_HEADER))
        .csv(path)
    )
    tags = _typed(raw, schemas.RAW_TAGS, RAW_TAG_HEADER)
    # A split is read by one task from top to bottom, so these three order all lines.
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    in_order = Window.partitionBy("id").orderBy("place")
    return tags.select("id", "tag", place.alias("place")).select(
        "id", "tag", F.row_number().over(in_order).alias("pos")
    )


# ------------------------------------------------------------ exchange lines


def csv_field(c: Column) -> Column:
    """One CSV field: quoted, with doubled quotes, only if it holds a comma,
    a quote, CR or LF; integers in plain decimal, null as NA."""
    text = c.cast("string")
    return F.when(
        text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(F.coalesce(text, F.lit("NA")))


def post_line(posts: DataFrame) -> Column:
    """A prepared question or answer as headerless CSV, tags joined by spaces."""
    if "tags" in posts.columns:
        fields = [F.col(c) for c in schemas.QUESTION_COLUMNS[:-1]] + [F.array_join("tags", " ")]
    else:
        fields = [F.col(c) for c in schemas.ANSWER_COLUMNS]
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def question_lines(questions: DataFrame) -> DataFrame:
    """line: prepared questions in the exchange form."""
    return questions.select(post_line(questions).alias("line"))


def answer_lines(answers: DataFrame) -> DataFrame:
    """line: prepared answers in the exchange form."""
    return answers.select(post_line(answers).alias("line"))


def write_listing(posts: DataFrame, path: str) -> None:
    """Write 'id<TAB>exchange line' of every prepared post in id order, replacing ``path``."""
    write_results(posts, path, ["id"], post_line(posts))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` table as UTF-8 text files, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def write_prepared_questions(questions: DataFrame, path: str) -> None:
    """Save prepared questions in the exchange form."""
    write_lines(question_lines(questions), path)


def write_prepared_answers(answers: DataFrame, path: str) -> None:
    """Save prepared answers in the exchange form."""
    write_lines(answer_lines(answers), path)


def _read_exchange(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return parse_records(read_records(spark, path, header=False), schema, "UTF-8")


def split_tags(c: Column | str) -> Column:
    """Tag text to array: strip control characters and spaces at both ends,
    then split on whitespace runs (empty text gives one empty tag)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), r"\s+")


def _require_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fail the job on a row lacking one of ``cols`` (a short or broken line).

    The test is part of every returned column, so it also holds when a later
    step reads only some of them.
    """
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(c).isNull()
    failure = F.raise_error(F.lit("malformed prepared row"))
    return df.select(*[F.when(missing, failure).otherwise(F.col(c)).alias(c) for c in df.columns])


def read_prepared_questions(spark: SparkSession, path: str) -> DataFrame:
    """Typed prepared questions from exchange lines; fails on malformed rows.

    An empty title reads back as '' (never null).
    """
    raw = _read_exchange(spark, path, schemas.QUESTION_LINE)
    raw = _require_fields(raw, ["id", "owner_user_id", "score", "tags"])
    return raw.select(
        "id",
        "owner_user_id",
        F.coalesce("creation_date", F.lit("")).alias("creation_date"),
        "score",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("body", F.lit("")).alias("body"),
        split_tags("tags").alias("tags"),
    )


def read_prepared_answers(spark: SparkSession, path: str) -> DataFrame:
    """Typed prepared answers from exchange lines; fails on malformed rows."""
    raw = _read_exchange(spark, path, schemas.ANSWER_LINE)
    raw = _require_fields(raw, ["id", "owner_user_id", "parent_id", "score"])
    return raw.select(
        "id",
        "owner_user_id",
        F.coalesce("creation_date", F.lit("")).alias("creation_date"),
        "parent_id",
        "score",
        F.coalesce("body", F.lit("")).alias("body"),
    )


# ------------------------------------------------------------ result sinks


def result_lines(
    df: DataFrame, key: Sequence[str], value: Column, then_by: Sequence[str] = ()
) -> DataFrame:
    """line: 'key<TAB>value' ordered by the key columns, then by ``then_by``."""
    texts = [c.cast("string") for c in [*map(F.col, key), value]]
    return df.orderBy(*key, *then_by).select(F.concat_ws("\t", *texts).alias("line"))


def write_results(
    df: DataFrame, path: str, key: Sequence[str], value: Column, then_by: Sequence[str] = ()
) -> None:
    """Write the :func:`result_lines` of ``df``, replacing ``path``."""
    write_lines(result_lines(df, key, value, then_by), path)


STAT_LABELS = (
    ("Count", "n"),
    ("Average", "mean"),
    ("Median", "median"),
    ("Min", "min"),
    ("Max", "max"),
    ("Standard Deviation", "stddev"),
)


def stats_report_lines(stats: DataFrame) -> DataFrame:
    """line: the key 'statistics' then one 'Label: value' line per figure."""
    parts = [F.format_string(f"{label}: %s", F.col(c).cast("string")) for label, c in STAT_LABELS]
    body = F.concat_ws("\n", *parts)
    return stats.select(F.concat_ws("\t", F.lit("statistics"), body).alias("line"))


def write_stats_report(stats: DataFrame, path: str) -> None:
    """Write a statistics summary as a labelled text report, replacing ``path``."""
    write_lines(stats_report_lines(stats).coalesce(1), path)


# ------------------------------------------------------------ typed store


def write_question_store(questions: DataFrame, path: str) -> None:
    """Save prepared questions as typed Parquet, replacing the previous store."""
    questions.select(*schemas.QUESTION_COLUMNS).write.mode("overwrite").parquet(path)


def read_question_store(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed store with its stored schema, checking every column."""
    df = spark.read.parquet(path)
    stored = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in schemas.QUESTIONS.fields]
    if stored != wanted:
        raise ValueError(f"question store at {path} has schema {stored}, expected {wanted}")
    return df
