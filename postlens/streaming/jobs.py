"""Structured Streaming versions of the preparation and the running analyses.

Each job reads export files as they arrive in a folder, applies the same
DataFrame operators as the batch jobs, and keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off: no row is lost and none is
counted twice.

* Prepared answers are appended through Spark's file sink, whose commit log
  makes each micro-batch land exactly once.  Prepared questions go to a folder
  for each batch, which a replayed batch writes again.
* Running totals are tables stored by key.  Each batch adds to the totals of
  its keys, and a replayed batch is recognised there.
* Questions find their tags in a table stored by id, of which a batch reads only
  the buckets of its own questions.
* The running score summary is a single row, kept in Spark's state store and
  written anew with each batch.
* The question upsert stream merges each batch into the question store.

``run_*`` functions process everything available and return; pass
``continuous=True`` to get the running query back instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.operators import prepare, scores, terms
from postlens.operators.upsert import QuestionStore
from postlens.sources.exports import read_post_tags
from postlens.sources.keyed import KeyedTable

_VERSION_PREFIX = "batch="


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with an explicit schema.

    ``path`` is normally a folder that files land in; a single file is
    streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def _finish(query: StreamingQuery, continuous: bool) -> StreamingQuery:
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, continuous: bool, interval: str):
    return writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)


def append_stream(
    rows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    continuous: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _finish(_trigger(writer, continuous, interval).start(), continuous)


def versioned_result_stream(
    result: DataFrame,
    output_path: str,
    checkpoint_path: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    continuous: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a small aggregation's complete result as numbered table versions,
    named by the batch, so a replayed batch rewrites the same one.

    ``finish`` turns the complete aggregate of a batch into the published
    table (for example keeping each year's top rows); it runs as an ordinary
    batch job on that result.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = finish(batch) if finish is not None else batch
        table.write.mode("overwrite").parquet(os.path.join(output_path, f"{_VERSION_PREFIX}{batch_id:012d}"))

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _finish(_trigger(writer, continuous, interval).start(), continuous)


def read_latest_version(spark: SparkSession, output_path: str, schema) -> DataFrame:
    """The newest complete version of a table kept by :func:`versioned_result_stream`."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(_VERSION_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
                done.append(name)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(output_path, max(done)))


def each_batch(
    rows: DataFrame,
    handle: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    continuous: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Call ``handle`` with each batch and its number; a batch may come again
    after a restart."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(handle)
    return _finish(_trigger(writer, continuous, interval).start(), continuous)


# ------------------------------------------------------------ preparation


def stream_prepared_answers(raw_answers: DataFrame) -> DataFrame:
    """Prepared answers from a stream of raw answers (stateless)."""
    return prepare.prepare_answers(raw_answers)


TAG_LISTS = T.StructType().add("id", "long").add("tags", T.ArrayType(T.StringType()))


def save_tag_lists(spark: SparkSession, post_tags_path: str, path: str) -> KeyedTable:
    """The tag list of every question in a table stored by id."""
    table = KeyedTable(spark, path, TAG_LISTS, ["id"])
    table.merge(prepare.collect_tags(read_post_tags(spark, post_tags_path)))
    return table


def prepared_batch(questions: DataFrame, tag_lists: KeyedTable) -> DataFrame:
    """Prepared questions of one batch; only their part of the tags is read."""
    return prepare.prepare_questions(questions, None, tag_lists=tag_lists.read_for(questions))


def run_prepare_answers(
    spark: SparkSession,
    answers_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    raw = read_stream(spark, answers_path, schemas.RAW_ANSWERS, max_files_per_trigger)
    return append_stream(stream_prepared_answers(raw), output_path, checkpoint_path, continuous)


def run_prepare_questions(
    spark: SparkSession,
    questions_path: str,
    tag_lists: KeyedTable,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    raw = read_stream(spark, questions_path, schemas.RAW_QUESTIONS, max_files_per_trigger)

    def write(batch: DataFrame, number: int) -> None:
        path = os.path.join(output_path, f"{_VERSION_PREFIX}{number}")
        prepared_batch(batch, tag_lists).write.mode("overwrite").parquet(path)

    return each_batch(raw, write, checkpoint_path, continuous)


def read_prepared_batches(spark: SparkSession, output_path: str) -> DataFrame:
    """The questions that :func:`run_prepare_questions` has prepared so far."""
    return spark.read.schema(schemas.QUESTIONS).parquet(output_path).select(*schemas.QUESTION_COLUMNS)


# ------------------------------------------------------------ running results

RUNNING_STATS_SCHEMA = "n bigint, mean double, min int, max int, stddev double"


def word_totals(spark: SparkSession, path: str) -> KeyedTable:
    """word, n: the running word counts kept under ``path``."""
    return KeyedTable(spark, path, T.StructType().add("word", "string").add("n", "long"), ["word"])


def author_totals(spark: SparkSession, path: str) -> KeyedTable:
    """owner_user_id, total_score: the running score totals kept under ``path``."""
    schema = T.StructType().add("owner_user_id", "long").add("total_score", "long")
    return KeyedTable(spark, path, schema, ["owner_user_id"])


def yearly_tag_totals(spark: SparkSession, path: str) -> KeyedTable:
    """year, tag, total_score: the running totals kept under ``path``."""
    schema = T.StructType().add("year", "integer").add("tag", "string").add("total_score", "long")
    return KeyedTable(spark, path, schema, ["year", "tag"])


def read_yearly_trends(spark: SparkSession, path: str) -> DataFrame:
    """Each year's top tags by the running totals under ``path``, all ties kept."""
    return scores.top_per_group(yearly_tag_totals(spark, path).read(), "year", "total_score")


def running_score_statistics(prepared: DataFrame) -> DataFrame:
    """n, mean, min, max, stddev (population) kept as mergeable running state."""
    x = F.col("score").cast("double")
    return prepared.agg(
        F.count("score").alias("n"),
        F.avg(x).alias("mean"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.stddev_pop(x).alias("stddev"),
    )


def _nonempty(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("n") > 0)


def run_answer_word_count(spark, answers_path, output_path, checkpoint_path, max_files_per_trigger=None, continuous=False):
    raw, table = read_stream(spark, answers_path, schemas.RAW_ANSWERS, max_files_per_trigger), word_totals(spark, output_path)

    def add(batch: DataFrame, number: int) -> None:
        table.merge(terms.answer_word_count(prepare.prepare_answers(batch)), checkpoint_path, number, add=True)

    return each_batch(raw, add, checkpoint_path, continuous)


def run_answer_score_statistics(spark, answers_path, output_path, checkpoint_path, max_files_per_trigger=None, continuous=False):
    raw = read_stream(spark, answers_path, schemas.RAW_ANSWERS, max_files_per_trigger)
    stats = running_score_statistics(stream_prepared_answers(raw))
    return versioned_result_stream(stats, output_path, checkpoint_path, _nonempty, continuous)


def run_question_totals(spark, questions_path, tag_lists, table, totals, checkpoint_path, max_files_per_trigger, continuous):
    """Add the ``totals`` of each batch of prepared questions to ``table``."""
    raw = read_stream(spark, questions_path, schemas.RAW_QUESTIONS, max_files_per_trigger)

    def add(batch: DataFrame, number: int) -> None:
        table.merge(totals(prepared_batch(batch, tag_lists)), checkpoint_path, number, add=True)

    return each_batch(raw, add, checkpoint_path, continuous)


def run_question_body_word_count(spark, questions_path, tag_lists, output_path, checkpoint_path, max_files_per_trigger=None, continuous=False):
    table = word_totals(spark, output_path)
    return run_question_totals(spark, questions_path, tag_lists, table, terms.question_body_word_count, checkpoint_path, max_files_per_trigger, continuous)


def run_user_question_score_sum(spark, questions_path, tag_lists, output_path, checkpoint_path, max_files_per_trigger=None, continuous=False):
    table = author_totals(spark, output_path)
    return run_question_totals(spark, questions_path, tag_lists, table, scores.user_score_sum, checkpoint_path, max_files_per_trigger, continuous)


def run_yearly_trend_topics(spark, questions_path, tag_lists, output_path, checkpoint_path, max_files_per_trigger=None, continuous=False):
    """Totals of each year and tag; late rows for old years still count."""
    table = yearly_tag_totals(spark, output_path)
    return run_question_totals(spark, questions_path, tag_lists, table, scores.yearly_tag_scores, checkpoint_path, max_files_per_trigger, continuous)


def run_question_upserts(
    spark: SparkSession,
    store: QuestionStore,
    updates_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Merge each arriving batch of the later export into the question store.

    Each batch is merged into the newest version, whoever wrote it, and one
    replayed after a restart changes nothing.
    """
    updates = read_stream(spark, updates_path, schemas.RAW_QUESTIONS, max_files_per_trigger)

    return each_batch(updates, lambda batch, number: store.merge(batch, checkpoint_path, number), checkpoint_path, continuous)
