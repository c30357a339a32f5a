"""Top-k reports, ordered listings and id-ordered samples.

Top-k uses Spark's bounded per-task top-k (each task keeps k rows, only those
are merged), then numbers the k survivors; no step sees more than k rows per
task.  Ranks come from sorting the k survivors as one small array, so there is
never a window without a partition key over the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlens.operators.scores import score_sample_statistics
from postlens.session import checkpointed

# Prefix sizes of the answer scaling runs, smallest first.
PREFIX_SIZES = (100, 1000, 10000, 100000, 500000, 1000000, 1900000)


def top_k(df: DataFrame, order: Sequence[str], k: int, descending: bool = True) -> DataFrame:
    """rank, then the columns of ``df``: the first k rows ordered by ``order``.

    All order columns sort the same way (descending by default); ties on all
    of them are broken by the remaining columns in the same direction.
    """
    cols = list(order) + [c for c in df.columns if c not in order]
    key = [F.desc(c) if descending else F.asc(c) for c in cols]
    kept = df.orderBy(*key).limit(k)
    arr = kept.agg(
        F.sort_array(F.collect_list(F.struct(*cols)), asc=not descending).alias("rows")
    )
    return arr.select(F.posexplode("rows").alias("pos", "row")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), *[F.col("row")[c].alias(c) for c in df.columns]
    )


def top_users(user_totals: DataFrame, k: int = 10) -> DataFrame:
    """rank, owner_user_id, total_score: largest totals, ties by larger owner id."""
    return top_k(user_totals.select("total_score", "owner_user_id"), ["total_score", "owner_user_id"], k).select(
        "rank", "owner_user_id", "total_score"
    )


def top_words(counts: DataFrame, k: int = 10, drop_empty: bool = True) -> DataFrame:
    """rank, word, n: most frequent words, ties by word descending."""
    if drop_empty:
        counts = counts.where(F.col("word") != "")
    return top_k(counts.select("n", "word"), ["n", "word"], k).select("rank", "word", "n")


def preview(result: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """rank, then the columns of ``result``: its first n rows in key order."""
    return top_k(result, keys, n, descending=False)


def list_by_id(df: DataFrame) -> DataFrame:
    """All rows in ascending id order (a distributed range-partitioned sort)."""
    return df.orderBy("id")


def write_nested_samples(df: DataFrame, path: str, sizes: Sequence[int] = PREFIX_SIZES) -> None:
    """Store the first rows in id order, up to the largest of ``sizes``, so that
    samples of growing size share files: the folder ``up_to=n`` holds the rows
    that the sample of n rows has beyond the next smaller one.

    ``df`` is stored first and its ids are numbered by a distributed sort.  The
    id at the end of each sample then tells where every other row belongs.
    Rows with such an id are copies of each other and are numbered one by one.
    """
    df, sizes = checkpointed(df), sorted({n for n in sizes if n > 0})
    ids = positions(df.select("id"), ["id"])
    ends = {r.pos + 1: r.id for r in ids.where(F.col("pos").isin([n - 1 for n in sizes])).collect()}
    # The row count may lie below the largest size.
    up_to = F.lit(next((n for n in sizes if n not in ends), None))
    for n in sorted(ends, reverse=True):
        up_to = F.when(F.col("id") < ends[n], n).otherwise(up_to)
    others = df.where(~F.col("id").isin(list(ends.values()))).withColumn("up_to", up_to)

    first = ids.where(F.col("id").isin(list(ends.values()))).groupBy("id").agg(F.min("pos").alias("first"))
    place = F.col("first") + F.row_number().over(Window.partitionBy("id").orderBy("id")) - 1
    at_end = df.join(F.broadcast(first), "id").withColumn("place", place)
    up_to = F.lit(None)
    for n in reversed(sizes):
        up_to = F.when(F.col("place") < n, n).otherwise(up_to)
    rows = others.unionByName(at_end.withColumn("up_to", up_to).drop("first", "place"))
    rows.where(F.col("up_to").isNotNull()).write.mode("overwrite").partitionBy("up_to").parquet(path)


def read_nested_sample(spark: SparkSession, path: str, schema: T.StructType, n: int) -> DataFrame:
    """The sample of ``n`` rows, one of the stored sizes, sorted by id; only its own files are read."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("up_to", T.LongType())])).parquet(path)
    return stored.where(F.col("up_to") <= n).drop("up_to").orderBy("id")


def positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with pos, the 0-based position of each row in ``order``.

    The rows are sorted by a range-partitioned (distributed) sort; each row's
    position is its partition's offset plus its index within the partition.
    Offsets come from one count per partition, so the only gathered table has
    one row per partition, whatever the data.  The sorted, numbered rows are
    checkpointed so both uses read the same numbering.
    """
    numbered = checkpointed(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
        )
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + local).alias("pos")
    )


def prefix_score_statistics(
    answers: DataFrame, sizes: Sequence[int] = PREFIX_SIZES
) -> DataFrame:
    """size, n, mean, median, min, max, stddev for each id-ordered prefix.

    Sizes are capped at the row count and equal capped sizes give one row.
    Rows get their id-order position from a distributed sort; each row inside
    the largest prefix is counted once per prefix that holds it, and all
    prefixes are summarised in one grouped aggregation with the sample-form
    statistics.  No task holds more than its share of the sorted rows.
    """
    placed = positions(answers.select("id", "score"), ["id", "score"])
    total = placed.select(F.count(F.lit(1))).scalar()
    ordered = sorted(set(int(x) for x in sizes))
    # (size, previous size): a size is kept when the one before it is still
    # below the row count, so equal capped sizes give one group.
    pairs = F.array(
        *[F.struct(F.lit(x).cast("bigint").alias("s"), F.lit(p).cast("bigint").alias("prev"))
          for x, p in zip(ordered, [-1] + ordered[:-1])]
    )
    member = (
        placed.where(F.col("pos") < ordered[-1])
        .select("pos", "score", F.explode(pairs).alias("p"))
        .where((F.col("pos") < F.col("p.s")) & (F.col("p.prev") < total))
        .select(F.least(F.col("p.s"), total).alias("size"), "score")
    )
    stats = score_sample_statistics(member.groupBy("size"))
    return stats.orderBy("size")
