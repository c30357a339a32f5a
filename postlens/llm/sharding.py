"""Shards of nearly equal bytes, with equal texts side by side.

Records are ordered by (hash of the text, doc_id).  Splitters drawn from a
size-weighted sample cut that order into many ranges of similar bytes; a range
that turns out overfull, such as one holding a text that is copied millions of
times, is cut again at ids inside it.  Running sums within ranges, plus the
totals of the ranges before, place every record exactly, and shard borders
fall at equal shares of all bytes.

Defined cases: a null text has size 1 and the checksum of an empty text; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.session import checkpointed

KEY = np.dtype([("key", "<i8"), ("id", "<i8")])
SAMPLES_PER_RANGE = 20


def sampled_splitters(records: DataFrame, bytes_per_sample: float) -> np.ndarray:
    """Every SAMPLES_PER_RANGE-th of the sampled keys, in order.

    A record is drawn with a probability in proportion to its size, by a hash
    of its key, so a repeated task draws the same records.
    """
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit("splitters")), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.where(chance * bytes_per_sample < F.col("size")).select("key", "doc_id").toPandas()
    keys = np.empty(len(drawn), KEY)
    keys["key"], keys["id"] = drawn["key"], drawn["doc_id"].fillna(-1)
    keys.sort()
    return keys[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]


def in_ranges(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``records`` with range_no, the number of splitters at or below their key."""

    @F.pandas_udf("int")
    def range_no(key: pd.Series, doc_id: pd.Series) -> pd.Series:
        keys = np.empty(len(key), KEY)
        keys["key"], keys["id"] = key, doc_id
        return pd.Series(np.searchsorted(splitters, keys, side="right").astype("int32"))

    return records.withColumn("range_no", range_no("key", F.coalesce("doc_id", F.lit(-1))))


def balanced_ranges(records: DataFrame, total: int, n_ranges: int) -> tuple[DataFrame, pd.DataFrame]:
    """Records with their range, and bytes and rows of each range in order."""
    fair = total / n_ranges
    splitters = sampled_splitters(records, fair / SAMPLES_PER_RANGE)
    while True:
        placed = in_ranges(records, splitters)
        totals = (
            placed.groupBy("range_no").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
        ).sort_values("range_no")
        overfull = totals[(totals["bytes"] > 3 * fair) & (totals["rows"] > 2 * SAMPLES_PER_RANGE)]
        if overfull.empty:
            return placed, totals
        inside = placed.where(F.col("range_no").isin(overfull["range_no"].tolist())).drop("range_no")
        finer = np.union1d(splitters, sampled_splitters(inside, fair / SAMPLES_PER_RANGE / 4))
        if len(finer) == len(splitters):
            return placed, totals
        splitters = finer


def byte_shards(docs: DataFrame, shards: int = 8, n_ranges: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``n_ranges`` is how many pieces the order is sorted in; it defaults to
    four for each shuffle partition.  The driver holds the splitters and one
    total per range.
    """
    spark = docs.sparkSession
    n_ranges = n_ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    records = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = records.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    placed, totals = balanced_ranges(records, total, n_ranges)
    before = pd.DataFrame({
        "range_no": totals["range_no"].astype("int32"),
        "bytes_before": totals["bytes"].cumsum() - totals["bytes"],
        "rows_before": totals["rows"].cumsum() - totals["rows"],
    })
    offsets = spark.createDataFrame(before, "range_no int, bytes_before long, rows_before long")
    in_order = Window.partitionBy("range_no").orderBy("key", "doc_id", "size")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    ordered = checkpointed(
        placed.select("*", F.row_number().over(in_order).alias("row"), F.sum("size").over(running).alias("running"))
        .join(F.broadcast(offsets), "range_no")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row") - 1).alias("place"),
        )
    )
    first = ordered.groupBy("shard").agg(F.min("place").alias("first"))
    return ordered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
