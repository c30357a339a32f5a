"""Interleave sources so that every prefix holds their target weights.

Documents of a source are put in hashed order and cut into blocks, one for each
time slot.  The slots are shared out in levels of proportionate-fair scheduling
between two: the lightest two sources are joined into one group, then the
lightest two of what remains, until one group has all slots.  A group with
weights v and w gives its members their parts of its own slots to within half a
block, so block j of a member has one slot that follows from j, v and w alone.
What a level is off by shrinks with every level below it, so at any time a source
has had its target weight's share of the slots to within less than two blocks.
Weights are kept to a part in 2^30, which adds a block only after two billion
slots.

All rows stay.  Once a source has run out, its slots stay empty and the others
go on as before, so positions grow but need not be gapless.

Sources beyond the ``max_sources`` largest are dealt into groups by hash.  A group
is scheduled like a source, with the sum of its members' weights.  Inside it
every document has a deadline, its place in its source over the source's weight,
and the documents follow each other by deadline.

Defined cases: a null source is a source of its own; an empty table gives no
rows.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_SOURCES = 200
BLOCK_ROWS = 16
REST = "rest"
WHOLE = 1 << 30  # weights are whole parts of this


def slot_splits(weights: dict[str, float]) -> dict[str, list[dict[str, int]]]:
    """For each stream the splits between its blocks and the slots, innermost
    first: its side's weight, the weight of both sides and whether it is the
    side that goes first."""
    total = sum(weights.values())
    groups = [(max(1, round(WHOLE * w / total)), k, [k]) for k, w in weights.items()]
    heapq.heapify(groups)
    splits: dict[str, list[dict[str, int]]] = {k: [] for k in weights}
    while len(groups) > 1:
        light, heavy = heapq.heappop(groups), heapq.heappop(groups)
        both = light[0] + heavy[0]
        for first, (part, _, members) in enumerate((light, heavy)):
            for k in members:
                splits[k].append({"part": part, "both": both, "first": first})
        heapq.heappush(groups, (both, min(light[1], heavy[1]), light[2] + heavy[2]))
    return splits


def whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def slot_of(block: Column, splits: Column) -> Column:
    """The slot of a stream's block, both counted from 0.

    A side has had round(slots * part / both) of its group's slots, halves
    going to the side that is first.  Whole numbers keep the sides apart, and
    the division comes before the product so that it can't overflow.
    """

    def outwards(at: Column, split: Column) -> Column:
        odd, parts = 2 * at + 1, 2 * split["part"]
        rest = (odd % parts) * split["both"] - split["first"]
        return whole_quotient(odd, parts) * split["both"] + whole_quotient(rest, parts)

    return F.aggregate(splits, block.cast("long"), outwards)


def table_of(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from a JSON literal, built inside the JVM."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def target_weights(docs: DataFrame, flatten: float, max_sources: int, groups: int) -> tuple[dict[str, float], dict[str, float]]:
    """Row counts to the power ``flatten``: of the largest streams, and summed
    over the members of each group of the others."""
    counts = docs.groupBy("stream").count()
    top = counts.orderBy(F.desc("count"), "stream").limit(max_sources).collect()
    large = {r.stream: float(r["count"]) ** flatten for r in top}
    if len(top) < max_sources:
        return large, {}
    others = counts.where(~F.col("stream").isin(list(large))).groupBy(group_of(F.col("stream"), groups).alias("group"))
    return large, {r.group: r.weight for r in others.agg(F.sum(F.pow("count", F.lit(flatten))).alias("weight")).collect()}


def group_of(stream: Column, groups: int) -> Column:
    return F.concat(F.lit(REST), F.pmod(F.xxhash64(stream), F.lit(groups)))


def placed(docs: DataFrame, salts: int) -> DataFrame:
    """``docs`` with each row's ``place`` in its stream, in hashed order from 0,
    and the number of ``rows`` of the stream."""
    salted = docs.withColumn("salt", F.pmod("hash", F.lit(salts)))
    stream = Window.partitionBy("stream")
    earlier = stream.orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("stream", "salt")
        .count()
        .select(
            "stream",
            "salt",
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
            F.sum("count").over(stream).alias("rows"),
        )
    )
    in_salt = Window.partitionBy("stream", "salt").orderBy("hash", "row.doc_id")
    return (
        salted.withColumn("number", F.row_number().over(in_salt))
        .join(offsets, ["stream", "salt"])
        .select("row", "stream", "hash", (F.col("before") + F.col("number") - 1).alias("place"), "rows")
    )


def placed_in_groups(docs: DataFrame, salts: int, flatten: float) -> DataFrame:
    """``placed`` for small sources: their group is the stream, ordered by deadline."""
    deadline = (F.col("place") + 0.5) / F.pow("rows", F.lit(flatten))
    in_group = Window.partitionBy("stream").orderBy("deadline", "hash", "row.doc_id")
    return (
        placed(docs, salts)
        .select("row", group_of(F.col("stream"), salts).alias("stream"), "hash", deadline.alias("deadline"), "rows")
        .select("row", "stream", "hash", (F.row_number().over(in_group) - 1).cast("long").alias("place"), "rows")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.7,
    block_rows: int = BLOCK_ROWS,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """``row`` (all columns of ``docs``), ``stream``, ``block``, ``slot`` and
    ``position`` of every document, in no particular order.

    ``weights`` maps sources to positive target weights; sources that it does
    not name share one stream of the smallest weight.  Without it, weights are
    row counts to the power ``flatten``, which gives small sources more than
    their natural share early on.
    """
    spark = docs.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("stream"),
        F.xxhash64("doc_id").alias("hash"),
    )
    groups: dict[str, float] = {}
    if weights:
        target = {"null" if k is None else f"={k}": w for k, w in weights.items()}
        named_in = F.col("stream").isin(list(target))
        if not named.where(~named_in).isEmpty():
            target[REST] = min(target.values())
        named = named.withColumn("stream", F.when(named_in, F.col("stream")).otherwise(REST))
    else:
        target, groups = target_weights(named, flatten, max_sources, salts)
    large = F.col("stream").isin(list(target))
    rows = placed(named.where(large) if groups else named, salts)
    if groups:
        rows = rows.union(placed_in_groups(named.where(~large), salts, flatten))
    splits = [{"stream": k, "splits": x} for k, x in slot_splits(target | groups).items()]
    plan = table_of(spark, splits, "stream string, splits array<struct<part: bigint, both: bigint, first: bigint>>")

    place = F.col("place")
    return (
        rows.withColumn("block", F.floor(place / block_rows))
        .withColumn("in_block", place % block_rows)
        .join(F.broadcast(plan), "stream")
        .withColumn("slot", slot_of(F.col("block"), F.col("splits")))
        .select("row", "stream", "block", "slot", (F.col("slot") * block_rows + F.col("in_block")).alias("position"))
    )


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, columns unchanged, sorted into the mixed order."""
    return mix_sources(docs, **options).orderBy("position").select("row.*")
