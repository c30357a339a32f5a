"""Near-duplicate texts by weighted Jaccard similarity of their word shingles.

A text is a bag of five-word shingles with their counts.  Its signature comes
from Poisson processes over (shingle, weight, time): the weight axis is cut
into strips [0, 1), [1, 2), [2, 4), [4, 8) ..., each strip of a shingle has
one process, and a text sees the points below its own count.  Every point
falls into one register, and each register remembers its earliest point, so
two texts agree in a register with a probability equal to their weighted
Jaccard similarity, at a cost that grows with the number of distinct shingles
and only with the logarithm of their counts.

Signatures are cut into bands, and texts that share a band are compared by
their signatures in blocks of bounded size.  Only pairs that agree in enough
registers become candidates, which are verified on their whole texts.  Groups
are the connected components of the verified links.  Equal texts are grouped
first and only one of them is compared.  The first candidates of a block are
the links of its maximum spanning forest, so a large group of near copies
costs one comparison for each member.  After that, texts still in different
groups meet in blocks together with their longer signatures.  Pairs that agree
in enough registers are verified right there, so that only links leave a block,
fewer than it has members, even where thousands of texts are nearly similar
enough.

Defined cases: texts with fewer than five words have one shingle, the whole
text; null texts and texts without words belong to no group and are kept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.session import checkpointed

WIDTH = 5
BANDS, ROWS = 24, 5  # texts with similarity 0.8 share a band with probability 0.9999
THRESHOLD = 0.8
FINE = 2048  # registers that decide between texts still in different groups, one bit of each
BLOCK = 1024
UNIT = 8192  # characters of a text that count as one member where blocks hold texts
ROUNDS = ((3, False), (BANDS, True))  # bands, and whether the parts of a bucket meet
MEMBERS = 8  # about as many of each known group take part in a round
WORDS_AT_ONCE = 1 << 16
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd constants of a common 64-bit mixing function
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def span_hashes(words: list[bytes], width: int) -> np.ndarray:
    """64-bit hashes of every ``width`` neighbouring words."""
    joined = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(joined) + 1, BASE, np.uint64)
    inverses = np.full(len(joined) + 1, INVERSE, np.uint64)
    powers[0] = inverses[0] = 1
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(joined * np.cumprod(powers)[:-1], out=sums[1:])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    first, last = begins[: len(words) - width + 1], ends[width - 1 :]
    return mixed((sums[last] - sums[first]) * np.cumprod(inverses)[first])


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, and their counts."""
    words = text.split()
    width = min(WIDTH, len(words))
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    parts = [
        span_hashes(words[i : i + WORDS_AT_ONCE + width - 1], width)
        for i in range(0, len(words) - width + 1, WORDS_AT_ONCE)
    ]
    return np.unique(np.concatenate(parts), return_counts=True)


def signature(hashes: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """The earliest point of every register."""
    earliest = np.full(registers, np.inf)
    points = np.zeros(registers, np.uint64)
    low, width, strip = 0, 1, 0
    while (inside := counts > low).any():
        seeds = mixed(hashes[inside] + np.uint64(strip * int(MIX_B) % (1 << 64)))
        room, start, drawn = counts[inside] - low, np.zeros(len(seeds)), 0
        while len(seeds):
            n = 1 + 4 * registers // len(seeds)
            draws = mixed(seeds[:, None] + STEP * np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64))
            waits = -np.log(((draws >> np.uint64(11)) + 0.5) * 2.0**-53) / width
            times = start[:, None] + np.cumsum(waits, axis=1)
            spots = mixed(draws)
            register = (spots % np.uint64(registers)).astype(np.int64)
            seen = ((spots >> np.uint64(32)) % np.uint64(width)).astype(np.int64) < room[:, None]
            seen &= times < earliest[register]
            order = np.argsort(-times[seen])  # the earliest is written last and stays
            earliest[register[seen][order]] = times[seen][order]
            points[register[seen][order]] = draws[seen][order]
            alive = times[:, -1] < earliest.max()
            seeds, room, start, drawn = seeds[alive], room[alive], times[alive, -1], drawn + n
        low, width, strip = low + width, low + width, strip + 1
    return points


def bands_and_marks(text: bytes | None) -> tuple[np.ndarray, bytes]:
    """One key for each band of the text's signature, and one byte for each
    register; none without words."""
    hashes, counts = shingles(text or b"")
    if not len(hashes):
        return np.empty(0, np.int64), b""
    points = signature(hashes, counts, BANDS * ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in points.reshape(BANDS, ROWS).T:
        keys = mixed(keys * STEP ^ column)
    return keys.view(np.int64), points.astype(np.uint8).tobytes()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(1, int(a[1].sum() + b[1].sum()) - shared)


def signed(text: Column) -> Column:
    @F.pandas_udf("bands array<long>, marks binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(bands_and_marks, texts)), columns=["bands", "marks"])

    return sign(F.coalesce(text, F.lit("")).cast("binary"))


def fine_marks(text: Column) -> Column:
    @F.pandas_udf("binary")
    def marks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: np.packbits(signature(*shingles(x), FINE) & np.uint64(1)).tobytes())

    return marks(text)


def least_shared(registers: int, by_chance: float = 0.0) -> float:
    """Registers that candidates share: four standard deviations below what
    texts at the threshold share on average, so 0.00003 of those are missed.
    Different points look equal with the probability ``by_chance``."""
    share = THRESHOLD + (1 - THRESHOLD) * by_chance
    return registers * share - 4 * (registers * share * (1 - share)) ** 0.5


def spanning_pairs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in the maximum spanning forest by shared registers."""
    best, nearest = np.zeros(len(marks), np.int64), np.zeros(len(marks), np.int64)
    outside, at, order = np.ones(len(marks), bool), 0, []
    for _ in range(len(marks) - 1):
        outside[at] = False
        shared = np.count_nonzero(marks == marks[at], axis=1)
        closer = outside & (shared > best)
        best[closer], nearest[closer] = shared[closer], at
        at = int(np.where(outside, best, -1).argmax())
        order.append(at)
    ends = np.array(order, np.int64)
    ends = ends[best[ends] >= least_shared(marks.shape[1])]
    return ends, nearest[ends]


def links_across(rows: pa.Table) -> pa.Table:
    """Links (a, b) that connect the groups of a block as all pairs of similar
    enough texts would.

    Two ids may share several buckets, and are compared in that of their first
    common band.  Ids of one part are compared where the part is alone.
    """
    marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(len(rows), -1)
    earlier = np.array(rows["bands"].to_pylist())[:, : rows["band"][0].as_py()]
    ids, groups, parts = (rows[c].to_numpy().copy() for c in ("id", "group", "part"))
    texts = rows["text"].to_pylist()
    alone, most_apart = (parts == parts[0]).all(), FINE - least_shared(FINE, by_chance=0.5)
    bag = functools.cache(lambda i: shingles(texts[i]))
    links = []
    for i in range(len(rows)):
        others = i + 1 + np.flatnonzero((groups[i + 1 :] != groups[i]) & (alone | (parts[i + 1 :] != parts[i])))
        others = others[np.bitwise_count(marks[others] ^ marks[i]).sum(axis=1) <= most_apart]
        for j in others[~(earlier[others] == earlier[i]).any(axis=1)]:
            if groups[i] != groups[j] and similarity(bag(i), bag(j)) >= THRESHOLD:
                links.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def candidates(entries: DataFrame, marks: DataFrame, across: bool) -> DataFrame:
    """Pairs (a, b) in the spanning forests of each bucket.

    A bucket is dealt into parts of about BLOCK ids.  Each part is a block, or
    if parts meet (``across``), every two of them are.
    """

    @F.pandas_udf("a array<long>, b array<long>")
    def chosen(ids: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for i, m in zip(ids, marks):
            x, y = spanning_pairs(np.frombuffer(b"".join(m), np.uint8).reshape(len(m), -1))
            rows.append((np.minimum(i[x], i[y]), np.maximum(i[x], i[y])))
        return pd.DataFrame(rows, columns=["a", "b"])

    parts = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("id"), parts)
    others = F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda x: (x != own) | (parts == 1))
    met = F.transform(others, lambda x: F.struct(F.least(x, own).alias("x"), F.greatest(x, own).alias("y")))
    block = F.explode(met if across else F.array(F.struct(own.alias("x"), own.alias("y"))))
    blocks = (
        entries.select("bucket", "id", block.alias("block"))
        .join(marks, "id")
        .groupBy("bucket", "block")
        .agg(F.collect_list(F.struct("id", "marks")).alias("rows"))
    )
    pairs = blocks.select(chosen("rows.id", "rows.marks").alias("pairs"))
    return pairs.select(F.inline(F.arrays_zip("pairs.a", "pairs.b"))).toDF("a", "b").distinct()


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        bag = functools.lru_cache(maxsize=64)(shingles)
        for a, b in batches:
            yield pd.Series([similarity(bag(x), bag(y)) >= THRESHOLD for x, y in zip(a, b)], dtype=bool)

    left = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    right = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(left, "b").join(right, "a").where(similar("text_a", "text_b")).select("a", "b")


def links_of_groups(state: DataFrame, signed_texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the groups in each bucket of ``state``.

    Buckets are dealt into parts of about BLOCK texts, fewer if they are long,
    and every two parts meet in a block, as does each part with itself.
    """
    parts = F.ceil(F.col("volume") / BLOCK)
    own = F.pmod(F.xxhash64("id"), parts)
    met = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda x: F.struct(F.least(x, own), F.greatest(x, own)))
    blocks = state.select("band", "bucket", "id", "group", own.alias("part"), F.explode(met).alias("block"))
    return blocks.join(signed_texts, "id").groupBy("bucket", "block").applyInArrow(links_across, "a long, b long")


def unsettled(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` (band, bucket, id, size, volume) with their ``groups``
    (node, component), for the buckets that still hold more than one group."""
    groups = groups.withColumnRenamed("node", "id")
    state = entries.join(groups, "id", "left").select(*entries.columns, F.coalesce("component", "id").alias("group"))
    split = state.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return state.join(split.where("low < high").select("bucket"), "bucket")


def some_members(state: DataFrame) -> DataFrame:
    """The first and about MEMBERS others of each group in each bucket."""
    groups = state.groupBy("bucket", "group").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    chosen = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / MEMBERS)) == 0
    kept = state.drop("size").join(groups, ["bucket", "group"]).where((F.col("id") == F.col("first")) | chosen)
    return kept.join(kept.groupBy("bucket").agg(F.count("*").alias("size")), "bucket")


def groups_in_buckets(entries: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """node, component of all ids that are connected by similar enough texts
    in shared buckets; the smallest id of each component is left out."""
    tried = groups = None
    state = entries.withColumn("group", F.col("id"))
    for bands, across in ROUNDS:
        seen = state.where(F.col("band") < bands)
        found = candidates(seen if tried is None else some_members(seen), signatures.select("id", "marks"), across)
        tried = checkpointed(found if tried is None else found.join(tried, ["a", "b"], "left_anti"))
        links = checkpointed(verified(tried, texts))
        groups = connected_components(links if groups is None else groups.union(links))
        state = checkpointed(unsettled(entries, groups))
    left = texts.join(state.select("id").distinct(), "id", "left_semi").join(signatures.select("id", "bands"), "id")
    links = links_of_groups(state, left.select("id", "bands", "text", fine_marks(F.col("text")).alias("marks")))
    return connected_components(groups.union(checkpointed(links)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, group_id (the smallest doc_id of the group), n_copies (texts
    equal to this one, itself included) and kept for every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(
        docs.select(
            "doc_id",
            F.struct(F.xxhash64(text), F.xxhash64(F.lit("second"), text), F.length(text).alias("n_chars")).alias("same"),
            signed(F.col("text")).alias("signed"),
        ).select("doc_id", "same", "signed.*")
    )
    worded = rows.where(F.size("bands") > 0)
    copies = worded.groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"))
    members = checkpointed(worded.join(copies, "same").select("doc_id", "id", "n_copies", "bands", "marks", F.col("same.n_chars")))

    distinct = members.where(F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    entries = distinct.select(F.posexplode("bands").alias("band", "bucket"), "id", F.ceil(F.col("n_chars") / UNIT).alias("units"))
    bucket = Window.partitionBy("bucket")
    sizes = {"size": F.count("*").over(bucket), "volume": F.sum("units").over(bucket)}
    entries = checkpointed(entries.withColumns(sizes).where("size > 1").drop("units"))
    ids = entries.select(F.col("id").alias("doc_id")).distinct()
    texts = checkpointed(
        docs.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    )
    groups = groups_in_buckets(entries, distinct.select("id", "bands", "marks"), texts).withColumnRenamed("node", "id")
    found = members.join(groups, "id", "left").select(
        "doc_id", F.coalesce("component", "id").alias("group_id"), "n_copies"
    )
    alone = rows.where(F.size("bands") == 0).select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("n_copies")
    )
    return found.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are first in their group, columns unchanged."""
    repeats = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
