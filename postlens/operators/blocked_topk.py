"""The k best partners of every key by sparse dot product, computed block by block.

Vectors are long tables of (key, term, weight).  Joining such tables on the
term would emit one row per pair of keys sharing a term, which is quadratic in
the number of keys holding a common term: a word found in a third of all
documents alone would produce a ninth of all pairs.  Instead:

1. Keys are dealt to parts of about ``PART_ENTRIES`` vector rows, or
   ``LEFT_ENTRIES`` if they are matched with another table.  One shuffle
   brings the rows of a part together, where they are packed into one row of
   arrays and stored in the checkpoint folder.
2. Every pair of parts is a task that reads the two stored rows.  So vectors
   are shuffled and written once, however many parts there are.
3. The task multiplies blocks of at most ``block_rows`` keys with numpy.  Terms
   that many keys of both blocks have are columns of dense matrices,
   ``term_chunk`` at a time; the products of rare ones are added one by one.
   Keys whose best partners so far can't be beaten in a block are left out of
   it, and only the ``k`` best partners of each key leave the task.
4. The final ``k`` of each key are chosen among its candidates, at most ``k``
   per pair of parts, with a window partitioned by key.

Memory per task is bounded by the sizes of parts and blocks, not by the data.
The result is exact: every key's true top ``k`` survive the cut in their task,
since ties are broken the same way (smaller partner first) there and at the end.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlens.session import checkpointed

DEFAULT_BLOCK_ROWS = 2048
DEFAULT_TERM_CHUNK = 1024
PART_ENTRIES = 2_000_000
LEFT_ENTRIES = 250_000  # in a part whose keys are matched with another table
# A right side of at most this many vector rows (measured, about 20 bytes each)
# is sent to each executor once instead of being read by each task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DENSE = 400  # a product in a dense matrix is that much cheaper than one by itself
PRODUCTS = 1 << 20  # of rare terms, at once
SLACK = 1e-9  # bounds are sums of doubles too, in another order


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Block:
    """Vectors of ``n`` keys, numbered from ``first`` on; entries sorted by term."""

    def __init__(self, first: int, n: int, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.first, self.n, self.rows, self.weights = first, n, rows, weights
        self.terms, self.starts, self.counts = np.unique(terms, return_index=True, return_counts=True)

    def dense(self, at: np.ndarray) -> np.ndarray:
        """A matrix of all keys by the terms at the given places."""
        entries = ranges(self.starts[at], self.counts[at])
        columns = np.repeat(np.arange(len(at)), self.counts[at])
        cells = self.rows[entries] * len(at) + columns
        return np.bincount(cells, self.weights[entries], self.n * len(at)).reshape(self.n, len(at))

    def only(self, keys: np.ndarray) -> Block:
        """The vectors of some keys, renumbered."""
        number = np.full(self.n, -1)
        number[keys] = np.arange(len(keys))
        rows = number[self.rows]
        kept = rows >= 0
        return Block(self.first, len(keys), rows[kept], np.repeat(self.terms, self.counts)[kept], self.weights[kept])


def shared_terms(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Places of the terms that both blocks have."""
    if not len(a.terms) or not len(b.terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(b.terms, a.terms), len(b.terms) - 1)
    shared = np.flatnonzero(b.terms[at] == a.terms)
    return shared, at[shared]


def dot_products(a: Block, b: Block, term_chunk: int = DEFAULT_TERM_CHUNK) -> np.ndarray:
    """Dot products of all keys of ``a`` with all keys of ``b``."""
    scores = np.zeros((a.n, b.n))
    i, j = shared_terms(a, b)
    products = a.counts[i] * b.counts[j]
    common = products * DENSE > scores.size
    for c in range(0, np.count_nonzero(common), term_chunk):
        scores += a.dense(i[common][c : c + term_chunk]) @ b.dense(j[common][c : c + term_chunk]).T
    i, j, lots = i[~common], j[~common], np.cumsum(products[~common]) // PRODUCTS
    for lot in np.unique(lots):
        x, y = i[lots == lot], j[lots == lot]
        times = np.repeat(b.counts[y], a.counts[x])
        left = np.repeat(ranges(a.starts[x], a.counts[x]), times)
        right = ranges(np.repeat(b.starts[y], a.counts[x]), times)
        cells = a.rows[left] * b.n + b.rows[right]
        scores += np.bincount(cells, a.weights[left] * b.weights[right], scores.size).reshape(scores.shape)
    return scores


class Best:
    """The ``k`` best partners so far of each of ``n`` keys."""

    def __init__(self, n: int, k: int, min_score: float | None, decimals: int | None):
        self.scores, self.others = np.full((n, k), -np.inf), np.full((n, k), -1)
        self.least = -np.inf if min_score is None else min_score
        self.decimals, self.rounding = decimals, 0.0 if decimals is None else 10.0**-decimals

    def offer(self, scores: np.ndarray, keys: np.ndarray, first: int) -> None:
        """Scores of ``keys`` with the partners from ``first`` on, which must
        come after those offered before."""
        k = self.scores.shape[1]
        found = (scores > self.least) & (scores >= self.scores[keys, -1:] - self.rounding)
        if scores.shape[1] > k and np.count_nonzero(found) > 4 * k * len(keys):
            found &= scores >= np.partition(scores, -k, axis=1)[:, [-k]] - self.rounding
        row, other = np.nonzero(found)
        score = scores[row, other]
        score = score if self.decimals is None else np.round(score, self.decimals)
        better = score > self.scores[keys[row], -1]
        row, other, score = keys[row[better]], other[better] + first, score[better]
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, k), row])
        other = np.concatenate([self.others[changed].ravel(), other])
        score = np.concatenate([self.scores[changed].ravel(), score])
        order = np.lexsort((other, -score, row))
        top = order[ranges(np.searchsorted(row[order], changed), np.full(len(changed), k))]
        self.scores[changed], self.others[changed] = score[top].reshape(-1, k), other[top].reshape(-1, k)

    def table(self, keys: pa.Array, others: pa.Array) -> pa.RecordBatch:
        row, place = np.nonzero(self.others >= 0)
        columns = [keys.take(pa.array(row)), others.take(pa.array(self.others[row, place])), pa.array(self.scores[row, place])]
        return pa.RecordBatch.from_arrays(columns, ["key", "other", "score"])


def in_reach(a: Block, b: Block, best: Best) -> np.ndarray:
    """The keys of ``a`` that may find a better partner in ``b``."""
    if a.weights.min(initial=0) < 0 or b.weights.min(initial=0) < 0:
        return np.arange(a.n)
    i, j = shared_terms(a, b)
    tops = np.maximum.reduceat(b.weights, b.starts)[j] if len(j) else np.empty(0)
    entries = ranges(a.starts[i], a.counts[i])
    bounds = np.bincount(a.rows[entries], a.weights[entries] * np.repeat(tops, a.counts[i]), a.n)
    least = np.maximum(best.scores[a.first : a.first + a.n, -1], best.least)
    return np.flatnonzero(bounds >= least - best.rounding - SLACK)


def match(a: Block, b: Block, best: Best, same: np.ndarray | None, term_chunk: int) -> None:
    """Offers the keys of ``a`` their partners in ``b``, except the one that is
    the ``same`` key."""
    keys = in_reach(a, b, best)
    if not len(keys):
        return
    scores = dot_products(a if len(keys) == a.n else a.only(keys), b, term_chunk)
    if same is not None:
        own = same[a.first + keys] - b.first
        inside = (own >= 0) & (own < b.n)
        scores[np.flatnonzero(inside), own[inside]] = -np.inf
    best.offer(scores, a.first + keys, b.first)


def match_both(a: Block, b: Block, best_a: Best, best_b: Best, term_chunk: int) -> None:
    """Offers the keys of two blocks each other, with one score for both; a
    block that is matched with itself leaves out each key's own place."""
    scores = dot_products(a, b, term_chunk)
    if a is b:
        scores = np.triu(scores) + np.triu(scores, 1).T
        np.fill_diagonal(scores, -np.inf)
    else:
        best_b.offer(np.ascontiguousarray(scores.T), b.first + np.arange(b.n), a.first)
    best_a.offer(scores, a.first + np.arange(a.n), b.first)


def packed(vectors: DataFrame, n_parts: int, block_rows: int) -> DataFrame:
    """part, keys (ascending), rows, terms, weights: one row for each part of
    (key, term, weight) rows, with entries sorted by block and term."""
    schema = T.StructType(
        [T.StructField("part", T.IntegerType()), T.StructField("keys", T.ArrayType(vectors.schema["key"].dataType))]
        + [T.StructField(c, T.BinaryType()) for c in ("rows", "terms", "weights")]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(filled) if (filled := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        keys = table["key"].combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(keys.dictionary)
        number = np.empty(len(order), np.int64)
        number[order.to_numpy()] = np.arange(len(order))
        rows, terms = number[keys.indices.to_numpy()], table["term"].to_numpy()
        by_term = np.lexsort((rows, terms, rows // block_rows))
        rows, terms, weights = rows[by_term], terms[by_term], table["weight"].to_numpy()[by_term]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])))
        arrays = rows[first].astype(np.int32), terms[first], np.add.reduceat(weights, first)
        names = keys.dictionary.take(order)
        lists = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
        columns = [table["part"][:1].combine_chunks(), lists, *(pa.array([x.tobytes()], pa.binary()) for x in arrays)]
        yield pa.RecordBatch.from_arrays(columns, schema.names)

    part = F.pmod(F.xxhash64("key"), F.lit(n_parts)).cast("int").alias("part")
    return checkpointed(vectors.select(part, "*").repartitionById(n_parts, "part").mapInArrow(pack, schema))


def unpacked(row: pa.RecordBatch, side: str, block_rows: int) -> tuple[pa.Array, list[Block]]:
    """Keys and blocks of one packed part."""
    keys = row[f"{side}_keys"].flatten()
    types = {"rows": np.int32, "terms": np.int64, "weights": np.float64}
    rows, terms, weights = (np.frombuffer(row[f"{side}_{c}"][0].as_buffer(), t) for c, t in types.items())
    firsts = np.arange(0, len(keys), block_rows)
    cuts = np.append(np.searchsorted(rows // block_rows, np.arange(len(firsts))), len(rows))
    blocks = [
        Block(int(f), min(block_rows, len(keys) - f), rows[x:y].astype(np.int64) - f, terms[x:y], weights[x:y])
        for f, x, y in zip(firsts, cuts, cuts[1:])
    ]
    return keys, blocks


def _stored(vectors: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    return checkpointed(vectors.where(weight != 0).select("key", F.xxhash64("term").alias("term"), weight.alias("weight")))


def top_k_dot_products(
    left: DataFrame,
    right: DataFrame | None = None,
    k: int = 5,
    *,
    min_score: float | None = None,
    decimals: int | None = None,
    others_only: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    term_chunk: int = DEFAULT_TERM_CHUNK,
    min_parts: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """key, rank, other, score: each left key's k right keys with the highest
    dot product, ordered by score descending and then by other key.

    ``left`` and ``right`` have columns key (a string or whole number), term,
    weight; weights of the same (key, term) add up.  Every right key is a candidate for
    every left key, with ``others_only`` except an equal one; a pair
    sharing no term scores 0.  With ``right`` omitted the left vectors are matched with
    each other, a key never with itself, and score(a, b) equals score(b, a)
    exactly.  Only partners scoring above ``min_score`` are kept; scores are
    rounded to ``decimals`` places first when given, so that equal values
    computed in different orders tie.
    """
    symmetric = right is None
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    left = _stored(left)
    right = left if symmetric else _stored(right)
    n_left, n_right = left.count(), right.count()
    small = not symmetric and n_right <= broadcast_rows
    # Enough parts for their pairs to keep every core busy.
    right_parts = 1 if small else math.ceil(n_right / PART_ENTRIES)
    want = min_parts or math.ceil(math.sqrt(4 * parallelism) if symmetric else 2 * parallelism / max(1, right_parts))
    left_parts = max(1, math.ceil(n_left / (PART_ENTRIES if symmetric else LEFT_ENTRIES)), min(want, n_left))
    a = packed(left, left_parts, block_rows)
    b = a if symmetric else packed(right, max(1, right_parts), block_rows)

    def run(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                keys, blocks = unpacked(row, "a", block_rows)
                best = Best(len(keys), k, min_score, decimals)
                if symmetric and row["a_part"] == row["b_part"]:
                    for i, x in enumerate(blocks):
                        for y in blocks[i:]:
                            match_both(x, y, best, best, term_chunk)
                    yield best.table(keys, keys)
                    continue
                others, other_blocks = unpacked(row, "b", block_rows)
                best_back = Best(len(others), k, min_score, decimals)
                same = pc.index_in(keys, others).fill_null(-1).to_numpy() if others_only else None
                for x in blocks:
                    for y in other_blocks:
                        if symmetric:
                            match_both(x, y, best, best_back, term_chunk)
                        else:
                            match(x, y, best, same, term_chunk)
                yield best.table(keys, others)
                if symmetric:
                    yield best_back.table(others, keys)

    a = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns])
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    pairs = a.crossJoin(F.broadcast(b)) if small else a.join(b.hint("shuffle_replicate_nl"), F.col("a_part") <= F.col("b_part") if symmetric else F.lit(True))
    schema = T.StructType(
        [
            T.StructField("key", left.schema["key"].dataType),
            T.StructField("other", right.schema["key"].dataType),
            T.StructField("score", T.DoubleType()),
        ]
    )
    return _rank(pairs.mapInArrow(run, schema), k)


def _rank(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("key").orderBy(F.desc("score"), F.asc("other"))
    return (
        candidates.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("key", F.col("rank").cast("int").alias("rank"), "other", "score")
    )
