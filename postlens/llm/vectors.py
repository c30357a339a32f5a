"""Near-duplicate vectors by cosine similarity with an inverted multi-index.

Vectors are cut in half and each half gets its own codebook, so the pairs of
codes form a grid of cells.  A vector is stored in the cell of its nearest
codes, and looks for partners in the cells whose two codes together are not
much farther away than its own: the cells a multi-sequence traversal meets
first.  How much farther is found by moving sample vectors, in random
directions, to exactly the least similarity that counts, and going on until
``RECALL`` of them are met.  A pair counts if either vector meets the other's
cell.  All partners met are verified in double precision.

Codebooks are trained on at most SAMPLE vectors; every vector is indexed and
compared.  Equal vectors are compared once.  Cells are split into tiles, so a
task holds at most a few thousand vectors; tiles send back sums and the links
of a spanning forest, never all pairs.

Defined cases: null and zero vectors, vectors with a null or non-finite
number, and those whose length is not the commonest one link with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.session import checkpointed

THRESHOLD = 0.95
RECALL = 0.98
SAMPLE = 20_000
PER_CELL = 256  # vectors in a cell, on average
STORED, ASKING = 512, 2048  # vectors of each kind in a tile, on average at most
ROUNDING = 1e-12


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to each code."""
    return (x**2).sum(axis=1)[:, None] + (codes**2).sum(axis=1) - 2 * x @ codes.T


def codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """K-means centres; a centre that loses all its vectors keeps its place."""
    codes = x[rng.choice(len(x), size, replace=False)]
    for _ in range(rounds):
        nearest = distances(x, codes).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


class MultiIndex:
    """The two codebooks and how far a search goes."""

    def __init__(self, sample: np.ndarray, codes: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        codes = min(codes, len(sample))
        self.books = [codebook(x, codes, rng) for x in (sample[:, : self.half], sample[:, self.half :])]
        noise = rng.normal(size=sample.shape)
        noise = unit(noise - (noise * sample).sum(axis=1, keepdims=True) * sample + 1e-9)
        moved = THRESHOLD * sample + np.sqrt(1 - THRESHOLD**2) * noise
        first, second = self.excess(sample)
        codes, rows = np.divmod(self.cells(moved), len(self.books[1])), np.arange(len(sample))
        self.reach = float(np.quantile(first[rows, codes[0]] + second[rows, codes[1]], RECALL)) + ROUNDING

    def excess(self, x: np.ndarray) -> list[np.ndarray]:
        """For each half, how much farther each code is than the nearest."""
        found = [distances(part, book) for part, book in zip((x[:, : self.half], x[:, self.half :]), self.books)]
        return [d - d.min(axis=1, keepdims=True) for d in found]

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self.excess(x))
        return first * len(self.books[1]) + second

    def met(self, x: np.ndarray) -> list[np.ndarray]:
        """Cells that each row meets."""
        first, second = self.excess(x)
        out = []
        for a, b in zip(first, second):
            i, j = np.nonzero(a[:, None] + b <= self.reach)
            out.append(i * len(self.books[1]) + j)
        return out


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node connected with each of n nodes by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def tile_links(index: MultiIndex, tile: pd.DataFrame, dtype: str) -> pd.DataFrame:
    """vec_id, n_links and peer of the vectors linked within one tile."""
    tile = tile.sort_values("vec_id", kind="stable").reset_index(drop=True)
    x = unit(np.frombuffer(b"".join(tile["vector"]), dtype).reshape(len(tile), -1).astype(float))
    ids, copies, cell = tile["vec_id"].to_numpy(), tile["copies"].to_numpy(), int(tile["cell"].iloc[0])
    asks, holds = np.flatnonzero(tile["asking"]), np.flatnonzero(~tile["asking"])
    if not len(asks) or not len(holds):
        return pd.DataFrame({"vec_id": [], "n_links": [], "peer": []})
    link = (x[asks] @ x[holds].T >= THRESHOLD) & (ids[asks][:, None] != ids[holds])
    # A stored vector that also meets the asking one's cell counts it there.
    first, second = index.excess(x[holds])
    codes = np.divmod(index.cells(x[asks]), len(index.books[1]))
    once = link & (first[:, codes[0]] + second[:, codes[1]] > index.reach).T
    n = np.zeros(len(tile), np.int64)
    n[asks], n[holds] = link @ copies[holds], copies[asks] @ once
    q, s = np.nonzero(link)
    q, s = asks[q], holds[s]
    linked = np.union1d(q, s)
    peer = ids[forest(q, s, len(tile))]
    return pd.DataFrame({"vec_id": ids[linked], "n_links": n[linked], "peer": peer[linked]})


def parts(rows: Column, size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(rows / size)).cast("int")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``
    (vec_id, embedding)."""
    vectors = vectors.select("vec_id", "embedding")
    dtype = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = vectors.where(finite & F.exists("embedding", lambda v: v != 0))
    common = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if common is None:
        return alone.withColumn("kept", F.lit(True))
    valid = valid.where(F.size("embedding") == common.n)

    same = valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = checkpointed(valid.join(same, "embedding").select("vec_id", "first", "copies", "embedding"))
    distinct = members.where(F.col("vec_id") == F.col("first")).select("vec_id", "copies", "embedding")
    n = distinct.count()
    order = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = distinct.where(order <= SAMPLE / n).select("embedding").toPandas()["embedding"]
    if sample.empty:
        sample = distinct.limit(1).toPandas()["embedding"]
    index = MultiIndex(unit(np.stack(sample.to_list()).astype(float)), int(np.ceil(np.sqrt(n / PER_CELL))) + 1)

    @F.pandas_udf("vector binary, own int, met array<int>")
    def place(found: pd.Series) -> pd.DataFrame:
        raw = np.stack(found.to_list()).astype(dtype)
        x = unit(raw.astype(float))
        return pd.DataFrame({"vector": [r.tobytes() for r in raw], "own": index.cells(x), "met": index.met(x)})

    placed = checkpointed(distinct.select("vec_id", "copies", place("embedding").alias("at")).select("vec_id", "copies", "at.*"))
    asked = placed.select(F.explode("met").alias("cell")).groupBy("cell").agg(F.count("*").alias("asking"))
    cells = placed.groupBy(F.col("own").alias("cell")).agg(F.count("*").alias("stored")).join(asked, "cell", "left")
    cells = cells.select("cell", parts(F.col("stored"), STORED).alias("s_parts"), parts(F.coalesce("asking", F.lit(1)), ASKING).alias("q_parts"))

    def side(cell: Column, asking: bool) -> DataFrame:
        own, other = ("q_parts", "s_parts") if asking else ("s_parts", "q_parts")
        rows = placed.select("vec_id", "copies", "vector", cell.alias("cell")).join(cells, "cell")
        part = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = rows.withColumn("own_part", part).withColumn("other_part", each)
        return rows.select(
            "vec_id",
            "copies",
            "vector",
            "cell",
            F.lit(asking).alias("asking"),
            F.col("own_part" if asking else "other_part").alias("q"),
            F.col("other_part" if asking else "own_part").alias("s"),
        )

    tiles = side(F.explode("met"), True).unionByName(side(F.col("own"), False))
    links = checkpointed(
        tiles.groupBy("cell", "q", "s").applyInPandas(
            lambda tile: tile_links(index, tile, dtype), "vec_id long, n_links long, peer long"
        )
    )
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    groups = connected_components(links.select("vec_id", "peer")).withColumnRenamed("node", "first")
    found = (
        members.join(counts, "first", "left")
        .join(groups, "first", "left")
        .select(
            "vec_id",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    rest = alone.join(members.select("vec_id"), "vec_id", "left_anti")
    return found.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
