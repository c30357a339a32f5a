"""Runs of words that repeat with a fixed period, such as a phrase said over
and over.

A run is a stretch of words in which words ``period`` apart are equal, at
least four periods and six words long, and as long as it can be.  Its period
is the smallest one.

Runs are found with string synchronising sets.  At each scale t (4, 8, 16 and
so on words) a position is selected if the smallest hash of a t-word window
starting in the t+1 places from there on is the first or the last of them.  Whether a
position is selected thus depends on the next 2t words alone, so both ends of
a repeat select the same places.  Two neighbouring selected positions with
equal 2t-word contexts propose their distance as a period; a proposal is
extended in both directions and kept if it is long enough.  Every run with a
period from t to 2t-1 has such a pair.  Windows with a period of t/4 or less
are left out of the selection, as there every position would look alike.
Those regions are known from the smaller scales, and periods of one to three
words come from comparing neighbours directly.

The texts of a slice are searched together, the longest first, so that larger
scales only touch the texts that can hold their periods.

Defined cases: null and empty texts have no words and no runs, and collapse
to the empty text; equal rows give equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.batches import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERIODS = 4  # a run holds its period at least so many times
SHORTEST = 6  # words
NEIGHBOURS = 3  # periods found by direct comparison
NONE = np.iinfo(np.uint64).max

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def covered(intervals: np.ndarray, size: int) -> np.ndarray:
    """True at every place in one of the [start, end) ``intervals``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, intervals[:, 0], 1)
    np.add.at(change, intervals[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        differ = a[done : done + step][: size - done] != b[done : done + step][: size - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def neighbour_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs with one of the smallest periods, as rows of start, end, period."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= (PERIODS - 1) * period]
    if period > 1:  # 2 and 3 are primes: a smaller period can only be 1
        root = words[edges[:, :1] + np.arange(period)]
        edges = edges[(root != root[:, :1]).any(axis=1)]
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def selected(windows: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set: positions whose own window, or the one ``scale``
    later, has the smallest hash of all from here to there."""
    hashes = np.where(periodic, NONE, windows)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    first, last = hashes[: len(least)], hashes[scale : scale + len(least)]
    return np.flatnonzero((least != NONE) & ((least == first) | (least == last)))


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of start, end and period over ``words``: texts of ``sizes`` words,
    longest first, each followed by an element that occurs only once."""
    if len(words) <= NEIGHBOURS:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate([neighbour_runs(words, p) for p in range(1, NEIGHBOURS + 1)])
    ends = np.cumsum(sizes + 1)
    hashes, scale = mix(words.astype(np.uint64), np.uint64(1)), 1
    while (long_enough := np.searchsorted(-sizes, -PERIODS * scale, "right")) > 0:
        size = ends[long_enough - 1]
        words, hashes = words[:size], hashes[: size - scale + 1]
        contexts = mix(hashes[:-scale], hashes[scale:])
        if scale > NEIGHBOURS:
            known = runs[(runs[:, 2] * PERIODS <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] <= size)]
            periodic = covered(np.column_stack([known[:, 0], known[:, 1] - scale + 1]), len(hashes))
            found = proposed_runs(words, contexts, selected(hashes, periodic, scale), scale)
            runs = np.concatenate([runs, found])
        hashes, scale = contexts, 2 * scale
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def proposed_runs(words: np.ndarray, contexts: np.ndarray, places: np.ndarray, scale: int) -> np.ndarray:
    """Runs with periods from ``scale`` to twice that, from neighbouring
    places with equal contexts."""
    own = contexts[places]
    order = np.argsort(own, kind="stable")
    first, second = places[order[:-1]], places[order[1:]]
    periods = second - first
    pair = (own[order[:-1]] == own[order[1:]]) & (periods >= scale) & (periods < 2 * scale)
    first, periods = first[pair], periods[pair]
    order = np.lexsort((first, periods))
    first, periods = first[order], periods[order]
    # Stretches with one period that overlap by at least it are one.
    begins = np.flatnonzero((np.diff(periods, prepend=-1) != 0) | (np.diff(first, prepend=0) > 2 * scale))
    lasts = np.append(begins[1:], len(first))[: len(begins)] - 1
    found = set()
    for start, last, period in zip(first[begins], first[lasts], periods[begins]):
        start, end, period = int(start), int(last + period + 2 * scale), int(period)
        if equal_words(words[start : end - period], words[start + period : end]) < end - period - start:
            continue  # two different contexts had the same hash
        end += equal_words(words[end:], words[end - period :])
        start -= equal_words(words[:start][::-1], words[: start + period][::-1])
        if end - start >= PERIODS * period:
            found.add((start, end, period))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def search(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs of all texts as rows of start, length and period, the number of
    them in each text, and the texts without the words that only repeat."""
    split = [WORD.findall(t or "") for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    order = np.argsort(-sizes, kind="stable")
    flat = np.array([w for i in order for w in (*split[i], None)], object)
    words, _ = pd.factorize(flat)
    ends = np.flatnonzero(words < 0)
    words[ends] = len(words) + np.arange(len(ends))
    runs = find_runs(words, sizes[order])
    runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]

    begins = np.zeros(len(texts), np.int64)
    begins[order] = ends - sizes[order]
    owner = order[np.searchsorted(ends, runs[:, 0])] if len(runs) else np.zeros(0, np.int64)
    counts = np.bincount(owner, minlength=len(texts))
    repeated = covered(np.column_stack([runs[:, 0] + runs[:, 2], runs[:, 1]]), len(flat))
    collapsed = []
    for found, begin, count in zip(split, begins, counts):
        if count:
            found = flat[begin : begin + len(found)][~repeated[begin : begin + len(found)]]
        collapsed.append(" ".join(found))
    rows = np.column_stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]])
    return rows[np.argsort(owner, kind="stable")], counts, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start, then period)
    and collapsed: the words joined by spaces, without those of a run after
    its first period."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, counts, collapsed = search(batch.column("text").to_pylist())
            runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(RUN))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    return docs.select("doc_id", "text").mapInArrow(find, f"{schema}, runs {RUNS_TYPE}, collapsed string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equals the first,
    then that of the smallest period) with its length in thousandths of a
    period, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(order))
    start, length, period = -F.col("longest")["col2"], F.col("longest")["length"], -F.col("longest")["col3"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
