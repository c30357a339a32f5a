"""Alignment of the tokens that two tokenizers make of the same text.

The first tokenizer (A) is a byte-level one, the second (B) marks word starts
with U+2581 and adds one in front of the text; A therefore gets the text with
a leading space.  Where a token of each ends at the same byte, the text is cut;
between two cuts lies a group, in which every token of A is linked with every
token of B.

Both tokenizers first encode the whole text.  Shared ends right before tokens
that begin with a space are anchors, and the tokens between two anchors are a
window, mostly a word.  Windows come back again and again, so each different
one, known by its ids, is aligned once for all the texts that are encoded
together.

How common a pair of ids is, in documents that link it, is counted over the
whole table.  The numbers go back to the documents in two ways, so that no key
is hot: pairs that make up more than one in COMMON of all rows are at most
COMMON many and are broadcast, and the others are joined by shuffling.

Defined cases: null and empty texts have no tokens, nor do those whose tokens
don't give back the text (with a real U+2581 in them, say); strings of special
tokens are ordinary text; equal rows count as documents of their own.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlens.llm import byte_bpe
from postlens.llm.batches import slices
from postlens.session import checkpointed, work_dir

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
COMMON = 1 << 18
LONG_TEXT = 1 << 16  # characters from which texts are encoded in chunks
TEXT_AT_ONCE = 1 << 20  # bytes of texts that are aligned together; that takes about sixty times as much memory

IDS = 1 << 24  # more than either tokenizer has


def joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1 and so on, ``size`` numbers for each start."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token of either side ends where one of the other side does."""
    out = []
    for own, other in ((a_ends, b_ends), (b_ends, a_ends)):
        is_end = np.zeros(own[-1] + 1 if len(own) else 1, bool)
        is_end[other] = True
        out.append(is_end[own])
    return out[0], out[1]


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.a, self.b = byte_bpe.ByteBpe(ranks), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [self.a.tokens.get(i, b"") for i in range(max(self.a.tokens) + 1)]
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in own]) for own in (a_bytes, self.b_bytes))
        # How ids are written: within their side of a group, and as the last there.
        sides = [[str(i) + mark for i in range(len(own))] for own, last in ((a_bytes, "|"), (self.b_bytes, ";")) for mark in (",", last)]
        self.written = list(chain.from_iterable(sides))
        self.places = np.cumsum([0] + [len(x) for x in sides])

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if they don't give back the text."""
        if text:
            spaced = " " + text
            b = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == spaced.encode():
                a = self.a.encode(spaced) if len(text) > LONG_TEXT else self.a.encoding.encode_ordinary(spaced)
                return np.array(a, np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The tokens between neighbouring anchors, those of A before those of B
        (plus IDS), each different window once; and the bytes where they end."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = (np.flatnonzero(x) for x in shared_ends(a_ends, b_ends))
        anchor = np.append(self.a_spaced[a[a_last[:-1] + 1]] & self.b_spaced[b[b_last[:-1] + 1]], True)
        a_cuts, b_cuts = a_last[anchor] + 1, b_last[anchor] + 1
        a_counts, b_counts = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        tokens = np.empty(len(a) + len(b), np.int32)
        tokens[np.arange(len(a)) + np.repeat(b_cuts - b_counts, a_counts)] = a
        tokens[np.arange(len(b)) + np.repeat(a_cuts, b_counts)] = b + IDS
        offsets = np.append(0, 4 * (a_cuts + b_cuts))
        found = pa.Array.from_buffers(pa.large_binary(), len(a_cuts), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
        return found.dictionary_encode(), a_ends[a_cuts - 1]

    def groups(self, windows: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The groups of each window as text, their number, the number of links,
        and all linked pairs with A's id in the upper half."""
        tokens = np.frombuffer(b"".join(windows), np.int32).astype(np.int64)
        a, b = tokens[tokens < IDS], tokens[tokens >= IDS] - IDS
        a_last, b_last = shared_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        a_cuts, b_cuts = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_counts, b_counts = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        written = np.empty(len(tokens), np.int64)
        written[np.arange(len(a)) + np.repeat(b_cuts - b_counts, a_counts)] = a + self.places[a_last.astype(int)]
        written[np.arange(len(b)) + np.repeat(a_cuts, b_counts)] = b + self.places[2 + b_last]
        texts = list(map(self.written.__getitem__, written.tolist()))
        ends = np.cumsum([len(w) // 4 for w in windows])
        window = np.searchsorted(ends, a_cuts + b_cuts)  # of each group
        partners = np.repeat(b_counts, a_counts)
        pairs = (np.repeat(a, partners) << 32) | b[ranges(np.repeat(b_cuts - b_counts, a_counts), partners)]
        ends = ends.tolist()
        texts = ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        links = np.bincount(window, a_counts * b_counts, len(windows)).astype(np.int64)
        return texts, np.bincount(window, minlength=len(windows)), links, pairs

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Numbers of tokens, groups and links of each text, its groups, and the
        pairs that it links with how often it does."""
        ids = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
        a, b = (joined([pair[side] for pair in ids]) for side in (0, 1))
        if len(a):
            windows, ends = self.windows(a, b)
            kind, kinds = windows.indices.to_numpy(), windows.dictionary.to_pylist()
        else:
            kind, kinds, ends = np.zeros(0, np.int64), [], np.zeros(0, np.int64)
        written, n_groups, n_links, pairs = self.groups(kinds)

        a_bytes = np.append(0, np.cumsum(self.a_sizes[a]))[np.cumsum(n_a)]
        doc_ends = np.searchsorted(ends, a_bytes, "right")
        doc = np.repeat(np.arange(len(texts)), np.diff(doc_ends, prepend=0))
        parts = [written[k] for k in kind.tolist()]
        groups = ["".join(parts[i:j])[:-1] for i, j in zip([0, *doc_ends.tolist()], doc_ends.tolist())]

        distinct, pairs = np.unique(pairs, return_inverse=True)
        linked = pairs[ranges((np.cumsum(n_links) - n_links)[kind], n_links[kind])]
        keys, times = np.unique(np.repeat(doc, n_links[kind]) * max(len(distinct), 1) + linked, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(distinct), 1))
        totals = [np.bincount(doc, n[kind], len(texts)).astype(np.int64) for n in (n_groups, n_links)]
        columns = [*map(pa.array, (n_a, n_b, *totals)), pa.array(groups, pa.string())]
        lists = distinct[keys % max(len(distinct), 1)], times.astype(np.int64)
        columns += [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in lists]
        return pa.RecordBatch.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


@functools.lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """One per Python worker, built when first needed."""
    return Aligner(ranks, pieces)


def align_batches(batches: Iterator[pa.RecordBatch], own: Callable[[], Aligner]) -> Iterator[pa.RecordBatch]:
    """doc_id and what ``Aligner.align`` finds for the texts, a bounded part of them at a time."""
    for batch in slices(batches, limit=TEXT_AT_ONCE):
        found = own().align(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups (such as ``1,2|7;3|8,9``),
    pairs and times, with the tokenizer files of ``folder`` (by default that of
    TOKENIZER_DIR), which are a few megabytes and travel with the plan."""
    ranks = byte_bpe.read_ranks(folder)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        pieces = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return align_batches(batches, lambda: aligner(ranks, pieces))

    key = T.StructType([docs.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    return docs.select("doc_id", "text").mapInArrow(run, f"{key}, {numbers}, groups string, pairs array<long>, times array<long>")


def pair_counts(links: DataFrame) -> DataFrame:
    """pair, n_docs, and whether no other pair with the same A id is in more documents."""
    counts = links.groupBy("pair").agg(F.count("*").alias("n_docs"))
    # A window holds at most as many rows as the second tokenizer has ids.
    best = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n_docs") == best)


def alignment_summaries(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how many links are
    their A id's commonest, the summed counts of all links, and a digest of the groups."""
    spark = docs.sparkSession
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = align(docs, folder).withColumn("groups_sha256", digest).drop("groups")
    path = work_dir(spark, "alignment")
    stored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    links = stored.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    counts = checkpointed(pair_counts(links))
    total = counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    is_common = F.col("n_docs") * COMMON > total
    common, rare = F.broadcast(counts.where(is_common)), counts.where(~is_common)
    counted = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    kept = stored.drop("pairs", "times").join(sums, "row", "left")
    return kept.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zeros, "groups_sha256")
