"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into overlapping chunks that are split into pre-tokens
independently, in parallel threads.  Splitting a chunk may begin in the middle
of a pre-token, but it falls into step soon after: from the first boundary
that two neighbouring chunks share, both see the same pre-tokens, and there
they are stitched.  If they share none, as inside a very long word, the later
chunk is split again from the last boundary known to be right.  The pre-tokens
are then encoded, each distinct one once; decoding concatenates the bytes of
the ids.

Defined cases: a null text is an empty one and has no tokens; strings of
special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, chain

import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK = 1 << 16  # characters
OVERLAP = 1 << 9
LOOKAHEAD = 3  # no alternative of the pattern decides on more characters than its match and these
CACHED = 1 << 18  # distinct pre-tokens remembered by a task


def split_chunk(text: str, start: int, stop: int) -> tuple[list[str], list[int]]:
    """Pre-tokens of text[start:stop] and where they begin, without those that
    what follows ``stop`` could change; the last begin has no pre-token."""
    pieces = SPLIT.findall(text, start, stop, concurrent=stop - start < len(text))
    begins = list(accumulate(map(len, pieces), initial=start))
    if stop < len(text):
        while pieces and (begins[-1] >= stop or begins[-2] > stop - LOOKAHEAD):
            pieces.pop()
            begins.pop()
    return pieces, begins


def pretokens(text: str, chunk: int = CHUNK, overlap: int = OVERLAP, threads: int = 2) -> list[str]:
    """The pre-tokens of a text, as one pass of the pattern would give them."""
    windows = [(i, min(i + chunk + overlap, len(text))) for i in range(0, len(text), chunk)]
    if len(windows) < 2:
        return split_chunk(text, 0, len(text))[0]
    with ThreadPoolExecutor(threads) as pool:
        parts = list(pool.map(lambda w: split_chunk(text, *w), windows))
    out: list[str] = []
    pieces, begins = parts[0]
    for (start, stop), (later_pieces, later_begins) in zip(windows[1:], parts[1:]):
        own = {b: i for i, b in enumerate(begins) if b >= start}
        meet = next((i for i, b in enumerate(later_begins) if b in own), None)
        if meet is None:
            out += pieces
            pieces, begins = split_chunk(text, begins[-1], stop)
        else:
            out += pieces[: own[later_begins[meet]]]
            pieces, begins = later_pieces[meet:], later_begins[meet:]
    return out + pieces


class ByteBpe:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, ranks: bytes):
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in by_bytes.items()}
        self.decimal = {rank: str(rank) for rank in self.tokens}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> list[int]:
        pieces = pretokens(text or "")
        known = self.known
        new = set(pieces).difference(known)
        if len(known) + len(new) > CACHED:
            known.clear()
            new = set(pieces)
        for piece in new:
            known[piece] = self.encoding.encode_ordinary(piece)
        return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(ranks: bytes) -> ByteBpe:
    """One codec per Python worker, built when first needed."""
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file, read where the plan is built; under a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def tokens(text: Column, ranks: bytes) -> Column:
    """ids, n_tokens, ids_sha256 and decoded_sha256 of a text column: its ids,
    their number, a digest of them, and one of the bytes they decode to."""

    @F.pandas_udf("ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [(ids, *digests(codec(ranks), ids)) for ids in map(codec(ranks).encode, texts)],
            columns=["ids", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return encode(F.coalesce(text, F.lit("")))


def digests(own: ByteBpe, ids: list[int]) -> tuple[int, str, str]:
    listed = " ".join(map(own.decimal.__getitem__, ids)).encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()


def token_digests(text: Column, ranks: bytes) -> Column:
    """The same without the ids."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        own = codec(ranks)
        return pd.DataFrame(
            [digests(own, own.encode(t)) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return digest(F.coalesce(text, F.lit("")))
