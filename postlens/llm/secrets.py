"""Secrets in texts: three fixed patterns and a linear-chain tagger.

The fixed patterns find assignments to names such as ``password``, access keys
and long hexadecimal numbers.  The tagger is a conditional random field over
the pieces of a word (runs of letters and digits, and single marks), which it
tags as beginning, inside or outside a secret.  Its features are the shape of
a piece and of its neighbours, the words before and after, and whether the file
looks like code or configuration; the best tags come from the Viterbi recursion.
A secret holds no white space, so each word that can hold one is a chain of its
own: words of MIN_CHARS or more characters with a digit or with a capital after
a small letter, and words of HINTED_CHARS or more at or after a hint such as
``pwd``.  All other words are outside.

It is trained on at most WORDS such words, chosen by a hash and tagged by the
fixed patterns, and
on made-up credentials of other forms in the same surroundings.  Words that no
pattern knows but that mix letters and digits at length are left out of it.

Defined cases: a null text is an empty one and has no secrets; spans that the
tagger finds inside a span of a fixed pattern are not repeated.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import about

WORDS = 4000
MIN_CHARS = 8
HINTED_CHARS = 6
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
CANDIDATE = re.compile(rf"(?<!\S)(?=\S{{{MIN_CHARS}}})(?:[^\s0-9]*[0-9]|\S*?[a-z][A-Z])\S*")
PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
HINT = re.compile(r"(?i)pass|pwd|secret|token|key|auth|bearer|credential|login")
UNCLEAR = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{14}")  # may be a secret that no pattern knows
LED = re.compile(rf"(?:{HINT.pattern[4:]})[^\s:=]*\s*[:=]\s*[\"']?$|bearer\s+$", re.I)  # what follows is a value
WORD_END = re.compile(r"(?=\s)|\Z")
NEXT_WORD = re.compile(r"\s+(?:[:=]\s+)?(\S+)")
CASE_TURN = re.compile("[a-z](?=[A-Z])")
CAPITALS = re.compile("[A-Z]{2}")  # rare in names such as firstItemOfList
FEATURES = 9  # of each piece
OUTSIDE, BEGIN, INSIDE = range(3)
PREFIXES = ["ghp_", "sk-", "xoxb-", "glpat-", "AIza", "npm_", ""]  # how common credentials begin


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if LONG_HEX.search(text):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


def shape(piece: str) -> str:
    """Kinds of characters, how varied they are and how many."""
    if not piece.isalnum() or not piece.isascii():
        return piece if piece in "=:\"'_-./+@" else "other"
    kinds = "".join(k for k, p in (("d", "[0-9]"), ("x", "[a-f]"), ("l", "[g-z]"), ("U", "[A-Z]")) if re.search(p, piece))
    turns = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", piece))
    return f"{kinds}{min(turns, 3)}{sum(len(piece) >= n for n in (4, 8, 14, 20, 32))}"


def chain_features(pieces: list[str], before: str, after: str, code: bool) -> list[list[str]]:
    """Features of each piece of one word, between the texts around it."""
    shapes = ["start", *map(shape, pieces), "end"]
    hinted, led = bool(HINT.search(before)), bool(LED.search(before))
    following = PIECE.search(after.split("\n")[0].strip())
    following = shape(following[0]) if following else "end"
    rows = []
    for i, piece in enumerate(pieces):
        own = shapes[i + 1]
        hinted = hinted or bool(HINT.search(piece)) and not re.search("[0-9]", piece)
        led = led or hinted and i > 0 and pieces[i - 1] in ":="
        turns = min(len(CASE_TURN.findall(piece)), 3)
        rows.append(["any", own, "<" + shapes[i], ">" + shapes[i + 2], f"hint{hinted}", f"code{code}", f"{own}{hinted}",
                     f"case{turns}{bool(CAPITALS.search(piece))}{led}{piece.isalnum()}{len(piece) >= HINTED_CHARS}", f"next{following}"])
    return rows


def looks_like_code(text: str) -> bool:
    return any(mark in text for mark in ("{", "};", "==", "\t", "://", "export "))


def words_of(text: str) -> list[tuple[int, str, str, str]]:
    """Start, word and the characters around it of each word that can hold a secret."""
    found = {m.start(): m[0] for m in CANDIDATE.finditer(text)}
    end = 0
    for hint in HINT.finditer(text):
        if hint.start() < end:
            continue  # in the same word as the last one
        start, last_end = hint.start(), end
        while start > last_end and not text[start - 1].isspace():
            start -= 1
        end = WORD_END.search(text, hint.end()).start()
        word, after = text[start:end], NEXT_WORD.match(text, end)
        if re.search(rf"[:=]\S{{{HINTED_CHARS}}}", word):
            found[start] = word
        if after and len(after[1]) >= HINTED_CHARS and not HINT.fullmatch(after[1]):  # "Authorization: Bearer" names a value
            found[after.start(1)] = after[1]
    return [(i, w, text[max(0, i - 24) : i], text[i + len(w) : i + len(w) + 24]) for i, w in sorted(found.items())]


def values(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves stand in the spans of the fixed patterns."""
    return [(ASSIGN.match(text, a).start(2) if kind == 0 else a, b) for a, kind, b in base_spans(text)]


def tags_of(pieces: list[str], start: int, spans: list[tuple[int, int]]) -> list[int]:
    """Tags of the pieces, by the spans that they lie in."""
    tags, at, last = [], start, None
    for piece in pieces:
        span = next(((a, b) for a, b in spans if a <= at and at + len(piece) <= b), None)
        tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
        last, at = span, at + len(piece)
    return tags


class Tagger:
    """A linear-chain conditional random field with three tags."""

    def __init__(self, chains: list[tuple[list[list[str]], list[int]]], steps: int = 150):
        names = sorted({f for rows, _ in chains for row in rows for f in row})
        self.names = {f: i for i, f in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, 3))  # the last row is for unknown features
        self.moves = np.zeros((4, 3))  # from each tag, and from the start
        chains = [c for c in chains if c[1]]
        if not chains:
            self.weights[-1, OUTSIDE] = 1.0
            return
        n, longest = len(chains), max(len(tags) for _, tags in chains)
        index = np.full((n, longest, FEATURES), len(names))
        gold, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for i, (rows, tags) in enumerate(chains):
            index[i, : len(tags)] = [[self.names[f] for f in row] for row in rows]
            gold[i, : len(tags)], real[i, : len(tags)] = tags, True
        square_w, square_m = np.zeros_like(self.weights), np.zeros_like(self.moves)
        for _ in range(steps):
            tag, move = self.expected(self.weights[index].sum(axis=2), real)
            wrong = (np.eye(3)[gold] - tag) * real[:, :, None]
            slope = np.stack([np.bincount(index.ravel(), np.repeat(wrong[:, :, k].ravel(), FEATURES), len(names) + 1) for k in range(3)], 1)
            slope = slope / n - 1e-3 * self.weights
            before = np.concatenate([np.full((n, 1), 3), gold[:, :-1]], 1)
            seen = np.bincount((before * 3 + gold)[real], minlength=12).reshape(4, 3)
            change = (seen - move) / n - 1e-3 * self.moves
            square_w, square_m = square_w + slope**2, square_m + change**2
            self.weights += 0.3 * slope / np.sqrt(square_w + 1e-9)
            self.moves += 0.3 * change / np.sqrt(square_m + 1e-9)
        self.weights[-1] = 0

    def expected(self, score: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities and expected moves, by the forward and backward sums."""
        n, longest, _ = score.shape
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + self.moves[3]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves[:3], axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves[:3] + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        tag = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        move = np.zeros((4, 3))
        move[3] = tag[:, 0].sum(axis=0)
        for t in range(1, longest):
            both = ahead[:, t - 1, :, None] + self.moves[:3] + (score[:, t] + behind[:, t])[:, None, :]
            move[:3] += (np.exp(both - total[:, None, None]) * real[:, t, None, None]).sum(axis=0)
        return tag, move

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The most likely tags, by the Viterbi recursion."""
        unknown = len(self.names)
        score = np.array([self.weights[[self.names.get(f, unknown) for f in row]].sum(axis=0) for row in rows])
        best, back = score[0] + self.moves[3], []
        for own in score[1:]:
            paths = best[:, None] + self.moves[:3]
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def training_chains(words: list[tuple[str, str, str, bool, list[tuple[int, int]]]], seed: int = 3):
    """Chains of the sampled words, and of made-up credentials in their surroundings."""
    rng, chains = random.Random(seed), []
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = ["0123456789abcdef", letters + "0123456789", letters.upper() + "0123456789", letters + letters.upper() + "0123456789"]
    for word, before, after, code, spans in words:
        pieces = PIECE.findall(word)[:200]
        unclear = UNCLEAR.search(word) or LED.search(before) or len(CASE_TURN.findall(word)) > 2
        if spans or not unclear:
            chains.append((chain_features(pieces, before, after, code), tags_of(pieces, 0, spans)))
        secret = rng.choice(PREFIXES) + "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(18, 48)))
        lead = rng.choice(["", "", "key=", '"', "token:"])
        pieces = PIECE.findall(lead + secret)
        made = tags_of(pieces, 0, [(len(lead), len(lead + secret))])
        chains.append((chain_features(pieces, rng.choice([before, before, "auth token "]), after, code), made))
        plain = rng.choice(["2024-03-17T10:22:05", "+49-170-5550199", "someone.else42@mail.example.org", "v1.22.333", "10.0.0.255:8080",
                            "https://www.example.org/a/12345", "".join(rng.choices("0123456789", k=16)), "chapter12", "(1998-2004),"])
        pieces = PIECE.findall(plain)
        chains.append((chain_features(pieces, before, after, code), [OUTSIDE] * len(pieces)))
        name = rng.choice(["pwd", "pass", "login", "auth", "key", "credential"])
        parts = ["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(3)]
        secret = rng.choice(["".join(parts).title(), "".join(p.title() for p in parts), "".join(parts),
                             "".join(rng.choices(letters + letters.upper(), k=rng.randrange(8, 40)))])
        lead = rng.choice(["", "", f"{name}=", f"{name}:"])
        pieces = PIECE.findall(lead + secret)
        made = tags_of(pieces, 0, [(len(lead), len(lead + secret))])
        chains.append((chain_features(pieces, before if lead else rng.choice([f"{name}: ", f"{name} = ", "Bearer "]), after, code), made))
        humps = "".join("".join(rng.choices(letters, k=rng.randrange(2, 9))).title() for _ in range(rng.randrange(2, 5)))
        plain = rng.choice([humps, humps[0].lower() + humps[1:], parts[0] + parts[1]])
        chains.append((chain_features([plain], rng.choice([before, f"the {name} "]) if not LED.search(before) else "", after, code), [OUTSIDE]))
    return chains


def all_spans(text: str, tagger: Tagger) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns and of what the tagger adds."""
    base = base_spans(text)
    added, code = [], looks_like_code(text)
    for start, word, before, after in words_of(text):
        pieces = PIECE.findall(word)
        at, open_span = start, None
        for piece, tag in zip(pieces, tagger.decode(chain_features(pieces, before, after, code))):
            if tag == BEGIN or tag == INSIDE and open_span is None:
                open_span = [at, at]
                added.append(open_span)
            if tag == OUTSIDE:
                open_span = None
            else:
                open_span[1] = at + len(piece)
            at += len(piece)
    starts, ends = [start for start, _, _ in base], [0, *accumulate((end for _, _, end in base), max)]
    new = [(a, 3, b) for a, b in added if b - a >= HINTED_CHARS and b > ends[bisect_right(starts, a)]]
    return sorted(base + new)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def learn(docs: DataFrame) -> Tagger:
    """A tagger fitted on words of a bounded number of documents."""

    @F.pandas_udf("array<struct<word string, before string, after string, code boolean, spans array<array<int>>>>")
    def candidates(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            known, code = values(text), looks_like_code(text)
            out.append([
                {"word": w[:400], "before": before, "after": after, "code": code,
                 "spans": [[max(0, a - i), b - i] for a, b in known if a < i + len(w) and i < b]}
                for i, w, before, after in words_of(text)
            ])
        return pd.Series(out)

    words = F.posexplode(candidates(F.coalesce("text", F.lit("")))).alias("place", "w")
    some = about(docs, 4 * WORDS, "doc_id").select("doc_id", words)
    rows = some.orderBy(F.xxhash64("doc_id", "place")).limit(WORDS).select("w.*").collect()
    return Tagger(training_chains([(r.word, r.before, r.after, r.code, [tuple(s) for s in r.spans]) for r in rows]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the secrets in every row of ``docs``."""
    tagger = learn(docs)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = all_spans(text, tagger)
            n = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
            base = listed([s for s in spans if s[1] != 3])
            rows.append((*n[:3], hashlib.sha256(base.encode()).hexdigest(), listed(spans), n[3]))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"])

    return docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
