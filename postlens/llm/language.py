"""The language of a text, by character models of each language.

A text is its lower-case words, each with its surroundings as blanks.  For
every language there is an interpolated Kneser-Ney model of the next character
after the ORDER-1 before it.  Its numbers come from all documents of known
language outside the calibration part: Spark counts their words, and from
those the character sequences and their continuations.  The language whose
model has the lowest cross-entropy per character wins.

A model is stored as sorted arrays: hashed sequences and, next to them, the
part of the probability that they add and the weight that their context leaves
to shorter ones.  Hashes have HASH_BITS bits, so an array never has more than
2**HASH_BITS elements, however large the corpus is.

The calibration part, a quarter of the learning documents, sets two things:
how much a difference in cross-entropy says (the score is the probability of
the chosen language), and for each language the cross-entropy that only a
REJECTED share of its own documents exceeds.  Texts beyond it are marked as
rejected: they look like none of the known languages.

Defined cases: null texts and texts without a letter are 'und' with score 0,
as are all texts if there is nothing to learn from.  Of equally good languages
the first in the alphabet wins.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed

ORDER = 4  # characters
HASH_BITS = 21
CHARACTERS = 1 << 12  # an unseen character gets one part in so many
REJECTED = 0.001
UNKNOWN = "und"
LETTERS = r"\p{L}[\p{L}\p{M}]*"
WORD = regex.compile(LETTERS)
PAD, END = " " * (ORDER - 1), " "
SLOPES = np.log(2) / 2.0 ** np.arange(16)  # how far a bit of evidence is believed, from fully on down


# ------------------------------------------------------------ training


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n over documents with text and lang."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0)))
    return docs.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))


def sequence_counts(words: DataFrame) -> DataFrame:
    """lang, size, seq and n for sequences of one to ORDER characters.  The
    longest are counted as often as they occur, the shorter ones by how many
    different characters come before them."""
    padded = F.concat(F.lit(PAD), F.col("word"), F.lit(END)).alias("padded")
    starts = F.sequence(F.lit(1), F.length("padded") - ORDER + 1)
    seqs = F.explode(F.transform(starts, lambda i: F.substr(F.col("padded"), i, F.lit(ORDER)))).alias("seq")
    longest = words.select("lang", "n", padded).select("lang", "n", seqs).groupBy("lang", "seq").agg(F.sum("n").alias("n"))
    longest = checkpointed(longest)  # the texts are read once for all sizes
    sizes = F.explode(F.array(*[F.lit(i) for i in range(1, ORDER)])).alias("size")
    ends = longest.select("lang", "seq", sizes).selectExpr("lang", "size", "right(seq, size) AS seq", "right(seq, size + 1) AS longer")
    shorter = ends.distinct().groupBy("lang", "size", "seq").agg(F.count("*").alias("n"))
    return longest.select("lang", F.lit(ORDER).alias("size"), "seq", "n").unionByName(shorter)


def weights(counts: DataFrame) -> DataFrame:
    """lang, kind, seq and value: what each sequence adds to the probability of
    its last character ('own'), and the weight that its context leaves to
    shorter ones ('rest').  The discount of each language and size comes from
    the numbers of sequences seen once and twice."""
    seen = counts.groupBy("lang", "size").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    discount = F.when(F.col("once") > 0, F.col("once") / (F.col("once") + 2 * F.col("twice"))).otherwise(0.5)
    # All sequences seen once would leave nothing for themselves.
    seen = seen.select("lang", "size", F.least(discount, F.lit(0.9)).alias("discount"))
    # A context is followed by at most as many sequences as there are characters.
    contexts = counts.groupBy("lang", "size", F.expr("left(seq, size - 1)").alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("seq", "n")).alias("after")
    )
    own = F.transform("after", lambda x: F.struct(F.lit("own").alias("kind"), x.seq.alias("seq"), ((x.n - F.col("discount")) / F.col("total")).alias("value")))
    rest = F.struct(F.lit("rest").alias("kind"), F.col("context").alias("seq"), (F.col("discount") * F.size("after") / F.col("total")).alias("value"))
    return contexts.join(seen, ["lang", "size"]).select("lang", F.inline(F.concat(own, F.array(rest))))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) if text else np.zeros(0, np.uint32)


def hashed(codes: np.ndarray) -> np.ndarray:
    """Hashes of the rows of an array of code points; their length counts too."""
    h = np.full(len(codes), codes.shape[1] + 1, np.uint64)
    for column in codes.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - HASH_BITS)


def sequence_hashes(seqs: pd.Series) -> pd.Series:
    out, sizes = np.zeros(len(seqs), np.int32), seqs.str.len().to_numpy()
    for size in set(sizes.tolist()):
        rows = np.flatnonzero(sizes == size)
        out[rows] = hashed(code_points("".join(seqs.iloc[rows])).reshape(len(rows), size))
    return pd.Series(out)


class Models:
    """Sorted hash arrays of every language, and the calibration."""

    def __init__(self, rows: pd.DataFrame):
        self.langs = sorted(rows["lang"].unique())
        self.arrays = {
            key: (part["hash"].to_numpy(np.uint64), part["value"].to_numpy(np.float32))
            for key, part in rows.sort_values("hash").groupby(["lang", "kind"])
        }
        self.slope = SLOPES[-1]
        self.limits = np.full(len(self.langs), np.inf)

    def look_up(self, lang: str, kind: str, hashes: np.ndarray, missing: float) -> np.ndarray:
        keys, values = self.arrays[lang, kind]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, values[at], missing)

    def character_bits(self, windows: np.ndarray) -> np.ndarray:
        """Bits that the last character of each window costs after the ones
        before it, a column for each language."""
        own = [hashed(windows[:, ORDER - n :]) for n in range(1, ORDER + 1)]
        context = [hashed(windows[:, ORDER - n : -1]) for n in range(1, ORDER + 1)]
        out = np.empty((len(windows), len(self.langs)))
        for i, lang in enumerate(self.langs):
            p = np.full(len(windows), 1 / CHARACTERS)
            for o, c in zip(own, context):
                p = self.look_up(lang, "own", o, 0.0) + self.look_up(lang, "rest", c, 1.0) * p
            out[:, i] = -np.log2(np.minimum(p, 1.0))
        return out

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits of each word, its end included, a column for each language."""
        codes = code_points("".join(PAD + w + END for w in words))
        windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        sizes = np.array([len(w) for w in words]) + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        windows = windows[np.arange(len(owner)) + (ORDER - 1) * owner]
        packed = windows[:, 0].astype(np.uint64)
        for column in windows.T[1:]:
            packed = packed * np.uint64(0x9E3779B97F4A7C15) + column
        _, first, which = np.unique(packed, return_index=True, return_inverse=True)
        bits = self.character_bits(windows[first])
        return np.column_stack([np.bincount(owner, b[which], len(words)) for b in bits.T])

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text, a column for each language, and
        the number of characters with word ends."""
        found = [WORD.findall(t or "") for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in found])
        if not len(owner) or not self.langs:
            return np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        which, words = pd.factorize(np.array(list(chain.from_iterable(found)), object))
        sizes = np.bincount(owner, np.array([len(w) + 1 for w in words])[which], len(texts))
        bits = np.column_stack([np.bincount(owner, b[which], len(texts)) for b in self.word_bits(words).T])
        return bits / np.maximum(sizes, 1)[:, None], sizes


def model_rows(docs: DataFrame) -> DataFrame:
    """lang, kind, hash and value: the models of all languages in ``docs``."""
    sequence_hash = F.pandas_udf(sequence_hashes, "int")
    rows = weights(checkpointed(sequence_counts(word_counts(docs))))
    # Sequences with equal hashes share a place.
    return rows.groupBy("lang", "kind", sequence_hash("seq").alias("hash")).agg(F.max("value").cast("float").alias("value"))


def in_slices(texts: pd.Series, limit: int = 1 << 20) -> list[pd.Series]:
    """The texts in order, about ``limit`` characters at a time."""
    total = texts.str.len().fillna(0).cumsum()
    return [part for _, part in texts.groupby((total // limit).to_numpy())]


def calibrate(models: Models, docs: DataFrame) -> None:
    """Set the slope and the limits from documents that the models don't know."""

    @F.pandas_udf("losses array<double>, bits double")
    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        out = []
        for part in in_slices(texts):
            bits, sizes = models.entropies(part.to_list())
            true = np.array([models.langs.index(x) for x in langs[part.index]], np.int64)
            own = bits[np.arange(len(bits)), true]
            behind = (own[:, None] - bits) * sizes[:, None]
            losses = np.column_stack([np.logaddexp.reduce(s * behind, axis=1) for s in SLOPES])
            out += [(x, b if n else None) for x, b, n in zip(losses.tolist(), own, sizes)]
        return pd.DataFrame(out, columns=["losses", "bits"])

    known = docs.where(F.col("lang").isin(models.langs) & F.col("text").isNotNull())
    found = known.select("lang", measure(F.lower("text"), "lang").alias("m")).select("lang", "m.*").where("bits IS NOT NULL")
    sums = [F.sum(F.col("losses")[i]).alias(f"loss{i}") for i in range(len(SLOPES))]
    rows = found.groupBy("lang").agg(F.percentile_approx("bits", 1 - REJECTED, 10_000).alias("limit"), *sums).collect()
    if rows:
        models.slope = SLOPES[np.argmin([sum(r[f"loss{i}"] for r in rows) for i in range(len(SLOPES))])]
    for r in rows:
        models.limits[models.langs.index(r["lang"])] = r["limit"]


def part_of(doc_id: Column, parts: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def held_out(doc_id: Column) -> Column:
    """Documents that nothing is learned from."""
    return part_of(doc_id, 4) == 2


def learn(docs: DataFrame) -> Models:
    """Calibrated models of the languages of all documents not held out."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    calibration = part_of(F.col("doc_id"), 16) < 4
    models = Models(model_rows(known.where(~calibration)).toPandas())
    if models.langs:
        calibrate(models, known.where(calibration))
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with lang_pred, score, cross_entropy (bits per character) and
    rejected, which replace columns of these names."""

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def choose(texts: pd.Series) -> pd.DataFrame:
        out = []
        for part in in_slices(texts):
            bits, sizes = models.entropies(part.to_list())
            if not models.langs:
                out += [(UNKNOWN, 0.0, None, True)] * len(part)
                continue
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(bits)), best]
            score = 1 / np.exp((least[:, None] - bits) * sizes[:, None] * models.slope).sum(axis=1)
            rejected = least > models.limits[best]
            out += [
                (models.langs[b], s, h, r) if n else (UNKNOWN, 0.0, None, True)
                for b, s, h, r, n in zip(best, score, least, rejected, sizes)
            ]
        return pd.DataFrame(out, columns=["lang_pred", "score", "cross_entropy", "rejected"])

    names = ["lang_pred", "score", "cross_entropy", "rejected"]
    found = choose(F.lower(F.coalesce("text", F.lit(""))))
    return docs.drop(*names).withColumn("_found", found).select("*", "_found.*").drop("_found")


def languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out and what :func:`identify` finds, for every document,
    learned from those that are not held out."""
    models = learn(docs.select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), models).drop("text")
