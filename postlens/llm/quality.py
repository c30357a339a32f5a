"""Quality rules whose cutoffs carry a guarantee.

Each text gets counts and, from them, five shares between 0 and 1 (symbols,
repeated lines, repeated words, capitals, long words).  A text is rejected
when one of its shares reaches the cutoff of its language.  Cutoffs come from
labelled holdout texts.  For every language the cutoffs of all shares are
tightened together along one fixed path, and a step is taken only while the
exact binomial test shows, from the good texts it would reject, that the true
rate of false rejection is below the allowed one.  With four languages, that
takes about 450 good texts in a language.

The path ends early where good texts have one high share, such as long words
in a script without spaces.  So each share is also tightened by itself, with
its part of the allowed rate, and these cutoffs are used where they gain more.
The test level is divided among languages and sequences, and each sequence is
tested in a fixed order up to the first failure, so with probability
1 - ``delta`` all cutoffs hold.

Defined cases: a null or empty text has no words and fails the base rule; a
language without a two- or three-letter code counts as "other"; languages
with too few labels to prove anything get no cutoff and keep their texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed

SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that do not begin a code point
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(0x41, 0x5B))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SHARES = ("symbols", "repeated_lines", "repeated_words", "capitals", "long_words")
STEPS = 100  # cutoffs are multiples of 1 / STEPS
LONG_WORD = 50  # a mean word length of this many characters is a share of 1
ORDINARY = (1, 50, 50, 30, 30)  # steps that prose seldom reaches, in the order of SHARES
STRICT = 30  # places of the path that go below ORDINARY
TOGETHER = 0.9  # part of the test level that the common path gets


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The COUNTS of one UTF-8 text."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text.translate(None, SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def measure(text: Column) -> Column:
    """The counts of a text column as one struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)

    return counts(text.cast("binary"))


def stratum(lang: Column) -> Column:
    code = F.lower(F.trim(lang))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise("other")


def share_steps(counts: Column) -> Column:
    """Each share in whole steps (0 to STEPS), in the order of SHARES."""

    def step(part: Column, whole: Column) -> Column:
        share = F.when(whole > 0, part / whole).otherwise(0.0)
        return F.least(F.floor(share * STEPS), F.lit(STEPS)).cast("int")

    return F.array(
        step(counts["n_symbols"], counts["word_chars"]),
        step(counts["n_dup_lines"], counts["n_lines"]),
        step(counts["n_repeat_words"], counts["n_words"]),
        step(counts["n_capitals"], counts["word_chars"]),
        step(counts["word_chars"], counts["n_words"] * LONG_WORD),
    )


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p."""
    top = math.lgamma(n + 1)
    return math.fsum(
        math.exp(top - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
        for i in range(k + 1)
    )


def choose_cutoff(good: list[int], bad: list[int], alpha: float, level: float) -> int | None:
    """The cutoff step for one share, or None.

    ``good`` and ``bad`` count the labelled texts by step.  Among the cutoffs
    that pass the test, the one that rejects most bad texts net of good ones
    is taken, the mildest first; one that gains nothing is not used.
    """
    n, best, best_gain = sum(good), None, 0
    lost = caught = 0
    for cutoff in range(STEPS, 0, -1):
        lost, caught = lost + good[cutoff], caught + bad[cutoff]
        if n == 0 or lost >= alpha * n or binomial_tail(lost, n, alpha) > level:
            return best
        if caught - lost > best_gain:
            best, best_gain = cutoff, caught - lost
    return best


def path_cutoffs(place: int) -> list[int]:
    """Cutoff steps of all shares at a place of the common path.

    From STEPS down to STRICT they go in proportion from 1.00 to ORDINARY, and
    from there to the first step.
    """
    if place >= STRICT:
        return [low + (STEPS - low) * (place - STRICT) // (STEPS - STRICT) for low in ORDINARY]
    return [1 + (low - 1) * (place - 1) // (STRICT - 1) for low in ORDINARY]


def path_place(steps: Column) -> Column:
    """The first place of the common path that rejects a text, 0 if none does."""
    path = [(place, path_cutoffs(place)) for place in range(1, STEPS + 1)]
    places = [
        [max((place for place, cutoffs in path if cutoffs[i] <= step), default=0) for step in range(STEPS + 1)]
        for i in range(len(SHARES))
    ]
    return F.greatest(*[F.get(F.array(*map(F.lit, row)), steps[i]) for i, row in enumerate(places)])


def language_cutoffs(good: list[list[int]], bad: list[list[int]], alpha: float, level: float) -> list[int | None]:
    """Cutoff steps of one language, in the order of SHARES.

    ``good`` and ``bad`` count its labelled texts by step for every share, and
    last by place of the common path.
    """
    place = choose_cutoff(good[-1], bad[-1], alpha, TOGETHER * level)
    single = [
        choose_cutoff(g, b, alpha / len(SHARES), (1 - TOGETHER) * level / len(SHARES)) for g, b in zip(good[:-1], bad)
    ]
    used = [(sum(good[i][cutoff:]), sum(bad[i][cutoff:])) for i, cutoff in enumerate(single) if cutoff is not None]
    least_gain = max((caught for _, caught in used), default=0) - sum(lost for lost, _ in used)
    if place is None or least_gain > sum(bad[-1][place:]) - sum(good[-1][place:]):
        return single
    return list(path_cutoffs(place))


def calibrate(
    measured: DataFrame, labels: DataFrame, alpha: float = 0.01, delta: float = 0.05
) -> dict[str, list[int | None]]:
    """Cutoff steps per language, in the order of SHARES.

    ``measured`` has doc_id, stratum, counts; ``labels`` has doc_id and
    quality (1 good, 0 bad, null unknown).  ``alpha`` bounds the share of good
    texts that all cutoffs of a language reject together.  All labelled texts
    are counted by Spark; what reaches the driver is one row per language
    code, share, step and label.
    """
    holdout = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    histogram = (
        measured.where(~base_failed(F.col("counts")))
        .join(holdout, "doc_id")
        .select("stratum", "quality", share_steps(F.col("counts")).alias("steps"))
        .select("stratum", "quality", F.posexplode(F.array_append("steps", path_place(F.col("steps")))).alias("share", "step"))
        .groupBy("stratum", "quality", "share", "step")
        .count()
        .collect()
    )
    counted: dict[str, list[list[list[int]]]] = {}
    for r in histogram:
        by_label = counted.setdefault(r.stratum, [[[0] * (STEPS + 1) for _ in range(len(SHARES) + 1)] for _ in range(2)])
        by_label[r.quality][r.share][r.step] += r["count"]
    return {code: language_cutoffs(good, bad, alpha, delta / len(counted)) for code, (bad, good) in counted.items()}


def rejecting_shares(cutoffs: dict[str, list[int | None]], code: Column, counts: Column) -> Column:
    """Names of the shares that reach the cutoff of the text's language."""
    steps = share_steps(counts)
    reached: Iterable[Column] = (
        F.when((code == lang) & (steps[i] >= cutoff), F.lit(SHARES[i]))
        for lang, row in sorted(cutoffs.items())
        for i, cutoff in enumerate(row)
        if cutoff is not None
    )
    return F.array_compact(F.array(F.lit(None).cast("string"), *reached))


def measured_documents(docs: DataFrame) -> DataFrame:
    """doc_id, stratum and counts of every text, stored for the two uses."""
    return checkpointed(
        docs.select("doc_id", stratum(F.col("lang")).alias("stratum"), measure(F.col("text")).alias("counts"))
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule,
    whether it is kept, and the shares that reject it."""
    measured = measured_documents(docs)
    reasons = rejecting_shares(calibrate(measured, labels), F.col("stratum"), F.col("counts"))
    failed = base_failed(F.col("counts"))
    return measured.select(
        "doc_id",
        *[F.col("counts")[c].alias(c) for c in COUNTS[:5]],
        failed.alias("base_failed"),
        (~failed & (F.size(reasons) == 0)).alias("kept"),
        reasons.alias("rejected_by"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Texts are measured again instead of being joined to their verdicts, so no
    text is shuffled.
    """
    cutoffs = calibrate(measured_documents(docs), labels)
    judged = docs.select(
        F.struct("*").alias("row"), stratum(F.col("lang")).alias("stratum"), measure(F.col("text")).alias("counts")
    )
    reasons = rejecting_shares(cutoffs, F.col("stratum"), F.col("counts"))
    return judged.where(~base_failed(F.col("counts")) & (F.size(reasons) == 0)).select("row.*")
