"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A text is the set of its lower-case words and of their first five letters.
Features whose rate among toxic texts differs clearly from their rate among
all texts enter a logistic model.  It is trained by non-negative
positive-unlabelled learning: the risk on clean texts is that on unlabelled
ones less the class prior's part of toxic ones, and when this difference turns
negative, a sign of overfitting, steps go the other way.  The prior is the
share of toxic texts among labelled ones.

Training uses at most TOXIC and UNLABELLED texts; every text is scored.  Spark
counts the features of these texts and chooses the clear ones; a mask of the
hashed features then leaves only those in each text, without a join.

Defined cases: null and empty texts have no features and get the score of the
bias alone; without toxic texts to learn from, every score is 0.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import about
from postlens.session import checkpointed

TOXIC, UNLABELLED = 4000, 12_000
SPACE = 1 << 20  # hashed features
STEM = 5
CLEAR = 5.0  # standard errors between the two rates
FOLDS = 5
WORD = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    words = set(WORD.findall((text or "").lower()))
    stems = {w[:STEM] + "*" for w in words if len(w) >= STEM}
    return np.unique(np.array([zlib.crc32(w.encode()) % SPACE for w in words | stems], np.int32))


def clear_features(texts: DataFrame) -> DataFrame:
    """feature: those whose share among the toxic ``texts`` (toxic, features)
    differs by CLEAR standard errors from that among the others."""
    n, m = (max(1, texts.where(F.col("toxic") == side).count()) for side in (True, False))
    counts = texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("own"), F.count_if(~F.col("toxic")).alias("other"))
    rate = (F.col("own") + F.col("other")) / (n + m)
    error = F.greatest(F.sqrt(rate * (1 - rate) * (1 / n + 1 / m)), F.lit(1e-9))
    return counts.where(F.abs(F.col("own") / n - F.col("other") / m) > CLEAR * error).select("feature")


def risk(z: np.ndarray, n: int, prior: float) -> tuple[float, np.ndarray]:
    """Estimated risk of the logits ``z``, of which the first ``n`` are those of
    toxic texts, and the direction in each logit to step against."""
    m, score = len(z) - n, 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    loss_if_clean = np.logaddexp(0, z)
    clean = loss_if_clean[n:].mean() - prior * loss_if_clean[:n].mean()
    as_clean = np.concatenate([-prior * score[:n] / n, score[n:] / m])
    as_toxic = np.concatenate([prior * (score[:n] - 1) / n, np.zeros(m)])
    total = prior * np.logaddexp(0, -z[:n]).mean() + max(clean, 0.0)
    return total, as_toxic + as_clean if clean >= 0 else -as_clean


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300) -> np.ndarray:
    """Weights of the hashed features from the clear ones of each text; the last
    weight is the bias."""
    n, m = len(toxic), len(unlabelled)
    weights = np.zeros(SPACE + 1)
    if not n or not m:
        weights[-1] = -np.inf
        return weights
    rows = np.repeat(np.arange(n + m), [len(x) for x in (*toxic, *unlabelled)])
    used, columns = np.unique(np.concatenate([*toxic, *unlabelled]).astype(np.int64), return_inverse=True)
    w, bias = np.zeros(len(used)), 0.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        _, slope = risk(bias + np.bincount(rows, w[columns], n + m), n, prior)
        gradient = np.append(np.bincount(columns, slope[rows], len(used)) + 1e-4 * w, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[used], weights[-1] = w, bias
    return weights


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from the texts and labels that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0]
    toxic_ids = about(known.where("toxic = 1"), TOXIC, "doc_id").select("doc_id")

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    own = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    toxic = own.join(F.broadcast(toxic_ids), "doc_id", "left_semi")
    parts = [x.select(F.lit(t).alias("toxic"), hashed("text").alias("features")) for t, x in ((True, toxic), (False, about(own, UNLABELLED, "doc_id")))]
    texts = checkpointed(parts[0].unionByName(parts[1]))
    clear = np.zeros(SPACE, bool)
    clear[clear_features(texts).toPandas()["feature"].to_numpy(np.int64)] = True

    @F.pandas_udf("array<int>")
    def clear_ones(found: pd.Series) -> pd.Series:
        return found.map(lambda x: x[clear[x]])

    found = texts.select("toxic", clear_ones("features").alias("f")).toPandas()
    return train(*(found["f"][found["toxic"] == t].to_list() for t in (True, False)), prior or 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``."""
    weights = learn(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        z = np.array([weights[-1] + weights[features(t)].sum() for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -700, 700))))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
