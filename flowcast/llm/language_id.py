"""Language identification from averaged embeddings of hashed character sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: Lengths of the hashed byte sequences; the texts are lower-cased UTF-8.
SUBWORD_BYTES = (1, 2, 3, 4)
DIMENSIONS = 16
BYTES_AT_ONCE = 1 << 20


def subwords(text: str) -> np.ndarray:
    """Share of each hash bucket among the text's byte sequences, as float32 of length ``BUCKETS``.

    A space is put at both ends, so that sequences at word ends look alike everywhere.
    """
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + max(SUBWORD_BYTES) - 1]
        code = np.zeros(len(part), np.uint32)
        for n in range(1, max(SUBWORD_BYTES) + 1):
            m = min(BYTES_AT_ONCE, len(part) - n + 1)
            if m <= 0:
                break
            code = (code[:m] + part[n - 1 : n - 1 + m] + np.uint32(n)) * np.uint32(2654435761)
            code ^= code >> np.uint32(15)
            if n in SUBWORD_BYTES:
                counts += np.bincount(code >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps bucket shares to one logit per label (embeddings times output layer)."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of the labels, one row per text."""
        return _softmax((shares @ self.weights + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(
    shares: np.ndarray, labels: list[str], epochs: int = 30, rate: float = 0.5, least_score: float = 0.5, seed: int = 7
) -> LanguageModel:
    """Trains the embeddings and the softmax layer by stochastic gradient descent.

    Every fifth row is set aside to find a temperature that makes scores match how often they
    are right.  So a prediction below ``least_score``, one half by default, is more likely wrong
    than right, whatever rows the model was fitted to.
    """
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    held = np.arange(len(target)) % 5 == 4
    rows = np.flatnonzero(~held)
    scale = np.float32(1 / max(float(np.sqrt((shares[rows] ** 2).sum(axis=1).mean())), 1e-9))
    embeddings = rng.normal(0, 0.1, (shares.shape[1], DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            x = shares[batch] * scale
            hidden = x @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embeddings -= step * (x.T @ back)
    weights = embeddings @ output * scale
    check = np.flatnonzero(held) if held.any() else rows
    logits = shares[check] @ weights + bias
    right = np.arange(len(check)), target[check]
    temperature = min(np.geomspace(0.05, 5, 40), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-9).mean())
    return LanguageModel(names, weights, bias, float(temperature), least_score)


def _with_letter(text: Column) -> Column:
    return text.isNotNull() & text.rlike(r"\p{L}")


def train(labelled: DataFrame, sample_rows: int = 4000, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fits a model on at most ``sample_rows`` rows with a letter and a label, spread over the labels.

    Rare labels are taken whole, frequent ones are thinned by a hash of the text, so the sample doesn't depend on
    the layout of the files.  Only bucket shares of the sampled texts come to the driver, 8 kB each whatever their
    length.  Without such a row the model knows no language and every text stays undetermined.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).where(
        F.col("label").isNotNull() & _with_letter(F.col("text"))
    )
    counts = rows.groupBy("label").count()
    labels = counts.count()

    @pandas_udf("binary")
    def shares_of(texts: pd.Series) -> pd.Series:
        return pd.Series([subwords(t).astype(np.float16).tobytes() for t in texts])

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = (
        rows.join(counts, "label")
        .where(draw * F.col("count") * labels < sample_rows)
        .select("label", "text", F.xxhash64("text", "label").alias("mark"))
        .dropDuplicates(["mark"])
        .orderBy("mark")
        .limit(sample_rows + sample_rows // 4)
        .select("label", shares_of("text").alias("shares"))
        .collect()
    )
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    sample.sort(key=lambda r: (bytes(r["shares"]), r["label"]))
    order = np.random.default_rng(0).permutation(len(sample))
    shares = np.stack([np.frombuffer(sample[i]["shares"], np.float16) for i in order]).astype(np.float32)
    return fit(shares, [sample[i]["label"] for i in order])


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, rejected>`` of each whole text.

    ``score`` is the calibrated probability of ``lang``.  Texts that are null or have no
    letter are ``und`` with score 0.  ``rejected`` marks these, and predictions below the
    model's least score.
    """

    if not model.labels:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.scores(subwords(t or "")[None, :])[0] for t in texts]
        return pd.DataFrame(
            {"lang": [model.labels[int(s.argmax())] for s in found], "score": [float(s.max()) for s in found]},
            columns=["lang", "score"],
        ).astype({"lang": "object", "score": "float64"})

    found = predict(F.coalesce(text, F.lit("")))
    known = _with_letter(text)
    return F.struct(
        F.when(known, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
        (~known | (found["score"] < model.least_score)).alias("rejected"),
    )
