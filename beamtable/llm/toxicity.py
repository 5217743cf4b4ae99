"""Toxicity scores from a logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are the words of a text, pairs of neighbours and pairs with one word between them, each
hashed to one of ``2**BITS`` weights.  Training keeps a learning rate per weight, and its L1 term
leaves most weights at zero, so the model that goes to every task is small whatever the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
#: Labelled texts used for training at most; of a larger set, those with the smallest hashed ids.
TRAIN_ROWS = 16_000
#: Passes over the training texts.
EPOCHS = 2
ALPHA, BETA, L2 = 1.0, 1.0, 0.1
#: The L1 term per square root of training texts: chance sums of gradients grow as that root does.
L1 = 0.07
#: The intercept of a model that has seen no labelled text.
UNTRAINED = -1.0

# Letters are lowered and other ASCII characters than letters and digits separate words.
_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Indexes of the weights that a text's words and word pairs use, repeats included."""
    tokens = text.translate(_LOWER).split()
    h = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens)) + np.uint64(1)
    first, second, skip = h * _MIX[0], h * _MIX[1], h * _MIX[2]
    mixed = np.concatenate([first, first[:-1] ^ (second[1:] + _MIX[2]), first[:-2] ^ (skip[2:] + _MIX[1])])
    mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX[1]) >> np.uint64(64 - BITS)


def train_ftrl(texts: Iterable[bytes], labels: Sequence[int], seed: int = 0) -> np.ndarray:
    """Weights of a logistic regression after ``EPOCHS`` passes; the last one is the intercept."""
    bias = 1 << BITS
    rows = [np.append(np.unique(hashed_ngrams(t)), bias).astype(np.int64) for t in texts]
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    threshold = np.full(bias + 1, L1 * np.sqrt(len(rows)))
    threshold[bias] = 0.0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        beyond = np.maximum(np.abs(z[i]) - threshold[i], 0.0)
        return -np.sign(z[i]) * beyond / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            step = (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA
            z[i] += error - step * w
            n[i] += error * error
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> pd.DataFrame:
    """Fit a model on the texts of ``docs`` that ``labels`` (``key``, ``toxic`` 0 or 1) marks.

    At most ``TRAIN_ROWS`` labels are used, so their ids can go to every task and the texts they
    pick fit one learner.  Returns the weights that aren't zero, as ``feature`` and ``weight``; the
    feature ``2**BITS`` is the intercept.  Labels that are NULL are left out.
    """
    picked = (
        labels.where(F.col("toxic").isNotNull()).select(F.col(key).alias("__key"), F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("__key"), "__key").limit(TRAIN_ROWS)
    )
    sample = docs.select(F.col(key).alias("__id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(picked), F.col("__id") == F.col("__key")
    )

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("__id", kind="stable")
        w = train_ftrl(frame["text"], frame["label"].to_numpy())
        used = np.flatnonzero(w)
        return pd.DataFrame({"feature": used, "weight": w[used]})

    model = sample.select("__id", "text", "label").groupBy().applyInPandas(learn, "feature long, weight double")
    model = model.toPandas()
    return model if len(model) else pd.DataFrame({"feature": [1 << BITS], "weight": [UNTRAINED]})


def toxicity(text: Column, model: pd.DataFrame) -> Column:
    """The probability, 0 to 1, that ``text`` is toxic under a model from :func:`train`.

    NULL and empty texts get the model's intercept alone.
    """
    feature, weight = model["feature"].to_numpy(), model["weight"].to_numpy()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros((1 << BITS) + 1)
        dense[feature] = weight
        used = dense != 0

        def one(value: bytes) -> float:
            i = hashed_ngrams(value)
            return dense[np.unique(i[used[i]])].sum() + dense[-1]

        for texts in batches:
            margin = np.fromiter(map(one, texts), np.float64, len(texts))
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))

    return score(F.coalesce(text, F.lit("")).cast("binary"))
