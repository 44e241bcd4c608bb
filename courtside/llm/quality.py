"""Quality classifier: a factorisation machine over words, structure and length.

Every pair of features interacts through the product of two short vectors.
The sum over all pairs is taken in time linear in the features, as half of
the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import first_by_hash, give_back

#: Buckets that words hash to.
WORDS = 1 << 14
_KINDS = [string.ascii_uppercase, string.ascii_lowercase, string.digits, ".,;:'\"()-?", "!", "#$%&*+/<=>@[]^_`{|}~\\", " ", "\n"]
_DELETE = [k.encode() for k in _KINDS]
#: Structure features: shares of the kinds of characters and other bytes; distinct and doubled words, word length, lines; text length; constant.
STATS = len(_KINDS) + 7
SIZE = WORDS + STATS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a whole text's features."""
    data = (text or "").encode("utf-8", "surrogatepass")
    listed = data.lower().split()
    words, n, total = Counter(listed), max(len(data), 1), max(len(listed), 1)
    shares = [(len(data) - len(data.translate(None, k))) / n for k in _DELETE]
    stats = [*shares, 1 - sum(shares) if data else 0.0, len(words) / total,
             sum(map(operator.eq, listed, listed[1:])) / total, min(n / total / 20, 2.0), min((data.count(b"\n") + 1) / total * 10, 2.0), np.log1p(len(data)) / 12, 1.0]
    buckets, place = np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS, return_inverse=True)
    counts = np.bincount(place, np.log1p(np.fromiter(words.values(), np.float64, len(words))), len(buckets))
    norm = np.sqrt((counts ** 2).sum()) or 1.0
    return np.concatenate((buckets, np.arange(WORDS, SIZE))), np.concatenate((counts / norm, stats))


@dataclass
class FactorisationMachine:
    """Linear weights and pair factors; :meth:`scores` gives the probability of label 1."""

    weights: np.ndarray
    factors: np.ndarray

    def _raw(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = self.factors[index] * value[:, None]
        summed = np.add.reduceat(parts, starts, axis=0)
        pairs = 0.5 * (summed ** 2 - np.add.reduceat(parts ** 2, starts, axis=0)).sum(axis=1)
        return np.add.reduceat(self.weights[index] * value, starts) + pairs, summed

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0, *(len(i) for i, _ in rows[:-1])])
        raw, _ = self._raw(np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]), starts)
        return 1 / (1 + np.exp(-np.clip(raw, -35, 35)))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, rank: int = 8,
            epochs: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Adagrad on the weighted logistic loss; the same rows in the same order give the same model."""
        draw = np.random.default_rng(seed)
        model = cls(np.zeros(SIZE), draw.normal(0, 0.01, (SIZE, rank)))
        seen_w, seen_f = np.full(SIZE, 1e-6), np.full((SIZE, rank), 1e-6)
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), batch):
                picked = order[at:at + batch]
                index, value = (np.concatenate([rows[r][k] for r in picked]) for k in (0, 1))
                lengths = [len(rows[r][0]) for r in picked]
                raw, summed = model._raw(index, value, np.cumsum([0, *lengths[:-1]]))
                error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -35, 35))) - labels[picked]) * weights[picked] / len(picked), lengths)
                used, place = np.unique(index, return_inverse=True)
                step_w, step_f = np.zeros(len(used)), np.zeros((len(used), rank))
                np.add.at(step_w, place, error * value)
                own = model.factors[index] * value[:, None]
                np.add.at(step_f, place, (error * value)[:, None] * (np.repeat(summed, lengths, axis=0) - own))
                step_w += decay * model.weights[used]
                step_f += decay * model.factors[used]
                seen_w[used] += step_w ** 2
                seen_f[used] += step_f ** 2
                model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
                model.factors[used] -= rate * step_f / np.sqrt(seen_f[used])
        return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2500, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> FactorisationMachine | None:
    """A model from up to ``per_label`` labelled documents of each label, or None without any.

    The documents are those with the smallest hash of their id. Their
    weights restore the shares the labels have in ``labels``, so that scores
    stay probabilities. Null labels teach nothing; a null text is empty.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
        F.xxhash64(F.col(id_col).cast("string")).alias("place"))
    picked = first_by_hash(known, "label", "place", per_label).select("id", "label", "place")
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"), pa.array([i.astype("<i4").tobytes() for i, _ in rows], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary())], ["place", "label", "index", "value"])

    found = sample.mapInArrow(featured, "place long, label int, index binary, value binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["place", "index"]).reset_index(drop=True)
    rows = [(np.frombuffer(i, "<i4").astype(np.int64), np.frombuffer(v, "<f4").astype(np.float64)) for i, v in zip(found["index"], found["value"])]
    weight = found["label"].map({k: n / (found["label"] == k).sum() for k, n in shares.items() if (found["label"] == k).any()})
    return FactorisationMachine.fit(rows, found["label"].to_numpy(float), (weight / weight.mean()).to_numpy(float))


def quality_score(text: Column, model: FactorisationMachine | None) -> Column:
    """Probability that a whole text is good; null counts as empty. Without a model every score is 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = [model.scores([features(t) for t in texts[a:a + 256]]) for a in range(0, len(texts), 256)]
        give_back()
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(text)
