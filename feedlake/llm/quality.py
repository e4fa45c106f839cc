"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import first_by_hash, is_held_out
from feedlake.sources.tables import read_table

#: Kinds of bytes that a line's features count; bytes above 127 count as letters.
LETTER, CAPITAL, DIGIT, SPACE, STOP, SIGN, PAIRED = range(7)
_KIND = np.full(256, SIGN, dtype=np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = LETTER
_KIND[65:91] = CAPITAL
_KIND[48:58] = DIGIT
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = STOP


@dataclass
class Lines:
    """Features of all lines of some documents, one line after the other."""

    features: np.ndarray
    bytes: np.ndarray
    first: np.ndarray  # number of each document's first line, then the number of lines


def line_features(texts: list[str | None]) -> Lines:
    """Shares of the byte kinds, of signs that repeat the byte before them, of words
    that repeat the word before them and of different words, mean word length and
    length of every line, each also for the line before and after."""
    coded = [(t or "").encode("utf-8", "replace") for t in texts]
    counts = np.array([c.count(b"\n") + 1 for c in coded], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    raw = np.frombuffer(b"\n".join(coded) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    kinds = _KIND[raw]
    shares = np.empty((len(size), 11))
    for kind in range(PAIRED):
        before = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        shares[:, kind] = before[ends] - before[starts]
    paired = np.concatenate([[False], (raw[1:] == raw[:-1]) & (kinds[1:] == SIGN)])
    before = np.concatenate([[0], np.cumsum(paired, dtype=np.int64)])
    shares[:, PAIRED] = before[ends] - before[starts]
    shares[:, 7] = np.minimum(size / (shares[:, SPACE] + 1), 40) / 10 * np.maximum(size, 1)
    shares[:, 8] = np.log1p(size) / 5 * np.maximum(size, 1)
    words = [line.split() for text in coded for line in text.split(b"\n")]
    many = np.array([max(len(w), 1) for w in words])
    shares[:, 9] = np.array([sum(map(eq, w, w[1:])) for w in words]) / many * np.maximum(size, 1)
    shares[:, 10] = np.array([len(set(w)) for w in words]) / many * np.maximum(size, 1)
    shares /= np.maximum(size, 1)[:, None]
    shares[:, [SIGN, PAIRED]] = np.sqrt(shares[:, [SIGN, PAIRED]])
    last = np.zeros(len(size), dtype=bool)
    last[first[1:] - 1] = True
    above, below = np.zeros_like(shares), np.zeros_like(shares)
    above[1:], below[:-1] = shares[:-1], shares[1:]
    above[first[:-1]] = 0
    below[last] = 0
    edge = np.stack([np.ones(len(size)), np.isin(np.arange(len(size)), first[:-1]), last], axis=1)
    return Lines(np.concatenate([shares, above, below, edge], axis=1), size, first)


def _message(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Log odds that a neighbour with ``odds`` passes over ``links[from, to]``."""
    return np.logaddexp(links[0, 1], links[1, 1] + odds) - np.logaddexp(links[0, 0], links[1, 0] + odds)


def chain_odds(own: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds that reach each line from its neighbours (own
    odds not included), for many documents at once."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    starts, sorted_count = first[:-1][order], count[order]
    forward, backward = np.zeros(len(own)), np.zeros(len(own))
    live = np.searchsorted(-sorted_count, -np.arange(1, int(count.max(initial=0)) + 1), side="right")
    for t in range(1, len(live)):
        at = starts[:live[t]] + t
        forward[at] = _message(own[at - 1] + forward[at - 1], links)
    ends = starts + sorted_count - 1
    for t in range(1, len(live)):
        at = ends[:live[t]] - t
        backward[at] = _message(own[at + 1] + backward[at + 1], links.T)
    return forward, backward


@dataclass
class QualityModel:
    """Weights of the line features, scores of neighbouring labels
    (``links[bad or good, bad or good]``), and the curve from the share of good
    text to the probability of a good document."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, lines: Lines) -> np.ndarray:
        """Mean probability that a document's lines are good, by their length."""
        own = lines.features @ self.weights
        forward, backward = chain_odds(own, lines.first, self.links)
        good = 1 / (1 + np.exp(-np.clip(own + forward + backward, -50, 50)))
        weight = lines.bytes + 1.0
        return np.add.reduceat(good * weight, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * _logit(self.good_share(line_features(texts))) + self.shift, -50, 50)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return at


def fit(texts: list[str], good: np.ndarray, steps: int = 150) -> QualityModel:
    """Train by the likelihood of the line labels; only documents are labelled, so
    all lines of a document take its label.  The curve is fitted afterwards to the
    documents' labels."""
    if not len(texts):
        return QualityModel(np.zeros(36), np.zeros((2, 2)))
    lines = line_features(texts)
    labels = np.repeat(good.astype(float), np.diff(lines.first))
    weight = 1 / np.repeat(np.diff(lines.first), np.diff(lines.first)) / len(texts)
    follows = np.setdiff1d(np.arange(len(labels)), lines.first[:-1])

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, links = at[:-4], at[-4:].reshape(2, 2)
        own = lines.features @ weights
        forward, backward = chain_odds(own, lines.first, links)
        p = 1 / (1 + np.exp(-np.clip(own + forward + backward, -50, 50)))
        nodes = lines.features.T @ ((p - labels) * weight)
        before, after = (own + forward)[follows - 1], (own + backward)[follows]
        joint = np.stack([np.full(len(follows), links[0, 0]), links[0, 1] + after, links[1, 0] + before,
                          links[1, 1] + before + after])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        expected = joint @ weight[follows]
        seen = np.array([((1 - labels[follows]) * weight[follows]).sum(), 0, 0, (labels[follows] * weight[follows]).sum()])
        return np.concatenate([nodes, expected - seen]) + 1e-4 * at

    at = _adam(gradient, np.zeros(lines.features.shape[1] + 4), steps, rate=0.1)
    model = QualityModel(at[:-4], at[-4:].reshape(2, 2))
    share = _logit(model.good_share(lines))

    def curve(at: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(at[0] * share + at[1], -50, 50)))
        return np.array([((p - good) * share).mean() + 1e-3 * at[0], (p - good).mean()])

    model.slope, model.shift = map(float, _adam(curve, np.array([1.0, 0.0]), 500, rate=0.05))
    return model


def train(docs: DataFrame, labels: DataFrame, most_per_label: int = 3000, most_chars: int = 20_000) -> QualityModel:
    """A model of the labelled documents that are not held out.

    It learns from a bounded sample: for either label ``most_per_label`` whole texts
    of up to ``most_chars`` characters, picked by a hash of their id."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
             .where("quality = _other").drop("_other"))
    short = docs.where(F.length("text") <= most_chars).select("doc_id", "text")
    there = known.join(short.select("doc_id"), "doc_id", "left_semi").withColumn("h", F.xxhash64("doc_id")).checkpoint()
    counts = {r["quality"]: r["count"] for r in there.groupBy("quality").count().collect()}
    picked = first_by_hash(there, "quality", counts, most_per_label)
    rows = (short.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
            .select("text", "quality").toPandas())
    return fit(rows["text"].tolist(), rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (probability of a good document) and ``predicted``
    (1 from ``threshold`` on, else 0), from the whole text and nothing else.

    Null and empty texts are scored as one empty line.  Columns of these names that
    ``docs`` has are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def parts(texts: list[str | None]) -> Iterator[list[str | None]]:
        """Texts of a few megabytes together, so that features of a batch stay small."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text or "")
            if size > 2_000_000:
                yield part
                part, size = [], 0
        yield part

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(p) for p in parts(texts.tolist())]))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return (docs.select(*kept, score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs.select("doc_id", "text"), train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
