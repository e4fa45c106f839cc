"""Language identification by averaged hashed subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.common import first_by_hash, is_held_out
from feedlake.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"


#: Bytes of lower-cased text: letters (all bytes above 127 count as such) stay, others end a word.
_WORDS = np.full(256, 32, dtype=np.uint32)
_WORDS[97:123] = np.arange(97, 123)
_WORDS[128:] = np.arange(128, 256)
PART = 1 << 20


def subwords(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all runs of three and four bytes within the words of a text;
    the blank at either end of a word belongs to it.  Long texts come in parts."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(raw), PART):
        x = _WORDS[raw[at:at + PART + 3]]
        if len(x) < 3:
            return
        three = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16))
        inside = x[1:-1] != 32
        four = three[:-1] | x[3:] << np.uint32(24)
        longer = inside[:-1] & inside[1:]
        if at + PART < len(raw):
            three, inside = three[:PART], inside[:PART]
        yield np.concatenate([three[inside], four[longer]]) * np.uint32(2654435761) >> np.uint32(32 - 16)


@dataclass
class LanguageModel:
    """``table`` holds, per bucket, its embedding's share in each language's score:
    the classifier is linear in the mean embedding, so both are one product."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def mean(self, text: str | None) -> np.ndarray | None:
        """Mean subword scores of a whole text; None if it has no letter."""
        if not text or not any(map(str.isalpha, text)):
            return None
        total, count = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += self.table[found].sum(axis=0)
            count += len(found)
        return total / max(count, 1)

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        scores = (means + self.bias) * self.sharpness
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)


def _examples(texts: list[str], labels: np.ndarray, seed: int) -> tuple[list[tuple], np.ndarray]:
    """Buckets and their shares for each whole text, and for word runs of several
    lengths from it, so that the model also learns from short texts."""
    rng = np.random.default_rng(seed)
    bags, kinds = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        cuts = [text]
        for n in (1, 4, 16):
            at = int(rng.integers(0, max(1, len(words) - n)))
            cuts.append(" ".join(words[at:at + n]))
        for cut in cuts:
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *subwords(cut)]), return_counts=True)
            if len(found):
                bags.append((found, (counts / counts.sum()).astype(np.float32)))
                kinds.append(label)
    return bags, np.array(kinds, dtype=int)


def fit(texts: list[str], langs: list[str], width: int = 16, passes: int = 3, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent; one text in five
    is kept back to calibrate.  Calibration picks the sharpness that gives the kept
    texts the largest likelihood, then the score under which only one right answer
    in a thousand lies: lower ones count as rejected."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    labels = np.array([languages.index(x) for x in langs])
    held = np.arange(len(texts)) % 5 == 4
    bags, kinds = _examples([t for t, h in zip(texts, held) if not h], labels[~held], seed)
    rng = np.random.default_rng(seed)
    vectors = (rng.random((BUCKETS, width), dtype=np.float32) - 0.5) / width
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = passes * len(bags), 0
    for _ in range(passes):
        for i in rng.permutation(len(bags)):
            pace = np.float32(rate * (1 - step / steps))
            step += 1
            found, shares = bags[i]
            mean = shares @ vectors[found]
            scores = mean @ weights + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[kinds[i]] -= 1
            back = weights @ wrong
            weights -= pace * np.outer(mean, wrong)
            bias -= np.float32(0.1) * pace * wrong
            vectors[found] -= np.outer(shares, pace * back)
    model = LanguageModel(languages, vectors @ weights, bias.astype(np.float64))
    bags, kinds = _examples([t for t, h in zip(texts, held) if h], labels[held], seed + 1)
    if bags:
        means = np.stack([shares @ model.table[found] for found, shares in bags])
        likelihood = {}
        for model.sharpness in np.geomspace(0.1, 10, 41).tolist():
            chances = model.probabilities(means)[np.arange(len(kinds)), kinds]
            likelihood[model.sharpness] = np.log(chances + 1e-12).mean()
        model.sharpness = max(likelihood, key=likelihood.get)
        chances = model.probabilities(means)
        right = chances.max(axis=1)[chances.argmax(axis=1) == kinds]
        model.least_score = float(np.quantile(right, 0.001)) if len(right) else 0.0
    return model


def train(docs: DataFrame, most_per_language: int = 1500, most_texts: int = 300_000,
          most_chars: int = 20_000) -> LanguageModel:
    """A model of the labelled documents that are not held out.

    It learns every language, each from a bounded sample of whole texts, picked by a hash
    of id and text among those of up to ``most_chars`` characters: ``most_per_language``, or
    fewer where there are so many languages that all together would exceed ``most_texts``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    short = known.where(F.length("text") <= most_chars).select("lang", "text", F.xxhash64("doc_id", "text").alias("h"))
    counts = {r["lang"]: r["count"] for r in short.groupBy("lang").count().collect()}
    each = max(1, min(most_per_language, most_texts // max(1, len(counts))))
    picked = (first_by_hash(short.select("lang", "h"), "lang", counts, each)
              .groupBy("lang").agg(F.max("h").alias("last")))
    last = [F.lit(x) for r in picked.collect() for x in (r["lang"], r["last"])]
    wanted = F.col("h") <= F.try_element_at(F.create_map(*last), F.col("lang")) if last else F.lit(False)
    rows = short.where(wanted).dropDuplicates(["h"]).orderBy("h").select("lang", "text").toPandas()
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    The language of a whole text, the model's calibrated probability for it, and
    whether that is too low to be believed.  Null texts and texts without a letter
    are ``und`` with score 0, and rejected; so is everything if nothing was learned.
    Columns of these names that ``docs`` has are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def label(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if known.languages:
            means = [known.mean(t) for t in texts]
            there = np.array([m is not None for m in means], dtype=bool)
            if there.any():
                chances = known.probabilities(np.stack([m for m in means if m is not None]))
                names[there] = np.array(known.languages, dtype=object)[chances.argmax(axis=1)]
                scores[there] = chances.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": scores,
                             "rejected": (names == UNKNOWN) | (scores < known.least_score)})

    new = ["lang_pred", "score", "rejected"]
    kept = [c for c in docs.columns if c not in new]
    return docs.select(*kept, label("text").alias("_label")).select(*kept, *(f"_label.{c}" for c in new))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
