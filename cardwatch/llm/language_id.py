"""Language identification with averaged subword embeddings and a linear softmax.

A text's letters are cut into words and the words into subwords of two to five characters, word boundaries included.  Each
subword is hashed to a row of an embedding table; the rows of a text are averaged and a linear softmax gives the languages'
probabilities.  Both layers are trained by stochastic gradient descent in numpy on a bounded sample of labelled documents.
A temperature, fitted on a part of the sample that the training did not see, makes the score the chance of being right.  A
document is rejected when its score is hardly above that of a blind guess, at most REJECT_RATIO times one in the number of
languages: its subwords speak for none of them, as in a script never seen.  Texts that mix known languages are kept.

Defined results: a null text, an empty one or one without letters gives the language "und" with score 0 and is rejected.
Rows without a language are never learned from.  Without any labelled row every text is "und".  Repeated rows count as
often as they occur.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
DIMENSIONS = 16
SUBWORD_SIZES = range(2, 6)
SAMPLE_PER_LANGUAGE = 600
EPOCHS = 4
LEARNING_RATE = 0.5
REJECT_RATIO = 1.2
BLOCK = 1 << 18
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """A table over all code points, made once in each process."""
    if not _letters:
        category = unicodedata.category
        _letters.append(np.fromiter((category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket is hit by the text's subwords; None without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.int32)
    letter = _is_letter()[points]
    if not letter.any():
        return None
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    words = np.concatenate(([0], (points * letter)[kept], [0])).astype(np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(words) - 1, BLOCK):
        counts += np.bincount(_buckets(words[at:at + BLOCK + SUBWORD_SIZES[-1] - 1]), minlength=len(counts))
    return counts


def _buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of the subwords that begin in the first BLOCK places of words, in which 0 parts the words."""
    mixed = words * np.uint32(0x9E3779B1)
    hashed, inside, found = mixed[:BLOCK], words != 0, []
    starts = np.arange(len(hashed))
    for size in SUBWORD_SIZES:
        starts = starts[:np.searchsorted(starts, len(words) - size + 1)]
        if size > 2:
            starts = starts[inside[starts + (size - 2)]]
        hashed = hashed[:len(words) - size + 1] * np.uint32(0x01000193) ^ mixed[size - 1:size - 1 + len(hashed)]
        found.append(hashed[starts])
    return (np.concatenate(found) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """For each bucket and language what a subword adds to the language's logit, before averaging."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = subword_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        chances = _softmax(counts.astype(np.float32) @ self.weights / counts.sum())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> LanguageModel:
    """Train on (language, buckets, counts) of each text; every fifth text is kept for the temperature."""
    languages = tuple(sorted({s[0] for s in samples}))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32))
    rng = np.random.default_rng(seed)
    samples = [samples[i] for i in rng.permutation(len(samples))]
    target = np.array([languages.index(s[0]) for s in samples])
    share = [(s[2] / s[2].sum()).astype(np.float32) for s in samples]
    learned = [i for i in range(len(samples)) if i % 5 or len(samples) < 50]
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, len(languages)), np.float32)
    steps, step = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(learned):
            rate = LEARNING_RATE * (1 - step / steps)
            buckets = samples[i][1]
            mean = share[i] @ table[buckets]
            error = _softmax(mean @ out)
            error[target[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            table[buckets] -= (rate * len(buckets) ** 0.5) * share[i][:, None] * back
            step += 1
    weights = table @ out
    held = [i for i in range(len(samples)) if i not in set(learned)] or learned
    logits = np.stack([share[i] @ weights[samples[i][1]] for i in held])
    loss = {t: -np.log(_softmax(logits * t)[np.arange(len(held)), target[held]] + 1e-9).mean()
            for t in np.geomspace(0.25, 16, 25)}
    return LanguageModel(languages, (weights * min(loss, key=loss.get)).astype(np.float32))


def _featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for lang, text in zip(batch["lang"], batch["text"]):
            counts = subword_counts(text)
            if counts is not None:
                buckets = np.flatnonzero(counts)
                rows.append((lang, buckets.astype(np.int32).tobytes(), counts[buckets].astype(np.float32).tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "counts"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Learn from a random sample of the rows (text, lang) of about per_language rows a language.

    The driver gets the subword counts of that many texts, at most 256 kB each.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return fit([])
    fraction = F.lit(0.0)
    for lang, n in sizes.items():
        fraction = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(fraction)
    sample = rows.where(F.rand(seed) < fraction).mapInPandas(_featurize, "lang string, buckets binary, counts binary")
    got = sorted((r["lang"], bytes(r["buckets"]), bytes(r["counts"])) for r in sample.collect())
    return fit([(lang, np.frombuffer(b, np.int32), np.frombuffer(c, np.float32)) for lang, b, c in got], seed)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to (lang, score, accepted)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(accepted=found["score"] * len(shared.value.languages) > REJECT_RATIO)

    return predict


def held_out() -> Column:
    """A fifth of the documents, by their id, that are never learned from; so are those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text by a model of the other four fifths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    predict = predictor(spark, train(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        (~F.col("found.accepted")).alias("rejected"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is recognised, with all their columns; without any labelled row, all of them."""
    model = train(docs.where(~held_out()))
    return docs.where(predictor(spark, model)("text")["accepted"]) if model.languages else docs
