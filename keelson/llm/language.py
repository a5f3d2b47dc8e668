"""Language identification from subword embeddings.

A text is the average of the embeddings of its subwords (2 to 4 bytes inside a
word, hashed to a fixed number of buckets); a linear softmax on top names the
language.  Both are trained together by stochastic gradient descent.  The
confidence is calibrated on documents the descent has not seen, and a text whose
confidence is too low to be trusted is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.texts import LETTERS, folded, remainder, runs

BUCKETS = 1 << 13
WIDTH = 16
SAMPLE_PER_LANGUAGE = 1000
FOLDS = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, the score of each subword for each language, its offset, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    offset: np.ndarray
    sharpness: float
    accept: float

    def chances(self, subwords: np.ndarray) -> np.ndarray:
        return softmax(self.sharpness * (subwords @ self.scores + self.offset))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def subword_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, the share of every subword bucket; all 0 where a row has no letters."""
    rows = len(offsets) - 1
    padded = np.full(len(data) + 2 * rows + 3, 32, np.uint32)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    place = np.arange(len(data)) + 2 * row + 1
    padded[place] = np.where(LETTERS[data], folded(data), 32)
    owner = np.repeat(np.arange(rows), np.diff(offsets) + 2) * BUCKETS
    counts = np.zeros(rows * BUCKETS)
    gram, inside = padded[:-3], np.ones(len(padded) - 3, bool)
    for size in (2, 3, 4):
        gram = (gram << 8) | padded[size - 1:len(padded) - 4 + size]
        # A space may stand at either end of a subword, not within it.
        if size > 2:
            inside = inside & (padded[size - 2:len(padded) - 5 + size] != 32)
        keep = inside & ((padded[:-3] != 32) | (padded[1:-2] != 32))
        bucket = (gram[keep] * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(19)
        counts += np.bincount(owner[keep] + bucket, minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def all_shares(texts: list[str]) -> np.ndarray:
    parts = [subword_shares(d, o).astype(np.float32) for _, d, o in runs(pa.array(texts, pa.string()), rows=256)]
    return np.concatenate(parts) if parts else np.zeros((0, BUCKETS), np.float32)


def fit(texts: list[str], languages: list[str], epochs: int = 30, seed: int = 5) -> LanguageModel:
    """Train on labelled texts, each also seen as a short excerpt so that short texts are judged well."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.1)
    rng = np.random.default_rng(seed)
    excerpts = []
    for text in texts:
        words = text.split()
        at, size = int(rng.integers(0, len(words) + 1)), int(rng.integers(2, 13))
        excerpts.append(" ".join(words[max(0, at - size):at] or words[:size]))
    x = np.concatenate([all_shares(texts), all_shares(excerpts)])
    y = np.tile(np.searchsorted(names, languages), 2)
    known = x.any(1)
    x, y = x[known], y[known]
    order = rng.permutation(len(y))
    kept_back = order[:len(order) // 6]
    order = order[len(order) // 6:]
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    top = rng.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32)
    offset = np.zeros(len(names), np.float32)
    truth = np.eye(len(names), dtype=np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(rng.permutation(order), max(1, len(order) // 64)):
            mean = x[batch] @ embed
            error = (softmax(mean @ top + offset) - truth[y[batch]]) / max(1, len(batch))
            back = error @ top.T
            top -= rate * 2 * mean.T @ error
            offset -= rate * 0.1 * error.sum(0)
            embed -= rate * 200 * (x[batch].T @ back)
    model = LanguageModel(names, embed @ top, offset, 1.0, 0.0)
    if len(kept_back) and len(names) > 1:
        seen = truth[y[kept_back]].astype(bool)
        loss = {}
        for sharpness in np.geomspace(0.1, 10, 25):
            model.sharpness = float(sharpness)
            loss[model.sharpness] = -np.log(model.chances(x[kept_back])[seen] + 1e-9).mean()
        model.sharpness = min(loss, key=loss.get)
        chance = model.chances(x[kept_back])
        wrong = chance.argmax(1) != y[kept_back]
        order = np.argsort(-chance.max(1))
        # The longest run of most confident answers of which at most 1 in 100 is wrong.
        good = np.flatnonzero(np.cumsum(wrong[order]) <= 0.01 * np.arange(1, len(order) + 1))
        model.accept = float(chance.max(1)[order][good[-1]]) if len(good) else 1.0
        if len(good) == len(order):
            model.accept = 1.5 / len(names)
    return model


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, chosen by id, outside the held-out fold."""
    known = docs.select("doc_id", "text", "lang").where(
        (remainder(F.col("doc_id"), FOLDS) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["lang"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, language, confidence, accepted) of every row.

    ``language`` is the likeliest one; ``accepted`` says whether its confidence is
    high enough to rely on.  A null text or one without any letter is ``und`` with
    confidence 0 and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, object)
        for batch in batches:
            chance = np.concatenate([model.chances(subword_shares(d, o)) for _, d, o in runs(batch.column(1), rows=256)]
                                    or [np.zeros((0, len(names)))])
            best = chance.max(1)
            spoken = np.asarray(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(spoken, names[chance.argmax(1)], UNKNOWN), pa.string()),
                 pa.array(np.where(spoken, best, 0.0)), pa.array(spoken & (best >= model.accept))],
                names=["doc_id", "language", "confidence", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken"))
            .mapInArrow(identify_batches, f"doc_id {kind}, language string, confidence double, accepted boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify(docs, train(docs)).select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), FOLDS) == 1, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "accepted")
