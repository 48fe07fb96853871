"""Language identification from hashed subwords.

Every run of three and of four bytes is a subword with a small vector, chosen by its hash. A
text is the mean of its subwords' vectors, and a linear softmax gives each language a
probability. Vectors and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled documents. Part of the sample is kept back to calibrate: it sets
the temperature of the softmax, and the score under which a prediction counts as rejected.

A text that is null or has no letter gets ``und`` with score 0. Without any labelled
document every text does. Repeated rows get the same language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferry.llm.batches import portions
from ferry.llm.samples import labelled_texts

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZE = 16
EPOCHS = 4
RATE = 2.0
#: Labelled documents that the model is trained on, at most: of each language, and in all.
PER_LANGUAGE = 800
SAMPLE = 8_000
#: Every so manieth document of the sample serves to calibrate.
KEPT_BACK = 5
#: Accepted predictions are to be right this often.
ACCEPTED_RIGHT = 0.99
PART = 1 << 18
LETTER = re.compile(r"[^\W\d_]")


def subwords(text: bytes) -> np.ndarray:
    """The bucket of each run of three and of four bytes."""
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    three = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    four = three[:-1] | (b[3:] << np.uint32(24))
    return np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)]) >> np.uint32(16)


@dataclass
class Model:
    """What each subword adds to the logit of each language, and the calibration."""

    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def raw(self, text: bytes) -> np.ndarray:
        """The mean logits of a text, taken over parts of bounded size."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, max(1, len(text)), PART):
            found = subwords(text[start:start + PART])
            total += self.logits[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(1, count)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, rejected)``."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        chances = softmax(self.raw(text.encode()) * self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.least_score)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def snippets(text: bytes, chance: np.random.Generator) -> list[bytes]:
    """The text and two short pieces of it, so that short texts are learnt as well."""
    cuts = [(chance.integers(max(1, len(text) - 20)), chance.integers(10, 200)) for _ in range(2)]
    return [text, *(text[a:a + n] for a, n in cuts)]


def shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and which share of its subwords each has."""
    found, counts = np.unique(subwords(text), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def train(sample: list[tuple[str, str]]) -> Model:
    """Fit vectors and softmax, then temperature and least score on the part kept back."""
    languages = sorted({language for _, language in sample})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    chance = np.random.default_rng(0)
    vectors = chance.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    weights = np.zeros((SIZE, len(languages)), np.float32)
    weights += chance.normal(0, 0.1, weights.shape).astype(np.float32)
    texts = [(part, languages.index(language)) for i, (text, language) in enumerate(sample) if i % KEPT_BACK
             for part in snippets(text.encode(), chance)]
    counted = [(*shares(text), language) for text, language in texts]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in chance.permutation(len(counted)):
            found, share, language = counted[i]
            mean = share @ vectors[found]
            error = softmax(mean @ weights)
            error[language] -= 1
            step = weights @ error
            weights -= rate * np.outer(mean, error)
            vectors[found] -= rate * share[:, None] * step
    return calibrated(Model(languages, (vectors @ weights).astype(np.float32)), sample[::KEPT_BACK])


def calibrated(model: Model, kept_back: list[tuple[str, str]]) -> Model:
    """The temperature with the least log loss, and the lowest score that keeps accepted predictions right."""
    known = [(t.encode(), model.languages.index(x)) for t, x in kept_back if t and x in model.languages]
    if not known:
        return model
    raw, truth = np.array([model.raw(t) for t, _ in known]), np.array([x for _, x in known])
    loss = {t: -np.log(softmax(raw * t)[range(len(truth)), truth] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 5, 0.5)}
    model.temperature = float(min(loss, key=loss.get))
    chances = softmax(raw * model.temperature)
    order = np.argsort(-chances.max(axis=1))
    right = np.cumsum(chances.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    accepted = np.flatnonzero(right >= ACCEPTED_RIGHT)
    model.least_score = float(chances.max(axis=1)[order][accepted[-1]]) if len(accepted) else 1.0
    return model


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of each document.

    ``labelled`` holds the ``doc_id`` and ``lang`` that may be learnt from.
    """
    model = train(labelled_texts(docs, labelled, "lang", PER_LANGUAGE, SAMPLE))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [shared.value.predict(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        identified, "doc_id BIGINT, lang_pred STRING, score DOUBLE, rejected BOOLEAN")
