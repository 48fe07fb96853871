"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words are. Words, and beginnings of
words, that occur in toxic documents far more often than in clean ones mark tokens, and those
tagged tokens train the chain: hashed features of each word, and how tags follow
each other. The forward-backward algorithm gives each token its chance of being toxic. The
highest of them and their sum make the document's score by a logistic curve fitted on
the same bounded sample; tokens above one half are reported with their offsets.

A null or empty text has no tokens and the score of a text without any sign. Repeated
rows get the same score.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ferry.llm.batches import portions, strings
from ferry.llm.samples import labelled_texts

WORD = re.compile(r"\S+")
PUNCTUATION = string.punctuation + "«»¿¡…“”„‘’"
PREFIXES = range(3, 9)
BUCKETS = 1 << 18
#: Labelled documents that the model is fitted on, at most: of each label, and in all.
PER_LABEL = 2_500
SAMPLE = 5_000
#: Clean and toxic are told apart from this score on.
TOXIC_FROM = 0.7
#: A feature marks tokens if so many toxic documents of the sample have it, at least this share of them, and so many
#: times more of them than clean ones. Among many documents a few share some word by accident.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.008
LEAST_RATIO = 25
#: Documents are laid out in rows of so many tokens; what one row says about the next is carried over.
CHAIN = 64
EPOCHS = 15
CHAINS_AT_ONCE = 4_096
REMEMBERED_WORDS = 400_000


def parts(word: str) -> list[str]:
    """The word without case and punctuation, and its beginnings."""
    bare = word.lower().strip(PUNCTUATION)
    return ["=" + bare, *(bare[:n] for n in PREFIXES if n <= len(bare))] if bare else []


def hashes(word: str) -> list[int]:
    return [xxhash.xxh64_intdigest(p) for p in parts(word)]


def features(word: str) -> list[int]:
    """The weights that a word takes part in; the first one is every word's."""
    return [0, *(h % BUCKETS for h in hashes(word))]


def chains(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's tokens as rows of ``CHAIN``, which places hold one, and which rows begin a document."""
    rows = [-(-len(v) // CHAIN) for v in values]
    out, mask = np.zeros((sum(rows), CHAIN)), np.zeros((sum(rows), CHAIN), bool)
    flat, filled, at = out.reshape(-1), mask.reshape(-1), 0
    for v, n in zip(values, rows):
        flat[at:at + len(v)], filled[at:at + len(v)] = v, True
        at += n * CHAIN
    begins = np.zeros(len(out), bool)
    begins[np.cumsum([0, *rows])[:-1][np.array(rows) > 0]] = True
    return out, mask, begins


def messages(across: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the tokens before and after each row say about its two ends.

    ``across`` has, for each row, the weight of each last tag after each tag before the row.
    """
    n = len(across)
    before, after = np.full((n, 2), 0.5), np.ones((n, 2))
    place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    later = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])[1:]
    for rows in later:
        told = np.einsum("ns,nst->nt", before[rows - 1], across[rows - 1])
        before[rows] = told / told.sum(axis=1, keepdims=True)
    for rows in reversed(later):
        told = np.einsum("nst,nt->ns", across[rows], after[rows])
        after[rows - 1] = told / told.sum(axis=1, keepdims=True)
    return before, after


def marginals(emission: np.ndarray, mask: np.ndarray, follow: np.ndarray, begins: np.ndarray | None = None,
              before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The chance of tag 1 at each token, and how often each tag is expected to follow each (by forward-backward).

    ``emission`` is how much a token speaks for tag 1 over tag 0; ``follow`` holds the
    weights of tag pairs, its last row those of a document's first tag. Rows that do not begin a document
    go on from the one before, or from the known chances ``before`` of the tag that came last.
    """
    n, width = emission.shape
    begins = np.ones(n, bool) if begins is None else begins
    pairs, seen = np.exp(follow[:2]), np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=2)
    # For each tag before the row and each tag of a token: the weight of all tags between.
    ahead, backward = np.empty((n, width, 2, 2)), np.ones((n, width, 2))
    step = np.where(begins[:, None, None], np.exp(follow[2]), pairs)
    for t in range(width):
        step = step * seen[:, t, None]
        ahead[:, t] = step / step.sum(axis=(1, 2), keepdims=True)
        step = (ahead[:, t].reshape(-1, 2) @ pairs).reshape(-1, 2, 2)
    last = np.maximum(mask.sum(axis=1) - 1, 0)
    before, backward[:, -1] = messages(ahead[np.arange(n), last], begins) if before is None else (before, 1.0)
    forward = ahead[:, :, 0] * before[:, None, :1] + ahead[:, :, 1] * before[:, None, 1:]
    for t in range(width - 2, -1, -1):
        step = (seen[:, t + 1] * backward[:, t + 1]) @ pairs.T
        backward[:, t] = np.where(mask[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    chance = both[:, :, 1] / both.sum(axis=2)
    joint = forward[:, :-1, :, None] * pairs * (seen * backward)[:, 1:, None, :]
    joint = joint / joint.sum(axis=(2, 3), keepdims=True) * mask[:, 1:, None, None]
    return chance * mask, joint.sum(axis=(0, 1))


@dataclass
class Model:
    """Weights of the hashed features, of tag pairs, and of the document's score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    follow: np.ndarray = field(default_factory=lambda: np.zeros((3, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-5.0, 0.0, 0.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict)

    def emissions(self, words: list[str]) -> np.ndarray:
        """How much each word by itself speaks for being toxic."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in {w for w in words if w not in known}:
            known[word] = float(self.weights[features(word)].sum())
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def token_chances(self, documents: list[list[str]]) -> list[np.ndarray]:
        """The chance of each word of each document to be toxic."""
        return self.chances([self.emissions(words) for words in documents])

    def chances(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        if not any(map(len, emissions)):
            return emissions
        emission, mask, begins = chains(emissions)
        chance = marginals(emission, mask, self.follow, begins)[0].reshape(-1)
        starts = np.cumsum([0, *(-(-len(e) // CHAIN) * CHAIN for e in emissions)])
        return [chance[a:a + len(e)] for a, e in zip(starts, emissions)]

    def score(self, chances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-signs(chances) @ self.curve)))


def signs(chances: np.ndarray) -> np.ndarray:
    """What a document's score is made of: a constant, the highest chance, the chances of likely tokens
    together, and the length that the highest one was found in: a long text has some by accident."""
    likely = chances[chances > 0.1]
    highest = likely.max(initial=0.0)
    return np.array([1.0, highest, np.log1p(likely.sum()), highest * np.log1p(len(chances))])


def marks(documents: list[np.ndarray], toxic: np.ndarray, spelled: list[np.ndarray]) -> np.ndarray:
    """Hashes of words and beginnings that occur in toxic documents far more often than in clean ones."""

    def found_in(chosen: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        each = [np.unique(np.concatenate([none, *(spelled[w] for w in np.unique(documents[d]))])) for d in chosen]
        if among is not None and len(among):
            each = [own[among[np.minimum(np.searchsorted(among, own), len(among) - 1)] == own] for own in each]
        return np.unique(np.concatenate([none, *each]), return_counts=True)

    none = np.zeros(0, np.uint64)
    marked, n = found_in(np.flatnonzero(toxic))
    often = n >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic.sum())
    marked, n = marked[often], n[often]
    if not len(marked):
        return marked
    others, m = found_in(np.flatnonzero(~toxic), marked)
    clean = np.zeros(len(marked))
    clean[np.searchsorted(marked, others)] = m
    return marked[n / toxic.sum() >= LEAST_RATIO * (clean + 0.1) / (~toxic).sum()]


def train(sample: list[tuple[str, int]]) -> Model:
    """Tag the tokens of the sample, fit the chain on them, then the curve of the score.

    Words are numbered, so what is kept for a token is a number and not its features.
    """
    model, chance = Model(), np.random.default_rng(0)
    toxic = np.array([int(label) == 1 for _, label in sample], bool)
    if not 0 < toxic.sum() < len(toxic):
        return model
    numbers = {"": 0}
    documents = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(text)], np.int64)
                 for text, _ in sample]
    spelled = [np.array(hashes(w), np.uint64) for w in numbers]
    marked = marks(documents, toxic, spelled)
    lengths = [len(h) for h in spelled]
    word_marked = np.bincount(np.repeat(np.arange(len(spelled)), lengths), np.isin(np.concatenate(spelled), marked),
                              len(spelled)) > 0
    own = np.concatenate([[0, *(h % np.uint64(BUCKETS)).tolist()] for h in spelled]).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(np.array(lengths) + 1)])
    # All chains with a tagged token, and three others for each of them.
    truth, mask, begins = chains([word_marked[d] * float(label) for d, label in zip(documents, toxic)])
    words = chains(documents)[0].astype(np.int64)
    tagged = truth.any(axis=1)
    others = chance.permutation(np.flatnonzero(~tagged))[:3 * tagged.sum() + 100]
    chosen = np.concatenate([np.flatnonzero(tagged), others])
    last = np.append(0, truth[:-1, -1])[chosen]  # the tag before each chain, where it goes on from another
    before = np.stack([1 - last, last], axis=1)
    truth, mask, begins = truth[chosen], mask[chosen], begins[chosen]
    # Only the words of these chains take part in training.
    used, words = np.unique(words[chosen], return_inverse=True)
    words = words.reshape(truth.shape)
    own_used = np.concatenate([own[starts[w]:starts[w + 1]] for w in used])
    place_used = np.repeat(np.arange(len(used)), np.diff(starts)[used])
    weights, moved = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    for _ in range(EPOCHS):
        for part in np.array_split(chance.permutation(len(truth)), -(-len(truth) // CHAINS_AT_ONCE)):
            y, real, w = truth[part], mask[part], words[part]
            p, expected = marginals(np.bincount(place_used, weights[own_used], len(used))[w], real, model.follow, begins[part],
                                    before[part])
            by_word = np.bincount(w.ravel(), ((y - p) * real).ravel(), len(used))
            slope = np.bincount(own_used, by_word[place_used], BUCKETS) - 0.01 * weights
            moved += slope ** 2
            weights += 0.5 * slope / np.sqrt(moved)
            observed = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & real[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
            model.follow[:2] += np.clip((observed - expected) / len(part), -0.5, 0.5)
            first = (y - p)[begins[part], 0].sum() / len(part)
            model.follow[2] += np.clip([-first, first], -0.5, 0.5)
    model.weights = weights.astype(np.float32)
    emission = np.add.reduceat(weights[own], starts[:-1])
    found = [signs(c) for i in range(0, len(documents), 250)
             for c in model.chances([emission[d] for d in documents[i:i + 250]])]
    model.curve = fitted_curve(np.array(found), toxic.astype(float))
    return model


def fitted_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    curve = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), slope)
    return curve


def toxic_spans(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (``start``, ``end`` in characters) of each document.

    ``labelled`` holds the ``doc_id`` and ``toxic`` (0 or 1) that may be learnt from.
    """
    model = train(labelled_texts(docs, labelled, "toxic", PER_LABEL, SAMPLE))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in portions(batches):
            texts = strings(batch["text"])
            chances = own.token_chances([WORD.findall(t) for t in texts])
            spans = [[{"start": m.start(), "end": m.end()} for m, c in zip(WORD.finditer(t), p) if c > 0.5]
                     if (p > 0.5).any() else [] for t, p in zip(texts, chances)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([own.score(c) for c in chances], pa.float64()), pa.array(spans, kind)],
                ["doc_id", "score", "spans"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        scored, "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
