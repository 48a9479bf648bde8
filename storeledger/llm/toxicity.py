"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is the mean of the embeddings of its character n-grams, a text is
the mean of its words, and a two-class softmax reads that mean. Embeddings
and softmax are trained together, in numpy, on a bounded sample of labelled
texts; misspelt and inflected words share n-grams with words seen in
training and so share their vectors. Scoring covers every whole text: the
trained layers are linear, so they fold into one number per n-gram, and a
text's score is the mean of its words' numbers.

NULL and empty texts score as texts without evidence (near 0). NULL labels
are ignored; a document labelled twice counts as toxic if any label says so.
Without labels of both kinds nothing can be learned, and every text scores 0.
Of documents that share an id, one text is learned from. Other columns pass
through, but for one named `toxicity`; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import as_bytes, packed, small_batches, unpacked, whole_text

BUCKETS = 1 << 16          # hashed n-grams
SIZES = (3, 4, 5)          # n-gram lengths, in bytes
GAIN = 100.0               # scales the tiny per-document n-gram means for the optimiser
NEUTRAL_WORDS = 40         # added to every text, so that a few words alone decide little
MIN_TEXTS = 5              # n-grams of fewer training texts carry no weight
REMEMBERED_WORDS = 400_000
SIGNS = np.array([-1, 1], np.float32)  # how an error moves the clean and the toxic class
_EDGES = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams and of the whole words, and the word that each belongs to.

    Outer punctuation and A-Z case don't count. Hashes roll over all words at
    once; n-grams that would cross from one word into the next are left out.
    """
    marked = [b"<" + w.lower().strip(_EDGES) + b">" for w in words]
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), np.fromiter(map(len, marked), np.int64, len(marked)))
    buckets = [np.fromiter((zlib.crc32(w, 1) for w in marked), np.int64, len(marked)) % BUCKETS]
    owners, rolled = [np.arange(len(marked))], codes
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in SIZES:
            whole = owner[:len(rolled)] == owner[n - 1:]
            mixed = rolled[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            buckets.append((mixed % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(owner[:len(rolled)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass(frozen=True)
class Classifier:
    """A folded model: one weight per n-gram bucket, and the bias of the toxic class."""

    weights: np.ndarray
    bias: float

    def word_weights(self, words: list[bytes]) -> np.ndarray:
        """Mean n-gram weight of each word."""
        buckets, owner = subwords(words)
        return np.bincount(owner, self.weights[buckets], len(words)) / np.bincount(owner, minlength=len(words))

    def score_texts(self, texts: Iterable[bytes], seen: dict[bytes, float] | None = None) -> list[float]:
        """Probability of each text to be toxic. `seen` keeps the weights of words from one call to the next."""
        seen = {} if seen is None else seen
        if len(seen) > REMEMBERED_WORDS:
            seen.clear()
        split = [t.split() for t in texts]
        new = list(set().union(*split).difference(seen))
        seen.update(zip(new, self.word_weights(new).tolist(), strict=True))
        means = (sum(map(seen.__getitem__, words)) / (len(words) + NEUTRAL_WORDS) for words in split)
        return [1.0 / (1.0 + math.exp(-max(-60.0, min(60.0, self.bias + m)))) for m in means]


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Share of each n-gram bucket in a text's mean word."""
    words = Counter(text.split())
    ids, owner = subwords(list(words))
    shares = (np.fromiter(words.values(), np.float64, len(words)) / np.bincount(owner, minlength=len(words)))[owner]
    buckets, where = np.unique(ids, return_inverse=True)
    shares = np.bincount(where, shares, len(buckets)) / (words.total() + NEUTRAL_WORDS)
    return buckets.astype(np.uint16), shares.astype(np.float32)  # 6 bytes per n-gram: all texts are held at once


def train(texts: list[bytes], labels: list[int], dim: int = 12, steps: int = 600, batch: int = 128,
          rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> Classifier:
    """Trains embeddings and softmax jointly with Adam; the same input gives the same model.

    The number of steps is fixed, so a small set of texts is gone over more often.
    The learning rate falls to zero, so the result does not hang on the last few batches.
    """
    rng = np.random.default_rng(seed)
    rows = [_features(t) for t in texts]
    found = np.zeros(BUCKETS, np.int64)
    for ids, _ in rows:
        found[ids] += 1
    common = found >= MIN_TEXTS
    place, size = (np.cumsum(common) - 1).astype(np.uint16), int(common.sum())
    for i, (ids, shares) in enumerate(rows):
        rows[i] = place[ids[common[ids]]], shares[common[ids]]
    target = np.array(labels)
    params = [rng.normal(0, 0.05, (size, dim)).astype(np.float32),
              rng.normal(0, 0.5, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    while step < steps:
        order = rng.permutation(len(rows))
        for part in (order[i:i + batch] for i in range(0, len(order), batch)):
            ids, shares = (np.concatenate([rows[r][k] for r in part]) for k in (0, 1))
            row = np.repeat(np.arange(len(part)), [len(rows[r][0]) for r in part])
            embedding, softmax, bias = params
            toxic = softmax[:, 1] - softmax[:, 0]
            margin = np.bincount(row, (embedding @ toxic)[ids] * shares, len(part)) * GAIN + bias[1] - bias[0]
            error = (1 / (1 + np.exp(-margin)) - target[part]) / len(part)
            # Both classes err by the same amount with opposite signs, so one sum per n-gram gives all gradients.
            pull = (np.bincount(ids, error[row] * shares, size) * GAIN).astype(np.float32)
            grads = [np.outer(pull, toxic) + decay * embedding, np.outer(embedding.T @ pull, SIGNS) + decay * softmax,
                     error.sum() * SIGNS]
            step += 1
            for q, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                q -= rate * (1 - min(step, steps) / steps) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    embedding, softmax, bias = params
    toxic = softmax[:, 1] - softmax[:, 0]
    weights = np.zeros(BUCKETS)
    weights[common] = (embedding @ toxic) * GAIN
    return Classifier(weights, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, clean: int = 4000, toxic: int = 1500) -> Classifier:
    """Learns from at most `clean` and `toxic` labelled documents of each kind, chosen by a hash of their id."""
    marked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("_toxic")))
    order = F.xxhash64("doc_id")
    known = docs.select("doc_id").distinct().join(marked, "doc_id")
    chosen = [known.where(F.col("_toxic") == kind).orderBy(order, "doc_id").limit(most) for kind, most in ((0, clean), (1, toxic))]
    # The ids are few by now, so they go to where the texts are.
    texts = docs.select("doc_id", whole_text().alias("_text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = texts.groupBy("_toxic", "doc_id").agg(F.min("_text").alias("_text")).orderBy("_toxic", order, "doc_id").toArrow()
    texts, classes = [t.encode() for t in rows["_text"].to_pylist()], rows["_toxic"].to_pylist()
    if len(set(classes)) < 2:
        return Classifier(np.zeros(BUCKETS), -60.0)
    return train(texts, classes)


def drop_toxic(docs: DataFrame, model: Classifier, least: float) -> DataFrame:
    """The documents that score below `least`."""
    scored = score(packed(docs, "text"), model)
    return unpacked(scored.where(F.col("toxicity") < least).drop("toxicity"), docs.columns)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """All columns of `docs` with `toxicity`, the probability (0 to 1) that the whole text is toxic."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Classifier(*shared.value), {}
        for b in small_batches(batches, "text"):
            values = model.score_texts((t or b"" for t in as_bytes(b.column("text"))), seen)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(values, pa.float64())], [*b.schema.names, "toxicity"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(scored, f"{fields}, toxicity double")
