"""Toxicity scores from weak supervision.

Many simple voters look at a text: each knows one word or word stem that occurs
mostly in toxic texts, or a pattern such as several of them together.  A
generative model estimates how often each voter speaks up for toxic and for clean
texts and how far voters repeat each other, and gives every training text a
probability.  A linear classifier learns from these probabilities and scores all
documents.

The model is fitted on a bounded sample of labelled documents.  Labels of held-out
documents, those whose id has a CRC-32 divisible by five, are never used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.wordhash import distinct_per_text, mix, text_blocks, word_hashes, word_spans

# At most this many labelled documents of each kind are used for fitting.
SAMPLE_PER_LABEL = 5000
# Word stems of these lengths, in bytes, are features besides whole words.
STEMS = (4, 5, 6)
VOTERS = 100
# How often given labels are taken to be right at first, and how many texts that guess weighs.
LABELS_RIGHT = 0.9
LABELS_RIGHT_TEXTS = 20
FEATURES = 400


class ToxicityModel(NamedTuple):
    """Weights of features, in ascending order of their hashes, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems of a block of texts, and the text each comes from."""
    starts, ends, first_word = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    hashes, texts = [word_hashes(data, starts, ends)], [text]
    for length in STEMS:
        long = ends - starts >= length
        hashes.append(mix(word_hashes(data, starts[long], starts[long] + length) + np.uint64(length)))
        texts.append(text[long])
    return np.concatenate(hashes), np.concatenate(texts)


def _sample_features(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the sampled documents: all hashes, where each document's begin, and the labels."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL) for x in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"]):
                hashes, text = text_features(data, offsets)
                order = np.argsort(text, kind="stable")
                n = len(offsets) - 1
                hashes, first = distinct_per_text(hashes[order], np.searchsorted(text[order], np.arange(n + 1)))
                found = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first_row, n), pa.array(found, pa.binary())], ["toxic", "found"])

    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(extract, "toxic int, found binary").toArrow()
    found = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["found"]]
    first = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
    return np.concatenate([np.empty(0, np.uint64), *found]), first, np.asarray(rows["toxic"], dtype=np.int64)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of each text being toxic, from a generative model of the voters.

    ``votes`` has a row per text and a column per voter.  The given labels are one
    more voter and the start of the estimate.  Each round estimates how often every
    voter, the given labels included, speaks up in either class and how its votes
    correlate with those of others within a class; a voter that repeats others
    counts for less.  So labels that the other voters contradict are corrected, the
    more readily the more of them there are.
    """
    votes = np.column_stack((votes, labels)).astype(np.float64)
    toxic = np.where(labels == 1, LABELS_RIGHT, 1 - LABELS_RIGHT)
    for _ in range(rounds):
        logit = np.full(len(votes), np.log(toxic.mean() / (1 - toxic.mean())))
        rates, repeated = [], np.zeros(votes.shape[1])
        for weight, given in ((toxic, LABELS_RIGHT), (1 - toxic, 1 - LABELS_RIGHT)):
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            rate[-1] = (weight @ votes[:, -1] + given * LABELS_RIGHT_TEXTS) / (weight.sum() + LABELS_RIGHT_TEXTS)
            spread = (votes - rate) * np.sqrt(weight)[:, None]
            correlation = spread.T @ spread / np.sqrt(np.outer(*[(spread**2).sum(axis=0) + 1] * 2))
            repeated += (np.clip(correlation, 0, None).sum(axis=1) - np.diag(correlation)) / 2
            rates.append(rate)
        repeated[-1] = 0
        for sign, rate in zip((1, -1), rates, strict=True):
            logit += sign * (votes * np.log(rate) + (1 - votes) * np.log(1 - rate)) @ (1 / (1 + repeated))
        toxic = np.clip(1 / (1 + np.exp(-np.clip(logit, -30, 30))), 1e-4, 1 - 1e-4)
    return toxic


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient descent with momentum."""
    x = np.column_stack((features, np.ones(len(features)))).astype(np.float32)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    keep = np.append(np.full(x.shape[1] - 1, penalty), 0)
    step = 4 / max(1.0, float((x.sum(axis=1) ** 2).mean()) ** 0.5)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(x @ weights.astype(np.float32)))) - targets
        speed = 0.9 * speed - step * (error @ x / len(x) + keep * weights)
        weights += speed
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the voters, the label model and the classifier on the labelled sample."""
    hashes, first, toxic = _sample_features(docs, labels)
    if not 0 < toxic.sum() < len(toxic):
        # With one label only, or none, there is nothing to tell apart.
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 4.0 if toxic.sum() else -4.0)
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    found, place = np.unique(hashes, return_inverse=True)
    among = [np.bincount(place[toxic[text] == x], minlength=len(found)) for x in (0, 1)]
    share = [(n + 0.5) / ((toxic == x).sum() + 1) for x, n in enumerate(among)]
    # How surely a feature tells the classes apart: log odds by the number of texts behind them.
    telling = np.log(share[1] / share[0]) * np.sqrt(among[0] + among[1])
    telling[among[0] + among[1] < 3] = 0
    chosen = np.argsort(-np.abs(telling), kind="stable")[:FEATURES]
    chosen = chosen[np.argsort(found[chosen])]
    column = np.full(len(found), -1)
    column[chosen] = np.arange(len(chosen))
    held = column[place] >= 0
    present = np.zeros((len(toxic), len(chosen)), dtype=np.float32)
    present[text[held], column[place[held]]] = 1

    lexicon = np.argsort(-telling[chosen], kind="stable")[:VOTERS]
    lexicon = lexicon[telling[chosen][lexicon] > 0]
    hits = present[:, lexicon].sum(axis=1)
    votes = np.column_stack((present[:, lexicon], hits == 0, hits >= 2, hits >= 5))
    weights, bias = fit_linear(present, posterior_labels(votes, toxic))
    return ToxicityModel(found[chosen], weights, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; other values and null count as
    unlabelled.  ``score`` lies between 0 and 1 and is higher for texts that are
    likelier toxic; ``predicted`` is 1 from 0.5 on.  It depends on the text alone.
    Null texts count as empty and get the score of a text without any known
    feature.  Repeated rows are scored each, an empty table gives an empty result,
    and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, bias = sent.value
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch["text"]):
                n = len(offsets) - 1
                sums = np.full(n, bias)
                if len(features):
                    hashes, text = text_features(data, offsets)
                    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
                    known = features[place] == hashes
                    pairs = np.unique(text[known] * len(features) + place[known])  # each feature once a text
                    sums += np.bincount(pairs // len(features), weights[pairs % len(features)], minlength=n)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first_row, n), pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
