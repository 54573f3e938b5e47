"""Sliding-window text classifier built on the network in :mod:`tablewright.llm.recurrent`.

Each text is scored from its highest-scoring window and the highest-scoring window that does not overlap it. A short
passage is therefore not diluted in a long text, and the weight of a second passage is learned from the labels.

Each word is represented both as a token and as character n-grams, which generalise to unseen spellings. Both have a
learned embedding and count-based log odds of the label, so rare words become useful after only a few examples.
Training uses out-of-fold log odds, so the network learns how reliable they are on unseen texts.
"""

from __future__ import annotations

import io
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

from tablewright.llm.arrays import GOLDEN_RATIO, sliding_uint64, ragged_range
from tablewright.llm.recurrent import Adam, Weights, forward, initial_weights, sigmoid

WINDOW, STRIDE = 32, 24
EMBEDDING, HIDDEN = 4, 12
GRAM_BYTES = 6
# Hash bucket counts for words and n-grams: a large table for log odds and a smaller one for embeddings.
ODDS_SLOTS, EMBEDDING_SLOTS = 2**22, 2**12
PRIOR_TEXTS = 5
FOLDS = 10
BATCH_WINDOWS, SCORED_WINDOWS = 96, 512
LEARNING_RATE = 0.01
EMBEDDING_RATE = 0.0002
DECAY = 0.05
EMBEDDING_NOISE = 0.3
OUTPUT_L2_PENALTY = 10
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class EncodedTexts:
    """Texts encoded as word IDs and sliding windows. Word ID 0 pads texts that are shorter than a window."""

    def __init__(self, texts: Sequence[bytes]):
        vocab = defaultdict(count(1).__next__, {b"": 0})
        normalised = (
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(PUNCTUATION_TO_SPACE)
            for text in texts
        )
        self.words = [
            np.fromiter(map(vocab.__getitem__, text.split()), np.int32)
            for text in normalised
        ]
        self.word_slots = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64) % ODDS_SLOTS
        ).astype(np.int32)

        padded_words = [(b" %b " % word).ljust(GRAM_BYTES) for word in vocab]
        sizes = np.array(list(map(len, padded_words)))
        self.gram_counts = sizes - GRAM_BYTES + 1
        self.gram_starts = np.cumsum(self.gram_counts) - self.gram_counts
        packed = sliding_uint64(b"".join(padded_words))
        ngrams = packed[
            ragged_range(np.cumsum(sizes) - sizes, self.gram_counts)
        ] & np.uint64(256**GRAM_BYTES - 1)
        self.gram_slots = (ngrams * GOLDEN_RATIO // (2**64 // ODDS_SLOTS)).astype(
            np.int32
        )

        self.lengths = np.array(list(map(len, self.words)))
        self.window_counts = -(-np.maximum(self.lengths - WINDOW, 0) // STRIDE) + 1
        self.window_starts = np.cumsum(self.window_counts) - self.window_counts
        self.owners = np.repeat(np.arange(len(self.words)), self.window_counts)
        length = self.lengths[self.owners]
        base = (np.cumsum(self.lengths) - self.lengths)[self.owners]
        start = (np.arange(len(self.owners)) - self.window_starts[self.owners]) * STRIDE
        start, padded = np.minimum(
            start, np.maximum(length - WINDOW, 0)
        ), np.concatenate([*self.words, np.int32([0])])
        self.windows = np.array(
            [
                padded[np.where(start + i < length, base + start + i, -1)]
                for i in range(WINDOW)
            ]
        )

    def grams_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the n-gram hash buckets of the given words, concatenated in word order."""
        return self.gram_slots[
            ragged_range(self.gram_starts[word_ids], self.gram_counts[word_ids])
        ]

    def text_counts(self, mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each word or n-gram bucket over the texts selected by ``mask``."""
        counts = np.zeros(ODDS_SLOTS, np.float32)
        for text_idx in np.flatnonzero(mask):
            word_ids = self.words[text_idx]
            counts[np.append(self.word_slots[word_ids], self.grams_of(word_ids))] += 1
        return counts

    def word_odds(self, odds: np.ndarray) -> np.ndarray:
        """Return each word's log odds and the maximum log odds of its n-grams."""
        return np.column_stack(
            [
                odds[self.word_slots],
                np.maximum.reduceat(odds[self.gram_slots], self.gram_starts),
            ]
        )

    def embed(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its n-grams."""
        counts = self.gram_counts[word_ids]
        ngram_vectors = weights["grams"].take(
            self.grams_of(word_ids) % EMBEDDING_SLOTS, axis=0
        )
        ngram_means = np.add.reduceat(
            ngram_vectors, np.cumsum(counts) - counts
        ) / counts[:, None].astype(np.float32)
        return np.hstack(
            [weights["words"][self.word_slots[word_ids] % EMBEDDING_SLOTS], ngram_means]
        )

    def logits(
        self, weights: Weights, word_odds: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Compute the network's logit for each window."""
        used_ids = np.flatnonzero(np.bincount(windows.ravel()))
        vectors = np.empty((len(word_odds), 2 * EMBEDDING + 2), np.float32)
        vectors[used_ids] = np.hstack(
            [self.embed(weights, used_ids), word_odds[used_ids]]
        )
        batches = np.array_split(
            windows, -(-windows.shape[1] // SCORED_WINDOWS), axis=1
        )
        inputs = (
            np.ascontiguousarray(vectors.take(batch, axis=0).swapaxes(1, 2))
            for batch in batches
        )
        return np.concatenate(
            [
                forward(weights, values, batch > 0)[0]
                for values, batch in zip(inputs, batches)
            ]
        )

    def worst_windows(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort([-logits, self.owners])[self.window_starts]

    def findings(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's top logit, best non-overlapping logit (the top one if none exists) and a bias term."""
        top_idx = self.worst_windows(logits)
        is_disjoint = np.abs(np.arange(len(logits)) - top_idx[self.owners]) > 1
        second = np.maximum.reduceat(
            np.where(is_disjoint, logits, -np.inf), self.window_starts
        )
        return np.column_stack(
            [
                logits[top_idx],
                np.where(second > -np.inf, second, logits[top_idx]),
                np.ones(len(top_idx)),
            ]
        )


def _fit_output_layer(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the pooled logits, regularised towards using the top logit alone."""
    coef = prior = np.array([1.0, 0.0, 0.0])
    # An upper bound on the Hessian ensures that every step lowers the loss, even for separable classes.
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + OUTPUT_L2_PENALTY * np.eye(len(prior))
    )
    while True:
        step = inv_hessian @ (
            features.T @ (sigmoid(features @ coef) - labels)
            + OUTPUT_L2_PENALTY * (coef - prior)
        )
        if not np.abs(step).max() > 1e-5:
            return coef
        coef = coef - step


def _log_odds(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Compute the log odds ratio of the label for each bucket, smoothed towards 0 for rare buckets."""
    base_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    return np.log1p(positive / (PRIOR_TEXTS * base_rate)) - np.log1p(
        negative / (PRIOR_TEXTS * (1 - base_rate))
    )


@dataclass(frozen=True)
class WindowClassifier:
    """A fitted sliding-window classifier with a fixed size of about 8 MB."""

    weights: Weights
    odds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the model as a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, odds=self.odds, **self.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> WindowClassifier:
        """Deserialise a model written by :meth:`to_bytes`."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(odds=arrays.pop("odds"), weights=arrays)

    def score(self, raw_texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's positive-class probability based on all its windows, or 0 if it has no words."""
        texts = EncodedTexts(raw_texts)
        logits = texts.logits(self.weights, texts.word_odds(self.odds), texts.windows)
        return sigmoid(texts.findings(logits) @ self.weights["verdict"]) * (
            texts.lengths > 0
        )


def _gradients(
    texts: EncodedTexts,
    weights: Weights,
    windows: np.ndarray,
    extra: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute weighted log loss gradients for a batch of windows. ``extra`` holds embedding noise and log odds."""
    words = windows.ravel()
    inputs = extra + np.pad(texts.embed(weights, words), ((0, 0), (0, 2))).reshape(
        extra.shape
    )
    logits, backward = forward(
        weights, np.ascontiguousarray(inputs.swapaxes(1, 2)), windows > 0
    )
    gradients, d_inputs = backward(
        ((sigmoid(logits) - labels) * sample_weights).astype(np.float32)
    )
    d_words, d_ngram_means, _ = np.hsplit(
        d_inputs.swapaxes(1, 2).reshape(len(words), -1), [EMBEDDING, 2 * EMBEDDING]
    )
    counts = texts.gram_counts[words]
    d_ngrams = np.repeat(d_ngram_means / counts[:, None], counts, axis=0)
    for name, slots, grads in ("words", texts.word_slots[words], d_words), (
        "grams",
        texts.grams_of(words),
        d_ngrams,
    ):
        sums = [
            np.bincount(slots % EMBEDDING_SLOTS, column, EMBEDDING_SLOTS)
            for column in grads.T
        ]
        gradients[name] = np.column_stack(sums)
    return gradients


def fit_classifier(
    raw_texts: Sequence[bytes], labels: np.ndarray, epochs: int, steps: int, seed: int
) -> WindowClassifier:
    """Train a classifier from text-level labels. Both classes must be present.

    Each epoch selects the highest-scoring window of every text and runs ``steps`` updates on those windows, which
    backpropagates through max pooling. The first epoch uses the window whose word has the highest log odds.
    """
    texts = EncodedTexts(raw_texts)
    rng = np.random.default_rng(seed)
    # Assign folds by MinHash so near-duplicates usually share a fold and do not leak labels to each other.
    folds = (
        np.array(
            [texts.word_slots[words].min(initial=ODDS_SLOTS) for words in texts.words]
        )
        % FOLDS
    )
    total_counts = np.array([texts.text_counts(labels == label) for label in (1, 0)])
    fold_odds = np.empty((FOLDS, len(texts.word_slots), 2), np.float16)
    for fold in range(FOLDS):
        in_fold = [
            texts.text_counts((labels == label) & (folds == fold)) for label in (1, 0)
        ]
        fold_odds[fold] = texts.word_odds(_log_odds(*(total_counts - in_fold)))

    weights = initial_weights(2 * EMBEDDING + 2, HIDDEN, rng)
    rates = dict.fromkeys(weights, LEARNING_RATE) | {
        "words": EMBEDDING_RATE,
        "grams": EMBEDDING_RATE,
    }
    weights |= {
        name: np.zeros((EMBEDDING_SLOTS, EMBEDDING), np.float32)
        for name in ("words", "grams")
    }
    optimizer = Adam(weights, DECAY)
    window_folds = folds[texts.owners]
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    # Batches are class-balanced, so sample weights restore the true class proportions.
    sample_weights = np.repeat(
        [len(idx) / len(labels) for idx in classes], BATCH_WINDOWS // 2
    ) / (BATCH_WINDOWS // 2)
    window_scores = (
        fold_odds[window_folds, texts.windows].sum(axis=2, dtype=np.float32).max(axis=0)
    )
    for epoch in range(epochs):
        top_idx = texts.worst_windows(window_scores)
        for step in range(epoch * steps, (epoch + 1) * steps):
            batch = np.concatenate(
                [rng.choice(idx, BATCH_WINDOWS // 2) for idx in classes]
            )
            windows = texts.windows[:, top_idx[batch]]
            noise = EMBEDDING_NOISE * rng.standard_normal(
                (*windows.shape, 2 * EMBEDDING), np.float32
            )
            extra = np.concatenate([noise, fold_odds[folds[batch], windows]], axis=2)
            gradients = _gradients(
                texts, weights, windows, extra, labels[batch], sample_weights
            )
            optimizer.step(
                gradients,
                {
                    name: rate * (1 - step / (epochs * steps))
                    for name, rate in rates.items()
                },
            )
        for fold in np.unique(folds):
            in_fold = window_folds == fold
            window_scores[in_fold] = texts.logits(
                weights, fold_odds[fold], texts.windows[:, in_fold]
            )
    weights["verdict"] = _fit_output_layer(texts.findings(window_scores), labels)
    return WindowClassifier(weights, _log_odds(*total_counts).astype(np.float16))
