"""Hashed word n-gram features and logistic regression trained with FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

import re
from dataclasses import dataclass

import numpy as np

from reeltally.llm.kernels.arrays import Ragged, mix64, is_run_start, run_starts
from reeltally.llm.kernels.words import hash_words, hash_ngrams, split_words


def _build_char_class_table() -> np.ndarray:
    """Map each byte to its character class: lowercase, uppercase, digit, or the symbol itself."""
    table = bytes(range(256))
    for pattern, char_class in (
        (rb"[a-z\x80-\xff]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        table = re.sub(pattern, char_class, table)
    return np.frombuffer(table, np.uint8).astype(np.uint64)


_CHAR_CLASSES = _build_char_class_table()


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for feature hashing and the FTRL update.

    N-grams of up to `max_order` words are hashed to ``2 ** feature_bits`` weights. `alpha` and
    `beta` set the per-coordinate learning rate; `l1` and `l2` are the regularization strengths.
    """

    max_order: int = 2
    feature_bits: int = 18
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.01

    @property
    def n_weights(self) -> int:
        """The number of weights: one per hashed feature, followed by the bias."""
        return (1 << self.feature_bits) + 1


def featurize(texts: Ragged, settings: FtrlSettings) -> tuple[Ragged, np.ndarray]:
    """Encode each text as a sparse unit vector, returning the feature indices and values.

    Each value is the square root of the feature's relative frequency. Features come from both the
    words and their shapes. A shape encodes the classes of a word's first and last characters and
    whether it repeats the previous word. Shapes generalize to unseen words.
    """
    words = split_words(texts)
    tokens = hash_words(texts, words)
    is_repeat = ~(is_run_start(tokens.values) | is_run_start(tokens.owners()))
    first = _CHAR_CLASSES[texts.values[words.starts]]
    last = _CHAR_CLASSES[texts.values[words.ends - 1]]
    shapes = Ragged(mix64(first << 9 | last << 1 | is_repeat), tokens.offsets)

    bits = settings.feature_bits
    orders = range(1, settings.max_order + 1)
    all_ngrams = (
        hash_ngrams(sequence, n) for sequence in (tokens, shapes) for n in orders
    )
    keys = np.concatenate(
        [
            ngrams.owners() << bits | (ngrams.values >> 64 - bits).view(np.int64)
            for ngrams in all_ngrams
        ]
    )
    keys.sort()
    row_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
    key_starts = run_starts(keys)
    features = Ragged(
        keys[key_starts] & (1 << bits) - 1, np.searchsorted(key_starts, row_offsets)
    )
    totals = np.repeat(np.diff(row_offsets), features.lengths)
    return features, np.sqrt(np.diff(key_starts, append=len(keys)) / totals)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlState:
    """Per-weight accumulators: the adjusted gradient sum `z` and the squared gradient sum `n`."""

    z: np.ndarray
    n: np.ndarray
    settings: FtrlSettings

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimize the regularized objective over all gradients so far."""
        z, settings = self.z[features], self.settings
        denominator = (
            settings.beta + np.sqrt(self.n[features])
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the state in place with one training example."""
        features = np.append(features, len(self.z) - 1)
        values = np.append(values, 1.0)
        weights = self.weights(features)
        old_n = self.n[features]
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.settings.alpha
        self.z[features] += gradient - sigma * weights
        self.n[features] = new_n
