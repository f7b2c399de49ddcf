"""A bidirectional GRU with attention pooling that scores overlapping windows of words.

Each word's features are its embedding, the mean embedding of its character n-grams, and the toxicity log-odds of
the word and its n-grams (the log-count ratios of Wang and Manning, 2012). The log-odds features make a few
hundred labelled texts sufficient, and the n-grams generalise to unseen spellings.

Labels apply to whole texts, so training alternates between selecting each text's highest-scoring window and fitting
on those windows. A text's score is its maximum window logit, adjusted by the evidence from its other windows. The
adjustment is fitted last, and stays near zero unless toxic words also appear in clean texts.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    reduce_segments,
    slice_batches,
)
from cohortwatch.llm.neural import (
    Adam,
    Backward,
    Weights,
    run_bidirectional,
    gru,
    init_weight_matrix,
    init_recurrent_weights,
    sigmoid,
)
from cohortwatch.llm.words import SPACE_AND_PUNCTUATION, hash_shingles, split_words

WINDOW_WORDS, WINDOW_STRIDE = 32, 26
GRAM_BYTES = 5
EMBEDDING, HIDDEN = 4, 8
# Minimum document frequency for a word or n-gram to enter the vocabulary.
MIN_TEXTS = 2
# Additive smoothing for the log-odds: a pseudo-count of texts per word, split by the class prior.
SMOOTHING_TEXTS = 4
# Fraction of training words masked as out-of-vocabulary, so that the network also learns from character n-grams.
WORD_DROPOUT = 0.15
PASSES, STEPS_PER_PASS, BATCH_WINDOWS = 2, 100, 96
NETWORK_RATE = 0.02
WEIGHT_DECAY = 0.1
EMBEDDING_RATE = 0.1
VERDICT_STEPS, VERDICT_PENALTY = 300, 4.0

_INPUT_SIZE = 2 * EMBEDDING + 5
_WINDOWS_PER_BATCH = 1024
_MAX_POOLING_WEIGHTS = np.array([1.0, 0, 0, 0])


class Lexed(NamedTuple):
    """Tokenised texts, encoded as word ids. A word's *keys* are its hash, followed by its n-grams."""

    words: np.ndarray
    text_bounds: np.ndarray
    keys: np.ndarray
    key_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lexed":
        """Lower-case and tokenise ``texts``. N-grams include the surrounding spaces to mark word boundaries."""
        tokens = split_words(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)
        word_ids, hashes = pd.factorize(tokens.hashes())
        token_indices = np.empty(len(hashes), np.int64)
        token_indices[word_ids] = np.arange(len(word_ids))
        padded_lengths = tokens.lengths[token_indices] + 2
        key_counts = np.maximum(padded_lengths - GRAM_BYTES + 1, 1) + 1
        keys = tokens.read(
            ranges(tokens.starts[token_indices] - 2, key_counts),
            np.repeat(np.minimum(padded_lengths, GRAM_BYTES), key_counts),
        )
        key_offsets = lengths_to_offsets(key_counts)
        keys[key_offsets[:-1]] = hashes
        return cls(word_ids.astype(np.int32), tokens.bounds, keys, key_offsets)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of every sliding window, padded with -1, and the offsets of each text's windows.

        A text's last window ends with its last word. A text without words has no window.
        """
        lengths = np.diff(self.text_bounds)
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        offsets = lengths_to_offsets((lengths > 0) - (-last_starts // WINDOW_STRIDE))
        text_ids = offsets_to_segment_ids(offsets)
        starts = self.text_bounds[text_ids] + np.minimum(
            (np.arange(len(text_ids)) - offsets[text_ids]) * WINDOW_STRIDE,
            last_starts[text_ids],
        )
        positions = np.arange(WINDOW_WORDS)
        mask = positions < lengths[text_ids, None]
        return (
            np.where(mask, self.words[(starts[:, None] + positions) * mask], -1),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary (``keys``), its log-odds (``leanings``) and the network weights. Index -1 is out-of-vocabulary."""

    keys: np.ndarray
    leanings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        tokenised = Lexed.of(texts)
        inputs = build_word_inputs(
            self.weights,
            self.leanings,
            self._index.get_indexer(tokenised.keys),
            tokenised.key_bounds,
        )
        windows, offsets = tokenised.windows()
        features = _summarise_window_logits(
            compute_window_logits(self.weights, inputs, windows), offsets
        )
        return sigmoid(features @ self.weights["verdict"]) * (np.diff(offsets) > 0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def build_word_inputs(
    weights: Weights, log_odds: np.ndarray, key_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build each word's input features from the vocabulary ids of its keys."""
    word_ids = key_ids[offsets[:-1]]
    ngram_ids = np.delete(key_ids, offsets[:-1])
    ngram_offsets = offsets - np.arange(len(offsets))
    embeddings = weights["embedding"]
    ngram_counts = np.diff(ngram_offsets)
    ngram_means = [
        reduce_segments(np.add, column[ngram_ids], ngram_offsets) / ngram_counts
        for column in (*embeddings, log_odds[1])
    ]
    ngram_maxima = [
        reduce_segments(np.maximum, column[ngram_ids], ngram_offsets)
        for column in log_odds
    ]
    return np.stack(
        [*embeddings[:, word_ids], *ngram_means, *log_odds[:, word_ids], *ngram_maxima],
        axis=1,
        dtype=np.float32,
    )


def attention_forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit, a linear projection of the attention-pooled GRU states, and the backward function."""
    states, gru_backward = run_bidirectional(gru, weights, inputs, mask, learn)
    scores, word_logits = (weights["heads"] @ states).swapaxes(0, 1)
    attention = np.exp(
        scores - scores.max(axis=0, where=mask, initial=-np.inf),
        where=mask,
        out=scores * 0,
    )
    attention /= attention.sum(axis=0)
    pooled = (attention * word_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_heads = (
            np.stack([attention * (word_logits - pooled), attention], axis=1) * d_logits
        )
        d_inputs, gradients = gru_backward(weights["heads"].T @ d_heads)
        head_gradients = {
            "heads": (d_heads @ states.swapaxes(1, 2)).sum(axis=0),
            "offset": d_logits.sum(keepdims=True),
        }
        return d_inputs, gradients | head_gradients

    return pooled + weights["offset"], backward


def compute_window_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute window logits in batches that fit the CPU cache."""
    logits = np.empty(len(windows))
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        word_ids = windows[start : start + _WINDOWS_PER_BATCH].T
        logits[start : start + _WINDOWS_PER_BATCH], _ = attention_forward(
            weights, inputs.take(word_ids, 0).swapaxes(1, 2), word_ids >= 0
        )
    return logits


def train_toxicity(
    toxic_texts: list[str], clean_texts: list[str], seed: int
) -> ToxicityModel:
    """Train the model. If either class has no words, training is skipped and every text gets a low score."""
    rng = np.random.default_rng(seed)
    corpora = [
        Lexed.of(_deduplicate_by_minhash(texts)) for texts in (clean_texts, toxic_texts)
    ]
    keys, counts = _count_keys(corpora)
    class_totals = np.array([[len(corpus.text_bounds) - 1] for corpus in corpora])
    weights = init_recurrent_weights(rng, _INPUT_SIZE, HIDDEN, 3) | {
        "embedding": np.zeros((EMBEDDING, len(keys) + 1), np.float32),
        "heads": init_weight_matrix(rng, 2, 2 * HIDDEN) * np.float32([[1], [0]]),
        "offset": np.float32([-2]),
        "verdict": _MAX_POOLING_WEIGHTS,
    }
    if all(len(corpus.words) for corpus in corpora):
        datasets = [
            _TrainingExamples(corpus, label, keys, counts, class_totals)
            for label, corpus in enumerate(corpora)
        ]
        toxic_fraction = len(datasets[1].worst) / sum(
            len(dataset.worst) for dataset in datasets
        )
        toxic_per_batch = int(
            np.clip(
                toxic_fraction * BATCH_WINDOWS, BATCH_WINDOWS // 8, BATCH_WINDOWS // 3
            )
        )
        optimiser = Adam(weights, NETWORK_RATE, PASSES * STEPS_PER_PASS, WEIGHT_DECAY)
        for pass_index in range(PASSES):
            for dataset in datasets if pass_index else ():
                dataset.find_worst(weights)
            for _ in range(STEPS_PER_PASS):
                _train_step(
                    weights,
                    optimiser,
                    datasets,
                    (BATCH_WINDOWS - toxic_per_batch, toxic_per_batch),
                    rng,
                )
        weights["verdict"] = _fit_document_classifier(
            *(dataset.find_worst(weights) for dataset in datasets)
        )
    return ToxicityModel(
        keys, _compute_log_odds_features(counts, class_totals), weights
    )


def _summarise_window_logits(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: the maximum logit, the soft count and fraction of toxic windows, and a bias term."""
    toxic_count = reduce_segments(np.add, sigmoid(logits) ** 2, offsets)
    toxic_fraction = toxic_count / np.maximum(np.diff(offsets), 1)
    max_logits = reduce_segments(np.maximum, logits, offsets)
    return np.column_stack(
        [
            max_logits,
            4 * np.log1p(toxic_count),
            8 * np.sqrt(toxic_fraction),
            np.full(len(max_logits), 4),
        ]
    )


def _fit_document_classifier(
    clean_features: np.ndarray, toxic_features: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the per-text features, L2-regularised towards max pooling."""
    features = np.concatenate([clean_features, toxic_features])
    labels = np.repeat([0, 1], [len(clean_features), len(toxic_features)])
    coefficients = _MAX_POOLING_WEIGHTS.copy()
    optimiser = Adam({"verdict": coefficients}, rate=0.05, steps=VERDICT_STEPS)
    for _ in range(VERDICT_STEPS):
        errors = sigmoid(features @ coefficients) - labels
        optimiser.step(
            {
                "verdict": errors @ features
                + VERDICT_PENALTY * (coefficients - _MAX_POOLING_WEIGHTS)
            }
        )
    return coefficients


def _deduplicate_by_minhash(texts: list[str]) -> pa.Array:
    """Keep one text per MinHash, so that rare words in a heavily duplicated text do not become proxies for its label."""
    text_by_minhash = {}
    for batch in slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    ):
        text_by_minhash.update(
            zip(
                reduce_segments(np.minimum, *hash_shingles(batch["text"], 5)),
                batch["text"].to_pylist(),
            )
        )
    return pa.array(text_by_minhash.values(), pa.string())


def _count_keys(corpora: list[Lexed]) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and its per-class document frequencies, with a final zero for out-of-vocabulary keys."""
    keys = pd.Index(
        np.concatenate([pd.unique(corpus.keys) for corpus in corpora])
    ).unique()
    counts = np.zeros((len(corpora), len(keys)), np.int32)
    for corpus, doc_frequencies in zip(corpora, counts):
        key_ids = keys.get_indexer(corpus.keys)
        lengths = np.diff(corpus.key_bounds)
        for start, end in pairwise(corpus.text_bounds):
            word_ids = corpus.words[start:end]
            doc_frequencies[
                key_ids[ranges(corpus.key_bounds[word_ids], lengths[word_ids])]
            ] += 1
    in_vocabulary = counts.sum(axis=0) >= MIN_TEXTS
    return keys.to_numpy()[in_vocabulary], np.pad(
        counts[:, in_vocabulary], [(0, 0), (0, 1)]
    )


def _compute_log_odds_features(
    counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Compute each key's smoothed toxic log-odds ratio and log-scaled G-statistic; zero if associated with clean texts."""
    prior = (class_totals + 1) / (class_totals + 1).sum()
    log_counts = np.log(counts / prior + SMOOTHING_TEXTS)
    log_ratio = np.maximum(log_counts[1] - log_counts[0], 0)
    g_statistic = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1) / prior)
    ).sum(axis=0)
    return np.stack(
        [log_ratio / 2, np.log1p(np.maximum(g_statistic, 0) / 8) * (log_ratio > 0)]
    ).astype(np.float32)


class _TrainingExamples:
    """The training texts of one class. Log-odds use leave-one-out counts to mimic scoring an unseen text."""

    def __init__(
        self,
        corpus: Lexed,
        label: int,
        keys: np.ndarray,
        counts: np.ndarray,
        class_totals: np.ndarray,
    ):
        one_hot = np.eye(2, dtype=np.int32)[:, [label]]
        self.leanings = _compute_log_odds_features(
            np.maximum(counts - one_hot, 0), class_totals
        )
        self.rows = pd.Index(keys).get_indexer(corpus.keys)
        self.key_bounds = corpus.key_bounds
        self.windows, self.bounds = corpus.windows()
        word_scores = reduce_segments(
            np.maximum, self.leanings.prod(axis=0)[self.rows], self.key_bounds
        )
        self._choose(np.append(word_scores, np.float32(0))[self.windows].max(axis=1))

    def find_worst(self, weights: Weights) -> np.ndarray:
        """Reselect each text's highest-scoring window and return the features of the texts that have words."""
        inputs = build_word_inputs(weights, self.leanings, self.rows, self.key_bounds)
        self._choose(logits := compute_window_logits(weights, inputs, self.windows))
        return _summarise_window_logits(logits, self.bounds)[np.diff(self.bounds) > 0]

    def draw(
        self, size: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample the selected windows with word dropout. Return the windows, their key ids and per-word key offsets."""
        windows = self.windows[rng.choice(self.worst, size)]
        word_ids = np.maximum(windows, 0).ravel()
        lengths = self.key_bounds[word_ids + 1] - self.key_bounds[word_ids]
        key_ids = self.rows[ranges(self.key_bounds[word_ids], lengths)]
        offsets = lengths_to_offsets(lengths)
        key_ids[offsets[:-1][rng.random(len(word_ids)) < WORD_DROPOUT]] = -1
        return windows, key_ids, offsets

    def _choose(self, window_scores: np.ndarray) -> None:
        text_spans = [
            (start, end) for start, end in pairwise(self.bounds) if end > start
        ]
        self.worst = np.array(
            [start + window_scores[start:end].argmax() for start, end in text_spans]
        )


def _train_step(
    weights: Weights,
    optimiser: Adam,
    datasets: list[_TrainingExamples],
    sizes: tuple[int, int],
    rng: np.random.Generator,
) -> None:
    """Take one gradient step on the cross-entropy of a batch with ``sizes`` clean and toxic windows."""
    samples = [dataset.draw(size, rng) for dataset, size in zip(datasets, sizes)]
    inputs = np.concatenate(
        [
            build_word_inputs(weights, dataset.leanings, *keys)
            for dataset, (_, *keys) in zip(datasets, samples)
        ]
    )
    mask = np.concatenate([windows for windows, _, _ in samples]).T >= 0
    logits, backward = attention_forward(
        weights,
        inputs.reshape(-1, WINDOW_WORDS, _INPUT_SIZE).transpose(1, 2, 0).copy(),
        mask,
        True,
    )
    d_inputs, gradients = backward(
        (sigmoid(logits) - np.repeat(np.float32([0, 1]), sizes)) / sum(sizes)
    )
    optimiser.step(gradients)

    # Update embeddings with plain SGD, so that a word's total update scales with how often it affects the loss.
    d_features = d_inputs.transpose(1, 2, 0).reshape(_INPUT_SIZE, -1)
    key_ids = np.concatenate([key_ids for _, key_ids, _ in samples])
    lengths = np.concatenate([np.diff(offsets) for _, _, offsets in samples])
    for column, d_word, d_ngram_mean in zip(
        weights["embedding"], d_features, d_features[EMBEDDING:]
    ):
        d_keys = np.repeat(d_ngram_mean / (lengths - 1), lengths).astype(np.float32)
        d_keys[lengths_to_offsets(lengths)[:-1]] = d_word
        np.subtract.at(column, key_ids, EMBEDDING_RATE * d_keys)
