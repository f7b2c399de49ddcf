"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. The positive class prior is
found by best-bin estimation (Garg et al., 2021). Given that prior, the loss on the unobserved negatives can be
estimated from the two samples. A small network minimises the resulting risk, which is constrained to be
non-negative to prevent overfitting (Kiryo et al., 2017).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    build_batch,
    offsets_to_segment_ids,
    reduce_segments,
    splitmix64,
    flatten_lists,
)
from cohortwatch.llm.frames import (
    select_ids_and_texts,
    cast_id_to_long,
    map_slices,
    score_text,
)
from cohortwatch.llm.neural import Adam, Weights, init_weight_matrix, sigmoid
from cohortwatch.llm.samples import sample_ids
from cohortwatch.llm.words import split_words, to_utf8_bytes

HIDDEN, STEPS, BATCH_ROWS = 16, 400, 1024
# Confidence level and clipping bounds for the class prior estimate.
CONFIDENCE, PRIOR_BOUNDS = 0.9, (0.01, 0.99)

_BYTE_CLASSES = [
    *(char.encode() for char in string.punctuation),
    *(
        chars.encode()
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    bytes(range(128, 256)),
]
_BYTE_CLASS_MATRIX = np.array(
    [[value in byte_class for byte_class in _BYTE_CLASSES] for value in range(256)],
    np.float64,
)
NUM_FEATURES = len(_BYTE_CLASSES) + 9
_FEATURE_SCHEMA = pa.schema({"doc_id": pa.int64(), "features": pa.list_(pa.float32())})


@dataclass(frozen=True)
class QualityModel:
    """The estimated positive class prior and the weights of a network over ``extract_text_features``."""

    prior: float
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for texts without words."""
        features = extract_text_features(texts)
        return sigmoid(_forward(self.weights, features.astype(np.float64))[0]) * (
            features[:, 0] > 0
        )


def fit_quality(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = 20_000, seed: int = 42
) -> QualityModel:
    """Fit on up to ``sample_rows`` documents whose ``doc_id`` is in ``trusted``, and up to as many from the corpus.

    Features are extracted in Spark, and only a few dozen per text are collected to the driver. Duplicate ids count
    once. Rows with a null id or no words, and trusted ids with no matching document, are excluded from training.
    If either sample is then empty, the model is untrained and every text with words scores 0.5.
    """
    texts = select_ids_and_texts(documents)

    def extract_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return build_batch(
            _FEATURE_SCHEMA,
            doc_id=batch["doc_id"],
            features=list(extract_text_features(batch["text"])),
        )

    def sample_features(ids: DataFrame) -> np.ndarray:
        sampled_texts = texts.join(
            F.broadcast(sample_ids(ids, sample_rows, seed)), "doc_id"
        )
        doc_features = (
            map_slices(sampled_texts, extract_batch_features, _FEATURE_SCHEMA)
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
        )
        features = flatten_lists(doc_features.toArrow().sort_by("doc_id")["features"])[
            0
        ].reshape(-1, NUM_FEATURES)
        return features[features[:, 0] > 0]

    ids = texts.select("doc_id")
    return train_quality(
        sample_features(
            ids.join(trusted.select(cast_id_to_long()), "doc_id", "left_semi")
        ),
        sample_features(ids),
        seed,
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 to ``documents``, replacing any existing column of that name.

    Only ``text`` is read, and it is never truncated. Null, empty and blank texts score 0. Rows are scored
    independently: duplicates are preserved, other columns may be null, and empty input gives an empty result.
    """
    return documents.withColumn("score", score_text(model.score))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract language-agnostic features for text length, word length, repetition and character distribution.

    The first feature is zero if and only if the text has no words. Fractions are square-root transformed to
    spread out small values.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    text_ids = offsets_to_segment_ids(words.bounds).view(np.uint64)
    hashes = words.hashes()

    def sqrt_mean(values: np.ndarray) -> np.ndarray:
        return np.sqrt(
            reduce_segments(np.add, values.astype(np.int64), words.bounds)
            / np.maximum(word_counts, 1)
        )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.bounds[:-1][word_counts > 0]] = 0
        return shifted

    def score_repetition(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_ids << np.uint64(40) | values >> np.uint64(24))
        return sqrt_mean(sorted_keys == lag(sorted_keys))

    bigrams = splitmix64(lag(hashes)) ^ hashes
    trigrams = splitmix64(lag(bigrams)) ^ hashes
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
            for encoded in to_utf8_bytes(texts)
        ]
    )
    byte_fractions = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    length_features = [
        sqrt_mean(words.lengths) / 4,
        sqrt_mean(words.lengths == 1),
        sqrt_mean(words.lengths <= 3),
        sqrt_mean(words.lengths > 15),
    ]
    repetition_features = [
        sqrt_mean(hashes == lag(hashes)),
        score_repetition(hashes),
        score_repetition(bigrams),
        score_repetition(trigrams),
    ]
    columns = [
        np.log1p(word_counts) / 10,
        *length_features,
        *repetition_features,
        np.sqrt(byte_fractions @ _BYTE_CLASS_MATRIX),
    ]
    return np.minimum(np.column_stack(columns), 1).astype(np.float32)


def train_quality(
    trusted: np.ndarray, unlabelled: np.ndarray, seed: int
) -> QualityModel:
    """Estimate the class prior and minimise the non-negative PU risk on two feature matrices."""
    rng = np.random.default_rng(seed)
    if not len(trusted) or not len(unlabelled):
        return QualityModel(0.5, _init_weights(rng))
    prior = estimate_prior(trusted, unlabelled, rng)
    # Overestimating the prior lets a whole category of low-quality text pass, while slightly underestimating it
    # only dampens positive scores. Training therefore uses the estimate minus its standard error.
    std_error = np.sqrt(prior * (1 - prior) * (1 / len(trusted) + 1 / len(unlabelled)))
    conservative_prior = float(max(prior - std_error, PRIOR_BOUNDS[0]))
    return QualityModel(
        prior, _minimise_risk(trusted, unlabelled, conservative_prior, rng)
    )


def estimate_prior(
    trusted: np.ndarray, unlabelled: np.ndarray, rng: np.random.Generator
) -> float:
    """Estimate the fraction of ``unlabelled`` that follows the same distribution as ``trusted``.

    Above a score threshold that no negative reaches, the ratio of the unlabelled to the trusted tail fraction
    equals the prior. The threshold is chosen to minimise an upper confidence bound on that ratio. Scores are
    out-of-fold: each half of the rows is scored by a preliminary classifier fitted on the other half.
    """
    if min(len(trusted), len(unlabelled)) < 2:
        return 0.5
    folds = [
        np.array_split(rng.permutation(sample), 2) for sample in (trusted, unlabelled)
    ]
    ranks = [[], []]
    for fold in (0, 1):
        weights = _minimise_risk(folds[0][fold], folds[1][fold], 0.5, rng)
        scores = [
            _forward(weights, sample_folds[1 - fold])[0] for sample_folds in folds
        ]
        for sample_ranks, sample_scores in zip(ranks, scores):
            sample_ranks.append(
                np.searchsorted(np.sort(scores[0]), sample_scores, side="right")
                / len(scores[0])
            )
    trusted_ranks, unlabelled_ranks = (
        np.sort(np.concatenate(sample_ranks)) for sample_ranks in ranks
    )
    trusted_tail, unlabelled_tail = (
        1 - np.searchsorted(sample, trusted_ranks) / len(sample)
        for sample in (trusted_ranks, unlabelled_ranks)
    )
    margin = sum(
        np.sqrt(np.log(4 / (1 - CONFIDENCE)) / (2 * len(sample)))
        for sample in (trusted_ranks, unlabelled_ranks)
    )
    best_idx = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / trusted_tail[best_idx], *PRIOR_BOUNDS)
    )


def compute_risk_gradient(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the PU risk gradient with respect to the trusted and unlabelled logits, under the logistic loss.

    The risk is ``prior * E_trusted[positive loss] + max(0, E_unlabelled[negative loss] - prior *
    E_trusted[negative loss])``. The true negative-class risk cannot be below zero, so when its estimate is,
    the step performs gradient ascent on that term instead.
    """
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, trusted).mean()
    )
    d_negative_risk = np.concatenate(
        [
            -prior * sigmoid(trusted) / len(trusted),
            sigmoid(unlabelled) / len(unlabelled),
        ]
    )
    if negative_risk < 0:
        return -d_negative_risk
    return d_negative_risk + np.concatenate(
        [-prior * sigmoid(-trusted) / len(trusted), np.zeros_like(unlabelled)]
    )


def _init_weights(rng: np.random.Generator) -> Weights:
    return {
        "hidden": init_weight_matrix(rng, HIDDEN, NUM_FEATURES),
        "bias": np.zeros(HIDDEN, np.float32),
        "output": np.zeros(HIDDEN, np.float32),
        "offset": np.zeros(1, np.float32),
    }


def _forward(weights: Weights, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["hidden"].T + weights["bias"], 0)
    return hidden @ weights["output"] + weights["offset"], hidden


def _minimise_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float, rng: np.random.Generator
) -> Weights:
    def sample_batch(rows: np.ndarray) -> np.ndarray:
        return rows[rng.choice(len(rows), min(len(rows), BATCH_ROWS), replace=False)]

    weights = _init_weights(rng)
    optimiser = Adam(weights, rate=0.02, steps=STEPS, decay=0.1)
    for _ in range(STEPS):
        trusted_batch = sample_batch(trusted)
        features = np.concatenate([trusted_batch, sample_batch(unlabelled)])
        logits, hidden = _forward(weights, features)
        d_logits = compute_risk_gradient(
            logits[: len(trusted_batch)], logits[len(trusted_batch) :], prior
        )
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        optimiser.step(
            {
                "hidden": d_hidden.T @ features,
                "bias": d_hidden.sum(axis=0),
                "output": d_logits @ hidden,
                "offset": d_logits.sum(keepdims=True),
            }
        )
    return weights
