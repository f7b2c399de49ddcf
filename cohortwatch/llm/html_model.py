"""Bidirectional LSTM that classifies each HTML block using the whole page as context (Leonhardt et al., 2020)."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from cohortwatch.llm.html_blocks import PATH_BITS, Block
from cohortwatch.llm.html_examples import LabelledPage
from cohortwatch.llm.neural import (
    Adam,
    Weights,
    run_bidirectional,
    lstm,
    init_weight_matrix,
    init_recurrent_weights,
    sigmoid,
)
from cohortwatch.llm.words import SPACE_AND_PUNCTUATION, split_words

WORD_BUCKETS, EMBEDDING, HIDDEN = 64, 24, 16
STEPS, BATCH_BLOCKS = 450, 1024

_NUM_SHAPE_FEATURES = 5
_NUM_FEATURES = PATH_BITS + WORD_BUCKETS + _NUM_SHAPE_FEATURES
_BLOCKS_PER_BATCH = 16_384


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier holding the weights of the embedding, LSTM and output layers."""

    weights: Weights

    def main_texts(self, pages: list[list[Block]]) -> list[str]:
        """Return each page's main text: the blocks with a probability above 0.5, joined by newlines."""
        offsets = lengths_to_offsets([len(blocks) for blocks in pages])
        embeddings = [
            _embed(self.weights, features) for features in extract_block_features(pages)
        ]
        embeddings = np.concatenate(
            embeddings or [np.empty((0, EMBEDDING), np.float32)]
        )
        is_main = np.zeros(offsets[-1], bool)
        for block_indices, mask in _padded_batches(
            offsets, np.arange(len(pages)), _BLOCKS_PER_BATCH
        ):
            logits, *_ = _compute_block_logits(
                self.weights, embeddings[block_indices], mask
            )
            is_main[block_indices[mask]] = logits[mask] > 0
        return [
            "\n".join(
                block.text
                for block, is_main_block in zip(blocks, is_main[start:])
                if is_main_block
            )
            for blocks, start in zip(pages, offsets)
        ]


def extract_block_features(pages: list[list[Block]]) -> Iterator[np.ndarray]:
    """Yield feature batches with one row per block: tag path, hashed words, and length, link and sibling features."""
    blocks_with_shapes = [
        pair
        for blocks in pages
        for pair in zip(blocks, _extract_shape_features(blocks))
    ]
    for start in range(0, len(blocks_with_shapes), _BLOCKS_PER_BATCH):
        blocks, shapes = zip(*blocks_with_shapes[start : start + _BLOCKS_PER_BATCH])
        packed_paths = b"".join(
            block.path.to_bytes(PATH_BITS // 8 + 1, "little") for block in blocks
        )
        packed_paths = np.frombuffer(packed_paths, np.uint8).reshape(len(blocks), -1)
        paths = np.unpackbits(packed_paths, axis=1, count=PATH_BITS, bitorder="little")

        words = split_words(
            pa.array([block.text for block in blocks]), SPACE_AND_PUNCTUATION
        )
        flat_indices = offsets_to_segment_ids(words.bounds) * WORD_BUCKETS + (
            words.hashes() % np.uint64(WORD_BUCKETS)
        ).view(np.int64)
        counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        yield np.hstack(
            [paths, counts / (np.diff(words.bounds)[:, None] + 4), shapes],
            dtype=np.float32,
        )


def train_labeller(pages: list[LabelledPage], seed: int) -> BlockLabeller:
    """Train the network on whole pages with cross-entropy loss."""
    rng = np.random.default_rng(seed)
    features = np.concatenate(
        list(extract_block_features([page.blocks for page in pages]))
    )
    labels = np.float32([label for page in pages for label in page.labels])
    offsets = lengths_to_offsets([len(page.blocks) for page in pages])
    weights = init_recurrent_weights(rng, EMBEDDING, HIDDEN, 4) | {
        "embedding": init_weight_matrix(rng, EMBEDDING, _NUM_FEATURES),
        "bias": np.full(EMBEDDING, 0.1, np.float32),
        "output": init_weight_matrix(rng, 1, 2 * HIDDEN + EMBEDDING)[0],
        "offset": np.zeros(1, np.float32),
    }
    optimiser = Adam(weights, rate=0.02, steps=STEPS, decay=0.05)
    batches = []
    for _ in range(STEPS):
        if not batches:
            batches = list(
                _padded_batches(offsets, rng.permutation(len(pages)), BATCH_BLOCKS)
            )
            rng.shuffle(batches)
        block_indices, mask = batches.pop()
        optimiser.step(
            compute_loss_gradients(
                weights, features[block_indices], labels[block_indices], mask
            )
        )
    return BlockLabeller(weights)


def compute_loss_gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss. ``features`` has shape (blocks, pages, features)."""
    embeddings = _embed(weights, features)
    logits, output_features, backward = _compute_block_logits(
        weights, embeddings, mask, learn=True
    )
    d_logits = (
        (sigmoid(logits) - labels) * mask / max(int(mask.sum()), BATCH_BLOCKS // 2)
    )
    d_output_features = weights["output"][:, None] * d_logits[:, None]
    d_inputs, gradients = backward(d_output_features[:, : 2 * HIDDEN])
    d_embeddings = (d_inputs + d_output_features[:, 2 * HIDDEN :]).swapaxes(1, 2) * (
        embeddings > 0
    )
    return gradients | {
        "embedding": d_embeddings.reshape(-1, EMBEDDING).T
        @ features.reshape(-1, _NUM_FEATURES),
        "bias": d_embeddings.sum(axis=(0, 1)),
        "output": (output_features * d_logits[:, None]).sum(axis=(0, 2)),
        "offset": d_logits.sum().reshape(1),
    }


def _extract_shape_features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.parent] += len(block.text)
    total_chars = chars_by_parent.total()
    prev_parent = None
    for text, _, link_density, parent in blocks:
        yield len(text) / (len(text) + 80), link_density, text[
            -1
        ] in ".!?。", parent == prev_parent, chars_by_parent[parent] / total_chars
        prev_parent = parent


def _embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["embedding"].T + weights["bias"], 0)


def _compute_block_logits(
    weights: Weights, embeddings: np.ndarray, mask: np.ndarray, learn: bool = False
) -> tuple:
    """Compute each block's logit from its embedding and its forward and backward hidden states."""
    inputs = np.ascontiguousarray(embeddings.swapaxes(1, 2))
    states, backward = run_bidirectional(lstm, weights, inputs, mask, learn)
    output_features = np.concatenate([states, inputs], axis=1)
    return (
        weights["output"] @ output_features + weights["offset"],
        output_features,
        backward,
    )


def _padded_batches(
    offsets: np.ndarray, page_indices: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket whole pages by length and yield about ``batch_size`` block indices at a time, with a non-padding mask."""
    lengths = np.diff(offsets)
    page_indices = page_indices[lengths[page_indices] > 0]
    length_buckets = np.ceil(np.log2(np.maximum(lengths[page_indices], 32)))
    order = length_buckets.argsort(kind="stable")
    for start, end in pairwise(find_run_offsets(length_buckets[order])):
        bucket_pages = page_indices[order[start:end]]
        for batch in np.array_split(
            bucket_pages,
            min(len(bucket_pages), -(-lengths[bucket_pages].sum() // batch_size)),
        ):
            steps = np.arange(lengths[batch].max())[:, None]
            mask = steps < lengths[batch]
            yield (offsets[batch] + steps) * mask, mask
