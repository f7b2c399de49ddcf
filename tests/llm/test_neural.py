"""Test the analytic gradients against finite differences."""

import numpy as np
import pytest

from cohortwatch.llm.html_blocks import leaf_blocks
from cohortwatch.llm.html_model import (
    BATCH_BLOCKS,
    EMBEDDING,
    HIDDEN,
    extract_block_features,
    compute_loss_gradients,
)
from cohortwatch.llm.neural import run_bidirectional, lstm, init_recurrent_weights
from cohortwatch.llm.quality import compute_risk_gradient
from cohortwatch.llm.toxicity_model import attention_forward

MASK = np.arange(5)[:, None] < [5, 2, 1]


def assert_gradients(loss_fn, params, gradients):
    rng = np.random.default_rng(14)
    for name, gradient in gradients.items():
        step = rng.standard_normal(gradient.shape) * 1e-6
        loss_delta = loss_fn(params | {name: params[name] + step}) - loss_fn(
            params | {name: params[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def random_parameters(weights, **shapes):
    rng = np.random.default_rng(15)
    shapes |= {name: value.shape for name, value in weights.items()}
    return {name: rng.standard_normal(shape) * 0.4 for name, shape in shapes.items()}


def test_gru_attention_gradients_match_finite_differences():
    params = random_parameters(
        init_recurrent_weights(np.random.default_rng(0), 4, 3, 3),
        heads=(2, 6),
        offset=1,
        inputs=(5, 4, 3),
    )
    logits, backward = attention_forward(params, params["inputs"], MASK, learn=True)
    d_inputs, gradients = backward(2 * logits)
    assert not d_inputs.swapaxes(1, 2)[~MASK].any()
    gradients["inputs"] = d_inputs
    assert_gradients(
        lambda perturbed: (
            attention_forward(perturbed, perturbed["inputs"], MASK)[0] ** 2
        ).sum(),
        params,
        gradients,
    )


def test_lstm_block_labeller_gradients_match_finite_differences():
    features = next(
        extract_block_features(
            [leaf_blocks("<nav><a>Home</a></nav><h1>Title</h1><p>Some text.</p>" * 5)]
        )
    )
    features, labels = (
        features.reshape(5, 3, -1).astype(float),
        np.arange(15).reshape(5, 3) % 2,
    )
    shapes = {
        "embedding": (EMBEDDING, features.shape[2]),
        "bias": EMBEDDING,
        "output": 2 * HIDDEN + EMBEDDING,
    }
    params = random_parameters(
        init_recurrent_weights(np.random.default_rng(0), EMBEDDING, HIDDEN, 4),
        offset=1,
        **shapes
    )

    def compute_loss(perturbed):
        inputs = np.maximum(
            features @ perturbed["embedding"].T + perturbed["bias"], 0
        ).swapaxes(1, 2)
        states, _ = run_bidirectional(lstm, perturbed, inputs, MASK)
        logits = (
            perturbed["output"] @ np.concatenate([states, inputs], axis=1)
            + perturbed["offset"]
        )
        return (np.logaddexp(0, logits) - labels * logits)[MASK].sum() / (
            BATCH_BLOCKS // 2
        )

    assert_gradients(
        compute_loss, params, compute_loss_gradients(params, features, labels, MASK)
    )


@pytest.mark.parametrize("shift, overfitted", [(0, False), (4, True)])
def test_pu_risk_gradient_is_corrected_only_when_negative_risk_is_below_zero(
    shift, overfitted
):
    def compute_negative_risk(logits):
        return (
            np.logaddexp(0, logits[4:]).mean()
            - 0.6 * np.logaddexp(0, logits[:4]).mean()
        )

    def compute_loss(perturbed):
        logits = perturbed["logits"]
        return (
            -compute_negative_risk(logits)
            if overfitted
            else 0.6 * np.logaddexp(0, -logits[:4]).mean()
            + compute_negative_risk(logits)
        )

    logits = random_parameters({}, logits=10)["logits"] + shift * (np.arange(10) < 4)
    assert (compute_negative_risk(logits) < 0) == overfitted
    assert_gradients(
        compute_loss,
        {"logits": logits},
        {"logits": compute_risk_gradient(logits[:4], logits[4:], 0.6)},
    )
