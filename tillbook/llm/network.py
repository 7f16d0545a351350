"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS, _BATCH_ROWS = 3000, 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
# Added to each standard deviation so that scaling up low-variance features does not overwhelm the informative ones.
_MIN_FEATURE_SCALE = 0.1
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(1 / 8, 8, 241)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer, and a logit divided by ``temperature``."""

    mean: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[-1] / self.temperature)

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.mean) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> Network:
    """Train a network on labels in [0, 1], holding out every fifth row to calibrate the temperature.

    Rows should be shuffled beforehand. With no rows, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    network = Network(
        mean=features.mean(axis=0) if len(labels) else np.zeros(n_features),
        spread=(
            features.std(axis=0) + _MIN_FEATURE_SCALE
            if len(labels)
            else np.ones(n_features)
        ),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    if len(labels):
        _train(network, features[~is_holdout], labels[~is_holdout], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[is_holdout])[-1], labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    A log-normal prior keeps it near 1 on small samples, where perfect accuracy would otherwise cause overconfidence.
    """

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.sum(np.logaddexp(0, scaled) - labels * scaled)
            + 2 * np.log(temperature) ** 2
        )

    return float(min(_TEMPERATURE_GRID, key=loss))


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train the network in place, minimising cross-entropy with Adam and a learning rate that decays to zero."""
    parameters = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grads + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * network.output_weights,
            logit_grads.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
