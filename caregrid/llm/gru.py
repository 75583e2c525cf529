"""A small recurrent classifier of word windows, in numpy.

Two gated recurrent networks read a window forwards and backwards; attention
pools their states into one vector, and a linear layer gives the log odds.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int) -> Weights:
    """Random starting weights for both directions, the attention and the output."""
    rng = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {"attend": normal(2 * hidden), "out": normal(2 * hidden), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        weights[side + "W"] = normal(inputs, 3 * hidden)
        weights[side + "U"] = normal(hidden, 3 * hidden)
        weights[side + "c"] = np.zeros(3 * hidden, np.float32)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def states(steps: np.ndarray, U: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction from its weighted inputs ``[time, window, 3 * hidden]``."""
    size = U.shape[0]
    h = np.zeros((steps.shape[1], size), steps.dtype)
    out = np.empty((*steps.shape[:2], size), steps.dtype)
    for t, x in enumerate(steps):
        u = h @ U
        gates = sigmoid(x[:, : 2 * size] + u[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size :] + r * u[:, 2 * size :])
        if keep is not None:
            keep.append((h, u[:, 2 * size :], z, r, new))
        h = new + z * (h - new)
        out[t] = h
    return out


def pooled(h: np.ndarray, real: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds, pooled states and attention; ``real`` marks steps that are words."""
    e = np.where(real, h @ weights["attend"], np.float32(-1e9))
    a = np.exp(e - e.max(0))
    a /= a.sum(0)
    context = np.einsum("tn,tnh->nh", a, h)
    return context @ weights["out"] + weights["bias"], context, a


def weighted_inputs(features: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """What each row of features adds to the gates of both directions; the last row is for no word."""
    features = np.vstack([features, np.zeros((1, features.shape[1]), features.dtype)])
    return features @ weights["fW"] + weights["fc"], features @ weights["bW"] + weights["bc"]


def log_odds(words: np.ndarray, weighted: tuple[np.ndarray, np.ndarray], weights: Weights) -> np.ndarray:
    """Log odds of windows ``[time, window]`` of row numbers of the inputs; -1 is no word."""
    forth = states(weighted[0][words], weights["fU"])
    back = states(weighted[1][words[::-1]], weights["bU"])[::-1]
    return pooled(np.concatenate([forth, back], 2), words >= 0, weights)[0]


def gradients(x: np.ndarray, real: np.ndarray, labels: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean log loss of windows ``x [time, window, input]`` and its gradient by weight."""
    kept: dict[str, list] = {"f": [], "b": []}
    turned = {"f": x, "b": x[::-1]}
    forth, back = (states(turned[s] @ weights[s + "W"] + weights[s + "c"], weights[s + "U"], kept[s]) for s in "fb")
    h = np.concatenate([forth, back[::-1]], 2)
    odds, context, a = pooled(h, real, weights)
    p = sigmoid(odds)
    loss = float(np.mean(np.logaddexp(0, odds) - labels * odds))
    d_odds = (p - labels) / len(labels)
    grad = {"out": context.T @ d_odds, "bias": d_odds.sum(keepdims=True)}
    d_context = np.outer(d_odds, weights["out"])
    d_a = np.einsum("tnh,nh->tn", h, d_context)
    d_e = a * (d_a - (a * d_a).sum(0))
    grad["attend"] = np.einsum("tn,tnh->h", d_e, h)
    d_h = a[:, :, None] * d_context + d_e[:, :, None] * weights["attend"]
    size = weights["fU"].shape[0]
    for s, d_out in (("f", d_h[:, :, :size]), ("b", d_h[::-1, :, size:])):
        U = weights[s + "U"]
        d_x = np.empty((*d_out.shape[:2], 3 * size), x.dtype)
        d_U, carried = np.zeros_like(U), np.zeros(d_out.shape[1:], x.dtype)
        for t in range(len(d_out) - 1, -1, -1):
            before, u, z, r, new = kept[s][t]
            d = d_out[t] + carried
            d_new = d * (1 - z) * (1 - new * new)
            d_x[t] = np.concatenate([d * (before - new) * z * (1 - z), d_new * u * r * (1 - r), d_new], 1)
            d_u = np.concatenate([d_x[t][:, : 2 * size], d_new * r], 1)
            d_U += before.T @ d_u
            carried = d * z + d_u @ U.T
        grad[s + "U"], grad[s + "c"] = d_U, d_x.sum((0, 1))
        grad[s + "W"] = np.einsum("tni,tnh->ih", turned[s], d_x)
    return loss, grad


class Adam:
    """Gradient steps with running first and second moments."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grad: Weights) -> None:
        self.steps += 1
        for k, g in grad.items():
            self.first[k] = 0.9 * self.first[k] + 0.1 * g
            self.second[k] = 0.99 * self.second[k] + 0.01 * g * g
            mean, square = self.first[k] / (1 - 0.9**self.steps), self.second[k] / (1 - 0.99**self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.weights[k].dtype)
