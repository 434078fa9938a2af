"""A small bidirectional gated recurrent network over bytes, in numpy.

Arrays have features first and sequences last, so that every step works on
contiguous rows. Byte 0 pads sequences and has no weight in the loss.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(hidden: int, classes: int, seed: int = 3) -> Weights:
    """Random weights: per direction a row of gate inputs for each byte, and the
    recurrent matrix of the three gates; then the output layer of both."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {"out": draw(classes, 2 * hidden, scale=0.3), "bias": np.zeros((classes, 1), np.float32)}
    for way in ("ahead", "behind"):
        weights[f"{way}_in"] = draw(3 * hidden, 256, scale=0.3)
        weights[f"{way}_again"] = draw(3 * hidden, hidden, scale=1 / np.sqrt(hidden))
    return weights


def _run(inputs: np.ndarray, again: np.ndarray, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states by step for ``steps``, bytes by time and sequence."""
    n = again.shape[1]
    state = np.zeros((n, steps.shape[1]), np.float32)
    states = np.empty((len(steps), *state.shape), np.float32)
    for t, read in enumerate(steps):
        fed, own = np.take(inputs, read, axis=1), again @ state
        gates = _sigmoid(fed[: 2 * n] + own[: 2 * n])
        update, reset = gates[:n], gates[n:]
        new = np.tanh(fed[2 * n :] + reset * own[2 * n :])
        if keep is not None:
            keep.append((state, update, reset, new, own[2 * n :]))
        state = states[t] = new + update * (state - new)
    return states


def probabilities(weights: Weights, steps: np.ndarray) -> np.ndarray:
    """Class probabilities as [time, class, sequence] for every position."""
    ahead = _run(weights["ahead_in"], weights["ahead_again"], steps)
    behind = _run(weights["behind_in"], weights["behind_again"], steps[::-1])[::-1]
    return _classes(weights, ahead, behind)


def _classes(weights: Weights, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    n = ahead.shape[1]
    scores = weights["out"][:, :n] @ ahead + weights["out"][:, n:] @ behind + weights["bias"]
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(weights: Weights, steps: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """The mean loss over all positions, and its gradients, through time."""
    kept = {"ahead": [], "behind": []}
    ahead = _run(weights["ahead_in"], weights["ahead_again"], steps, kept["ahead"])
    behind = _run(weights["behind_in"], weights["behind_again"], steps[::-1], kept["behind"])[::-1]
    found = _classes(weights, ahead, behind)
    n, real = ahead.shape[1], (steps != 0)[:, None, :]
    total = max(1, real.sum())
    right = np.arange(len(weights["bias"]))[:, None] == labels
    loss = float(-(np.log(found + 1e-9) * right * real).sum() / total)
    error = ((found - right) * real / total).astype(np.float32)
    both = np.concatenate([ahead, behind], axis=1)
    out = {"out": np.einsum("tcb,thb->ch", error, both, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
    back = weights["out"].T @ error
    out |= _back(weights["ahead_again"], steps, kept["ahead"], back[:, :n], "ahead")
    out |= _back(weights["behind_again"], steps[::-1], kept["behind"], back[::-1, n:], "behind")
    return loss, out


def _back(again: np.ndarray, steps: np.ndarray, kept: list, errors: np.ndarray, way: str) -> Weights:
    n = again.shape[1]
    d_in, d_again = np.zeros((3 * n, 256), np.float32), np.zeros_like(again)
    later = np.zeros_like(errors[0])
    for t in range(len(steps) - 1, -1, -1):
        state, update, reset, new, own = kept[t]
        error = errors[t] + later
        d_new = error * (1 - update) * (1 - new * new)
        d_update = error * (state - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        fed = np.concatenate([d_update, d_reset, d_new])
        d_in += fed @ (steps[t][:, None] == np.arange(256)).astype(np.float32)
        fed[2 * n :] *= reset
        d_again += fed @ state.T
        later = error * update + again.T @ fed
    return {f"{way}_in": d_in, f"{way}_again": d_again}


def train(steps: np.ndarray, labels: np.ndarray, classes: int, hidden: int, rounds: int, batch: int, rate: float = 0.02) -> Weights:
    """Weights fitted to labelled sequences with Adam, over random batches."""
    weights = new_weights(hidden, classes)
    rng = np.random.default_rng(5)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for i in range(1, rounds + 1):
        chosen = rng.integers(0, steps.shape[1], batch)
        _, slopes = gradients(weights, steps[:, chosen], labels[chosen])
        for k, slope in slopes.items():
            slope = np.clip(slope, -1, 1)
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope * slope - square[k])
            step = mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
            weights[k] = weights[k] - rate * (1 - 0.9 * i / rounds) * step
    return weights
