"""A small bidirectional gated recurrent network with attention pooling, trained in numpy.

It scores windows of a fixed number of steps.  Arrays are laid out step by step: (steps, windows, ...).
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
_RATE, _DECAY = 0.02, 1e-4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(inputs: int, seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = {"attend": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for way in "fb":
        sizes |= {f"{way}_in": (inputs, 3 * HIDDEN), f"{way}_state": (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
    return {k: (rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in sizes.items()}


def _run(net: dict, way: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of one direction: update gate, reset gate and candidate share one product a step."""
    into, state, bias = net[f"{way}_in"], net[f"{way}_state"], net[f"{way}_bias"]
    steps, n, _ = x.shape
    states = np.zeros((steps, n, HIDDEN), np.float32)
    h = np.zeros((n, HIDDEN), np.float32)
    for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
        given, kept = x[t] @ into + bias, h @ state
        gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((t, h, update, reset, new, kept[:, 2 * HIDDEN :]))
        h = new + update * (h - new)
        states[t] = h
    return states


def _pool(net: dict, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
    seen = np.tanh(states @ net["attend"])
    weight = np.where(real, seen @ net["focus"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    return seen, weight, (states * weight[:, :, None]).sum(axis=0)


def window_scores(net: dict, x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Log odds of each window; ``real`` marks the steps that are not padding."""
    states = np.concatenate([_run(net, way, x) for way in "fb"], axis=2)
    return _pool(net, states, real)[2] @ net["out"] + net["bias"][0]


def gradients(net: dict, x: np.ndarray, real: np.ndarray, y: np.ndarray, weight_of: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted cross-entropy, by back-propagation through time."""
    traces = {"f": [], "b": []}
    states = np.concatenate([_run(net, way, x, traces[way]) for way in "fb"], axis=2)
    seen, weight, pooled = _pool(net, states, real)
    error = ((_sigmoid(pooled @ net["out"] + net["bias"][0]) - y) * weight_of / weight_of.sum()).astype(np.float32)
    g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    g["focus"] = np.einsum("tnh,tn->h", seen, d_score)
    d_seen = d_score[:, :, None] * net["focus"] * (1 - seen**2)
    g["attend"] = np.einsum("tni,tnj->ij", states, d_seen)
    d_states = weight[:, :, None] * d_pooled + d_seen @ net["attend"].T
    for k, way in enumerate("fb"):
        state = net[f"{way}_state"]
        g |= {name: np.zeros_like(net[name]) for name in (f"{way}_in", f"{way}_state", f"{way}_bias")}
        d_h = np.zeros(x.shape[1:2] + (HIDDEN,), np.float32)
        for t, h, update, reset, new, kept in reversed(traces[way]):
            d_h = d_h + d_states[t][:, k * HIDDEN : (k + 1) * HIDDEN]
            d_new = d_h * (1 - update) * (1 - new**2)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * kept * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            g[f"{way}_in"] += x[t].T @ d_given
            g[f"{way}_bias"] += d_given.sum(axis=0)
            g[f"{way}_state"] += h.T @ d_kept
            d_h = d_h * update + d_kept @ state.T
    return g


def train(x: np.ndarray, real: np.ndarray, y: np.ndarray, weight_of: np.ndarray, steps: int = 300, batch: int = 256, seed: int = 3) -> dict:
    """Fit a new network with Adam on random batches; the same input gives the same network."""
    net, rng = new_network(x.shape[2], seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, len(y), min(batch, len(y)))
        g = gradients(net, x[:, some], real[:, some], y[some], weight_of[some])
        for k in net:
            grad = g[k] + _DECAY * net[k]
            first[k] = 0.9 * first[k] + 0.1 * grad
            second[k] = 0.99 * second[k] + 0.01 * grad**2
            rate = _RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            net[k] = net[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            net[k] = net[k].astype(np.float32)
    return net
