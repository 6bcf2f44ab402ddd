"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    """Random weights: per direction one matrix for inputs and one for the state, then attention and output."""
    rng = np.random.default_rng(seed)
    shapes = {f"{name}{way}": shape for way in "<>" for name, shape in (
        ("in", (inputs, 3 * hidden)), ("state", (hidden, 3 * hidden)), ("bias", (3 * hidden,)))}
    shapes |= {"look": (2 * hidden, hidden), "weigh": (hidden,), "out": (2 * hidden,), "shift": (1,)}
    return {k: rng.normal(0, 0.3, s).astype(np.float32) if len(s) > 1 or k in ("weigh", "out") else np.zeros(s, np.float32)
            for k, s in shapes.items()}


def _pass(w: Weights, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every step, for x of (steps, windows, inputs); way ">" runs forwards."""
    n = w["state" + way].shape[0]
    h, states, kept = np.zeros((x.shape[1], n), np.float32), np.zeros((*x.shape[:2], n), np.float32), []
    for t in range(len(x)) if way == ">" else reversed(range(len(x))):
        fed, back = x[t] @ w["in" + way] + w["bias" + way], h @ w["state" + way]
        gates = _sigmoid(fed[:, :2 * n] + back[:, :2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(fed[:, 2 * n:] + reset * back[:, 2 * n:])
        kept.append((t, h, keep, reset, fresh, back[:, 2 * n:]))
        h = states[t] = keep * h + (1 - keep) * fresh
    return states, kept


def _pass_back(w: Weights, way: str, x: np.ndarray, kept: list, d_states: np.ndarray) -> Weights:
    """Gradients of one direction's weights."""
    grads = {k + way: np.zeros_like(w[k + way]) for k in ("in", "state", "bias")}
    dh = np.zeros_like(d_states[0])
    for t, before, keep, reset, fresh, back in reversed(kept):
        dh = dh + d_states[t]
        d_fresh = dh * (1 - keep) * (1 - fresh**2)
        d_keep = dh * (before - fresh) * keep * (1 - keep)
        d_reset = d_fresh * back * reset * (1 - reset)
        d_back = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
        d_fed = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
        grads["in" + way] += x[t].T @ d_fed
        grads["bias" + way] += d_fed.sum(axis=0)
        grads["state" + way] += before.T @ d_back
        dh = dh * keep + d_back @ w["state" + way].T
    return grads


def logits(w: Weights, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """One logit per window, for x of (steps, windows, inputs), and what ``gradients`` needs."""
    ahead, kept_ahead = _pass(w, ">", x)
    behind, kept_behind = _pass(w, "<", x)
    states = np.concatenate([ahead, behind], axis=2)
    seen = np.tanh(states @ w["look"])
    weight = np.exp(seen @ w["weigh"])
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    return pooled @ w["out"] + w["shift"], (states, seen, weight, pooled, kept_ahead, kept_behind)


def gradients(w: Weights, x: np.ndarray, y: np.ndarray) -> tuple[float, Weights]:
    """Mean logistic loss of labels ``y`` and its gradient."""
    z, (states, seen, weight, pooled, kept_ahead, kept_behind) = logits(w, x)
    dz = (_sigmoid(z) - y) / len(y)
    d_pooled = dz[:, None] * w["out"]
    d_states = weight[:, :, None] * d_pooled
    d_weight = (states * d_pooled).sum(axis=2)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_seen = d_score[:, :, None] * w["weigh"] * (1 - seen**2)
    d_states = d_states + d_seen @ w["look"].T
    n = w["state>"].shape[0]
    grads = _pass_back(w, ">", x, kept_ahead, d_states[:, :, :n]) | _pass_back(w, "<", x, kept_behind, d_states[:, :, n:])
    grads |= {"look": np.einsum("tbi,tbj->ij", states, d_seen), "weigh": np.einsum("tb,tbj->j", d_score, seen),
              "out": pooled.T @ dz, "shift": dz.sum(keepdims=True)}
    return float(np.mean(np.logaddexp(0, z) - y * z)), grads


def train(x: np.ndarray, y: np.ndarray, hidden: int = 6, steps: int = 300, batch: int = 128, rate: float = 0.03) -> Weights:
    """Fit the network with Adam on windows ``x`` of (steps, windows, inputs), half of each batch from either label."""
    w, rng = new_weights(x.shape[2], hidden), np.random.default_rng(1)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    sides = [np.flatnonzero(y == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, batch // 2) for side in sides])
        _, grads = gradients(w, x[:, rows], y[rows])
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            moved = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            w[k] = (w[k] - rate * (1 - step / (steps + 1)) * moved).astype(np.float32)
    return w
