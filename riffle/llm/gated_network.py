"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word vectors and gives each window a probability. Windows are
rows of one batch, so a step of the network is a few matrix operations for all.
"""

from __future__ import annotations

import sys

import numpy as np

from riffle.functions.shipping import ship_with_tasks


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, attention: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def matrix(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {}
    for way in ("forward", "backward"):
        weights[f"{way}_in"] = matrix(inputs, 3 * hidden)
        weights[f"{way}_bias"] = np.zeros(3 * hidden, np.float32)
        weights[f"{way}_state"] = matrix(hidden, 3 * hidden)
    return weights | {"attend": matrix(2 * hidden, attention), "attend_bias": np.zeros(attention, np.float32),
                      "attend_to": matrix(attention), "out": matrix(2 * hidden), "out_bias": np.zeros(1, np.float32)}


def _recur(projected: np.ndarray, mask: np.ndarray, state: np.ndarray, reverse: bool, trace: list | None) -> np.ndarray:
    """Hidden states (windows, steps, hidden) from inputs already multiplied by the input weights."""
    rows, steps, width = projected.shape
    size = width // 3
    hidden = np.zeros((rows, size), np.float32)
    out = np.empty((rows, steps, size), np.float32)
    for t in range(steps - 1, -1, -1) if reverse else range(steps):
        inner = hidden @ state
        gates = sigmoid(projected[:, t, :2 * size] + inner[:, :2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(projected[:, t, 2 * size:] + reset * inner[:, 2 * size:])
        following = np.where(mask[:, t, None], new + keep * (hidden - new), hidden)
        if trace is not None:
            trace.append((t, hidden, inner[:, 2 * size:], keep, reset, new))
        hidden = following
        out[:, t] = hidden
    return out


def _recur_back(trace: list, grad_out: np.ndarray, mask: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the state weights."""
    rows, steps, size = grad_out.shape
    grad_in, grad_state = np.zeros((rows, steps, 3 * size), np.float32), np.zeros_like(state)
    carried = np.zeros((rows, size), np.float32)
    for t, hidden, inner_new, keep, reset, new in reversed(trace):
        grad = carried + grad_out[:, t]
        live = np.where(mask[:, t, None], grad, 0)
        g_new = live * (1 - keep) * (1 - new * new)
        g_keep = live * (hidden - new) * keep * (1 - keep)
        g_reset = g_new * inner_new * reset * (1 - reset)
        grad_in[:, t] = np.concatenate([g_keep, g_reset, g_new], 1)
        g_inner = np.concatenate([g_keep, g_reset, g_new * reset], 1)
        grad_state += hidden.T @ g_inner
        carried = grad - live + live * keep + g_inner @ state.T
    return grad_in, grad_state


def forward(weights: dict, to_forward: np.ndarray, to_backward: np.ndarray, mask: np.ndarray,
            trace: dict | None = None) -> np.ndarray:
    """Logit of each window. The inputs are projected by each direction's weights;
    `mask` is false where a window has no word. With `trace`, keeps what `gradients` needs."""
    steps = {way: [] if trace is not None else None for way in ("forward", "backward")}
    states = np.concatenate([_recur(to_forward, mask, weights["forward_state"], False, steps["forward"]),
                             _recur(to_backward, mask, weights["backward_state"], True, steps["backward"])], 2)
    seen = np.tanh(states @ weights["attend"] + weights["attend_bias"])
    pull = np.where(mask, seen @ weights["attend_to"], -1e9)
    share = np.exp(pull - pull.max(1, keepdims=True))
    share = (share / share.sum(1, keepdims=True)).astype(np.float32)
    pooled = np.einsum("wt,wth->wh", share, states)
    if trace is not None:
        trace.update(steps=steps, states=states, seen=seen, share=share, pooled=pooled)
    return pooled @ weights["out"] + weights["out_bias"][0]


def gradients(weights: dict, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray, float]:
    """Gradients of the mean log loss by weight and by input, and the loss."""
    trace: dict = {}
    logit = forward(weights, inputs @ weights["forward_in"] + weights["forward_bias"],
                    inputs @ weights["backward_in"] + weights["backward_bias"], mask, trace)
    chance = sigmoid(logit)
    loss = float(-np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9)))
    g_logit = ((chance - labels) / len(labels)).astype(np.float32)
    states, seen, share = trace["states"], trace["seen"], trace["share"]
    grads = {"out": trace["pooled"].T @ g_logit, "out_bias": g_logit.sum(keepdims=True)}
    g_pooled = g_logit[:, None] * weights["out"]
    g_share = np.einsum("wh,wth->wt", g_pooled, states)
    g_pull = share * (g_share - (share * g_share).sum(1, keepdims=True))
    g_seen = g_pull[:, :, None] * weights["attend_to"] * (1 - seen * seen)
    grads["attend_to"] = np.einsum("wt,wta->a", g_pull, seen)
    grads["attend"] = np.einsum("wth,wta->ha", states, g_seen)
    grads["attend_bias"] = g_seen.sum((0, 1))
    g_states = share[:, :, None] * g_pooled[:, None] + g_seen @ weights["attend"].T
    size, g_inputs = states.shape[2] // 2, 0
    for way, part in (("forward", g_states[:, :, :size]), ("backward", g_states[:, :, size:])):
        g_in, grads[f"{way}_state"] = _recur_back(trace["steps"][way], part, mask, weights[f"{way}_state"])
        grads[f"{way}_in"] = np.einsum("wti,wtg->ig", inputs, g_in)
        grads[f"{way}_bias"] = g_in.sum((0, 1))
        g_inputs = g_inputs + g_in @ weights[f"{way}_in"].T
    return grads, g_inputs, loss


class Adam:
    """Adam updates in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, grad in grads.items():
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            scale = np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6
            self.weights[name] -= (self.rate * mean / (1 - 0.9 ** self.steps) / scale).astype(np.float32)


ship_with_tasks(sys.modules[__name__])
